from lakepipe.llm.steps import FREE_SHUFFLES, Steps
from lakepipe.storage import exists


def test_only_the_result_is_left(spark):
    before = spark.conf.get(FREE_SHUFFLES)
    steps = Steps(spark)
    first = steps.write(spark.range(10).repartition(3, "id"), "first")
    folder = first.inputFiles()[0].rsplit("/", 1)[0]
    assert exists(spark, folder)
    result = steps.finish(first.where("id < 4"), "result")
    assert sorted(r.id for r in result.collect()) == [0, 1, 2, 3]
    assert not exists(spark, folder)
    assert spark.conf.get(FREE_SHUFFLES) == before


def test_a_table_can_go_before_the_others(spark):
    steps = Steps(spark)
    tables = [steps.write(spark.range(5), "numbers") for _ in range(2)]
    folders = [t.inputFiles()[0].rsplit("/", 1)[0] for t in tables]
    steps.drop(tables[0])
    assert [exists(spark, f) for f in folders] == [False, True]
