"""External tables, folder discovery and count reconciliation."""

import os

from lakepipe.operators.profile import reconcile_counts, table_profile
from lakepipe.sources.catalog import (declare_external_table, discover_tables, drop_declaration,
                                      table_counts)


def test_external_table_over_files(spark, scratch):
    spark.createDataFrame([(" 1 ", ""), (None, "x")], "a string, b string").write.parquet(f"{scratch}/t")
    spark.range(3).createOrReplaceTempView("ext_probe")  # a view of the same name
    df = declare_external_table(spark, "ext_probe", f"{scratch}/t", "a string, b string")
    assert sorted(map(repr, map(tuple, df.collect()))) == sorted([repr((" 1 ", "")), repr((None, "x"))])
    drop_declaration(spark, "ext_probe")
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_discovery_skips_folders_without_parquet(spark, scratch):
    root = f"{scratch}/lake"
    spark.range(5).write.parquet(f"{root}/five")
    spark.range(2).write.parquet(f"{root}/two")
    spark.createDataFrame([("x",)], "value string").write.text(f"{root}/notes")
    names = discover_tables(spark, root, "lake_probe", f"{scratch}/schema")
    assert sorted(names) == ["five", "two"]
    got = {r["table_name"]: r["row_count"] for r in table_counts(spark, "lake_probe").collect()}
    assert got == {"five": 5, "two": 2}
    assert os.path.basename(root) == "lake"


def test_reconcile_and_profile(spark):
    a = spark.range(4)
    b = spark.range(4).union(spark.range(0))
    got = {r["source"]: (r["row_count"], r["agree"]) for r in
           reconcile_counts({"a": a, "b": b, "c": spark.range(3)}).collect()}
    assert got == {"a": (4, False), "b": (4, False), "c": (3, False)}
    prof = table_profile(spark.createDataFrame([(1, None), (2, "")], "x int, y string")).collect()
    assert [tuple(r) for r in prof] == [(1, "x", "int", 2, 2), (2, "y", "string", 1, 2)]
