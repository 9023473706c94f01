"""The command line over small files built here."""

from lakepipe.cli import main
from lakepipe.plans.flow import convert_flow_files

LINE = ("20210903120000,21084,047318440575249522,10.44.0.7,59212,187.201.58.74,25676,14995,"
        "34042,17206,33993,a.example,a.example,60664,18446744073709551615,5,33208,1,"
        "3485,w,119,31420,64586,61992,b.example,1,52516")


def write_csv(spark, folder, name, lines):
    spark.createDataFrame([("\n".join(["h1,h2"] + lines),)], "value string").coalesce(1) \
        .write.text(f"{folder}/{name}")


def test_csv_to_parquet_and_sql(spark, scratch, capsys):
    write_csv(spark, scratch, "in", [LINE, LINE])
    assert main(["csv-to-parquet", "--csv-file", f"{scratch}/in", "--parquet-output",
                 f"{scratch}/out", "--lossless"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 2
    assert main(["sql", "--table", f"flows={scratch}/out", "--query",
                 "SELECT max(time_usec_uint64) AS m FROM flows"]) == 0
    assert "state=FINISHED rows=1" in capsys.readouterr().out


def test_many_files_one_folder_each(spark, scratch):
    write_csv(spark, scratch, "a", [LINE])
    write_csv(spark, scratch, "b", [LINE, LINE])
    out = convert_flow_files(spark, [f"{scratch}/a", f"{scratch}/b"], f"{scratch}/many")
    counts = {r["source_file"]: r["count"] for r in out.groupBy("source_file").count().collect()}
    assert sorted(counts.values()) == [1, 2] and all(k.startswith("part-") for k in counts)


def test_convert_and_inventory_commands(spark, scratch, capsys):
    spark.createDataFrame([("a", " 1 ")], "x string, y string").write.parquet(f"{scratch}/src")
    assert main(["convert", f"{scratch}/src", "parquet", f"{scratch}/dst", "json"]) == 0
    assert [tuple(r) for r in spark.read.schema("x string, y string").json(f"{scratch}/dst").collect()] == [("a", " 1 ")]
    assert main(["inventory", scratch]) == 0
    assert "src" in capsys.readouterr().out
