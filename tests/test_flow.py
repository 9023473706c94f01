"""Flow CSV read rule, types and validation on small lines built here."""

from decimal import Decimal

from pyspark.sql import functions as F

from lakepipe.operators.flow_validation import flow_line_problems
from lakepipe.operators.profile import approx_profile
from lakepipe.sources.flow_csv import FLOW_NAMES, parse_flow_lines, read_flow_csv

GOOD = ("20210903120000,21084,047318440575249522,10.44.0.7,59212,187.201.58.74,25676,14995,"
        "34042,17206,33993,probe.flows.example,probe.flows.example,60664,{u1},{u2},33208,1,"
        "3485,flowrec,119,31420,64586,61992,sink.flows.example,1,52516")


def lines_df(spark, lines):
    rows = [("f.csv", 1, "header,only")] + [("f.csv", i + 2, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_uint64_edges_bigint_and_lossless(spark):
    edges = [2 ** 63 - 1, 2 ** 63, 2 ** 64 - 1]
    lines = [GOOD.format(u1=v, u2=v) for v in edges]
    df = lines_df(spark, lines)
    narrow = [r["time_usec_uint64"] for r in parse_flow_lines(df).orderBy("time_usec_uint64").collect()]
    wide = sorted(r["time_usec_uint64"] for r in parse_flow_lines(df, lossless=True).collect())
    assert sorted(narrow, key=lambda v: (v is None, v)) == [2 ** 63 - 1, None, None]
    assert wide == [Decimal(v) for v in edges]


def test_read_rule_quotes_cr_blank_short_long(spark):
    quoted = GOOD.format(u1=1, u2=2).replace("flowrec", '"flow,rec"')
    short = "20210903120000,5"
    long_ = GOOD.format(u1=1, u2=2) + ",extra,fields"
    dirty = GOOD.format(u1=1, u2=2).replace(",21084,", ", 12,").replace(",33208,", ",n/a,")
    df = lines_df(spark, [quoted, "", "   ", short + "\r", long_, dirty, "20210903120000,,x"])
    rows = parse_flow_lines(df).collect()
    assert len(rows) == 5
    by_id = {r["id_string"]: r for r in rows}
    assert rows[0]["data_string3"] == "flow,rec"
    s = [r for r in rows if r["id_uint16"] == 5][0]
    assert s["timestamp"] == "20210903120000" and s["flag_uint16"] is None
    d = [r for r in rows if r["id_uint16"] is None and r["timestamp"] == "20210903120000"
         and r["id_string"] == "047318440575249522" and r["flags_uint16"] is None]
    assert d and d[0]["port_uint16"] == 59212
    assert by_id["x"]["id_uint16"] is None


def test_validation_reasons(spark):
    ok = GOOD.format(u1=1, u2=2)
    cases = {
        "field_count": "1,2,3",
        "empty_field": ok.replace(",21084,", ",,"),
        "not_a_number": ok.replace(",21084,", ",-1,"),
        "out_of_range": ok.replace(",21084,", ",70000,"),
        "bad_ip": ok.replace("10.44.0.7", "10.44.0.256"),
    }
    df = lines_df(spark, [ok] + list(cases.values()))
    got = {r["line_no"]: r["reason"] for r in flow_line_problems(df).collect()}
    assert sorted(got.values()) == sorted(cases)
    assert 2 not in got  # the valid line passes


def test_one_or_zero_bound(spark):
    ok = GOOD.format(u1=1, u2=2)
    bad = ok.replace(",33208,1,3485,", ",33208,2,3485,")
    got = [r["reason"] for r in flow_line_problems(lines_df(spark, [bad])).collect()]
    assert got == ["out_of_range"]


def test_files_on_storage(spark, scratch):
    text = "a,b,c\n" + GOOD.format(u1=7, u2=8) + "\r\n\n"
    path = scratch + "/flows/flow_0001.csv"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    rows = read_flow_csv(spark, path).collect()
    assert len(rows) == 1 and rows[0]["time_usec_uint64"] == 7 and rows[0]["flag_uint16"] == 52516


def test_distinct_estimates_exact_when_small(spark):
    df = spark.range(0, 50000).select((F.col("id") % 7).alias("small"), F.col("id").alias("big"),
                                      F.lit(None).cast("string").alias("empty"))
    got = {r["column_name"]: r for r in approx_profile(df).collect()}
    assert got["small"]["distinct_estimate"] == 7
    assert abs(got["big"]["distinct_estimate"] - 50000) <= 2500
    assert got["empty"]["non_null"] == 0 and got["empty"]["distinct_estimate"] == 0
    assert [r["column_name"] for r in approx_profile(df).orderBy("position").collect()] == [
        "small", "big", "empty"]


def test_flow_names_are_27():
    assert len(FLOW_NAMES) == 27


def test_passing_lines_complement_problems(spark):
    from lakepipe.operators.flow_validation import flow_lines_passing
    ok = GOOD.format(u1=1, u2=2)
    df = lines_df(spark, [ok, "1,2,3", ok.replace(",21084,", ",-1,"), ""])
    assert [r["line_no"] for r in flow_lines_passing(df).collect()] == [2]
    assert sorted(r["line_no"] for r in flow_line_problems(df).collect()) == [3, 4]
