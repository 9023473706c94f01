"""Worksheets of SQL statements in a default schema."""

from lakepipe.plans.worksheet import run_worksheet


def two_ledgers(spark, scratch):
    for schema, rows in (("sheet_a", 1500), ("sheet_b", 3)):
        spark.sql(f"CREATE DATABASE {schema} LOCATION '{scratch}/{schema}'")
        spark.range(rows).write.saveAsTable(f"{schema}.ledger")


def test_each_statement_has_its_outcome_and_rows(spark, scratch):
    two_ledgers(spark, scratch)
    spark.range(7).createOrReplaceTempView("absent")  # the caller's own view is not in reach
    before = spark.catalog.currentDatabase()
    statements = ["SELECT * FROM ledger", "SELECT * FROM sheet_b.ledger", "SELECT * FROM absent", "SELEC 1",
                  "SELECT id AS x, 2 AS x, NULL AS n FROM ledger WHERE id < 2"]
    sheet = run_worksheet(spark, statements, "sheet_a")
    report = sheet.report.sort("statement").collect()
    assert [tuple(r)[:4] for r in report] == [
        (1, "FINISHED", ["id"], 1500), (2, "FINISHED", ["id"], 3), (3, "FAILED", [], 0), (4, "FAILED", [], 0),
        (5, "FINISHED", ["x", "x", "n"], 2)]
    assert [r["error"] is None for r in report] == [True, True, False, False, True]
    assert sheet.rows(1).count() == 1500
    assert sorted(map(tuple, sheet.rows(5).collect())) == [(0, 2, None), (1, 2, None)]
    assert spark.catalog.currentDatabase() == before
    assert run_worksheet(spark, statements[:1], "sheet_b").report.first()["row_count"] == 3
