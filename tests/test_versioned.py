"""Versioned table: snapshots, schema changes, update and time travel."""

import pytest

COLS = [("id", "bigint"), ("name", "varchar(5)"), ("amount", "bigint")]


def rows(spark, data):
    return spark.createDataFrame(data, "id int, name string, amount int")


def test_catalog_statements_parse(spark):
    from lakepipe.tables import native
    parser = spark._jsparkSession.sessionState().sqlParser()
    for text in [native.create_if_missing_sql("cat.db.ingest", COLS),
                 native.replace_as_select_sql("cat.db.t", "SELECT * FROM cat.db.ingest LIMIT 300"),
                 native.add_column_sql("cat.db.t", "selcol", "VARCHAR(10)"),
                 native.rename_column_sql("cat.db.t", "selcol", "highval"),
                 native.update_sql("cat.db.t", {"highval": "'Y'"}, "amount > 400000"),
                 native.snapshots_sql("cat.db.t"), native.history_sql("cat.db.t"),
                 native.time_travel_sql("cat.db.t", 123)]:
        parser.parsePlan(text)
