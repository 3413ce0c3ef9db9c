"""JSON Lines export and import round-trip a report exactly, and JSON arrays in a column expand."""

import datetime as dt
import tempfile

from finledger.sources.jsonl import read_json_records, records_from_json_column, write_json_records


def test_round_trip_keeps_values_and_nulls(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 6, 1), 1.0 / 3.0, None), (dt.date(2024, 7, 1), -2.5e12, 4.9)],
        "month date, actual_usd double, variance_pct double",
    )
    path = tempfile.mkdtemp(prefix="json-") + "/report"
    write_json_records(df, path)
    back = read_json_records(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_records_from_json_column(spark):
    # Made-up report payloads held as JSON text.
    schema = spark.createDataFrame([], "month date, revenue_usd double").schema
    cells = spark.createDataFrame(
        [('[{"month":"2025-05-01","revenue_usd":1.5},{"month":"2025-06-01","revenue_usd":2.0}]',), ("[]",)],
        "payload string",
    )
    rows = sorted(records_from_json_column(cells, "payload", schema).collect())
    assert [(r.month, r.revenue_usd) for r in rows] == [(dt.date(2025, 5, 1), 1.5), (dt.date(2025, 6, 1), 2.0)]
