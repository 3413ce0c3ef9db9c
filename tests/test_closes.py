"""Alerts about missed closes, over several arrivals of made-up postings."""

import datetime as dt
from decimal import Decimal

from finledger.schema import RAW_ACTUALS
from finledger.streaming.jobs import late_close_alerts_stream

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))
at = lambda month, day, hour=0: dt.datetime(2025, month, day, hour, tzinfo=dt.timezone.utc)

ARRIVALS = [
    [
        ("2024-12", "Inn", "Revenue", at(1, 1) - dt.timedelta(days=9)), ("2024-12", "Inn", "COGS", at(1, 1) - dt.timedelta(days=9)),
        ("2025-01", " inn", "revenue", at(2, 5, 23)), ("soon", "Bar", "Opex:Rent", at(1, 20)),
    ],
    [  # in the very moment of the deadline, which is too late for Inn's costs
        ("2025-01", "Inn", "COGS", at(2, 6)), ("2025-02", "Inn", "Revenue", at(2, 20)), ("2025-02", "Inn", "Revenue", at(2, 20)),
    ],
    [("2025-01", "Inn", "COGS", at(3, 1)), ("2025-03", "Pub", "Tax", at(3, 6))],  # an account without a class only tells the time
]
EXPECTED = [
    {("INN", "cogs", JAN, at(2, 6), at(1, 1) - dt.timedelta(days=9))},
    {("INN", "cogs", FEB, at(3, 6), at(3, 1)), ("BAR", "opex", FEB, at(3, 6), at(1, 20))},
]


def deliver(spark, folder, number):
    rows = [(k, month, entity, account, Decimal(1), "USD", posted) for k, (month, entity, account, posted) in enumerate(ARRIVALS[number])]
    spark.createDataFrame(rows, RAW_ACTUALS).coalesce(1).write.parquet(f"{folder}/{number}")


def alerts(df):
    utc = lambda t: t.astimezone(dt.timezone.utc)
    rows = [(r.entity, r.account_class, r.month, utc(r.deadline), utc(r.last_posted_at)) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_alerts_come_once_and_survive_a_stop(spark, tmp_path):
    run = lambda: alerts(late_close_alerts_stream(spark, f"{tmp_path}/in/*", f"{tmp_path}/out", "2025-01", "2025-03"))
    deliver(spark, tmp_path / "in", 0)
    assert run() == set()
    deliver(spark, tmp_path / "in", 1)
    assert run() == EXPECTED[0]
    deliver(spark, tmp_path / "in", 2)
    assert run() == EXPECTED[0] | EXPECTED[1]
    assert run() == EXPECTED[0] | EXPECTED[1]


def test_all_at_once_gives_the_same(spark, tmp_path):
    for number in range(3):
        deliver(spark, tmp_path / "in", number)
    assert alerts(late_close_alerts_stream(spark, f"{tmp_path}/in/*", f"{tmp_path}/out", "2025-01", "2025-03")) == EXPECTED[0] | EXPECTED[1]
