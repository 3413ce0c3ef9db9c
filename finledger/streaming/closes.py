"""Missed monthly closes, noticed while postings arrive.

An entity that has posted in an account class before has to post it again for every month by the 6th of
the next.  Each entity and class keeps a small state: its first posting, the months posted in time and
the last posting before each deadline.  A timer wakes it at its next deadline, so an alert is raised
even if the entity posts nothing more.  Time is the latest posting time seen in any row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from finledger.functions import accounts as A
from finledger.functions.months import add_months, month_start, to_month, utc_date
from finledger.plans.restatement import spelt_alike

#: Days after the end of a month at which its postings are due, at midnight UTC.
GRACE_DAYS = 5

ALERTS = "entity string, account_class string, month date, deadline timestamp, last_posted_at timestamp"
STATE = "first_posted long, in_time long, last_posted string, judged int"
#: Rows of a task that say the same about a close are sent on as one.
SUMMARY = "entity string, account_class string, month int, deadlines_passed int, first_posted timestamp, posted_at timestamp"
SUMMARY_KEYS = ["entity", "account_class", "month", "deadlines_passed"]


def micros(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86_400_000_000


def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        times = rows.groupby(SUMMARY_KEYS, dropna=False)["posted_at"].agg(first_posted="min", posted_at="max")
        yield times.reset_index()


def missed_closes(postings: DataFrame, start, end) -> DataFrame:
    """Alerts (entity, account_class, month, deadline, last_posted_at) for the months ``start`` to ``end``.

    ``postings`` is a stream of raw actuals in the order of posting.  A posting after the deadline
    withdraws no alert, and repeated rows change nothing.  Rows of unusable months show that an
    entity posts at all; accounts outside the three classes only tell the time.
    """
    first, last = to_month(start), to_month(end)
    months = [add_months(first, k) for k in range((last.year - first.year) * 12 + last.month - first.month + 1)]
    begins = [micros(m) for m in months]
    deadlines = [micros(add_months(m, 1) + dt.timedelta(GRACE_DAYS)) for m in months]

    def place(day):  # months after the first watched one
        return (F.year(day) - first.year) * 12 + F.month(day) - first.month

    passed = F.greatest(F.lit(0), F.least(F.lit(len(months)), place(F.date_sub(utc_date("posted_at"), GRACE_DAYS))))
    rows = spelt_alike(postings.withColumn("month", month_start("month"))).select(
        "entity", "account_class", F.coalesce(place(F.col("month")), F.lit(-1)).alias("month"), passed.alias("deadlines_passed"), "posted_at"
    )

    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        entity, account_class = key
        if account_class == A.OTHER:
            return
        posted, in_time, latest, judged = state.get if state.exists else (None, 0, "", 0)
        last_posted = [int(x) for x in latest.split(",")] if latest else [0] * (len(months) + 1)
        if not state.hasTimedOut:
            for rows in batches:
                firsts, lasts = (rows[c].astype("datetime64[us]").astype("int64").tolist() for c in ("first_posted", "posted_at"))
                for month, slot, early, late in zip(rows["month"].tolist(), rows["deadlines_passed"].tolist(), firsts, lasts):
                    posted = early if posted is None else min(posted, early)
                    last_posted[slot] = max(last_posted[slot], late)
                    if slot <= month < len(months):
                        in_time |= 1 << month
        # The watermark trails the latest posting by a millisecond, so that rows of that moment still count.
        now = (state.getCurrentWatermarkMs() + 1) * 1000
        alerts = []
        while judged < len(months) and deadlines[judged] <= now:
            if posted is not None and posted < begins[judged] and not in_time >> judged & 1:
                alerts.append((entity, account_class, months[judged], deadlines[judged], max(last_posted[: judged + 1])))
            judged += 1
        state.update((posted, in_time, ",".join(map(str, last_posted)), judged))
        if judged < len(months):
            state.setTimeoutTimestamp(deadlines[judged] // 1000 - 2)  # fires once the watermark is past it
        if alerts:
            found = pd.DataFrame(alerts, columns=["entity", "account_class", "month", "deadline", "last_posted_at"])
            for column in ("deadline", "last_posted_at"):
                found[column] = pd.to_datetime(found[column], unit="us", utc=True)
            yield found

    summarised = rows.mapInPandas(summaries, SUMMARY).withWatermark("posted_at", "1 millisecond")
    return summarised.groupBy("entity", "account_class").applyInPandasWithState(
        judge, ALERTS, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
