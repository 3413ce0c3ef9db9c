"""A bound set of ledger tables: the one object every report is computed from.

``Ledger`` holds lazy DataFrames of the raw tables and hands out their cleaned and converted forms.
Filters that a report needs (a month range, an account class) are applied to the raw scan, before
the month is parsed and before the FX join, so they reach Parquet as pushed filters and the join
only sees rows that matter.  The FX lookup is built and size-checked once per ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from finledger.functions import accounts as A
from finledger.operators import cleaning, fx
from finledger.sources.tables import read_table


class Ledger:
    def __init__(
        self,
        actuals: DataFrame | None = None,
        budget: DataFrame | None = None,
        fx: DataFrame | None = None,
        cash: DataFrame | None = None,
        questions: DataFrame | None = None,
        on_missing: str = "one",
        month_formats: Sequence[str] = (),
    ):
        self.raw = {
            "actuals": actuals,
            "budget": budget,
            "fx": fx,
            "cash": cash,
            "questions": questions,
        }
        self._lookup = None
        self._source = None
        self.on_missing = on_missing
        self.month_formats = month_formats

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, names=("actuals", "budget", "fx", "cash", "questions")):
        """A ledger over the tables ``<data_dir>/<name>.parquet``, each read when first used, so a
        folder needs only the tables its reports read."""
        ledger = cls()
        ledger._source = (spark, data_dir, tuple(names))
        return ledger

    def table(self, name: str) -> DataFrame:
        df = self.raw.get(name)
        if df is None and self._source is not None and name in self._source[2]:
            spark, data_dir, _ = self._source
            df = self.raw[name] = read_table(spark, data_dir, name)
        if df is None:
            raise ValueError(f"this ledger has no {name} table")
        return df

    # ---- cleaned tables -------------------------------------------------------------------

    def clean(self, name: str, start=None, end=None, month=None, accounts=None) -> DataFrame:
        """Rows of ``name`` with a usable month, optionally restricted to a range or one month and
        to account classes (facts only)."""
        raw = self.table(name)
        if accounts is not None:
            cond = A.class_filter(accounts)
            if cond is not None:
                raw = raw.where(cond)
        if month is not None:
            start = end = month
        return cleaning.clean(raw, start, end, self.month_formats)

    def quarantine(self, name: str) -> DataFrame:
        return cleaning.quarantine(self.table(name), self.month_formats)

    # ---- exchange rates -------------------------------------------------------------------

    def fx_lookup(self) -> DataFrame:
        return fx.fx_rate_lookup(self.clean("fx"))

    def fx_side(self) -> DataFrame:
        """The lookup, marked for broadcast after its size was checked (once per ledger).

        The lookup has at most one row per raw rate row, so the raw table's count bounds it.
        """
        if self._lookup is None:
            self._lookup = fx.checked_broadcast(self.fx_lookup(), bound=self.table("fx"))
        return self._lookup

    def usd(self, name: str, start=None, end=None, month=None, accounts=None) -> DataFrame:
        """Cleaned ``actuals`` or ``budget`` converted to US dollars, with the exact product column."""
        if name not in ("actuals", "budget"):
            raise ValueError("only actuals and budget carry local-currency amounts")
        facts = self.clean(name, start=start, end=end, month=month, accounts=accounts)
        return fx.convert_to_usd(facts, self.fx_side(), on_missing=self.on_missing)

    def usd_table(self, name: str) -> DataFrame:
        """The published converted table: cleaned columns plus rate, USD amount and missing flag."""
        converted = self.usd(name)
        base = [c for c in self.table(name).columns]
        return fx.usd_view(converted, base)
