"""finledger: financial reporting for multi-entity, multi-currency ledgers on Apache Spark.

The library turns raw ledger exports (actuals, budget, exchange rates, cash balances) and a log of
plain-English finance questions into reports: revenue against budget, growth, gross margin,
operating-expense breakdowns, EBITDA, cash burn and runway.  Every report is a lazy DataFrame built
from Spark's built-in functions, so Catalyst prunes columns, pushes filters into the Parquet scan
and pre-aggregates before any shuffle.

Layout:

* ``functions``  column expressions: the month rule, account classes, ratios, display labels.
* ``sources``    reading and writing tables: Parquet, headed CSV exports, JSON Lines.
* ``operators``  DataFrame-to-DataFrame building blocks: cleaning, FX lookup and conversion,
                 P&L and cash roll-ups, question labelling, quality counts, sketches.
* ``plans``      the named reports, each a function ``(spark, data_dir) -> DataFrame``.
* ``streaming``  Structured Streaming versions of the conversion, P&L, FX, cash and question jobs.
"""

from finledger.ledger import Ledger

__all__ = ["Ledger"]
