"""Publishing cleaned tables from CSV exports, in the ledger's own month form and in spreadsheet forms."""

import datetime as dt

import pytest

from finledger import jobs
from finledger.functions.months import SPREADSHEET_FORMATS, month_start, month_status
from finledger.schema import RAW

MAY, JUNE = dt.date(2025, 5, 1), dt.date(2025, 6, 1)

# Made-up exports: usable, blank and invalid months in each table.
ROWS = {
    "actuals": ["1,2025-06,Mill,Revenue,10,USD,", "2,June 2025,Mill,Revenue,20,USD,", "3,13/05/2024,Mill,COGS,5,USD,", "4,,Mill,COGS,5,USD,"],
    "budget": ["1,6/15/2025,Mill,Revenue,10,USD", "2,2025-13,Mill,Revenue,10,USD"],
    "fx": ["1,2025-06-30,EUR,1.1,", "2,,EUR,1.2,", "3,Q3 FY24,EUR,1.3,", "4,MAY 2025,EUR,1.4,"],
    "cash": ["1,2025-5,Mill,7", "2,05/01/2025,\"The \"\"Old\"\"\nMill\",8"],
}


@pytest.fixture
def exports(tmp_path):
    for name, lines in ROWS.items():
        columns = RAW[name].fieldNames()
        text = "\r\n".join([",".join(columns), *lines, "," * (len(columns) - 1)])
        (tmp_path / f"{name}.csv").write_text("\ufeff" + text + "\r\n", encoding="utf-8", newline="")
    return {name: str(tmp_path / f"{name}.csv") for name in ROWS}


def published(spark, folder, name):
    return {r[0]: r.month for r in spark.read.parquet(f"{folder}/{name}").collect()}


def test_every_table_follows_the_month_rule(spark, exports, tmp_path):
    out = str(tmp_path / "clean")
    assert [r.entry_id for r in jobs.ingest_ledger_exports(spark, exports, multi_line=True, out_dir=out).collect()] == [1]
    assert published(spark, out, "fx") == {1: JUNE}
    assert published(spark, out, "fx_quarantine") == {3: "Q3 FY24", 4: "MAY 2025"}
    assert published(spark, out, "budget_quarantine") == {1: "6/15/2025", 2: "2025-13"}
    assert published(spark, out, "cash") == {1: MAY}


def test_spreadsheet_months(spark, exports, tmp_path):
    out = str(tmp_path / "clean")
    found = jobs.ingest_spreadsheet_exports(spark, exports, multi_line=True, out_dir=out)
    assert sorted(map(tuple, found.collect())) == [
        ("actuals", 1, JUNE), ("actuals", 2, JUNE), ("budget", 1, JUNE), ("cash", 1, MAY), ("cash", 2, MAY), ("fx", 1, JUNE), ("fx", 4, MAY),
    ]
    assert published(spark, out, "actuals_quarantine") == {3: "13/05/2024"}
    assert spark.read.parquet(f"{out}/cash").where("snapshot_id = 2").first().entity == 'The "Old"\nMill'


def test_month_formats_are_tried_in_order(spark):
    texts = spark.createDataFrame([("3/4/2025",), ("25/12/2024",), ("2025-07",), ("sep 2024",), ("",), ("soon",)], "t string")

    def months(formats):
        rows = texts.select("t", month_start("t", formats).alias("m"), month_status("t", formats).alias("s")).collect()
        return {r.t: r.m.isoformat()[:7] if r.m else r.s for r in rows}

    own = {"2025-07": "2025-07", "": "blank", "soon": "invalid"}
    assert months(()) == own | dict.fromkeys(["3/4/2025", "25/12/2024", "sep 2024"], "invalid")
    assert months(SPREADSHEET_FORMATS) == own | {"3/4/2025": "2025-03", "25/12/2024": "invalid", "sep 2024": "2024-09"}
    assert months(["d/M/yyyy", "M/d/yyyy"]) == own | {"3/4/2025": "2025-04", "25/12/2024": "2024-12", "sep 2024": "invalid"}
