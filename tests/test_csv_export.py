"""Reading spreadsheet CSV exports: BOM, CRLF, padding lines, header checks."""

import tempfile

import pytest

from finledger.sources.csv_export import read_ledger_csv

HEADER = "\ufeffsnapshot_id,month,entity,cash_usd"


def _write(lines):
    d = tempfile.mkdtemp(prefix="csv-")
    path = f"{d}/cash.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    return path


def test_reads_export_and_drops_padding(spark):
    # A made-up export: a quoted comma, an empty month and comma-only padding lines.
    path = _write([HEADER, "1,2024-05,DE-000001,10.5000", '2,2024-05-31,"FR,01",', "3,,GB-000002,-1.0000", ",,,", ",,,", ",,,"])
    rows = sorted(read_ledger_csv(spark, path, "cash").collect())
    assert [r.snapshot_id for r in rows] == [1, 2, 3]
    assert rows[1].entity == "FR,01" and rows[1].cash_usd is None
    assert rows[2].month is None


def test_one_large_file_is_read_by_several_tasks(spark):
    # Made-up cash rows, followed by as many padding lines.
    path = _write([HEADER, *(f"{i},2024-05,DE-{i:06},{i}.5000" for i in range(1000)), *[",,,"] * 1000])
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4k")
    try:
        df = read_ledger_csv(spark, path, "cash")
        assert df.rdd.getNumPartitions() > 5
        assert sorted((r.snapshot_id, r.entity) for r in df.collect()) == [(i, f"DE-{i:06}") for i in range(1000)]
    finally:
        spark.conf.set(key, before)


def test_rejects_header_without_expected_column(spark):
    path = _write(["\ufeffsnapshot_id,month,entity", "1,2024-05,DE-000001"])
    with pytest.raises(Exception):
        read_ledger_csv(spark, path, "cash").collect()


def test_quotes_commas_and_line_breaks_in_fields(spark, tmp_path):
    from finledger.schema import RAW
    from finledger.sources.csv_export import read_ledger_csv

    # Made-up cash rows for the test.
    head = ",".join(RAW["cash"].fieldNames())
    path = tmp_path / "cash.csv"
    path.write_text(f'{head}\n1,2025-01,"The ""Old"" Mill, Ltd",5\n', encoding="utf-8")
    assert [r.entity for r in read_ledger_csv(spark, str(path), "cash").collect()] == ['The "Old" Mill, Ltd']
    path.write_text(f'{head}\n1,2025-01,"Two\nlines",5\n', encoding="utf-8")
    assert [r.entity for r in read_ledger_csv(spark, str(path), "cash", multi_line=True).collect()] == ["Two\nlines"]
