"""Reading and writing tables: Parquet ledger tables, spreadsheet CSV exports and JSON Lines."""
