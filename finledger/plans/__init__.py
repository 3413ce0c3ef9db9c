"""The reports, composed from the building blocks: P&L, cash, the KPI row and whole-log answers,
each with an independent DuckDB statement of it in the ``*_sql`` modules."""
