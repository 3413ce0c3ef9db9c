"""Structured Streaming jobs that keep the converted ledger, the monthly P&L, the FX lookup, the
cash runway and the question answers current as files arrive."""
