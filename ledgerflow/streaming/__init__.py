"""Incremental close over a stream of arriving ledger lines."""
