"""Structured Streaming jobs: admit transactions, cycle totals, payment updates.

All three use ``foreachBatch`` sinks over keyed ledgers (see ``ledger``), so
that every micro-batch is applied exactly once across failures and restarts
without keeping an ever-growing deduplication state in the state store.
"""
