"""Structured Streaming jobs that keep the lake and the reports current.

All jobs keep their progress in a checkpoint folder and write idempotently, so a
stopped job restarts where it left off without losing or repeating rows:

* trades land through Spark's file sink (exactly once, via its commit log);
* quotes and reports are maintained with ``foreachBatch``: every batch's input
  is kept per (trade_date, batch_id) -- quotes as received, trades reduced to
  partial sums per position -- and replaced, not appended, when a batch is
  replayed; the dates a batch touches are recomputed from everything received
  so far and rewritten as whole partitions;
* late-row counts are a stateful aggregation per trading day without a
  watermark (the state is one row per calendar date), merged into a table.
"""
