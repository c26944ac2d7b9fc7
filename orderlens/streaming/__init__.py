"""Structured Streaming jobs that keep results current as raw rows arrive.

Sources are file streams over the raw exports (new Parquet files appear as
rows arrive, in any order).  Progress lives in each query's checkpoint, so a
stopped job restarts where it left off; every sink is idempotent per
micro-batch id, so a replayed batch neither loses nor repeats rows.
"""
