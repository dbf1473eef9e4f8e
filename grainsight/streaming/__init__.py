"""Structured Streaming jobs that incrementally update a persisted table as files arrive.

Publishers restate figures years later, so the jobs accept arbitrarily late data and use no watermarks.
Unbounded state would overwhelm the executors' state stores, so state is persisted in tables under
``state_dir`` instead, which each micro-batch updates exactly once.

Each job processes all available files and returns the table. Rerun it with the same ``state_dir``,
after new files arrive or after a failure, to resume from the last checkpoint.
"""
