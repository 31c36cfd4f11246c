"""Tables maintained incrementally by Structured Streaming.

Events may be duplicated or arrive arbitrarily late and must still be counted exactly once. Watermarks would drop late
rows and evict state, so state is kept in two places instead:

- Running aggregates, which are no larger than the result, are kept in the RocksDB state store.
- The IDs of all processed rows are too numerous for the state store, so they are kept in a table partitioned by event
  time. A duplicate has the same event time as its original, so deduplication scans only the batch's partitions.

Spark replays interrupted micro-batches, so every batch handler is idempotent. A stream's tables and checkpoint
directory must stay in sync: keep both or reset both.
"""
