"""Structured Streaming jobs that incrementally update store tables as files arrive.

Sales arrive a year late and log lines hours late. All late data must be counted, so no watermark
could safely evict state. The stored table therefore serves as the state: each micro-batch is
reduced first, merged into only the affected partitions, and committed atomically with its batch
ID. Executors hold no state between batches, and replayed batches are detected.
"""
