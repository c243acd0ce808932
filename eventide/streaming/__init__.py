"""Structured Streaming jobs.

The shop-event replay is a plain streaming query with a checkpointed Parquet sink, which
Spark commits exactly once. Running text counts and early window means use Spark's own
state store (complete or update mode) and write each batch's result under its batch id.
Stateless topic jobs (reading, decoding, routing, enrichment) also keep each delivered
record once across batches, through per-partition offset marks carried between batches.

Jobs whose semantics depend on a watermark that advances after *every* record (late-row
diversion, windows emitted once, event patterns) run each micro-batch through the same
blocked batch operators as the table jobs (``foreachBatch``), and carry what the next batch
needs (the largest event times, open windows, unresolved pattern rows) in a small state
table written per batch id. A re-run of a batch after a failure overwrites its own outputs
and reads the state committed by the batch before it, so a restart neither loses nor repeats
rows. Batches must arrive in arrival order, as offsets of a topic partition and replays of
stored history in arrival order do.
"""
