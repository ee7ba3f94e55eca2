"""Structured Streaming jobs that keep warehouse tables current from feed streams.

Each job reads a stream of raw feed rows and, per micro-batch
(``foreachBatch``), merges the batch into a keyed state table with the same
keep-one rule as the batch job, then derives and publishes the maintained
table. Merges are order-independent and idempotent, so a batch replayed after
a restart (Spark re-runs the last uncommitted batch from its checkpoint)
changes nothing, and late or out-of-order rows end as in the batch result.
"""
