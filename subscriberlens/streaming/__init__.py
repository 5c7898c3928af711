"""Streaming versions of the daily readouts.

Landing folders of Parquet files partitioned by ``partition_date`` are read
with Structured Streaming. Each micro-batch is appended to an accumulated table
under the batch's id (a replayed batch overwrites its own rows), and the
results affected by the batch are recomputed from the accumulated rows and
merged into the result table. Distinct counts stay exact, late rows of any age
are absorbed, and stopping and restarting at any batch boundary leaves the same
result, because the streaming checkpoint replays unfinished batches and every
step is repeatable.
"""
