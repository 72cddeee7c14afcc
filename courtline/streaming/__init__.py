"""Incremental jobs on Structured Streaming.

Page fetches land as files in a folder and are read as a stream. Each job
keeps the latest state per key in Spark's state store (checkpointed with
the query, partitioned by key across the cluster) and appends the keys a
micro-batch changed to a change table (`ChangeTable`). A micro-batch writes
to a folder named by its batch id; a batch replayed after a failure finds
its committed folders and does not write them twice, so a restart resumes
from the checkpoint without loss or duplicates. The current table is the
latest version of each key.
"""
