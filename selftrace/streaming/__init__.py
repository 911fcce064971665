"""Structured Streaming versions of the incremental jobs.

Each job reads a file stream with a declared schema and applies every micro-batch
in ``foreachBatch``.  A batch only adds files, in a folder named after its id, and
readers choose the row that counts for each key.  When Spark replays a batch after a
failure, the replay rewrites that folder with the same content: progress is
checkpointed, no effect is applied twice and no earlier result is at risk.
"""
