"""Incremental versions of the intake, capture and theme jobs, run with Structured Streaming.

Each job reads its input table as a file stream, processes micro-batches with ``foreachBatch`` and keeps its
progress in a checkpoint under the run folder, so a restart resumes after the last committed batch. Every
batch writes to a folder named by its batch id, overwriting it on a replay, so no row is written twice.
"""
