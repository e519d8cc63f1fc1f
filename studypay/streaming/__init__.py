"""Structured Streaming jobs over landed pages and postings.

Every job reads a folder of Parquet files as a stream with a checkpoint, so
it can be stopped and restarted without loss or repeats, and runs with an
``availableNow`` trigger: each call processes what has landed since the last
one. Sinks are exactly-once: the Parquet file sink's own log for appends, or
``foreachBatch`` writes keyed by batch id (a retried batch overwrites its own
output) for aggregates and numbered loads.
"""
