"""Table builders (DataFrame in, DataFrame out) and the jobs that run them.

Each ``*_job(spark, root, ...)`` function reads the input tables stored as
``<root>/<table>.parquet`` and returns a lazy DataFrame (or, for loads, a
summary of what was written).
"""
