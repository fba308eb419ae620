"""Predefined queries over a folder of input tables, one Parquet table per name.

Each takes `(spark, data_dir)` and returns a DataFrame. Batch queries that write tables also take
`output`, which defaults to a new folder under `spark.checkpoint.dir`.
"""
