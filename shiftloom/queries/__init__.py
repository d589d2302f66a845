"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)``.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and never modify their
input. Streaming queries process all available data and return the final table.
"""
