"""Ready-made jobs over a folder of gauge tables: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` (``<name>.parquet``),
applies the library's operators and returns the result lazily.
"""
