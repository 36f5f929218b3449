"""The named jobs, each a function ``(spark, base_dir) -> DataFrame``.

``base_dir`` is a warehouse folder holding one parquet table per name. Each
module keeps the DuckDB SQL of its jobs' results beside the code, as
``<JOB_NAME>_SQL`` constants, for testing.
"""
