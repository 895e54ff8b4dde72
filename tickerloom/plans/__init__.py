"""Predefined queries: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` holds the input tables as `<name>.parquet`; queries that only read the warehouse also
accept a published warehouse. Queries that write take an optional `target` and default to a new
directory under `spark.checkpoint.dir`. Each module has a companion `<module>_sql` with equivalent
DuckDB SQL, which the tests compare against.
"""
