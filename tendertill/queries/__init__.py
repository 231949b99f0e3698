"""Query entry points for a folder of Parquet tables.

Every query takes ``(spark, tables)``, where ``tables`` is a folder containing ``<name>.parquet``
for each table in ``tendertill.schemas.TABLE_SCHEMAS``. Queries that run a full job write that
job's files to a new folder under ``spark.checkpoint.dir``.

The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use as a reference.
"""
