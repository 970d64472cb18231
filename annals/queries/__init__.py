"""The library's jobs, configured for a data lake of member, payment and report tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains one
``<table>.parquet`` per input table. Each query that writes data uses an isolated workspace.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
