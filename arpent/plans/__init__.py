"""Batch pipelines, one package per domain.

In each package, ``jobs`` contains the job entry points: functions that take ``(spark, data_dir)``
plus keyword options. The other modules contain composable DataFrame transformations. The ``.sql``
files are equivalent DuckDB queries, and the tests compare the results of the two.
"""
