"""Predefined pipelines that run the jobs and reports on a data directory.

Each plan is a function ``(spark, data_dir) -> DataFrame``. It reads the datasets defined in
``vanelake.sources.datasets`` and never modifies them: all output goes to a new workspace in the
shared directory.

A ``.sql`` file with the same name next to a plan is an independent reference query in DuckDB SQL.
The tests compare their results.
"""
