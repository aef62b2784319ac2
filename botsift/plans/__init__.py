"""Batch jobs and reports, each a function of a session and a data folder.

Three folders recur in their signatures:

* ``data`` holds the input tables, each as ``<name>.parquet``. It is only read.
* ``store`` holds the run tables, the registry and saved models (see ``sources.tracking``).
* ``out`` receives a job's results.

Where ``store`` or ``out`` is left out, a scratch folder that lasts as long as the session is used.
Each ``*_sql`` module states the reports of its neighbour in DuckDB SQL, for the tests to compare.
"""
