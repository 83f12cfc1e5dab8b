"""Predefined plans: functions that take ``(spark, data_dir)`` and run one job over a directory of the system's tables.

Plans that write use a new store in the cluster's shared directory and never modify ``data_dir``. Where a plan can be
expressed in SQL, a DuckDB reference query of the same name is stored alongside it, and the tests compare the results.
"""
