"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of input tables, as described in ``sources.dataset``. A query that needs
a topic or a lake creates one in scratch space, runs the production job on it and reads back the
output. If a query has a SQL equivalent, it is stored in ``sql/`` under the query's name.
"""
