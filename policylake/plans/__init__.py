"""Batch jobs, grouped by business area.

Each job is a function that takes DataFrames. A companion ``run_<job>(spark, data_dir)`` runs it on
a directory of tables, and ``<job>.sql`` provides an equivalent reference query for the tests.
"""
