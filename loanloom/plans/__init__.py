"""Batch jobs and reports, with one package per subject area.

In each package, ``queries`` runs the jobs and reports on a directory of Parquet tables, and
``sql/`` holds the reference SQL for their results. The other modules take DataFrames or a warehouse.
"""
