"""Batch jobs. Each takes a session and the folder of the input tables, and returns its main result.

Jobs that write files also take an ``output_dir``. A module ending in ``_sql`` states the results of its
neighbour in plain DuckDB SQL, which the tests compare the jobs with.
"""
