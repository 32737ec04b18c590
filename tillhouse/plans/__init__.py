"""Batch jobs and predefined queries.

A query is a function of ``(spark, source_dir)``, where ``source_dir`` holds the landing tables.
Most have a reference SQL query of the same name in ``sql/`` that defines the expected result.
"""
