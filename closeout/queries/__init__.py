"""Every operator and job, exposed as a ``(spark, folder)`` function over a folder of input tables.

A query that wraps a job runs it against a new warehouse in the session's checkpoint directory
and returns rows that the job wrote. ``sql/`` has DuckDB SQL reference implementations of most
queries, written independently of the Spark code so that the tests can compare the two.
"""
