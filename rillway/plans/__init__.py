"""Entry points that run each job and report on recorded tables: ``plan(spark, data_dir) -> DataFrame``.

A streaming plan replays the recording through the real job, with its outputs and checkpoint in a new
directory under ``spark.checkpoint.dir``, and returns the job's output. Each plan module has a matching
``*_sql`` module with equivalent DuckDB queries, which the tests use to compute expected results.
"""
