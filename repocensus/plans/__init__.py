"""Batch jobs over a data directory.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory under the cluster's shared checkpoint directory. The ``sql`` directory
contains equivalent DuckDB queries that serve as an independent specification of the results.
"""
