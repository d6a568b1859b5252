"""chartlake: daily playlist-chart snapshots on Spark.

Raw API responses are validated and landed as JSON documents, flattened to
one row per playlist item and credited artist (stage), keyed and merged
idempotently into a day-partitioned history table, and reported on with
DataFrame jobs.  Every transform is a ``DataFrame -> DataFrame`` function;
paths and parameters are arguments, and nothing reads the clock.
"""

__version__ = "0.1.0"
