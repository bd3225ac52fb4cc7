"""sokoflow: Spark jobs for an online shop's catalogue, orders, payments, notifications and request log.

Every job is a DataFrame-in, DataFrame-out function built from Spark SQL expressions, so Catalyst
plans the scans, joins, shuffles and windows. Jobs that publish tables write them as versioned
Parquet snapshots under a folder they are given.
"""

__version__ = "0.1.0"
