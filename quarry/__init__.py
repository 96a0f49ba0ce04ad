"""quarry: rental, retail, market-feed and migration data jobs on Spark.

Every job is a plain function over DataFrames, expressed with the Spark SQL
DataFrame API so Catalyst can push filters into the Parquet scans, prune
columns and choose join strategies.  Jobs that maintain tables write Parquet
folders and return a DataFrame read back from what they wrote.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
