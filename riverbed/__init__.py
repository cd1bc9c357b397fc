"""riverbed: lakehouse-style ETL on plain Spark.

Batch and incremental ingestion of JSON, CSV and Parquet, row-level changes
(update, delete, merge) published as versioned Parquet directories, data
quality rules and constraints, and bronze/silver/gold pipelines built on
Structured Streaming. Everything is expressed with DataFrames and Spark SQL so
that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
