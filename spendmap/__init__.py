"""spendmap: purchase analytics on Spark.

Ranks the most purchased categories and products, locates buyers by IP
address in a CIDR block file and totals their spend per country, keeps the
report tables up to date from a change log, and offers the same reports as
Structured Streaming jobs. Every operator is a function from DataFrames to
DataFrames built from native Spark expressions.
"""

__version__ = "0.1.0"
