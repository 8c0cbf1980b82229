"""Loading the project's tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``. Reads are lazy, so column
pruning and filter pushdown reach the Parquet scan from whatever query uses
the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PURCHASE_COLUMNS = ["good", "amount", "event_ts", "category", "ip"]
PURCHASE_SCHEMA = "good string, amount double, event_ts bigint, category string, ip string"
REPORT_ROW_COLUMNS = ["id", "category", "title", "sales_count"]


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landed purchase history: good, amount, event_ts, category, ip."""
    return load_table(spark, folder, "purchase_events")


def purchase_drop_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of newly landed purchase CSV files."""
    return load_table(spark, folder, "purchase_drop_lines")


def purchase_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases in the daily deliveries they arrived with: ``arrival_id, landed_at`` and the purchase."""
    return load_table(spark, folder, "purchase_arrivals")


def address_block_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses and blocks to test against each other: ``pair_id, ip, network``."""
    return load_table(spark, folder, "address_block_pairs")


def geo_block_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the IP-block-to-country file, with their line numbers."""
    return load_table(spark, folder, "geo_block_lines")


def geo_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Country and continent list for the geo file's location ids."""
    return load_table(spark, folder, "geo_locations")


def product_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of the top-products report table."""
    return load_table(spark, folder, "product_report_rows")


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change log against the stored report rows."""
    return load_table(spark, folder, "report_changes")


def table_version(table: DataFrame) -> tuple:
    """Row count, newest change and largest file of a small table, which differ once it is replaced."""
    newest, largest = (F.max(f"_metadata.{name}") for name in ("file_modification_time", "file_size"))
    return tuple(table.agg(F.count(F.lit(1)), newest, largest).first())


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
