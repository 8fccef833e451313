"""Input tables, dated Parquet outputs and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def dated_path(root: str, zone: str, name: str, run_date: str, ext: str = "parquet") -> str:
    """``<root>/<zone>/<name>_<yyyyMMdd>.<ext>``: one output per run date."""
    if len(run_date) != 8 or not run_date.isdigit():
        raise ValueError(f"run_date must be yyyyMMdd, got {run_date!r}")
    return f"{root.rstrip('/')}/{zone}/{name}_{run_date}.{ext}"


def write_parquet_snapshot(df: DataFrame, root: str, zone: str, name: str, run_date: str) -> str:
    """Overwrite ``<zone>/<name>_<run_date>.parquet``; other dates stay as they are."""
    path = dated_path(root, zone, name, run_date)
    df.write.mode("overwrite").parquet(path)
    return path


def publish_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Replace all rows and the schema of ``table`` with the Parquet at ``path``.

    The database is created when missing.  The table is written from the
    finished dated output, so readers never see a half-built table.
    """
    if "." in table:
        db = table.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    spark.read.parquet(path).write.mode("overwrite").option(
        "overwriteSchema", "true"
    ).saveAsTable(table)
    return spark.table(table)


def read_table(spark: SparkSession, table: str, format: str | None = None, **options) -> DataFrame:
    """Scan a published table, or any connector when ``format`` is given."""
    if format is None:
        return spark.table(table)
    return spark.read.format(format).options(**options).load()


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether the table exists; only existence, not emptiness or age."""
    return spark.catalog.tableExists(table)
