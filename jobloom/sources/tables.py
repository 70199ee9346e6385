"""Batch and streaming readers, with explicit schemas, for Parquet tables in a data directory."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobloom.sources.files import Location
from jobloom.sources.schemas import Table

# Spark's minimum split size for file scans.
_SMALLEST_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, table: Table) -> str:
    """Return the path to ``<table>.parquet``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL ``schema``."""
    null_struct = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)


def scan(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read the Parquet data at ``paths``. Columns missing from older files are read as null."""
    return spark.read.schema(schema).parquet(*paths) if paths else empty(spark, schema)


def table_paths(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    """Return the table's absolute path as a list for ``scan``, or ``[]`` if it does not exist."""
    location = Location(spark, table_path(data_dir, table))
    if location.exists():
        return [location.absolute()]
    if not Location(spark, data_dir).exists():
        raise FileNotFoundError(f"The data folder {data_dir} does not exist.")
    return []


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. A missing table yields an empty DataFrame."""
    return scan(spark, table.schema, table_paths(spark, data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    path = table_path(data_dir, table)
    if not Location(spark, path).is_folder():
        # The file source rejects a single file or missing path, but accepts a glob that matches it.
        parent_dir, _, name = path.rpartition("/")
        path = f"{parent_dir}/{{{name}}}"
    return stream_files(spark, table.schema, path, files_per_batch)


def stream_files(
    spark: SparkSession, schema: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files matching a glob pattern, oldest first."""
    # By default, Spark skips late-arriving files that are over a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def plain_path(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format of ``Location.absolute``."""
    return re.sub(r"^(\w+):///", r"\1:/", unquote(uri))


def list_input_files(df: DataFrame) -> list[str]:
    return sorted(map(plain_path, df.inputFiles()))


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform ``df`` to the table's schema, adding missing columns as null and dropping extras."""
    if df.columns == table.columns:
        return df
    return df.to(empty(df.sparkSession, table.schema).schema)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split, so costly per-row work uses all cores.

    Larger inputs are already scanned in parallel and are returned unchanged to avoid a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < num_cores:
        return df
    total_bytes = sum(Location(spark, unquote(file)).size() for file in files)
    return (
        df.repartition(num_cores)
        if total_bytes < num_cores * _SMALLEST_SPLIT_BYTES
        else df
    )
