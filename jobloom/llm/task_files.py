"""Direct file I/O from Spark tasks, on storage shared by all executors.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits the
rows of only one attempt to the folder's index. Readers use that index, so orphaned files from a
lost executor are never read.
"""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from jobloom.sources.files import Location


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the output folder's absolute URI, raising ``FileExistsError`` if it is not empty."""
    location = Location(spark, str(folder))
    if location.children():
        raise FileExistsError(f"The folder {folder} is not empty.")
    return location.absolute()


def attempt_name(file_index: int, suffix: str) -> str:
    """Return a file name that is unique to this attempt and sorts by partition and file index."""
    return f"{TaskContext.get().partitionId():06d}-{file_index:05d}-{uuid.uuid4().hex}{suffix}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def distribute_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing across tasks, as Spark would otherwise coalesce so little data."""
    return files_df.repartition(
        int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{path.lstrip('/')}"
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)
