"""Filter rows by key without shuffling their large text columns.

A regular join shuffles every column just to determine whether a row matches. This module joins
only the keys and applies the result to the scan as a bitmap with one bit per row.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
    zeroifnull,
)

from jobloom.sources.scratch import COMPRESSION, materialize, materialize_as_parquet
from jobloom.sources.tables import plain_path

# Size of the bitmaps produced by ``F.bitmap_construct_agg``.
BITS_PER_BITMAP = 32_768
# 64 MB, enough for half a billion rows. Above this, fall back to a sort-merge join.
MAX_BROADCAST_BITMAPS = 16_384
BITS_PER_KEY = 32

_FILE, _ROW = "_file", "_row"


class MatchedFiles(NamedTuple):
    """Files grouped by whether none, some or all of their rows match. Excludes empty files."""

    none: list[str]
    some: list[str]
    all: list[str]


@dataclass(frozen=True)
class Selection:
    """A Parquet scan with bitmaps marking the positions of the selected rows."""

    scanned: DataFrame
    bitmaps: DataFrame

    def chosen(self) -> DataFrame:
        return self._joined("inner")

    def others(self) -> DataFrame:
        return self._joined("left_anti")

    def within(self, scan_df: DataFrame) -> "Selection":
        """Apply this selection to a scan of a subset of the files."""
        return Selection(scan_df, self.bitmaps)

    def files(self) -> MatchedFiles:
        """Group files by how many of their rows are selected. Collects only one row per file."""
        match_counts = self.bitmaps.groupBy("_of").agg(
            F.sum(bitmap_count("_bits")).alias("chosen")
        )
        file_stats = (
            self.scanned.select("_metadata.file_path")
            .groupBy("file_path")
            .count()
            .join(match_counts, xxhash64("file_path") == col("_of"), "left")
            .select("file_path", zeroifnull("chosen"), "count")
        )
        files = MatchedFiles([], [], [])
        for path, match_count, row_count in sorted(file_stats.collect()):
            files[(match_count > 0) + (match_count == row_count)].append(
                plain_path(path)
            )
        return files

    def _joined(self, how: str) -> DataFrame:
        is_selected = (col(_FILE) == col("_of")) & _is_bit_set(col(_ROW))
        joined = _with_row_position(self.scanned).join(self.bitmaps, is_selected, how)
        return joined.drop(_FILE, _ROW, "_of", "_span", "_bits")


def select_rows(
    df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame], *labels: str
) -> Selection:
    """Select the rows that pass ``filter_fn``, shuffling only the columns it references.

    ``filter_fn`` must preserve its input columns. ``labels`` names low-cardinality columns it adds,
    which are attached to the selected rows. ``df`` is a Parquet scan that may be filtered but must
    not repeat any source row. Input without row index metadata is first materialized as Parquet.
    """
    scan_df = (
        df if _has_row_index(df) else materialize_as_parquet(df, "rows", COMPRESSION)
    )
    selected = filter_fn(_with_row_position(scan_df))
    bitmaps = materialize(
        _build_bitmaps(selected, col(_ROW), col(_FILE).alias("_of"), *labels)
    )
    can_broadcast = bitmaps.count() <= MAX_BROADCAST_BITMAPS
    return Selection(scan_df, bitmaps.hint("broadcast" if can_broadcast else "merge"))


def select_by_keys(df: DataFrame, keys: DataFrame) -> Selection:
    """Select the rows of ``df`` with a semi join on all columns of ``keys``."""
    return select_rows(
        df,
        lambda scan_df: bloom_prefilter(scan_df, keys).join(
            keys, keys.columns, "left_semi"
        ),
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter of ``keys`` (about 3% false positives) without shuffling ``df``.

    Use it to shrink one side before an exact join. The broadcast size is capped, so the false
    positive rate rises above 16 million keys. ``keys`` is evaluated twice.
    """
    num_bits = min(
        BITS_PER_KEY * keys.count() + 1, MAX_BROADCAST_BITMAPS * BITS_PER_BITMAP
    )
    key_cols = (col(name).try_cast(df.schema[name].dataType) for name in keys.columns)
    position = pmod(xxhash64(*key_cols), lit(num_bits))
    return df.join(
        broadcast(_build_bitmaps(keys, position)), _is_bit_set(position), "left_semi"
    )


def _has_row_index(df: DataFrame) -> bool:
    try:
        return (
            "row_index"
            in df.select(df.metadataColumn("_metadata")).schema[0].dataType.names
        )
    except AnalysisException:
        return False


def _with_row_position(scan_df: DataFrame) -> DataFrame:
    """Add file ID and row index columns. The ID is a 64-bit hash that replaces the long path."""
    file_id = xxhash64("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return scan_df.select("*", file_id.alias(_FILE), row_index.alias(_ROW))


def _build_bitmaps(df: DataFrame, position: Column, *groups: Column | str) -> DataFrame:
    bitmap = bitmap_construct_agg(position % BITS_PER_BITMAP).alias("_bits")
    return df.groupBy(*groups, bitmap_bucket_number(position + 1).alias("_span")).agg(
        bitmap
    )


def _is_bit_set(position: Column) -> Column:
    bit = (position % BITS_PER_BITMAP).cast("int")
    byte = conv(F.hex(substring("_bits", shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return (bitmap_bucket_number(position + 1) == col("_span")) & (
        getbit(byte, bit % 8) == 1
    )
