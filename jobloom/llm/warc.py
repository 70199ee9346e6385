"""Writes and reads pages as WARC records in seekable Zstandard bundles.

A folder holds ``.warc.zst`` bundles and ``index``, a Parquet table that maps each record ID to its
bundle, frame and offset within that frame. Fetching one record reads only the bundle's seek table
and one frame.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    make_valid_utf8,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)

from jobloom.llm.blocks import map_rows, whole_text
from jobloom.llm.seekable import SeekableReader, SeekableWriter
from jobloom.llm.task_files import (
    attempt_name,
    create_file,
    distribute_files,
    prepare_output_folder,
    open_file,
)
from jobloom.llm.warc_records import format_record, parse_record
from jobloom.operators.skew import salted_join, with_group_facts
from jobloom.sources.files import Location
from jobloom.sources.scratch import materialize_as_parquet

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 256 << 20

_INDEX_SCHEMA = (
    "record_id string, page_id bigint, bundle string, frame int, offset int, length int"
)
_RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, payload_digest string, "
    "original_id string, payload binary"
)


def write_bundles(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write a record for each ``page_id``, ``url`` and ``html`` to a new or empty folder.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID is stored as the response
    and the others as revisits of it. Ties go to the larger record ID. All records are timestamped
    with ``fetched_at``, which defaults to the current time.

    Record IDs are derived from the three columns, so duplicate rows produce one record. A null page
    ID or URL is omitted from the header, and spaces and control characters in a URL are
    percent-encoded. Other columns are ignored. Empty input produces an empty index.
    """
    folder = prepare_output_folder(pages.sparkSession, folder)
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = (
        pages.select(
            col("page_id").cast("bigint"),
            make_valid_utf8("url").alias("url"),
            whole_text("html").cast("binary").alias("payload"),
        )
        .withColumn("payload_digest", sha1("payload"))
        .withColumn("record_id", _uuid_urn(struct("page_id", "url", "payload_digest")))
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for bundle_index, first_row in zip(count(), rows):
            bundle = attempt_name(bundle_index, ".warc.zst")
            with create_file(folder, bundle) as file:
                writer = SeekableWriter(file, frame_bytes)
                for row in chain([first_row], rows):
                    record = format_record(row, date)
                    frame, offset = writer.add(record)
                    location = {"bundle": bundle, "frame": frame, "offset": offset}
                    yield row | location | {"length": len(record)}
                    if file.tell() >= bundle_bytes:
                        break
                writer.finish()

    row_number = F.row_number().over(
        Window.partitionBy("record_id").orderBy("record_id")
    )
    deduped = records.withColumn("copy", row_number).filter(col("copy") == 1)
    annotated = deduped.join(
        _find_revisits(records, min_revisit_bytes), "record_id", "left"
    )
    map_rows(annotated, write_partition, _INDEX_SCHEMA, "payload").write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's IDs, ``bundle``, ``frame``, ``offset`` and ``length``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as stored. A revisit has an ``original_id`` instead of a ``payload``."""
    folder = Location(spark, str(folder)).absolute()

    def read_partition(bundles: Iterator[dict]) -> Iterator[dict]:
        for row in bundles:
            with open_file(folder, row["bundle"]) as file:
                reader = SeekableReader(file)
                for frame in map(reader.frame, range(len(reader))):
                    offset = 0
                    while offset < len(frame):
                        record, offset = parse_record(frame, offset)
                        yield record

    bundles = read_index(spark, folder).select("bundle").distinct()
    return map_rows(
        distribute_files(bundles), read_partition, _RECORDS_SCHEMA, "payload"
    )


def fetch_records(ids_df: DataFrame, folder: str) -> DataFrame:
    """Fetch the record for each distinct ``record_id``, reading only the required frames."""
    spark = ids_df.sparkSession
    folder = Location(spark, str(folder)).absolute()

    def fetch_partition(entries: Iterator[dict]) -> Iterator[dict]:
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            with open_file(folder, bundle) as file:
                reader = SeekableReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    yield from (
                        parse_record(frame, entry["offset"])[0]
                        for entry in frame_entries
                    )

    entries = read_index(spark, folder).join(
        ids_df.select("record_id"), "record_id", "left_semi"
    )
    sorted_entries = entries.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return map_rows(sorted_entries, fetch_partition, _RECORDS_SCHEMA, "payload")


def describe_records(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, payload size and digest, type and ``refers_to``.

    Size and SHA-1 are computed from the stored payload. A revisit takes them from its original
    response, and ``refers_to`` is that response's page ID.
    """
    metrics = length("payload").cast("bigint").alias("bytes"), sha1("payload").alias(
        "digest"
    )
    metadata = records.select(
        "record_id", "original_id", "record_type", "page_id", *metrics
    )
    metadata = materialize_as_parquet(metadata, "warc-records")
    originals = metadata.filter(col("record_type") == "response").select(
        col("record_id").alias("original_id"),
        struct("page_id", "bytes", "digest").alias("original"),
    )
    return salted_join(
        metadata, originals, ["original_id"], identity=["record_id"]
    ).select(
        "page_id",
        coalesce("bytes", "original.bytes").alias("payload_bytes"),
        coalesce("digest", "original.digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def _uuid_urn(content: Column) -> Column:
    """Build a name-based UUID from ``content``, formatted as a URN."""
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha1(to_json(content)), pattern, "urn:uuid:$1-$2-5$3-8$4-$5")


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``record_id`` and ``original``, without shuffling payloads."""
    candidates = records.filter(length("payload") >= min_bytes).drop("payload")
    max_record = F.max(struct("page_id", "record_id", "url"))
    original = when(F.count("*") > 1, max_record).alias("original")
    digests = materialize_as_parquet(candidates, "payload-digests")
    grouped = with_group_facts(
        digests, ["payload_digest"], original, identity=["record_id"]
    )
    revisits = grouped.filter(col("record_id") != col("original.record_id"))
    return revisits.select("record_id", "original").distinct()
