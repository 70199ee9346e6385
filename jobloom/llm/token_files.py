"""Store a corpus as a single sequence of token ids, in compact files that support random access.

A folder contains the shards and ``index``, a Parquet table with the start position of each shard.
The shard layout is little-endian: the magic bytes "TOKDAC01"; the document count (8 bytes); each
document's id (8 bytes), id validity flag (1 byte) and token count (4 bytes); and then all token ids
as a directly addressable code (DAC).
"""

import json
import os
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from jobloom.llm import direct_codes
from jobloom.llm.blocks import (
    arrow_schema,
    to_binary_array,
    block_slices,
    to_numpy_buffers,
    lengths_to_offsets,
    whole_text,
)
from jobloom.llm.byte_vocabulary import ID_TYPE, bytes_by_id, read_tokenizer
from jobloom.llm.chunks import ChunkCache
from jobloom.llm.task_files import (
    attempt_name,
    create_file,
    distribute_files,
    prepare_output_folder,
    open_file,
)
from jobloom.operators.ordering import with_running_totals
from jobloom.sources.files import Location
from jobloom.sources.scratch import materialize_as_parquet

TOKENS_PER_SHARD = 1 << 22

_MAGIC = b"TOKDAC01"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_SHARDS_SCHEMA = "shard string, n_tokens bigint"
_STORED_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_LOOKUP_SCHEMA = "position bigint, token_id bigint"
_CHUNKS_PER_CALL = 256
_POSITIONS_PER_PAGE = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int = 0,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write the tokens in ascending ``doc_id`` order.

    ``folder`` must be new or empty. A shard is closed once it has at least ``tokens_per_shard``
    tokens, and documents never span shards. Null or empty text is stored as just the EOS token.
    Null ``doc_id``s sort first. Rows with duplicate ``doc_id``s are all kept, ordered by text hash.
    Other columns are ignored. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    folder = prepare_output_folder(spark, folder)
    tokenizer = read_tokenizer(tokenizer_path)
    token_lengths = np.array([len(token) for token in bytes_by_id(tokenizer)])
    broadcast_tokenizer = spark.sparkContext.broadcast(
        (json.dumps(tokenizer), token_lengths)
    )
    schema = arrow_schema(_SHARDS_SCHEMA)

    def tokenize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cached_encoder = None
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in block_slices(batch["text"])
        ):
            cached_encoder = cached_encoder or ChunkCache(
                _build_library_encoder(*broadcast_tokenizer.value)
            )
            packed, offsets = to_numpy_buffers(cached_encoder(block["text"]))
            documents = np.empty(len(block), _DOCUMENT_DTYPE)
            documents["doc_id"] = block["doc_id"].fill_null(0)
            documents["has_id"] = block["doc_id"].is_valid()
            documents["n_tokens"] = np.diff(offsets) // 4 + 1
            yield documents, np.insert(packed.view(ID_TYPE), offsets[1:] // 4, eos_id)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, (documents, token_ids) in enumerate(
            _group_into_shards(tokenize(batches), tokens_per_shard)
        ):
            name = attempt_name(shard_index, ".dac")
            with create_file(folder, name) as file:
                file.write(
                    _MAGIC + struct.pack("<Q", len(documents)) + documents.tobytes()
                )
                file.write(direct_codes.encode(token_ids))
            yield pa.record_batch([[name], [len(token_ids)]], schema=schema)

    written_df = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id", xxhash64("text"))
        .select("doc_id", whole_text("text").alias("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .mapInArrow(write_shards, _SHARDS_SCHEMA)
    )
    shards_df = materialize_as_parquet(written_df, "token-shards")
    end_offsets_df = with_running_totals(shards_df, {"end": col("n_tokens")}, ["shard"])
    start = (col("end") - col("n_tokens")).alias("start")
    end_offsets_df.select("shard", "n_tokens", start).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and token ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` are little-endian unsigned
    32-bit integers. Both ``ids`` and ``n_tokens`` include the EOS token.
    """
    folder = Location(spark, str(folder)).absolute()
    schema = arrow_schema(_STORED_DOCUMENTS_SCHEMA)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with open_file(folder, shard["shard"]) as file:
                table_bytes, reader = _open_shard(file)
                documents = np.frombuffer(
                    file.read_at(table_bytes, 16), _DOCUMENT_DTYPE
                )
                token_ids = reader.values(0, len(reader)).astype(ID_TYPE, copy=False)
            offsets = lengths_to_offsets(documents["n_tokens"])
            doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
            starts = shard["start"] + offsets[:-1]
            columns = [
                doc_ids,
                starts,
                np.diff(offsets),
                to_binary_array(token_ids, offsets),
            ]
            yield pa.record_batch(columns, schema=schema)

    return distribute_files(_read_index(spark, folder)).mapInArrow(
        read_shards, _STORED_DOCUMENTS_SCHEMA
    )


def lookup_tokens(positions_df: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct zero-based ``position`` in the corpus.

    Each lookup takes a few small reads. Null and out-of-range positions are dropped.
    """
    spark = positions_df.sparkSession
    folder = Location(spark, str(folder)).absolute()
    schema = arrow_schema(_LOOKUP_SCHEMA)

    def read_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = []
            for shard, rows in groupby(batch.to_pylist(), itemgetter("shard")):
                with open_file(folder, shard) as file:
                    reader = _open_shard(file)[1]
                    token_ids += (
                        int(reader.values(row["at"], row["at"] + 1)[0]) for row in rows
                    )
            yield pa.record_batch([batch["position"], token_ids], schema=schema)

    def page_expr(position: str) -> str:
        return f"({position}) div {_POSITIONS_PER_PAGE}"

    shard_pages_expr = f"explode(sequence({page_expr('start')}, {page_expr('start + n_tokens - 1')})) as page"
    return (
        positions_df.select(col("position").cast("bigint"))
        .distinct()
        .withColumn("page", expr(page_expr("position")))
        .join(_read_index(spark, folder).selectExpr("*", shard_pages_expr), "page")
        .withColumn("at", col("position") - col("start"))
        .filter(col("at").between(0, col("n_tokens") - 1))
        .sortWithinPartitions("position")
        .select("position", "shard", "at")
        .mapInArrow(read_token_ids, _LOOKUP_SCHEMA)
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start bigint").parquet(
        f"{folder}/index"
    )


def _open_shard(file: pa.NativeFile) -> tuple[int, direct_codes.DirectCode]:
    """Validate the shard header and return the document table's byte size and a DAC reader."""
    magic, n_documents = struct.unpack("<8sQ", file.read_at(16, 0))
    if magic != _MAGIC:
        raise ValueError("The file is not a shard of token ids.")
    table_bytes = n_documents * _DOCUMENT_DTYPE.itemsize
    return table_bytes, direct_codes.DirectCode(file.read_at, 16 + table_bytes)


def _group_into_shards(
    blocks: Iterable[tuple], tokens_per_shard: int
) -> Iterator[tuple]:
    """Concatenate (documents, token ids) blocks into shards, flushing at ``tokens_per_shard``."""
    buffer, n_tokens = [], 0
    for documents, token_ids in blocks:
        buffer.append((documents, token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= tokens_per_shard:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, n_tokens = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def _build_library_encoder(tokenizer_json: str, token_lengths: np.ndarray) -> Callable:
    """Build a ``tokenizers`` chunk encoder, single-threaded by default since a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)

    def encode(chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        # Per-call overhead exceeds the cost of encoding a word. Concatenate chunks that have leading
        # but no trailing whitespace, then use the token lengths to split the ids by chunk.
        batchable, standalone = [], []
        for chunk in chunks:
            (
                batchable
                if chunk[0] in " \n" and not chunk[-1].isspace()
                else standalone
            ).append(chunk)
        batch_starts = range(0, len(batchable), _CHUNKS_PER_CALL)
        token_ids = []
        for text in [
            *("".join(batchable[i : i + _CHUNKS_PER_CALL]) for i in batch_starts),
            *standalone,
        ]:
            token_ids += tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        token_ids = np.array(token_ids, ID_TYPE)
        chunks = batchable + standalone
        chunk_offsets = to_numpy_buffers(pa.array(chunks, pa.string()))[1]
        id_offsets = (
            np.searchsorted(lengths_to_offsets(token_lengths[token_ids]), chunk_offsets)
            * token_ids.itemsize
        )
        packed = token_ids.tobytes()
        return zip(
            chunks,
            [packed[start:end] for start, end in pairwise(id_offsets.tolist())],
            strict=True,
        )

    return encode
