"""Represent documents as word shingle sets, keeping only shingles shared with other documents.

Shingles are counted across the whole corpus without shuffling any text. Each block of documents
emits one 8-byte partial count per distinct shingle, bucketed by hash. This limits skew: a shingle
in a third of all documents costs no more than one that appears once in every block. Buckets return
only shingles found in at least two documents. The rest cannot be part of any intersection, so only
their count is needed.

A partial count packs a 53-bit hash, a repeated flag and 10 metadata bits. The metadata is the index
of the block's only document with that shingle or, if the flag is set, the document count minus one.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from jobloom.llm.blocks import (
    BLOCK_ROWS,
    arrow_schema,
    to_binary_array,
    block_slices,
    to_numpy_buffers,
    lengths_to_offsets,
    run_offsets,
    whole_text,
)
from jobloom.llm.words import WHITESPACE_SPLIT_TABLE, find_words, mix64

# Target input size per bucket. The shingle count is at most half the byte count.
TEXT_BYTES_PER_BUCKET = 4 << 20
SKETCH_LENGTH = 8

_REPEATED_FLAG = BLOCK_ROWS
_METADATA_MASK = BLOCK_ROWS - 1
_METADATA_BITS = BLOCK_ROWS.bit_length()
_HASH_BITS = 64 - _METADATA_BITS
_LEVELS_PER_DOUBLING = 6

# A block's manifest (its only message with ``doc_ids``) passes through bucket aggregation unchanged.
_MESSAGES_SCHEMA = (
    "bucket bigint, block bigint, tallies binary, levels binary, "
    "doc_ids array<bigint>, row_hashes array<bigint>, sizes array<bigint>"
)
_SETS_SCHEMA = (
    "doc_id bigint, row_hash bigint, n_shingles bigint, n_shared bigint, "
    "set_id string, sketch binary, shared binary"
)


def row_hash() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows with duplicate or null ids."""
    return xxhash64("doc_id", "text").alias("row_hash")


def shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the similarity join columns for each row of ``docs``.

    ``shared`` holds the ``n_shared`` shingles that also occur in another row, as 64-bit integers
    sorted from least to most frequent. Sets with the same shared shingles and the same size, such
    as duplicates or templated documents, are equally similar to any other set and have the same
    ``set_id``. Highly similar sets tend to share a ``sketch`` prefix. ``shared``, ``set_id`` and
    ``sketch`` are null if less than ``percent`` of the set is shared, since such a set cannot meet
    the similarity threshold.
    """
    doc_id = col("doc_id").cast("bigint")
    texts = docs.select(doc_id, row_hash(), whole_text("text").alias("text"))
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    buckets = math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET)
    messages_schema = arrow_schema(_MESSAGES_SCHEMA)
    sets_schema = arrow_schema(_SETS_SCHEMA)
    # Sort so that a retried task splits its rows into the same blocks.
    return (
        texts.sortWithinPartitions("doc_id", "row_hash")
        .mapInArrow(
            partial(
                _count_shingles, words=words, buckets=buckets, schema=messages_schema
            ),
            _MESSAGES_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_shingles, _MESSAGES_SCHEMA)
        .groupBy("block")
        .applyInArrow(
            lambda messages: _assemble_sets(messages, percent, sets_schema),
            _SETS_SCHEMA,
        )
    )


def _shingle_occurrences(texts: pa.Array, width: int) -> np.ndarray:
    """Return sorted, distinct (shingle hash, text index) pairs, with the index in the low bits."""
    words = find_words(texts, WHITESPACE_SPLIT_TABLE)
    doc_indices = words.owners()
    word_indices = np.arange(len(doc_indices))
    # Zero-pad each text so that one with fewer than ``width`` words becomes a single shingle.
    positions = word_indices + doc_indices * width
    n_windows = len(doc_indices) + len(texts) * width
    padded = np.zeros(n_windows + width, np.uint64)
    padded[positions] = words.hashes()
    factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    shingles = sum(
        padded[i : i + n_windows] * factor for i, factor in enumerate(factors)
    )

    last_start = lengths_to_offsets(words.counts)[:-1] + np.maximum(
        words.counts - width, 0
    )
    is_start = word_indices <= last_start[doc_indices]
    pairs = mix64(shingles[positions[is_start]]) << _METADATA_BITS | doc_indices[
        is_start
    ].astype(np.uint64)
    pairs.sort()
    return pairs[run_offsets(pairs)[:-1]]


def _count_shingles(
    batches: Iterator[pa.RecordBatch], words: int, buckets: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[row_slice]
        for batch in batches
        for row_slice in block_slices(batch["text"])
    )
    for block_id, docs in enumerate(blocks, TaskContext.get().partitionId() << 32):
        pairs = _shingle_occurrences(docs["text"], words)
        shingle_offsets = run_offsets(pairs >> _METADATA_BITS)
        packed_counts = pairs[shingle_offsets[:-1]]
        doc_counts = np.diff(shingle_offsets)
        is_repeated = doc_counts > 1
        metadata = (_REPEATED_FLAG + doc_counts[is_repeated] - 1).astype(np.uint64)
        packed_counts[is_repeated] = (
            packed_counts[is_repeated] >> _METADATA_BITS << _METADATA_BITS | metadata
        )

        bucket_ids = ((packed_counts >> 32) * np.uint64(buckets) >> 32).astype(np.int64)
        offsets = run_offsets(bucket_ids)
        n_rows = len(offsets) - 1
        columns = [
            bucket_ids[offsets[:-1]],
            np.full(n_rows, block_id),
            to_binary_array(packed_counts, offsets),
        ]
        null_columns = [
            pa.nulls(n_rows, data_type) for data_type in schema.types[len(columns) :]
        ]
        yield pa.record_batch(columns + null_columns, schema=schema)

        manifest = {
            "bucket": xxhash.xxh3_64_intdigest(block_id.to_bytes(8)) % buckets,
            "block": block_id,
            "tallies": pairs[np.repeat(is_repeated, doc_counts)].tobytes(),
            "doc_ids": docs["doc_id"].to_pylist(),
            "row_hashes": docs["row_hash"].to_numpy(),
            "sizes": np.bincount(
                (pairs & _METADATA_MASK).astype(np.int64), minlength=len(docs)
            ),
        }
        yield pa.RecordBatch.from_pylist([manifest], schema)


def _find_shared_shingles(messages: pa.Table) -> pa.Table:
    """Filter a bucket's partial counts to shared shingles and add log-scaled frequency levels."""
    manifests, count_rows = _split_messages(messages)
    if not len(count_rows):
        return manifests
    data, byte_offsets = to_numpy_buffers(count_rows["tallies"].combine_chunks())
    packed_counts = data.view(np.uint64)
    order = np.argsort(packed_counts)
    sorted_counts = packed_counts[order]
    shingle_offsets = run_offsets(sorted_counts >> _METADATA_BITS)
    doc_counts = np.where(
        sorted_counts & _REPEATED_FLAG, (sorted_counts & _METADATA_MASK) + 1, 1
    )
    doc_freqs = np.empty(len(packed_counts), np.int64)
    doc_freqs[order] = np.repeat(
        np.diff(lengths_to_offsets(doc_counts)[shingle_offsets]),
        np.diff(shingle_offsets),
    )

    shared = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared, byte_offsets // packed_counts.itemsize)
    levels = (np.log2(doc_freqs[shared]) * _LEVELS_PER_DOUBLING).astype(np.uint8)
    updates = {
        "tallies": to_binary_array(packed_counts[shared], offsets),
        "levels": to_binary_array(levels, offsets),
    }
    columns = [updates.get(name, count_rows[name]) for name in count_rows.column_names]
    shared_rows = pa.table(columns, schema=count_rows.schema).filter(
        np.diff(offsets) > 0
    )
    return pa.concat_tables([manifests, shared_rows])


def _assemble_sets(messages: pa.Table, percent: int, schema: pa.Schema) -> pa.Table:
    """Build a block's shingle sets from its manifest and the shared shingles from all buckets."""
    manifests, shared_rows = _split_messages(messages)
    (manifest,) = manifests.to_pylist()
    packed_counts = to_numpy_buffers(shared_rows["tallies"].combine_chunks())[0].view(
        np.uint64
    )
    levels = to_numpy_buffers(shared_rows["levels"].combine_chunks())[0]

    is_single = packed_counts & _REPEATED_FLAG == 0
    repeated_pairs = np.frombuffer(manifest["tallies"], np.uint64)
    hash_order = np.argsort(packed_counts[~is_single])
    doc_counts = (packed_counts[~is_single][hash_order] & _METADATA_MASK).astype(
        np.int64
    ) + 1
    pairs = np.concatenate([packed_counts[is_single], repeated_pairs])
    levels = np.concatenate(
        [levels[is_single], np.repeat(levels[~is_single][hash_order], doc_counts)]
    )

    doc_indices = (pairs & _METADATA_MASK).astype(np.uint16)
    shingle_keys = levels.astype(np.uint64) << _HASH_BITS | pairs >> _METADATA_BITS
    offsets = lengths_to_offsets(
        np.bincount(doc_indices, minlength=len(manifest["sizes"]))
    )
    shingles_by_doc = np.split(
        shingle_keys[np.argsort(doc_indices, kind="stable")], offsets[1:-1]
    )

    rows = []
    columns = (
        manifest["doc_ids"],
        manifest["row_hashes"],
        manifest["sizes"],
        shingles_by_doc,
    )
    for doc_id, doc_hash, size, shared in zip(*columns, strict=True):
        row = {
            "doc_id": doc_id,
            "row_hash": doc_hash,
            "n_shingles": size,
            "n_shared": len(shared),
        }
        if size and 100 * len(shared) >= percent * size:
            shared.sort()
            row["set_id"] = xxhash.xxh3_128_hexdigest(shared, seed=size)
            row["sketch"] = _build_sketch(shared[-math.ceil(percent * size / 100) :])
            row["shared"] = shared.tobytes()
        rows.append(row)
    return pa.Table.from_pylist(rows, schema)


def _build_sketch(frequent_shingles: np.ndarray) -> bytes:
    """Build a sorted bottom-k hash sketch. The input omits rare shingles, which edits introduce."""
    return (
        np.sort(frequent_shingles << _METADATA_BITS)[:SKETCH_LENGTH]
        .astype(">u8")
        .tobytes()
    )


def _split_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    doc_ids = messages["doc_ids"]
    return messages.filter(doc_ids.is_valid()), messages.filter(doc_ids.is_null())
