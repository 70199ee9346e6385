"""Packs: size-bounded groups of similar sets that a similarity join shuffles and compares as units.

A cluster of near-duplicates would blow up the join with all pairs of its members. Packing reduces
these to pairs of packs, each verified with a single product of two bit matrices. How sets are
packed affects the cost of a join, never its result.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    shiftright,
    struct,
    when,
)

from jobloom.llm.blocks import arrow_schema, lengths_to_offsets, run_offsets
from jobloom.llm.words import mix64
from jobloom.operators.components import local_connected_components

MAX_SETS = 256
MAX_CELLS = 1 << 24

# Sets are packed together if the first three hashes of their sketches match.
_SKETCH_PREFIX_BYTES = 3 * 8
_TILE_BITS = 5
_ROWS_PER_BATCH = 128

_PACKS_SCHEMA = (
    "pack bigint, width int, set_ids array<string>, sizes array<bigint>, copies array<bigint>, "
    "shingles binary, bits binary"
)
_ENTRIES_SCHEMA = (
    "pack bigint, width int, n_sets int, key bigint, size bigint, reach bigint"
)
_LINKS_SCHEMA = "set_id string, leader string, n_links bigint"

# Maps a prefix to its join keys and the position of the last shingle in each key.
KeyFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class _Pack(NamedTuple):
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Self:
        shingles = np.frombuffer(row["shingles"], np.uint64)
        bits = np.frombuffer(row["bits"], np.uint8).reshape(len(row["sizes"]), -1)
        return cls(np.array(row["sizes"]), np.array(row["copies"]), shingles, bits)

    def members(self) -> np.ndarray:
        """Return the membership matrix: ``[s, i]`` is true if set s contains ``shingles[i]``."""
        return np.unpackbits(self.bits, axis=1, count=len(self.shingles)).view(bool)


def pack_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Deduplicate the output of ``shingle_sets`` and assign each set to exactly one pack.

    A pack's ``width`` is the length of the longest prefix among its sets.
    """
    schema = arrow_schema(_PACKS_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = enumerate(
            _group_by_sketch(_iter_rows(batches)), TaskContext.get().partitionId() << 32
        )
        for packs in _batched(
            _build_pack(pack_id, group, percent) for pack_id, group in groups
        ):
            yield pa.RecordBatch.from_pylist(packs, schema)

    set_attributes = (
        any_value(name).alias(name) for name in ("n_shingles", "sketch", "shared")
    )
    return (
        sets.filter(col("set_id").isNotNull())
        .groupBy("set_id")
        .agg(count("*").alias("copies"), *set_attributes)
        .repartitionByRange("sketch", "set_id")
        .sortWithinPartitions("sketch", "set_id")
        .mapInArrow(pack_partition, _PACKS_SCHEMA)
    )


def single_shingles(prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return prefix, np.arange(len(prefix))


def subsets_of_two(prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, second = np.triu_indices(len(prefix), 1)
    return mix64(prefix[first]) + prefix[second], second


def build_index_entries(
    packs: DataFrame, percent: int, key_fn: KeyFunction
) -> DataFrame:
    """Build an inverted index of set prefixes, with one row per pack and ``key``.

    Among the pack's sets with that key, ``size`` is the minimum set size, and ``reach`` is the
    maximum possible overlap with a set whose first two common shingles include the key.
    """

    def index_pack(row: dict) -> list[np.ndarray]:
        pack, set_entries = _Pack.of(row), []
        for size, mask in zip(row["sizes"], pack.members(), strict=True):
            shared = pack.shingles[mask]
            keys, last_positions = key_fn(
                shared[: _prefix_length(size, len(shared), percent)]
            )
            max_overlap = len(shared) - np.maximum(last_positions - 1, 0)
            set_entries.append(
                (keys.view(np.int64), np.full(len(keys), size), max_overlap)
            )
        keys, sizes, max_overlap = map(np.concatenate, zip(*set_entries, strict=True))
        order = np.argsort(keys)
        run_starts = run_offsets(keys[order])[:-1]
        return [
            *(
                np.full(len(run_starts), value)
                for value in (row["pack"], row["width"], len(set_entries))
            ),
            keys[order][run_starts],
            np.minimum.reduceat(sizes[order], run_starts),
            np.maximum.reduceat(max_overlap[order], run_starts),
        ]

    schema = arrow_schema(_ENTRIES_SCHEMA)
    return packs.mapInArrow(
        lambda batches: _joined(map(index_pack, _iter_rows(batches)), schema),
        _ENTRIES_SCHEMA,
    )


def compare_packs(candidates: DataFrame, packs: DataFrame, percent: int) -> DataFrame:
    """Verify each candidate pack pair (``low``, ``high``) by exact comparison of their sets.

    Pairs are processed in tiles of up to 32 by 32 packs, and a pack is shuffled only once per tile.
    Returns one row per tile and linked set, with the number of documents from other sets linked to
    it in that tile and a ``leader``, the representative set of its connected component there.
    """
    schema = arrow_schema(_LINKS_SCHEMA)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = groupby(_iter_rows(batches), itemgetter("tile"))
        return _joined(
            (_find_tile_links(list(rows), percent) for _, rows in tiles), schema
        )

    tile = struct(
        *(shiftright(side, _TILE_BITS).alias(side) for side in ("low", "high"))
    )
    pack_id = explode(array_distinct(array("low", "high")))
    candidate_ids = collect_list(when(col("pack") == col("low"), col("high")))
    return (
        candidates.select("*", tile.alias("tile"), pack_id.alias("pack"))
        .groupBy("pack", "tile")
        .agg(candidate_ids.alias("partners"))
        .join(packs, "pack")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_partition, _LINKS_SCHEMA)
    )


def _find_tile_links(rows: list[dict], percent: int) -> list[np.ndarray]:
    packs = {row["pack"]: _Pack.of(row) for row in rows}
    offsets = lengths_to_offsets([len(row["sizes"]) for row in rows])
    set_indices = {
        pack_id: np.arange(*span)
        for pack_id, span in zip(packs, pairwise(offsets), strict=True)
    }
    link_counts = np.zeros(offsets[-1], np.int64)
    edges = []
    for low, high in (
        (row["pack"], candidate_id) for row in rows for candidate_id in row["partners"]
    ):
        adjacency = _link_matrix(packs[low], packs[high], percent)
        if low == high:
            np.fill_diagonal(adjacency, False)
        else:
            link_counts[set_indices[high]] += packs[low].copies @ adjacency
        link_counts[set_indices[low]] += adjacency @ packs[high].copies
        row_roots, column_roots = _component_leaders(adjacency)
        linked_columns = adjacency.any(axis=0)
        edges.append([set_indices[low], set_indices[low][row_roots]])
        edges.append(
            [
                set_indices[high][linked_columns],
                set_indices[low][column_roots[linked_columns]],
            ]
        )

    roots = local_connected_components(len(link_counts), *np.concatenate(edges, axis=1))
    set_ids = np.array([set_id for row in rows for set_id in row["set_ids"]], object)
    has_links = link_counts > 0
    return [set_ids[has_links], set_ids[roots[has_links]], link_counts[has_links]]


def _link_matrix(low: _Pack, high: _Pack, percent: int) -> np.ndarray:
    _, low_indices, high_indices = np.intersect1d(
        low.shingles, high.shingles, True, return_indices=True
    )
    # Counts are exact in float32 only up to 2 ** 24.
    dtype = np.float32 if len(low_indices) < 1 << 24 else np.float64
    low_members = low.members().take(low_indices, axis=1)
    high_members = high.members().take(high_indices, axis=1)
    overlap = (low_members.astype(dtype) @ high_members.astype(dtype).T).astype(
        np.int64
    )
    return (100 + percent) * overlap >= percent * low.sizes[
        :, None
    ] + percent * high.sizes


def _prefix_length(size: int, n_shared: int, percent: int) -> int:
    """Return how many shared shingles (rarest first) guarantee two matches with any similar set."""
    min_overlap = -(-percent * size // 100)
    return min(n_shared, n_shared - min_overlap + 2)


def _component_leaders(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the minimum row index in its connected component."""
    n_rows = len(adjacency)
    row_labels = np.arange(n_rows)
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], n_rows).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(adjacency, column_labels, n_rows).min(axis=1)
        )
        if (new_labels == row_labels).all():
            return row_labels, column_labels
        row_labels = new_labels[new_labels]


def _group_by_sketch(sets: Iterable[dict]) -> Iterator[list[dict]]:
    group, total_shingles = [], 0
    for row in sets:
        n_shared = len(row["shared"]) // 8
        if group and (
            row["sketch"][:_SKETCH_PREFIX_BYTES]
            != group[0]["sketch"][:_SKETCH_PREFIX_BYTES]
            or len(group) == MAX_SETS
            or (len(group) + 1) * (total_shingles + n_shared) > MAX_CELLS
        ):
            yield group
            group, total_shingles = [], 0
        group.append(row)
        total_shingles += n_shared
    if group:
        yield group


def _build_pack(number: int, sets: list[dict], percent: int) -> dict:
    shared = [np.frombuffer(row["shared"], np.uint64) for row in sets]
    sizes = [row["n_shingles"] for row in sets]
    shared_counts = [len(hashes) for hashes in shared]
    shingles, columns = np.unique(np.concatenate(shared), return_inverse=True)
    members = np.zeros((len(sets), len(shingles)), bool)
    members[np.repeat(np.arange(len(sets)), shared_counts), columns] = True
    return {
        "pack": number,
        "width": max(
            _prefix_length(*counts, percent)
            for counts in zip(sizes, shared_counts, strict=True)
        ),
        "set_ids": [row["set_id"] for row in sets],
        "sizes": sizes,
        "copies": [row["copies"] for row in sets],
        "shingles": shingles.tobytes(),
        "bits": np.packbits(members, axis=1).tobytes(),
    }


def _joined(
    results: Iterator[list[np.ndarray]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Concatenate the column arrays of multiple results into Arrow record batches."""
    for batch in _batched(results):
        yield pa.record_batch(
            list(map(np.concatenate, zip(*batch, strict=True))), schema=schema
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _batched(items: Iterator) -> Iterator[list]:
    return iter(lambda: list(islice(items, _ROWS_PER_BATCH)), [])
