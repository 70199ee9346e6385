"""Connected components by iterative contraction, for graphs of any size and diameter.

Each iteration assigns pseudo-random priorities and merges every node into the node with the
smallest priority that it is known to reach. A constant fraction of the nodes is eliminated per
iteration, so chains of length n take about log(n) iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from jobloom.operators.skew import salted_join
from jobloom.sources.scratch import materialize

# Number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 500_000

_ENDPOINT_COLUMNS = ("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with its component's ``root``."""
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while (n_chunks := math.ceil(edges.count() / EDGES_PER_CHUNK)) > 1:
        mappings.append(
            materialize(_merge_targets(edges.coalesce(n_chunks), seed=len(mappings)))
        )
        edges = materialize(_contract_edges(edges, mappings[-1]))

    # The remaining graph fits in one chunk, so a single task can resolve every component.
    roots = materialize(_merge_targets(edges.coalesce(1), seed=len(mappings)))
    for mapping in reversed(mappings):
        final_roots = roots.select(
            col("node").alias("root"), col("root").alias("final")
        )
        joined = salted_join(mapping, final_roots, ["root"], identity=["node"])
        roots = materialize(
            joined.select("node", coalesce("final", "root").alias("root"))
        )
    return roots


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each zero-based node index to the smallest index in its component, in memory."""
    parent = np.arange(n_nodes)
    while (parent[left] != parent[right]).any():
        endpoint_roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Make the edges undirected and remove self-loops and duplicates."""
    ordered = edges.select(
        least(*_ENDPOINT_COLUMNS).alias("a"), greatest(*_ENDPOINT_COLUMNS).alias("b")
    )
    return ordered.filter(col("a") != col("b")).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node: str) -> Column:
        return xxhash64(node, lit(seed))

    return (
        edges.select(
            *_ENDPOINT_COLUMNS,
            *(priority(name).alias(f"{name}_priority") for name in _ENDPOINT_COLUMNS),
        )
        .mapInArrow(_find_roots_per_chunk, "node string, root string")
        .groupBy("node")
        .agg(F.min(struct(priority("root"), "root")).root.alias("root"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target and normalize the resulting edges."""
    endpoints = edges.select(
        *_ENDPOINT_COLUMNS, explode(array(*_ENDPOINT_COLUMNS)).alias("node")
    )
    joined = salted_join(
        endpoints, mapping, ["node"], "inner", identity=_ENDPOINT_COLUMNS
    )
    pairs = joined.groupBy(*_ENDPOINT_COLUMNS).agg(
        F.min("root").alias("low"), F.max("root").alias("high")
    )
    return _normalize_edges(pairs.select(col("low").alias("a"), col("high").alias("b")))


def _find_roots_per_chunk(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= EDGES_PER_CHUNK:
            yield _find_local_roots(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _find_local_roots(pa.Table.from_batches(chunk))


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the node with the smallest priority reachable through these edges."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate([edges["a_priority"], edges["b_priority"]])
    priority_order = np.argsort(priority)
    left, right = np.argsort(priority_order)[codes].reshape(2, -1)
    root_indices = local_connected_components(len(priority), left, right)
    nodes = endpoints.dictionary.take(priority_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root_indices)})
