"""Jaccard similarity self-join of documents on their word shingles.

Prefix filtering: two distinct sets that meet the similarity threshold share two shingles in their
prefixes (the rarest few shingles of each set). This reduces the task to an overlap join, which
uses the size-aware algorithm (Deng, Tao and Li, "Overlap set similarity joins with theoretical
guarantees", 2018):

* Light sets (short prefixes) enumerate their 2-subsets and are equi-joined on them.
* Heavy sets (too many subsets to enumerate) scan the inverted lists of their shingles.
* The light/heavy boundary minimises the cost, as computed from the inverted lists themselves.

Every candidate is then verified, with no sampling or capping. Shingles are compared by 53-bit
hashes, so two 1,000-word texts have a hash collision with a probability of about 1 in 10 ** 10.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    zeroifnull,
)

from jobloom.llm.packs import (
    compare_packs,
    build_index_entries,
    pack_sets,
    single_shingles,
    subsets_of_two,
)
from jobloom.llm.shingles import row_hash, shingle_sets
from jobloom.operators.components import connected_components
from jobloom.operators.skew import salted_join, with_group_facts
from jobloom.sources.scratch import releasing_shuffles, materialize_as_parquet


def jaccard_join(
    docs: DataFrame, words: int = 5, percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's set contains its
    distinct n-grams of ``words`` words, or one shingle of all its words if it has fewer. Two rows
    are linked if 100 * intersection >= ``percent`` * union. ``component_id`` is the minimum id in
    the row's connected component, including its own. ``boundary`` overrides the maximum prefix
    width of a light set.

    Null or blank text has no shingles and no links. Duplicate rows are all returned and are linked
    to each other. A null id is never the minimum. Other columns are ignored.

    Exact duplicates, and near-duplicates that differ only in words unique to them, are joined as
    one set. A cluster of g sets that differ further takes about (g / 256) ** 2 / 2 matrix products,
    distributed across all tasks, because every link is counted. Its pairs are never materialised
    as rows.
    """
    return _joined(docs, words, percent, boundary).drop("row_hash")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate documents, keeping the minimum id in each ``jaccard_join`` component.

    All columns are preserved. Rows with the same id and text are reduced to one. Texts without
    words belong to no component and are kept. A row with a null id is dropped only if it is linked
    to a row with a non-null id.
    """
    doc_id = zeroifnull(col("doc_id").cast("bigint")).alias("id")
    duplicates = _joined(docs, words, percent).filter(
        "doc_id is distinct from component_id"
    )
    row_number = F.row_number().over(Window.partitionBy("id", "row_hash").orderBy("id"))
    return (
        docs.select(doc_id, row_hash(), struct("*").alias("row"))
        .withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
        .join(duplicates.select(doc_id, "row_hash"), ["id", "row_hash"], "left_anti")
        .select("row.*")
    )


def choose_width_boundary(inverted_index: DataFrame) -> int:
    """Return the prefix width threshold that maximises the saving from enumerating subsets.

    An entry of a light pack appears in (width - 1) / 2 subsets, while an entry of a heavy pack
    scans its whole inverted list. Widths are rounded up into buckets about 20% apart, so at most
    124 rows are collected to the driver.
    """
    width_bucket = floor(F.pow(lit(2.0), ceil(log2("width") * 4) / 4))
    list_length = F.sum("entries").over(Window.partitionBy("key"))
    saving = col("entries") * (list_length - (col("width") - 1) / 2)
    buckets = sorted(
        inverted_index.groupBy("key", width_bucket.alias("width"))
        .agg(count("*").alias("entries"))
        .select("width", saving.alias("saving"))
        .groupBy("width")
        .agg(F.sum("saving").alias("saving"))
        .collect()
    )
    cumulative_savings = accumulate((row.saving for row in buckets), initial=0)
    return max(
        zip(cumulative_savings, [0, *(row.width for row in buckets)], strict=True)
    )[1]


def _joined(
    docs: DataFrame, words: int, percent: int, boundary: int | None = None
) -> DataFrame:
    if words < 1 or not 50 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be over 50 percent."
        )
    with releasing_shuffles(docs.sparkSession):
        sets = materialize_as_parquet(
            shingle_sets(docs, words, percent), "shingle-sets"
        )
        packs = materialize_as_parquet(pack_sets(sets, percent), "set-packs")
    inverted_index = materialize_as_parquet(
        build_index_entries(packs, percent, single_shingles), "inverted-lists"
    )
    if boundary is None:
        boundary = choose_width_boundary(inverted_index)
    light_pairs = _light_candidates(packs, percent, boundary)
    heavy_pairs = _heavy_candidates(inverted_index, percent, boundary)
    links = materialize_as_parquet(
        compare_packs(light_pairs.union(heavy_pairs), packs, percent), "set-links"
    )

    doc_sets = sets.select("doc_id", "row_hash", "n_shingles", "set_id")
    components = _assign_components(sets, links, percent)
    return salted_join(doc_sets, components, ["set_id"], identity=["row_hash"]).select(
        "doc_id",
        "row_hash",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _light_candidates(packs: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Return the candidate pairs of light packs that share a 2-subset."""
    subsets = build_index_entries(
        packs.filter(col("width") <= boundary), percent, subsets_of_two
    )
    return _join_index_entries(
        subsets, subsets, col("a.pack") <= col("b.pack"), percent
    ).distinct()


def _heavy_candidates(
    inverted_index: DataFrame, percent: int, boundary: int
) -> DataFrame:
    """Pair each heavy pack with every pack that appears in at least two of its inverted lists."""
    is_canonical_pair = (col("b.width") <= boundary) | (col("a.pack") <= col("b.pack"))
    matches = _join_index_entries(
        inverted_index.filter(col("width") > boundary),
        inverted_index,
        is_canonical_pair,
        percent,
    )
    return (
        matches.groupBy("low", "high").count().filter(col("count") >= 2).drop("count")
    )


def _join_index_entries(
    probes: DataFrame, entries: DataFrame, condition: Column, percent: int
) -> DataFrame:
    """Join entries on ``key`` and return their pack pairs, pruning those ruled out by size."""
    max_overlap = least("a.reach", "b.reach")
    can_meet_threshold = (100 + percent) * max_overlap >= percent * (
        col("a.size") + col("b.size")
    )
    has_two_sets = (col("a.pack") != col("b.pack")) | (col("a.n_sets") > 1)
    return (
        probes.alias("a")
        .join(entries.alias("b"), "key")
        .filter(condition & can_meet_threshold & has_two_sets)
        .select(least("a.pack", "b.pack"), greatest("a.pack", "b.pack"))
        .toDF("low", "high")
    )


def _assign_components(sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Return ``component_id`` and per-document ``n_links`` for each ``set_id`` that has links."""
    roots = connected_components(links.select("set_id", "leader").toDF("a", "b"))
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("partners"))
    n_shared = col("n_shared")
    size = col("n_shingles")
    matches_within_set = 100 * n_shared >= percent * (2 * size - n_shared)
    linked_sets = (
        sets.filter(col("set_id").isNotNull())
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("first_id"),
            count_if(matches_within_set).alias("twins"),
        )
        .join(link_counts, "set_id", "left")
        .withColumn(
            "n_links", greatest(col("twins") - 1, lit(0)) + zeroifnull("partners")
        )
        .filter(col("n_links") > 0)
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("root", coalesce("root", "set_id"))
    )
    min_doc_id = F.min("first_id").alias("component_id")
    components = with_group_facts(
        linked_sets, ["root"], min_doc_id, identity=["set_id"]
    )
    return components.select("set_id", "component_id", "n_links")
