"""Merkle tree fingerprints over paragraphs and sections, built from native Spark expressions.

Each line is a paragraph. Sections use content-defined chunking: a section ends at an empty line or
at a paragraph selected by its hash (one in eight), so an edit never shifts distant section
boundaries. Section hashes are computed from paragraph hashes, and the root from section hashes.
Equal roots mean equal texts. Otherwise, only the differing subtrees need to be compared.

A fingerprint is the serialized tree: ``root;section:leaf,leaf;section:leaf``. Hashes are SHA-256
truncated to 128 bits. Inputs are prefixed with the tree level (domain separation), so nodes from
different levels cannot be confused.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    split,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from jobloom.functions.basic import let, named_struct

_HASH_HEX_DIGITS = 32
# A leaf hash below this threshold (one in eight) ends a section.
_BOUNDARY_HASH_THRESHOLD = "2"


def fingerprint(text: Column) -> Column:
    """Build the serialized Merkle tree for a text of any length. Null is treated as empty."""

    def build_sections(leaves: Column) -> Column:
        def is_boundary(leaf: Column, _: Column) -> Column:
            return (leaf < _BOUNDARY_HASH_THRESHOLD) | (leaf == _empty_leaf_hash())

        def serialize_section(section_leaves: Column) -> Column:
            children = array_join(section_leaves, ",")
            return let(
                children,
                lambda joined: concat_ws(":", _hash("section", joined), joined),
            )

        return transform(_split_at_boundaries(leaves, is_boundary), serialize_section)

    def prepend_root(sections: Column) -> Column:
        root = _hash("root", array_join(transform(sections, root_of), ","))
        return concat_ws(";", root, sections)

    paragraphs = split(coalesce(text, lit("")), "\n")
    leaves = transform(paragraphs, lambda paragraph: _hash("leaf", paragraph))
    return let(let(leaves, build_sections), prepend_root)


def root_of(tree: Column) -> Column:
    """Return a fingerprint's root hash, which is sufficient for equality checks."""
    return substring(tree, 1, _HASH_HEX_DIGITS)


def dice_similarity(left: Column, right: Column) -> Column:
    """Compute the Dice coefficient (0 to 1) over the distinct paragraphs of two fingerprints.

    Short-circuits to 1 when the roots match. Empty lines and paragraph order are ignored.
    """

    def compute_dice(left_leaves: Column, right_leaves: Column) -> Column:
        numerator = 2 * size(array_intersect(left_leaves, right_leaves))
        return numerator / greatest(size(left_leaves) + size(right_leaves), lit(1))

    def get_distinct_leaves(tree: Column) -> Column:
        leaves = flatten(transform(_sections(tree), _leaves))
        return array_except(leaves, array(_empty_leaf_hash()))

    leaf_sets = array(get_distinct_leaves(left), get_distinct_leaves(right))
    similarity = let(leaf_sets, lambda pair: compute_dice(pair[0], pair[1]))
    return when(root_of(left) == root_of(right), 1.0).otherwise(similarity)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` and ``root`` columns computed from ``text``. Does not shuffle."""
    fingerprinted_df = docs.withColumn("fingerprint", fingerprint(col("text")))
    return fingerprinted_df.withColumn("root", root_of(col("fingerprint")))


def locate_edits(versions_df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Diff the fingerprints in ``old_col`` and ``new_col`` to find added and removed paragraphs.

    Returns ``doc_id``, ``change`` ("removed" or "added"), and the zero-based ``section`` and
    ``paragraph`` indices in the version containing the paragraph. Rows with equal roots and
    sections present in both versions are skipped. Moved or duplicated paragraphs do not count as
    edits. A null fingerprint has no paragraphs. Each row is compared independently, without a
    shuffle.
    """
    old_tree, new_tree = (coalesce(name, lit("")) for name in (old_col, new_col))
    diff_sides = array(
        named_struct(
            change="removed", own=_sections(old_tree), other=_sections(new_tree)
        ),
        named_struct(
            change="added", own=_sections(new_tree), other=_sections(old_tree)
        ),
    )

    def get_leaves(sections: Column) -> Column:
        return flatten(transform(sections, _leaves))

    def add_section_index(section: Column, index: Column) -> Column:
        return transform(
            _leaves(section), lambda leaf: named_struct(section=index, leaf=leaf)
        )

    def add_paragraph_index(item: Column, index: Column) -> Column:
        return named_struct(leaf=item["leaf"], section=item["section"], paragraph=index)

    def filter_by_sentinel(sorted_items: Column) -> Column:
        groups = _split_at_boundaries(
            sorted_items,
            lambda item, index: item["leaf"] != get(sorted_items, index + 1)["leaf"],
        )
        return flatten(F.filter(groups, lambda group: group[0]["paragraph"] < 0))

    # Each edited leaf gets a sentinel that sorts just before its paragraphs, avoiding a search.
    edited = array_except(
        get_leaves(array_except("own", "other")), get_leaves(col("other"))
    )
    sentinels = transform(
        edited, lambda leaf: named_struct(leaf=leaf, section=-1, paragraph=-1)
    )
    paragraphs = transform(
        flatten(transform("own", add_section_index)), add_paragraph_index
    )
    edits = let(sort_array(concat(sentinels, paragraphs)), filter_by_sentinel)
    return (
        versions_df.filter(root_of(old_tree) != root_of(new_tree))
        .select("doc_id", inline(diff_sides))
        .select("doc_id", "change", inline(edits))
        .filter(col("paragraph") >= 0)
        .drop("leaf")
    )


def _split_at_boundaries(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into subarrays after each item where ``is_boundary(item, index)`` is true."""

    def get_end_offset(item: Column, index: Column) -> Column:
        return when(is_boundary(item, index) | (index + 1 == size(items)), index + 1)

    def slice_items(start: Column, end: Column) -> Column:
        return F.slice(items, start + 1, end - start)

    def split_at_offsets(ends: Column) -> Column:
        return transform(
            ends, lambda end, k: slice_items(zeroifnull(get(ends, k - 1)), end)
        )

    return let(array_compact(transform(items, get_end_offset)), split_at_offsets)


def _hash(level: str, content: Column) -> Column:
    return substring(sha2(concat(lit(f"{level}:"), content), 256), 1, _HASH_HEX_DIGITS)


def _empty_leaf_hash() -> Column:
    return _hash("leaf", lit(""))


def _sections(tree: Column) -> Column:
    return F.filter(split(tree, ";"), lambda _, index: index > 0)


def _leaves(section: Column) -> Column:
    return split(substring_index(section, ":", -1), ",")
