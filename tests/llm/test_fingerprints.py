"""Test that Merkle tree fingerprints match a reference implementation and locate edits."""

import hashlib

from pyspark.sql.functions import col, lit

from jobloom.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    dice_similarity,
    locate_edits,
)
from tests.llm.support import (
    documents,
    frame,
    sort_rows,
    get_physical_plan,
    collect_tuples,
)

LINES = [f"paragraph {number}" for number in range(20_000)]


def reference_fingerprint(text: str | None) -> str:
    def hash_node(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()[:32]

    groups = [[]]
    for paragraph in (text or "").split("\n"):
        groups[-1].append(hash_node("leaf", paragraph))
        if not paragraph or groups[-1][-1][0] in "01":
            groups.append([])
    sections = [(hash_node("section", ",".join(g)), ",".join(g)) for g in groups if g]
    root = hash_node("root", ",".join(section_hash for section_hash, _ in sections))
    return ";".join([root, *map(":".join, sections)])


def make_fingerprint_pairs(spark, pairs: list[tuple]):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    texts = frame(spark, rows, "doc_id int, a string, b string")
    return texts.withColumns({name: fingerprint(col(name)) for name in "ab"})


def test_edge_case_fingerprints_match_reference_without_python_udfs(spark, odd_rows):
    rows = [*odd_rows, (50, "\n".join(LINES))]
    result = fingerprint_documents(documents(spark, rows))
    expected = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    assert collect_tuples(result, "doc_id", "fingerprint", "root") == sort_rows(
        (doc_id, tree, tree[:32]) for doc_id, tree in expected
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "a b",
        "ab",
        "a\nb\nb",
        "a\r\nb",
        "",
        "\n",
    ]
    result = fingerprint_documents(documents(spark, list(enumerate(texts * 2))))
    assert result.select("root").distinct().count() == len(texts)


def test_dice_similarity_measures_paragraph_overlap(spark):
    pairs = [("a\nb\nc\nd", "a\nb\nc\nx"), ("a\n\nb", "c\n\nd")]
    pairs += [(None, ""), ("", "a"), ("a", "a\nb\nc")]
    scores = collect_tuples(
        make_fingerprint_pairs(spark, pairs),
        "doc_id",
        dice_similarity(col("a"), col("b")),
    )
    assert scores == list(enumerate([0.75, 0.0, 1.0, 0.0, 0.5]))


def test_locates_edits_in_changed_sections(spark):
    edited = [
        "new first line",
        *LINES[:700],
        "changed",
        *LINES[701:15_000],
        *LINES[15_001:],
    ]
    old, new = "\n".join(LINES), "\n".join(edited)
    edits = locate_edits(
        make_fingerprint_pairs(spark, [(old, new), (old, old), ("a\nb", "b\na")]),
        "a",
        "b",
    )
    assert collect_tuples(edits, "doc_id", "change", "paragraph") == sort_rows(
        [
            (0, "added", 0),
            (0, "added", 701),
            (0, "removed", 700),
            (0, "removed", 15_000),
        ]
    )
    old_sections, new_sections = (
        reference_fingerprint(text).split(";")[1:] for text in (old, new)
    )
    assert len(set(new_sections) - set(old_sections)) <= 6
    added = edits.filter("change = 'added'").collect()
    assert all(new_sections[row.section] not in old_sections for row in added)


def test_locates_edits_in_long_rewritten_text(spark):
    rewritten = [line.upper() for line in LINES] + [LINES[0], "twice", "twice"]
    edits = locate_edits(
        make_fingerprint_pairs(spark, [("\n".join(LINES), "\n".join(rewritten))]),
        "a",
        "b",
    )
    added = [("added", index) for index in range(len(rewritten)) if index != len(LINES)]
    removed = [("removed", index) for index in range(1, len(LINES))]
    assert collect_tuples(edits, "change", "paragraph") == sort_rows(added + removed)


def test_handles_null_fingerprint_and_empty_input(spark):
    null_pair = make_fingerprint_pairs(spark, [("", "a\nb")]).withColumn(
        "a", lit(None).cast("string")
    )
    edits = locate_edits(null_pair, "a", "b")
    assert collect_tuples(edits, "change", "paragraph") == [("added", 0), ("added", 1)]
    assert locate_edits(make_fingerprint_pairs(spark, []), "a", "b").collect() == []
