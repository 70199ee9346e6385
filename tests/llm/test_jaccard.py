"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random

import pytest

from jobloom.llm import blocks, packs, shingles
from jobloom.llm.jaccard import (
    choose_width_boundary,
    drop_near_duplicates,
    jaccard_join,
)
from jobloom.llm.jobs import similar_documents
from jobloom.llm.statements import SIMILAR_DOCUMENTS_SQL
from tests.llm.support import (
    brute_force_similarity_join,
    documents,
    generate_words,
    run_sql,
    collect_tuples,
)


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Near-threshold edits, a chain, a skewed group, templates, a shared passage, short texts."""
    rng, texts = random.Random(1), []
    passage = generate_words(rng, 40)
    for length in (6, 12, 25, 60, 200):
        base = generate_words(rng, length)
        for _ in range(30):
            trimmed = base[rng.randrange(3) : length - rng.randrange(1 + length // 8)]
            texts.append(
                trimmed + generate_words(rng, rng.randrange(1 + length // 10), 3)
            )
    chain = generate_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    texts += [passage + generate_words(rng, rng.randrange(25)) for _ in range(100)]
    texts += [generate_words(rng, rng.randrange(9), 2) for _ in range(100)]
    texts += [texts[100]] * 200
    texts += [
        chain[300:] + [f"own{n}x{k}" for k in range(n % 2 * 9 + 3)] for n in range(40)
    ]
    texts += [chain[:40:-3] + [f"own{n}y{k}" for k in range(15)] for n in range(5)]
    rng.shuffle(texts)
    return [(index - 50, " ".join(words)) for index, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(4, 85, None), (5, 80, 0), (2, 51, 10**6), (1, 100, None)],
)
def test_matches_brute_force_at_any_boundary(spark, families, width, percent, boundary):
    result = jaccard_join(documents(spark, families), width, percent, boundary)
    assert collect_tuples(result) == brute_force_similarity_join(
        families, width, percent
    )


def test_result_is_independent_of_block_bucket_and_pack_size(
    spark, families, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_BUCKET", 2000)
    monkeypatch.setattr(packs, "MAX_SETS", 4)
    result = jaccard_join(documents(spark, families), 4, 85, boundary=6)
    assert collect_tuples(result) == brute_force_similarity_join(families, 4, 85)


def test_edge_case_rows_and_inclusive_threshold(spark, odd_rows):
    words = [f"t{n}" for n in range(23)]
    # Sets of 20, 17 and 16 shingles: 17/20 is exactly the threshold, and the last two share 13.
    rows = odd_rows + [
        (100 + n, " ".join(w)) for n, w in enumerate([words, words[:20], words[4:]])
    ]
    rows += [(200, "X"), (201, "ärger"), (202, "Ärger")]
    result = collect_tuples(jaccard_join(documents(spark, rows), 4, 85))
    assert result == brute_force_similarity_join(rows, 4, 85)
    assert {
        (101, 17, 100, 1),
        (102, 16, 102, 0),
        (200, 1, 3, 1),
        (202, 1, 202, 0),
    } < set(result)
    assert {(0, 0, 0, 0), (1, 0, 1, 0), (None, 2, None, 0)} < set(result)


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = "one two three four five six"
    expected = [
        (2, text.upper()),
        (3, "same id, other text"),
        (5, None),
        (6, ""),
        (None, "other"),
    ]
    docs = documents(
        spark, [(3, text), (None, text), (4, expected[1][1]), *expected, *expected]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_tuples(deduplicated, "doc_id", "text") == expected


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_rejects_threshold_of_50_percent(spark):
    with pytest.raises(ValueError, match="over 50"):
        jaccard_join(documents(spark, []), percent=50)


def test_width_boundary_is_chosen_by_cost(spark):
    def make_postings(packs_per_list: int):
        rows = [
            (width * 1000 + key, width) for width in (2, 8, 64) for key in range(width)
        ]
        return spark.createDataFrame(rows * packs_per_list, "key bigint, width int")

    assert [choose_width_boundary(make_postings(length)) for length in (1, 10, 40)] == [
        2,
        8,
        64,
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(SIMILAR_DOCUMENTS_SQL, sample_dir)
    assert collect_tuples(similar_documents(spark, sample_dir)) == expected
