"""Test duplicate clustering and edited repost detection against brute-force reference implementations."""

import random
from collections import defaultdict
from operator import itemgetter

import pytest

from jobloom.operators import components, duplicates, reposts
from jobloom.plans.duplicates import duplicate_clusters, find_edited_reposts
from jobloom.sources.schemas import POSTINGS
from jobloom.vocabulary import FAVOURITE_SUFFIX, PLACEHOLDERS
from tests.support.tables import (
    assert_rows_equal,
    collect_as_dicts,
    frame,
    load,
    md5,
    make_posting,
)

MISSING_VALUES = (None, *PLACEHOLDERS)


def compute_expected_clusters(postings: list[dict]) -> list[dict]:
    cluster_by_id, first_id_by_key = {row["id"]: {row["id"]} for row in postings}, {}
    for row in postings:
        match_keys = [("url", row["url"].removesuffix(FAVOURITE_SUFFIX))]
        if row["content_hash"]:
            match_keys.append(("hash", row["content_hash"]))
        if row["company"] not in MISSING_VALUES and row["title"] not in MISSING_VALUES:
            match_keys.append(("job", row["company"], row["title"].lower().strip()))
        for match_key in match_keys:
            pair = (
                cluster_by_id[row["id"]],
                cluster_by_id[first_id_by_key.setdefault(match_key, row["id"])],
            )
            smaller, larger = sorted(pair, key=len)
            larger |= smaller
            cluster_by_id |= dict.fromkeys(smaller, larger)
    return [
        {"id": i, "cluster_id": min(c), "cluster_size": len(c)}
        for i, c in cluster_by_id.items()
    ]


def find_similar_pairs(postings: list[dict]) -> dict[tuple[str, str], float]:
    pairs, seen_by_company = {}, defaultdict(dict)
    for row in sorted(postings, key=itemgetter("scraped_at", "id")):
        words = (row["body_text"] or "").lower().split()
        seen_texts = seen_by_company[row["company"]]
        shingles = set(zip(words, words[1:], words[2:], strict=False))
        if (
            shingles
            and row["company"] not in MISSING_VALUES
            and row["body_text"] not in seen_texts
        ):
            for other_id, other_shingles in seen_texts.values():
                if (
                    similarity := len(shingles & other_shingles)
                    / len(shingles | other_shingles)
                ) >= 0.8:
                    pairs[row["id"], other_id] = similarity
            seen_texts[row["body_text"]] = row["id"], shingles
    return pairs


def assert_reposts(actual: list[dict], postings: list[dict]) -> None:
    expected = find_similar_pairs(postings)
    assert all(
        row["similarity"] == expected.get((row["id"], row["repost_of"]))
        for row in actual
    )
    assert (
        len({row["id"] for row in actual})
        == len(actual)
        >= 0.95 * len({a for a, _ in expected})
        > 0
    )


def test_clusters_match_connected_components(spark, data_dir):
    assert_rows_equal(
        duplicate_clusters(spark, data_dir),
        compute_expected_clusters(load(data_dir, POSTINGS)),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_clustering_handles_long_chains_with_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 20)
    chains = [
        make_posting(
            md5(f"{chain}{n}"),
            f"{chain}{n // 2}",
            company=chain,
            title=str((n + 1) // 2),
        )
        for chain in "ab"
        for n in range(150)
    ]
    copies = [
        make_posting(f"copy{n}", "a40", company=None, title=None) for n in range(150)
    ]
    expected = compute_expected_clusters(chains + copies)
    assert {row["cluster_size"] for row in expected} == {150, 300}
    assert_rows_equal(
        duplicates.find_duplicate_clusters(frame(spark, POSTINGS, chains + copies)),
        expected,
    )


def test_repost_detection_has_high_recall_and_no_false_positives(spark, sample_dir):
    assert_reposts(
        collect_as_dicts(find_edited_reposts(spark, sample_dir)),
        load(sample_dir, POSTINGS),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("one_bucket", [False, True])
def test_repost_detection_handles_boilerplate_near_duplicates_and_edge_cases(
    spark, monkeypatch, one_bucket
):
    if one_bucket:
        monkeypatch.setattr("jobloom.functions.similarity.BANDS", 1)
        monkeypatch.setattr("jobloom.functions.similarity.HASHES_PER_BAND", 0)
    rng = random.Random(2)

    def generate_text(num_words: int) -> str:
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))

    boilerplate = generate_text(80)
    template = generate_text(60)
    originals = [
        f"{boilerplate} {generate_text(rng.randrange(12, 30))}" for _ in range(120)
    ]
    edited = [
        f"{text.upper()}\xa0{generate_text(rng.randrange(20))}"
        for text in originals[60:90]
    ]
    truncated = [text.rsplit(" ", 3)[0] for text in originals[90:]]
    mutated = [
        " ".join(
            generate_text(1) if index in changed_indices else word
            for index, word in enumerate(words)
        )
        for words in [generate_text(100).split()]
        for changed_indices in (
            rng.sample(range(100), rng.choice([2, 3])) for _ in range(30)
        )
    ]
    edge_cases = [
        None,
        "",
        " ",
        "two words",
        "TWO words",
        "just three words",
        "Just\tthree words",
        originals[0],
    ]
    texts = (
        originals
        + edited
        + truncated
        + mutated
        + [f"{template} {n}" for n in range(100)]
        + edge_cases
    )
    postings = [
        make_posting(md5(str(n)), text, n // 2, company="Acme")
        for n, text in enumerate(texts)
    ]
    postings += [
        make_posting(f"of {name}", template, 999, company=name)
        for name in ("Other", *MISSING_VALUES)
    ]
    actual = collect_as_dicts(
        reposts.find_edited_reposts(frame(spark, POSTINGS, postings))
    )
    assert_reposts(actual, postings)
    if one_bucket:
        assert {row["id"] for row in actual} == {
            posting_id for posting_id, _ in find_similar_pairs(postings)
        }
