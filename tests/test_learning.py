"""Test held-out classifier accuracy against a majority-class baseline, and skill clustering quality."""

from collections import Counter, defaultdict
from operator import itemgetter

import pytest

from jobloom.operators.learning import TextClassifier
from jobloom.operators.segments import build_skill_vectors
from jobloom.plans import learning
from jobloom.sources.schemas import POSTINGS, RECORDS, REVIEW_LABELS, ROLE_NAMES
from jobloom.sources.store import Store
from tests.support.tables import (
    at,
    column,
    collect_as_dicts,
    frame,
    load,
    md5,
    make_posting,
    record,
    write_tables,
)


def load_source_labels(input_dir: str, target: str) -> dict:
    if target == "finnish":
        reviews = sorted(
            load(input_dir, REVIEW_LABELS), key=itemgetter("reviewed_at", "review_id")
        )
        labels = map(itemgetter("id", "finnish_required"), reviews)
        return {posting_id: label for posting_id, label in labels if label is not None}
    roles = {
        row["role_name"]
        for row in load(input_dir, ROLE_NAMES)
        if row["role_kind"] == "role"
    }
    tiers = {"Junior", "Mid", "Senior", "Lead"}
    label_col, valid_labels = (
        ("standardized_role", roles) if target == "roles" else ("seniority", tiers)
    )
    return {
        row["id"]: row[label_col]
        for row in load(input_dir, RECORDS)
        if row[label_col] in valid_labels
    }


@pytest.mark.parametrize(
    ("job", "name", "margin"),
    [
        (learning.learn_roles, "roles", 0.6),
        (learning.learn_seniority, "seniority", 0.15),
        (learning.learn_finnish_requirement, "finnish", 0.2),
    ],
)
def test_held_out_accuracy_exceeds_majority_baseline(
    spark, data_root, store_dir, job, name, margin
):
    input_dir = str(data_root / "sf0.1")
    postings_by_id = {
        row["id"]: row for row in load(input_dir, POSTINGS) if row["body_text"]
    }
    scored_rows = collect_as_dicts(job(spark, input_dir, store_dir))
    predictions = {}
    assert sorted(row["id"] for row in scored_rows) == sorted(postings_by_id)
    labels = load_source_labels(input_dir, name)
    for row in scored_rows:
        assert row["label"] == labels.get(row["id"])
        title = postings_by_id[row["id"]]["title"]
        text = postings_by_id[row["id"]]["body_text"]
        split = "test" if md5(text)[0] in "012" else "train"
        assert row["split"] == ("new" if row["label"] is None else split)
        assert row["predicted"] == predictions.setdefault(
            (title or "", text), row["predicted"]
        )

    train_counts = Counter(
        row["label"] for row in scored_rows if row["split"] == "train"
    )
    test_rows = [row for row in scored_rows if row["split"] == "test"]
    accuracy = sum(row["predicted"] == row["label"] for row in test_rows) / len(
        test_rows
    )
    baseline = sum(
        row["label"] == train_counts.most_common(1)[0][0] for row in test_rows
    ) / len(test_rows)
    assert set(predictions.values()) <= set(train_counts)
    assert accuracy >= baseline + margin
    report = Store(spark, input_dir, store_dir).report(f"{name}_accuracy").first()
    assert (report.accuracy, report.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )


def test_classifier_predictions_are_unchanged_after_save_and_load(
    spark, awkward_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    expected_df = learning.learn_seniority(spark, awkward_dir, model_dir=model_dir)
    postings_df = frame(spark, POSTINGS, load(awkward_dir, POSTINGS)).filter(
        "body_text != ''"
    )
    actual_df = TextClassifier.load(spark, model_dir).score(postings_df)
    assert column(actual_df, "predicted") == column(expected_df, "predicted")


@pytest.mark.parametrize(
    ("verdict", "probability"), [(None, None), (True, 1.0), (False, 0.0)]
)
def test_training_handles_single_class_or_no_labels(
    spark, tmp_path, verdict, probability
):
    review = {
        "review_id": 1,
        "id": "a",
        "reviewed_at": at(0),
        "finnish_required": verdict,
    }
    tables = {
        POSTINGS: [make_posting("a", "words"), make_posting("b", "?")],
        REVIEW_LABELS: [review],
    }
    scored_df = learning.learn_finnish_requirement(
        spark, write_tables(tmp_path, tables)
    )
    assert (
        scored_df.select("probability", "predicted").collect()
        == [(probability, verdict)] * 2
    )


def test_skill_vectors_include_rare_terms_in_large_vocabulary(spark):
    common_terms = [f"term {n}" for n in range(3000)]
    skills_by_id = {"a": common_terms, "b": common_terms, "c": ["seen once"]}
    rows = [
        record(posting_id, skills=terms, frameworks_tools=[])
        for posting_id, terms in skills_by_id.items()
    ]
    vectors = {
        row.id: row.features
        for row in build_skill_vectors(frame(spark, RECORDS, rows)).collect()
    }
    assert vectors["c"].numNonzeros() == 1 and vectors["a"].numNonzeros() > 2600


def squared_distances(profiles: list[frozenset]) -> float:
    term_counts = Counter(term for profile in profiles for term in profile)
    return sum(n - n * n / len(profiles) for n in term_counts.values())


def test_clustering_reduces_within_segment_variance(spark, data_dir, store_dir):
    profiles = {
        row["id"]: frozenset((row["skills"] or []) + (row["frameworks_tools"] or []))
        - {None}
        for row in load(data_dir, RECORDS)
    }
    non_empty_profiles = [profile for profile in profiles.values() if profile]
    segment_members = defaultdict(list)
    segment_by_profile = {}
    for row in collect_as_dicts(
        learning.cluster_skill_profiles(spark, data_dir, store_dir)
    ):
        profile = profiles.pop(row["id"])
        segment_members[row["segment"]].append(profile)
        assert row["n_terms"] == len(profile) > 0
        assert (
            1
            <= row["segment"]
            == segment_by_profile.setdefault(profile, row["segment"])
            <= 15
        )

    assert not any(profiles.values())
    assert sum(
        map(squared_distances, segment_members.values())
    ) <= 0.8 * squared_distances(non_empty_profiles)
    report_df = Store(spark, data_dir, store_dir).report("skill_segments")
    assert column(report_df, "records", key="segment") == {
        n: len(m) for n, m in segment_members.items()
    }
