"""Tests for the toxicity severity model, evaluated on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, left, lit, pmod, xxhash64

from jobloom.llm import toxicity
from jobloom.llm.jobs import toxicity_scores
from jobloom.llm.tables import DOCUMENTS, LABELS
from jobloom.llm.toxicity import CUTOFF, drop_toxic, fit_severity, score_severity
from jobloom.sources.tables import read_table
from tests.llm.support import (
    documents,
    frame,
    generate_words,
    read_table_rows,
    collect_tuples,
)

# Synthetic placeholders for toxic words, keyed by severity grade.
TOXIC_WORDS = {1: ["meh", "bah"], 2: ["grr", "argh"], 3: ["zork", "blart"]}


def generate_graded_rows(seed: int, count: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        grade = rng.choice([0, 0, 0, 1, 2, 3])
        words = generate_words(rng, rng.randint(5, 80), 400)
        words += [rng.choice(TOXIC_WORDS[grade]).title() + "!"] if grade else []
        rows.append((doc_id, " ".join(rng.sample(words, len(words))), grade))
    return rows


def fit_model(spark, rows: list[tuple], more_labels: list[tuple] = (), **options):
    labels = [(doc_id, grade) for doc_id, _, grade in rows] + list(more_labels)
    docs = documents(spark, [row[:2] for row in rows])
    return fit_severity(
        docs, frame(spark, labels, "doc_id bigint, grade int"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_graded_rows(1, 900),
        (900, None, 0),
        (901, "", None),
        (None, "zork", 0),
    ]
    return fit_model(spark, rows + rows[:5], more_labels=[(10**6, 3)])


def test_predicts_ordinal_grades_on_held_out_documents(spark, model):
    rows = generate_graded_rows(2, 400)
    scored = score_severity(documents(spark, [row[:2] for row in rows]), model).orderBy(
        "doc_id"
    )
    true_grades = np.array([row[2] for row in rows])
    grades, severity = np.array(scored.select("grade", "severity").collect()).T
    assert (grades == true_grades).mean() > 0.95 and np.abs(
        severity - true_grades
    ).mean() < 0.1
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(
    spark, odd_docs, model
):
    toxic_docs = documents(spark, [(99, "fine " * 300_000 + "ZORK")])
    assert collect_tuples(
        drop_toxic(odd_docs.union(toxic_docs), model)
    ) == collect_tuples(odd_docs)
    assert score_severity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "grade"), [([], 0), ([(1, "a", 2), (2, "a b", 2)], 2)]
)
def test_fits_constant_model_with_fewer_than_two_grades(spark, rows, grade):
    constant_model = fit_model(spark, rows)
    assert constant_model.grades.tolist() == [grade]
    assert constant_model.probabilities(pa.array(["a", ""])).tolist() == [[1.0], [1.0]]


def test_max_rows_limits_training_sample(spark):
    assert len(fit_model(spark, generate_graded_rows(1, 300), max_rows=1).grades) == 1


def is_flagged(model, texts: list[str]) -> np.ndarray:
    return 1 - model.probabilities(pa.array(texts))[:, 0] >= CUTOFF


@pytest.mark.parametrize("refine", [False, True])
def test_near_duplicates_of_long_toxic_text_do_not_reduce_recall(spark, refine):
    # Synthetic text with one toxic word among thousands of benign ones.
    toxic_text = " ".join(f"r{n}" for n in range(3000)) + " zork"
    near_duplicates = [(1000 + n, f"{toxic_text} c{n}", 3) for n in range(200)]
    model = fit_model(
        spark, generate_graded_rows(1, 900) + near_duplicates, refine=refine
    )
    _, texts, grades = zip(*generate_graded_rows(2, 400), strict=True)
    flagged = is_flagged(model, texts)
    is_toxic = np.array(grades) > 0
    assert flagged[is_toxic].mean() > 0.95 and flagged[~is_toxic].mean() < 0.01
    assert is_flagged(model, [toxic_text]).all()


def test_flags_every_term_in_large_toxic_vocabulary(spark):
    # Each synthetic token represents a distinct toxic term.
    toxic_terms = [f"i{n}" for n in range(2500)]
    labelled = [(f"{term} w{n}", 1) for term in toxic_terms for n in range(4)]
    labelled += [(f"h{n} w{n % 4}", 0) for n in range(10_000)]
    model = fit_model(spark, [(doc_id, *row) for doc_id, row in enumerate(labelled)])
    assert (
        is_flagged(model, toxic_terms).all()
        and not is_flagged(model, ["h1 w1", ""]).any()
    )


def test_distributed_fit_matches_driver_fit(spark, monkeypatch):
    # Synthetic data: "bah" also appears in some benign texts, while "zork" never does.
    examples = [("zork", 1), ("bah", 1), ("bah", 1), ("bah", 0), *[("fine", 0)] * 4]
    rows = [
        (n, word + " " * n, grade) for n, (word, grade) in enumerate(examples * 8)
    ] + [(99, "", 0)]
    texts = pa.array(["zork", "bah", "fine", ""])
    driver_probs = fit_model(spark, rows).probabilities(texts)
    monkeypatch.setattr(toxicity, "_COLLECTED_COUNTS", 0)
    assert fit_model(spark, rows).probabilities(texts) == pytest.approx(
        driver_probs, abs=1e-4
    )
    assert driver_probs.argmax(axis=1).tolist() == [1, 1, 0, 0]


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark, data_root):
    docs, labels = (
        read_table(spark, f"{data_root}/sf0.1", table) for table in (DOCUMENTS, LABELS)
    )
    is_held_out = pmod(xxhash64(left("text", lit(30))), lit(4)) == 0
    refined = fit_severity(
        docs.filter(~is_held_out), labels, grade="toxic", refine=True
    )
    ground_truth = labels.select("doc_id", col("toxic").alias("truth"))
    held_out = docs.filter(is_held_out).join(ground_truth, "doc_id")
    assert refined.grades.tolist() == [0, 1, 2, 3]
    for scored in (
        score_severity(held_out, refined),
        score_severity(held_out, refined, 0.5),
    ):
        flag_rates = dict(
            scored.groupBy("truth").agg(avg(col("toxic").cast("int"))).collect()
        )
        assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_job_scores_every_document(spark, sample_dir):
    rows = toxicity_scores(spark, sample_dir).collect()
    doc_ids = read_table_rows(sample_dir, "documents", "doc_id")
    assert sorted((row.doc_id,) for row in rows) == sorted(doc_ids)
    assert all(
        0 <= row.severity <= 3 and row.toxic == (row.p_toxic >= CUTOFF) for row in rows
    )
