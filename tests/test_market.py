"""Test market report denominators, rounding and options, plus skill pairs, bundles and learning order."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from jobloom.functions.basic import percent
from jobloom.operators import market, skills
from jobloom.plans.market import skill_learning_order
from jobloom.sources.schemas import RECORDS
from jobloom.vocabulary import SPOKEN_LANGUAGES
from tests.support.duck import run_statement
from tests.support.tables import assert_rows_equal, frame, load, record


@pytest.fixture
def five_records(spark):
    skill_lists = [
        ["Python", "AWS"],
        ["Python", "Python", "AWS"],
        ["Python", "English"],
        [],
        None,
    ]
    return frame(
        spark,
        RECORDS,
        [record(str(n), skills=terms) for n, terms in enumerate(skill_lists)],
    )


def test_skill_percentage_denominator_excludes_null_arrays(five_records):
    mentions_df = market.top_skills(five_records)
    assert sorted(mentions_df.collect()) == [
        (1, "Python", 4, 100.0),
        (2, "AWS", 2, 50.0),
    ]
    distinct_df = market.top_skills(five_records, limit=1, distinct_terms=True)
    assert distinct_df.collect() == [(1, "Python", 3, 75.0)]


def test_pair_percentage_denominator_includes_all_records(five_records):
    pairs_df = skills.skill_cooccurrence(five_records, min_count=1)
    expected = [(1, "AWS", "Python", 3, 60.0), (2, "English", "Python", 1, 20.0)]
    assert sorted(pairs_df.collect()) == expected
    distinct_df = skills.skill_cooccurrence(
        five_records, min_count=2, distinct_terms=True
    )
    assert distinct_df.collect() == [(1, "AWS", "Python", 2, 40.0)]


def test_percent_rounds_half_up_and_handles_zero_denominator(spark):
    percent_cols = [percent(lit(201), lit(20_000), 2), percent(lit(1), lit(16), 1)]
    assert spark.range(1).select(*percent_cols, percent(lit(1), col("id"))).first() == (
        1.01,
        6.3,
        0,
    )


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (skills.skill_cooccurrence, "skill_cooccurrence"),
        (skills.frequent_skill_pairs, "approx_frequent_skill_pairs"),
        (skills.skill_bundles, "skill_bundles"),
    ],
)
def test_pruning_preserves_results(spark, empty_dir, operator, statement):
    rng = random.Random(4)
    skill_lists = [[f"loner {n % 4}"] for n in range(600)] + [["rare", "rarer"] * 9]
    skill_lists += [["once"] + ["echo"] * 90]
    skill_lists += [
        rng.choices("abcdefghijkl", k=6) + [f"tail {n}"] for n in range(200)
    ]
    rows = [record(str(n), skills=terms) for n, terms in enumerate(skill_lists)]
    expected = run_statement(statement, empty_dir, structured_insights=rows)
    assert_rows_equal(operator(frame(spark, RECORDS, rows)), expected)


def test_oversized_skill_array_avoids_pair_explosion(spark):
    oversized_skills = [f"tail {n:05d}" for n in range(20_000)] + ["SQL"] * 300
    records_df = frame(
        spark, RECORDS, [record(str(n), skills=oversized_skills) for n in range(5)]
    )
    pairs_df = skills.skill_cooccurrence(records_df, limit=2).drop("pct")
    assert sorted(pairs_df.collect()) == [
        (n + 1, "SQL", f"tail 0000{n}", 1500) for n in range(2)
    ]


def test_rare_terms_are_pruned_even_with_many_frequent_terms(spark, monkeypatch):
    skill_lists = [
        [f"common {n // 2}", f"common {n // 2}b", f"rare {n}"] for n in range(6000)
    ]
    records_df = frame(
        spark,
        RECORDS,
        [record(str(n), skills=terms) for n, terms in enumerate(skill_lists)],
    )
    monkeypatch.setattr(skills, "_pair_counts", Mock(wraps=skills._pair_counts))
    assert skills.frequent_skill_pairs(records_df, min_share=0.0003).count() == 3000
    (candidate_terms_df,) = skills._pair_counts.call_args.args
    assert (
        candidate_terms_df.count() == 12_000
        and candidate_terms_df.filter("term like 'rare%'").isEmpty()
    )


def test_learning_order_matches_greedy_reference(spark, data_dir):
    ignored = {None, *SPOKEN_LANGUAGES}
    skill_sets = [set(row["skills"] or []) - ignored for row in load(data_dir, RECORDS)]
    skill_sets = [required for required in skill_sets if required]
    skill_counts = Counter(skill for required in skill_sets for skill in required)
    expected, selected = [], set()
    for step in range(1, min(len(skill_counts), 10) + 1):
        gain = Counter(
            min(required - selected)
            for required in skill_sets
            if len(required - selected) == 1
        )
        skill = min(
            set(skill_counts) - selected,
            key=lambda s, gain=gain: (-gain[s], -skill_counts[s], s),
        )
        selected.add(skill)
        covered = sum(required <= selected for required in skill_sets)
        row = {
            "step": step,
            "skill": skill,
            "newly_covered": gain[skill],
            "covered": covered,
        }
        expected.append({**row, "covered_pct": 100 * covered / len(skill_sets)})
    assert_rows_equal(skill_learning_order(spark, data_dir), expected)
