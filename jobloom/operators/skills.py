"""Co-occurrence, frequent itemsets and learning order for skills and tools.

The number of combinations grows quickly with list length, and nearly all are rare. Each operator
first prunes the terms that cannot appear in its result, then counts the rest exactly.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
)

from jobloom.functions.basic import string_array_literal, percent
from jobloom.functions.records import term_set, count_term_mentions
from jobloom.functions.text import null_to_empty
from jobloom.operators.ranking import top
from jobloom.operators.shaping import union_by_name, with_computed
from jobloom.sources.scratch import materialize, materialize_as_parquet
from jobloom.vocabulary import SPOKEN_LANGUAGES


def skill_cooccurrence(
    records: DataFrame,
    min_count: int = 5,
    limit: int = 20,
    distinct_terms: bool = False,
) -> DataFrame:
    """Return the top co-occurring skill pairs. Repeats multiply counts unless ``distinct_terms``.

    A linear first pass finds a count threshold that every returned pair must reach. It also computes
    each skill's weight, the sum of its squared mention counts. By Cauchy-Schwarz, a pair can reach the
    threshold only if its weights multiply to at least the threshold squared. Other pairs are pruned.
    """
    skills = array_distinct("skills") if distinct_terms else col("skills")
    stats = materialize(_compute_weights_and_lower_bounds(records, skills))
    rank_window = Window.partitionBy("kind").orderBy(desc("n"))
    top_stats = stats.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= limit
    )
    stats_by_rank = {(row.kind, row.place): row.n for row in top_stats.collect()}
    total = stats_by_rank.get(("records", 1), 0)
    max_weight = stats_by_rank.get(("weight", 1), 1)
    threshold = max(stats_by_rank.get(("floor", limit), 1), min_count)

    candidates = stats.filter(
        f"kind = 'weight' and n >= {-(-threshold * threshold // max_weight)}"
    )
    weighted_terms = candidates.select("term", (col("n") / threshold).alias("weight"))
    pairs = _pair_counts(_join_term_mentions(weighted_terms, records, skills)).filter(
        col("n") >= threshold
    )
    top_pairs = top(pairs, limit, desc("n"), "skill_a", "skill_b")
    return top_pairs.withColumn("pct", percent(col("n"), lit(total)))


def frequent_skill_pairs(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the skill pairs that appear in at least ``min_share`` of the records, with counts.

    Only skills that meet this minimum support are paired, so the long tail is never generated.
    """
    skills = term_set("skills")
    total = records.count()
    min_support = _min_support_count(min_share, total)
    frequent_terms = _find_frequent_terms(records, skills, min_support).withColumn(
        "weight", lit(1.0)
    )
    pairs = _pair_counts(_join_term_mentions(frequent_terms, records, skills))
    return pairs.filter(col("n") >= min_support).select(
        "skill_a",
        "skill_b",
        col("n").alias("estimate"),
        lit(total).cast("bigint").alias("records"),
    )


def skill_bundles(
    records: DataFrame, max_size: int = 4, min_count: int = 5, min_share: float = 0.01
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` skills and tools.

    Uses Apriori, which extends only frequent itemsets, one term at a time.
    FP-growth has no itemset size limit, so it would enumerate all subsets of a frequent long list.
    """
    terms = term_set("skills", "frameworks_tools")
    total = records.count()
    min_support = max(min_count, _min_support_count(min_share, total))
    baskets = materialize(
        _join_term_mentions(
            _find_frequent_terms(records, terms, min_support), records, terms
        )
        .groupBy("id")
        .agg(sort_array(collect_list("term")).alias("rest"))
        .groupBy("rest")
        .agg(count("*").alias("records"))
    )

    itemsets = _extend_itemsets(baskets.withColumn("bundle", string_array_literal([])))
    levels = []
    for size in range(2, max_size + 1):
        itemsets = _extend_itemsets(itemsets)
        support_counts = itemsets.groupBy("bundle").agg(F.sum("records").alias("n"))
        frequent = support_counts.filter(col("n") >= min_support)
        if size < max_size:
            frequent = materialize_as_parquet(frequent, "bundles")
            itemsets = itemsets.join(frequent, "bundle", "left_semi")
        levels.append(frequent)

    term_cols = (
        null_to_empty(get("bundle", i)).alias(f"term_{i + 1}") for i in range(max_size)
    )
    pct = percent(col("n"), lit(total)).alias("pct")
    return union_by_name(levels).select(
        *term_cols, F.size("bundle").alias("size"), "n", pct
    )


def compute_skill_learning_order(
    records: DataFrame, num_steps: int = 10, ignore: Sequence[str] = SPOKEN_LANGUAGES
) -> DataFrame:
    """Order skills greedily, each step picking the one that completes coverage of most records."""
    required_skills = col("needs")
    profiles = (
        with_computed(
            records,
            needs=array_except(term_set("skills"), string_array_literal(ignore)),
        )
        .filter(F.size(required_skills) > 0)
        .groupBy("needs")
        .agg(count("*").alias("records"))
    )
    profiles = materialize(profiles)
    # Overall demand is the tiebreaker. Union it in as single-skill profiles with zero records.
    demand = profiles.select(
        explode(required_skills).alias("skill"), "records"
    ).groupBy("skill")
    demand = demand.agg(F.sum("records").alias("demand"))
    candidates = union_by_name(
        [
            profiles.filter(F.size(required_skills) <= num_steps),
            demand.select(
                array("skill").alias("needs"), lit(0).alias("records"), "demand"
            ),
        ]
    )
    candidates = materialize(candidates)

    selected_skills, gains = [], []
    for _ in range(num_steps):
        best = (
            with_computed(
                candidates,
                missing=array_except(
                    required_skills, string_array_literal(selected_skills)
                ),
            )
            .filter(F.size("missing") == 1)
            .groupBy(col("missing")[0].alias("skill"))
            .agg(F.sum("records").alias("gain"), F.max("demand").alias("demand"))
            .orderBy(desc("gain"), desc("demand"), "skill")
            .first()
        )
        if best is None:
            break
        selected_skills.append(best.skill)
        gains.append(best.gain)

    learning_order = {
        "step": pa.array(range(1, len(selected_skills) + 1), pa.int32()),
        "skill": pa.array(selected_skills, pa.string()),
        "newly_covered": pa.array(gains, pa.int64()),
        "covered": pa.array(accumulate(gains), pa.int64()),
    }
    total = profiles.agg(F.sum("records")).scalar()
    return records.sparkSession.createDataFrame(pa.table(learning_order)).withColumn(
        "covered_pct", percent(col("covered"), total)
    )


def _compute_weights_and_lower_bounds(records: DataFrame, skills: Column) -> DataFrame:
    """Sum ``n`` by ``kind``: total 'records', per-term 'weight' and per-pair lower bound ('floor').

    Only pairs that include a record's most mentioned skill (``chief``) add to the lower bounds.
    """
    stack_expr = """stack(3,
        'records', '', '', if(place > 0, 0L, 1L),
        'weight', t.term, '', t.n * t.n,
        'floor', least(t.term, chief.term), greatest(t.term, chief.term),
            if(t.term = chief.term, 0L, t.n * chief.n)
    ) as (kind, term, other, n)"""
    return (
        records.select(count_term_mentions(skills).alias("tally"))
        .selectExpr("tally", "array_max(arrays_zip(tally.n, tally.term)) as chief")
        .selectExpr("chief", "posexplode_outer(tally) as (place, t)")
        .selectExpr(stack_expr)
        .filter("n > 0")
        .groupBy("kind", "term", "other")
        .agg(F.sum("n").alias("n"))
    )


def _find_frequent_terms(
    records: DataFrame, terms: Column, min_support: int
) -> DataFrame:
    counts = records.select(explode(terms).alias("term")).groupBy("term").count()
    return materialize_as_parquet(
        counts.filter(col("count") >= min_support).drop("count"), "common-terms"
    )


def _join_term_mentions(
    kept: DataFrame, records: DataFrame, terms: Column
) -> DataFrame:
    """Explode ``terms`` into one (``id``, ``term``) row per mention and inner join to ``kept``."""
    return records.select("id", explode(terms).alias("term")).join(kept, "term")


def _min_support_count(min_share: float, total: int) -> int:
    return math.ceil(Fraction(str(min_share)) * total)


def _pair_counts(mentions: DataFrame) -> DataFrame:
    """Sum the product of mention counts over all records, for each pair ``skill_a`` < ``skill_b``.

    Pairs whose ``weight`` product is below 1, allowing for rounding error, are pruned.
    """
    # Generate pairs only from terms with weight >= 1. If both terms qualify, the pair is generated
    # twice, so keep only the one in sorted order.
    return (
        mentions.repartition("id")
        .groupBy("id", "term", "weight")
        .count()
        .groupBy("id")
        .agg(expr("collect_list(struct(term, weight, count)) as tally"))
        .selectExpr("tally", "explode(tally) as a")
        .filter("a.weight >= 1")
        .selectExpr("a", "explode(tally) as b")
        .filter("a.weight * b.weight > 0.999 and (b.weight < 1 or a.term < b.term)")
        .selectExpr(
            "least(a.term, b.term) as skill_a",
            "greatest(a.term, b.term) as skill_b",
            "a.count * b.count as n",
        )
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("n").alias("n"))
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each ``bundle`` by each term in ``rest``, keeping only the later terms in ``rest``."""
    exploded = itemsets.select("*", posexplode("rest").alias("position", "term"))
    return exploded.select(
        array_append("bundle", col("term")).alias("bundle"),
        F.slice("rest", col("position") + 2, F.size("rest")).alias("rest"),
        "records",
    )
