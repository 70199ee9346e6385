"""Jobs that train models on the stored records and human review labels.

Classifiers are saved to ``model_dir`` (by default a new directory under ``models`` in the store)
and can be loaded with ``TextClassifier.load``. The ``<name>_accuracy`` report contains that path
and the holdout accuracy.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, try_element_at, when, zeroifnull

from jobloom.operators import learning, segments
from jobloom.operators.learning import ClassifierConfig, TextClassifier
from jobloom.operators.model_checks import get_latest_review_verdicts
from jobloom.plans.inputs import roles
from jobloom.sources.schemas import POSTINGS, RECORDS, REVIEW_LABELS
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Store
from jobloom.sources.tables import repartition_if_small
from jobloom.vocabulary import SENIORITY_TIERS


def learn_roles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a fast classifier to approximate the LLM's role labels, and score every posting.

    Labels come from the records that have a standard role.
    """
    store = Store(spark, data_dir, store_dir)
    labels = _get_record_labels(store, "standardized_role", roles(store).names)
    scored = _train_and_evaluate(
        store, "roles", labels, learning.make_complement_nb_config(), model_dir
    )
    return scored.drop("probability")


def learn_seniority(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a seniority classifier, which also predicts a tier where the LLM assigned none.

    Labels come from the records that have one of the four seniority tiers.
    """
    store = Store(spark, data_dir, store_dir)
    labels = _get_record_labels(store, "seniority", SENIORITY_TIERS)
    scored = _train_and_evaluate(
        store, "seniority", labels, learning.make_multinomial_nb_config(), model_dir
    )
    return scored.drop("probability")


def learn_finnish_requirement(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate the probability that each posting requires Finnish.

    Trains on human review labels to avoid inheriting the bias of the LLM's flag.
    """
    store = Store(spark, data_dir, store_dir)
    verdicts = get_latest_review_verdicts(store.feed(REVIEW_LABELS))
    labels = verdicts.select("id", col("verdict").cast("string").alias("label"))
    scored = _train_and_evaluate(
        store, "finnish", labels, learning.make_logistic_regression_config(), model_dir
    )
    predicted = (col("probability") >= 0.5).alias("predicted")
    return scored.select(
        "id", "split", col("label").cast("boolean"), "probability", predicted
    )


def cluster_skill_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster records by skills and tools to check whether the standard roles fit the market.

    The ``skill_segments`` report contains the size and top terms of each of the 15 clusters.
    """
    store = Store(spark, data_dir, store_dir)
    clustered = materialize(segments.cluster_skill_profiles(store.read(RECORDS)))
    store.commit(reports={"skill_segments": segments.describe_segments(clustered)})
    return clustered.select("id", size("terms").alias("n_terms"), "segment")


def _get_record_labels(
    store: Store, label_col: str, allowed_labels: Sequence[str]
) -> DataFrame:
    labelled = store.read(RECORDS).filter(col(label_col).isin(list(allowed_labels)))
    return labelled.select("id", col(label_col).alias("label"))


def _train_and_evaluate(
    store: Store,
    name: str,
    labels: DataFrame,
    config: ClassifierConfig,
    model_dir: str | None,
) -> DataFrame:
    """Fit and save a classifier, score the postings and write the accuracy report.

    The ``probability`` column holds the probability of the class 'true'.
    """
    postings = learning.assign_holdout_split(repartition_if_small(store.read(POSTINGS)))
    classifier = TextClassifier.fit(
        postings.filter(~col("held_out")).join(labels, "id"), config
    )
    model_dir = model_dir or f"{store.root}/models/{name}-{uuid.uuid4().hex[:12]}"
    classifier.save(store.spark, model_dir)

    positive_prob = zeroifnull(try_element_at("chances", lit("true")))
    probability = when(col("predicted").isNotNull(), positive_prob).alias("probability")
    scored = learning.with_labels(classifier.score(postings), labels)
    scored = materialize(
        scored.select("id", "split", "label", "predicted", probability)
    )
    accuracy = learning.compute_holdout_accuracy(scored).withColumn(
        "model_dir", lit(model_dir)
    )
    store.commit(reports={f"{name}_accuracy": accuracy})
    return scored
