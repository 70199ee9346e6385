"""Text classifiers that predict a field from a posting's words, to avoid slow model calls."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import classification
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    collect_set,
    concat,
    count_if,
    get,
    lit,
    lower,
    map_from_arrays,
    max_by,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from jobloom.functions.basic import string_array_literal, first_matching_condition
from jobloom.functions.postings import is_hydrated, expected_content_hash
from jobloom.functions.text import null_to_empty
from jobloom.sources.files import Location
from jobloom.sources.scratch import materialize

# MLlib requires an iteration limit. This one is high enough that the tolerance ends training.
UNLIMITED_ITERATIONS = 2**31 - 1

_WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{N}+#-]*"


@dataclass(frozen=True)
class ClassifierConfig:
    """Training configuration: the estimator and the number of hashed features."""

    estimator: classification.ProbabilisticClassifier
    features: int = 1 << 16


def make_complement_nb_config() -> ClassifierConfig:
    """Configure complement naive Bayes, which trains in one pass and handles rare classes well."""
    return ClassifierConfig(NaiveBayes(modelType="complement"))


def make_multinomial_nb_config() -> ClassifierConfig:
    """Configure multinomial naive Bayes, which trains in one pass and uses class priors."""
    return ClassifierConfig(NaiveBayes(smoothing=0.1))


def make_logistic_regression_config() -> ClassifierConfig:
    """Configure sparse logistic regression, since naive Bayes probabilities are overconfident."""
    penalty = {"regParam": 0.03, "elasticNetParam": 0.7}
    return ClassifierConfig(
        LogisticRegression(maxIter=UNLIMITED_ITERATIONS, tol=1e-3, **penalty), 1 << 14
    )


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model and its class labels. ``model`` is None with fewer than two classes."""

    classes: Sequence[str]
    model: classification.ProbabilisticClassificationModel | None = None

    @classmethod
    def fit(cls, examples: DataFrame, config: ClassifierConfig) -> "TextClassifier":
        """Train a classifier for a low-cardinality string ``label`` from title and body text."""
        examples = _with_features(examples, config.features).select("label", "features")
        examples = materialize(examples)
        classes = sorted(examples.agg(collect_set("label")).first()[0])
        if len(classes) < 2:
            return cls(classes)
        label_index = array_position(string_array_literal(classes), col("label")) - 1.0
        # Each task emits dense per-class aggregates, so coalesce to one partition per core.
        examples = examples.coalesce(
            examples.sparkSession.sparkContext.defaultParallelism
        )
        return cls(
            classes, config.estimator.fit(examples.withColumn("label", label_index))
        )

    def score(self, postings: DataFrame) -> DataFrame:
        """Add the ``predicted`` class and a ``chances`` map of class probabilities."""
        classes = string_array_literal(self.classes)
        if self.model:
            scored = self.model.transform(
                _with_features(postings, self.model.numFeatures)
            )
            predicted_index = col("prediction").cast("int")
            probabilities = vector_to_array(col("probability"))
        else:
            scored = postings
            predicted_index = lit(0)
            probabilities = array_repeat(lit(1.0), len(self.classes))
        return scored.select(
            *postings.columns,
            get(classes, predicted_index).alias("predicted"),
            map_from_arrays(classes, probabilities).alias("chances"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. The metadata file is written last as a commit marker."""
        if self.model:
            self.model.save(f"{path}/model")
        model_type = type(self.model).__name__ if self.model else None
        metadata = json.dumps({"classes": list(self.classes), "kind": model_type})
        Location(spark, f"{path}/classifier.json").create_text(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        metadata = json.loads(Location(spark, f"{path}/classifier.json").read_text())
        model = metadata["kind"] and getattr(classification, metadata["kind"]).load(
            f"{path}/model"
        )
        return cls(metadata["classes"], model)


def assign_holdout_split(postings: DataFrame) -> DataFrame:
    """Return hydrated postings, with about a fifth flagged as ``held_out`` for testing.

    Splitting by content hash prevents duplicates from leaking between the train and test sets.
    """
    held_out = expected_content_hash().rlike("^[012]").alias("held_out")
    return postings.filter(is_hydrated()).select("id", "title", "body_text", held_out)


def with_labels(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each posting's ``label``, if any, and its ``split``: 'train', 'test' or 'new'."""
    split = first_matching_condition(
        {"new": col("label").isNull(), "test": col("held_out")}
    )
    return postings.join(labels, "id", "left").withColumn(
        "split", split.otherwise("train")
    )


def compute_holdout_accuracy(scored: DataFrame) -> DataFrame:
    """Return one row with test accuracy and a baseline that predicts the majority training class."""
    is_train = col("split") == "train"
    is_test = col("split") == "test"
    per_label = scored.groupBy("label").agg(
        count_if(is_train).alias("train"),
        count_if(is_test).alias("test"),
        count_if(is_test & (col("predicted") == col("label"))).alias("correct"),
    )
    baseline_correct = max_by("test", struct("train", "label"))
    return per_label.agg(
        zeroifnull(F.sum("train")).alias("train_rows"),
        zeroifnull(F.sum("test")).alias("test_rows"),
        try_divide(F.sum("correct"), F.sum("test")).alias("accuracy"),
        try_divide(baseline_correct, F.sum("test")).alias("baseline_accuracy"),
    )


def _with_features(postings: DataFrame, num_features: int) -> DataFrame:
    """Add hashed binary bag-of-words features, keeping title tokens distinct from body tokens."""

    def tokenize(column: str) -> Column:
        return regexp_extract_all(
            lower(null_to_empty(col(column))), lit(_WORD_PATTERN), 0
        )

    title_tokens = transform(
        tokenize("title"), lambda token: concat(lit("title:"), token)
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="tokens", outputCol="features"
    )
    return hashing_tf.transform(
        postings.withColumn("tokens", concat(title_tokens, tokenize("body_text")))
    )
