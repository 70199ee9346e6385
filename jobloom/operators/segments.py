"""Cluster postings into market segments by the skills and tools they require."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from jobloom.functions.records import term_set
from jobloom.operators.learning import UNLIMITED_ITERATIONS
from jobloom.operators.shaping import with_computed
from jobloom.sources.scratch import materialize

NUM_SEGMENTS = 15
# Size of the feature vector that terms are hashed into.
NUM_FEATURES = 1 << 14
# K-means converges when no centroid moves further than this. One term is a distance of 1.
TOLERANCE = 0.02


def build_skill_vectors(
    records: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Return the ``id``, ``terms`` and hashed binary ``features`` of each record that has terms."""
    terms = with_computed(records, terms=term_set("skills", "frameworks_tools"))
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(terms.filter(size("terms") > 0).select("id", "terms"))


def cluster_skill_profiles(
    records: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 1,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Return the ``id``, ``terms`` and 1-based k-means ``segment`` of each record that has terms."""
    vectors = materialize(build_skill_vectors(records, num_features))
    if vectors.isEmpty():
        return vectors.select("id", "terms", lit(1).alias("segment"))
    model = KMeans(
        k=num_segments, maxIter=UNLIMITED_ITERATIONS, tol=TOLERANCE, seed=seed
    ).fit(vectors)
    segment = (col("prediction") + 1).alias("segment")
    return model.transform(vectors).select("id", "terms", segment)


def describe_segments(assignments: DataFrame, limit: int = 5) -> DataFrame:
    """Return each segment's ``records`` count and its most frequent terms as ``leading_terms``."""
    rank = row_number().over(
        Window.partitionBy("segment").orderBy(desc("count"), "term")
    )
    top_terms = (
        assignments.select("segment", explode("terms").alias("term"))
        .groupBy("segment", "term")
        .count()
        .withColumn("rank", rank)
        .filter(col("rank") <= limit)
        .groupBy("segment")
        .agg(
            sort_array(collect_list(struct("rank", "term"))).term.alias("leading_terms")
        )
    )
    return (
        assignments.groupBy("segment")
        .agg(count("*").alias("records"))
        .join(top_terms, "segment")
    )
