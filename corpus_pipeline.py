"""Corpus pipeline: filter toxic, near-duplicate and contaminated documents, then tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result
is materialized as Parquet in the shared directory and read back, so no stage is recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.llm import bpe
from jobloom.llm.blocks import whole_text
from jobloom.llm.decontamination import drop_contaminated
from jobloom.llm.jaccard import drop_near_duplicates
from jobloom.llm.jobs import severity_model
from jobloom.llm.tables import BENCHMARK, BYTE_BPE_FILE, DOCUMENTS, tokenizer_file
from jobloom.llm.toxicity import drop_toxic
from jobloom.sources.scratch import materialize_as_parquet
from jobloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a severity model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on 5-word shingles, keeping the first per group."""
    return drop_near_duplicates(docs, words=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% of their content overlapping the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with packed ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    encoded = bpe.encode(docs, tokenizer_file(BYTE_BPE_FILE), round_trip=True)
    is_lossless = col("decoded") == whole_text("text")
    return encoded.withColumn("lossless", is_lossless).drop("text", "decoded")


# Null and empty texts pass every filter and produce no token ids. Filters leave rows unchanged,
# including any extra columns. The second stage also collapses exact duplicate rows into one.
STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
