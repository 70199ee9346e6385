"""Jobs that apply the corpus operators to the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    crc32,
    sha2,
    size,
    to_json,
)

from jobloom.llm import bpe, warc
from jobloom.llm.decontamination import find_contamination
from jobloom.llm.jaccard import jaccard_join
from jobloom.llm.tables import (
    BENCHMARK,
    BYTE_BPE_FILE,
    DOCUMENTS,
    LABELS,
    PAGES,
    WORD_PIECE_FILE,
    tokenizer_file,
)
from jobloom.llm.token_counts import count_tokens, read_word_pieces
from jobloom.llm.token_files import read_token_files, write_token_files
from jobloom.llm.toxicity import SeverityModel, fit_severity, score_severity
from jobloom.sources.scratch import scratch_dir
from jobloom.sources.tables import read_table


def similar_documents(
    spark: SparkSession, data_dir: str, words: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's shingle count, near-duplicate component and link count."""
    return jaccard_join(read_table(spark, data_dir, DOCUMENTS), words, percent)


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids, then read them back and return each document's offset and checksum."""
    output_dir = export_dir or scratch_dir(spark, "token-ids")
    tokenizer_path = tokenizer_file(BYTE_BPE_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, DOCUMENTS), output_dir, tokenizer_path
    )
    exported = read_token_files(spark, output_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, matched items and passages."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        to_json("passages").alias("passages"),
    )


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a toxicity model on the annotations in the ``labels`` table."""
    docs, labels = (read_table(spark, data_dir, table) for table in (DOCUMENTS, LABELS))
    return fit_severity(docs, labels, grade="toxic", refine=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and whether it is classified as toxic."""
    scored = score_severity(
        read_table(spark, data_dir, DOCUMENTS), severity_model(spark, data_dir)
    )
    return scored.select("doc_id", "severity", "grade", "p_toxic", "toxic")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    tokenizer_path = tokenizer_file(BYTE_BPE_FILE, tokenizer_dir)
    return bpe.encode(
        read_table(spark, data_dir, DOCUMENTS), tokenizer_path, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC bundles, then read them back and describe each page's record."""
    output_dir = export_dir or scratch_dir(spark, "warc")
    warc.write_bundles(read_table(spark, data_dir, PAGES), output_dir)
    return warc.describe_records(warc.read_bundles(spark, output_dir))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocabulary = read_word_pieces(tokenizer_file(WORD_PIECE_FILE, tokenizer_dir))
    counts = count_tokens(read_table(spark, data_dir, DOCUMENTS), vocabulary)
    return counts.select("doc_id", "lang", "source", "n_words", "n_tokens", "n_unknown")
