"""Small test corpora, test helpers and reference implementations of the operators."""

import random
import re
from itertools import combinations
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from jobloom.llm.blocks import arrow_schema

# Synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "It's  two spaces,\ttabs\r\nand   they'll END. ",
    "\n\nleading and trailing\n\n\n",
    "a  <|endoftext|>\n\n<|endoftext|>b <|endoftext",
    "no  break  　 spaces\u0085 \n     \x1c x᠎  y \x00",
    "Ärger über Straße, 日本語のテキスト。 😀😀 е́ж?! 3.14,15 a...b",
    "z" * 70_000,
    "ab" * 9_000 + " " * 5_000 + "!" * 3_000,
    " ".join(f"word{n % 7919}," for n in range(480_000)),
]

# Column names that the operators use internally, added with a different type to test collisions.
CONFLICTING_COLUMNS = (
    "row number set_id pack key count component_id n_shingles ids n_tokens n_words n_hit passages "
    "item_ids contaminated toxic grade severity fingerprint root payload record_id copy original "
    "start shard position message problems chat place own other _salt _slice"
).split()


def frame(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, adding columns with conflicting names."""
    schema = arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    extra_cols = {
        name: array(lit(0.5))
        for name in CONFLICTING_COLUMNS
        if name not in schema.names
    }
    return spark.createDataFrame(table).withColumns(extra_cols).repartition(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, rows, "doc_id bigint, text string")


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_tuples(df: DataFrame, *columns) -> list[tuple]:
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def run_sql(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sort_rows(connection.sql(query).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fail_first_task_attempts(monkeypatch, writer: ModuleType) -> None:
    """Patch ``writer`` so that each task's first attempt fails after writing its first file."""

    def flaky_attempt_name(
        file_index: int, suffix: str, original_fn=writer.attempt_name
    ) -> str:
        if file_index == 1 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("Made up for the test: the executor is gone.")
        return original_fn(file_index, suffix)

    monkeypatch.setattr(writer, "attempt_name", flaky_attempt_name)


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def brute_force_similarity_join(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) per row by pairwise Jaccard similarity."""
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        shingle_sets.append({b" ".join(words[i : i + shingle_size]) for i in starts})
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                degrees[i] += 1
                degrees[j] += 1
                if components[i] is not components[j]:
                    for member in (merged := components[i] | components[j]):
                        components[member] = merged
    ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    return sort_rows(
        (row[0], len(shingles), min(member_ids, default=None), degree)
        for row, shingles, member_ids, degree in zip(
            rows, shingle_sets, ids, degrees, strict=True
        )
    )
