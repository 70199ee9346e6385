"""Helpers to build, write, read and compare tables represented as lists of dicts."""

import hashlib
import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from jobloom.sources.schemas import Table
from jobloom.sources.tables import table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

SAMPLE_MODEL_RESPONSE = {
    "standardized_role": "Data Engineer",
    "seniority": "Mid",
    "skills": ["SQL", "Scala"],
    "frameworks_tools": ["Spark"],
    "is_english": True,
    "finnish_language_required": False,
    "years_experience_required": "5-10",
    "remote_work_available": "Remote",
}


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def at(minutes: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(minutes=minutes)


def answer(**overrides) -> str:
    """Build a synthetic JSON model reply. Overriding a key with ``...`` removes it."""
    return json.dumps(
        {
            key: v
            for key, v in {**SAMPLE_MODEL_RESPONSE, **overrides}.items()
            if v is not ...
        }
    )


def make_posting(name: str, text: str | None = "", minute: float = 0, **fields) -> dict:
    return {
        "id": name,
        "url": f"https://jobs.example/tyopaikat/v/{name}",
        "body_text": text,
        "content_hash": md5(text) if text else None,
        "scraped_at": at(minute),
        "extraction_status": "pending",
        **fields,
    }


def record(name: str, **fields) -> dict:
    return {"id": name, **SAMPLE_MODEL_RESPONSE, "extracted_at": at(0), **fields}


def page(title: str = "Data Engineer", content: str = "") -> str:
    return f"<html><body><h1>{title}</h1>{content}<footer>{'about us ' * 12}</footer></body></html>"


def fetch(
    seq: int, html: str | None = None, status: int | None = 200, **fields
) -> dict:
    return {
        "crawl_id": 1,
        "seq": seq,
        "ts": at(seq),
        "url": f"https://jobs.example/tyopaikat/v/{seq}",
        "attempt": 1,
        "http_status": status,
        "html": html,
        **fields,
    }


def to_arrow(table: Table, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in table.schema.split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def frame(spark, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def write_tables(data_dir: Path, tables: dict[Table, list[dict]]) -> str:
    data_dir.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow(table, rows), table_path(str(data_dir), table))
    return str(data_dir)


def load(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def load_deduplicated(data_dir: str, table: Table) -> list[dict]:
    return list(
        {
            tuple(row[k] for k in table.key): row for row in load(data_dir, table)
        }.values()
    )


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str, key: str = "id") -> dict:
    return {row[key]: row[name] for row in collect_as_dicts(df)}


def assert_rows_equal(actual: DataFrame, expected: list[dict] | DataFrame) -> None:
    """Assert that the rows match on the columns of ``actual``, ignoring row order."""

    def count_rows(rows: list[dict]) -> Counter:
        return Counter(repr([row.get(name) for name in actual.columns]) for row in rows)

    actual_counts = count_rows(collect_as_dicts(actual))
    expected_counts = count_rows(
        collect_as_dicts(expected) if isinstance(expected, DataFrame) else expected
    )
    surplus = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    assert not surplus and not missing, (
        f"{actual.columns}\n{len(surplus)} surplus: {surplus[:3]}\n"
        f"{len(missing)} missing: {missing[:3]}"
    )
