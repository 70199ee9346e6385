"""Run the library's SQL statements in DuckDB."""

import os

import duckdb

from jobloom.sources import schemas
from jobloom.sources.tables import table_path
from jobloom.statements import build_sql_statements
from tests.support.tables import to_arrow

STATEMENTS = build_sql_statements()


def run_statement(
    name: str, data_dir: str, **table_overrides: list[dict]
) -> list[dict]:
    """Run the named statement on a data directory, optionally overriding tables by name."""
    with duckdb.connect() as connection:
        for table in vars(schemas).values():
            if not isinstance(table, schemas.Table):
                continue
            path = table_path(data_dir, table)
            if table.name in table_overrides or not os.path.exists(path):
                connection.register(
                    table.name, to_arrow(table, table_overrides.get(table.name, []))
                )
            else:
                connection.read_parquet(path).create_view(table.name)
        result = connection.sql(STATEMENTS[name])
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
