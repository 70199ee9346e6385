"""DuckDB SQL reference implementations of the jobs, for cross-checking results on small datasets.

``plans/sql/<job>.sql`` and ``streaming/sql/<job>.sql`` read the input tables as views. A statement
includes another with ``{{name}}``. Files prefixed with an underscore are include-only fragments.
"""

import re
from importlib import resources


def build_sql_statements() -> dict[str, str]:
    """Return the fully expanded SQL statement for each job that has one."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for package in ("jobloom.plans", "jobloom.streaming")
        for file in (resources.files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }

    def expand(name: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", lambda match: expand(match[1]), templates[name])

    return {
        name: expand(name) for name in sorted(templates) if not name.startswith("_")
    }
