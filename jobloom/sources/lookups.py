"""Manually maintained place and role lookup tables, inlined as literals in column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from jobloom.vocabulary import PLACE_ENDINGS, SENIORITY_KEYWORDS, BoardConfig

# Lookup tables do not grow with the data, so exceeding this limit suggests the wrong input table.
MAX_ENTRIES = 20_000


@dataclass(frozen=True)
class Gazetteer:
    """Place name lookup. City and foreign names are lowercased for case-insensitive matching."""

    cities: dict[str, str] = field(default_factory=dict)
    aliases: dict[str, str] = field(default_factory=dict)
    foreign: tuple[str, ...] = ()
    scan_order: tuple[str, ...] = ()
    endings: Sequence[str] = PLACE_ENDINGS

    @classmethod
    def load(
        cls, place_names: DataFrame, board: BoardConfig = BoardConfig()
    ) -> "Gazetteer":
        places = _entries(place_names)
        ranked = sorted(
            (p.scan_rank, p.place_name) for p in places if p.scan_rank is not None
        )

        def filter_by_kind(kind: str) -> list[Row]:
            return [place for place in places if place.place_kind == kind]

        return cls(
            cities={
                p.place_name.lower(): p.official_name for p in filter_by_kind("city")
            },
            aliases={p.place_name: p.official_name for p in filter_by_kind("alias")},
            foreign=tuple(p.place_name.lower() for p in filter_by_kind("foreign")),
            scan_order=tuple(name for _, name in ranked),
            endings=board.place_endings,
        )


@dataclass(frozen=True)
class Roles:
    """Standard roles with their descriptions and aliases, plus title keywords by seniority."""

    hints: dict[str, str | None] = field(default_factory=dict)
    aliases: dict[str, str] = field(default_factory=dict)
    title_keywords: Mapping[str, Sequence[str]] = field(
        default_factory=SENIORITY_KEYWORDS.copy
    )

    @property
    def names(self) -> list[str]:
        return list(self.hints)

    @classmethod
    def load(cls, role_names: DataFrame, board: BoardConfig = BoardConfig()) -> "Roles":
        roles = _entries(role_names)
        return cls(
            hints={r.role_name: r.role_hint for r in roles if r.role_kind == "role"},
            aliases={
                r.role_name: r.standardized_role
                for r in roles
                if r.role_kind == "alias"
            },
            title_keywords=board.title_keywords,
        )


def _entries(df: DataFrame) -> list[Row]:
    """Collect a lookup table, sorted by name so the result is independent of on-disk order."""
    rows = df.take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        raise ValueError(f"A lookup list may have at most {MAX_ENTRIES} entries.")
    return sorted(rows, key=lambda row: row[0])
