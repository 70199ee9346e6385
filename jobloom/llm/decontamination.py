"""Detect benchmark contamination by n-gram overlap with benchmark questions and answers.

Normalised benchmark items are indexed in an Aho-Corasick automaton. Each document is normalised
and scanned once, map-side, and matches are mapped back to offsets in the original text.

Items longer than the window are indexed as non-overlapping seeds of half a window, so the automaton
stores each word once rather than once per n-gram. Every n-gram contains a complete seed, so no
match is missed. The few candidate n-grams around each seed match are then verified exactly.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    size,
    struct,
    try_element_at,
    when,
)

from jobloom.functions.basic import named_struct
from jobloom.functions.text import digest
from jobloom.llm.blocks import BlockFunction, whole_text, with_computed_columns
from jobloom.llm.words import PUNCTUATION_SPLIT_TABLE
from jobloom.operators.shaping import union_by_name
from jobloom.sources.scratch import materialize_as_parquet

# A task uses about 100 bytes of memory per byte of benchmark text.
BYTES_PER_AUTOMATON = 4 << 20

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_PASSAGE_TYPE = "struct<first_word: int, end_word: int, start: int, end: int>"


class _Matcher(NamedTuple):
    """``automaton`` maps seeds to (length, n-gram lengths); ``owners`` maps n-grams to item ids."""

    automaton: ahocorasick.Automaton
    owners: dict[str, list]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    percent: int = 5,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Add ``n_words``, ``passages``, ``item_ids``, ``n_hit`` and ``contaminated`` to ``docs``.

    Text is split into words on non-alphanumeric ASCII characters, and A-Z is lowercased. Each of
    an item's ``fields``, such as its question and answer, contributes all its n-grams of
    ``window`` words, or a single n-gram if it is shorter. A document word counts as a hit if it
    falls inside a matching n-gram. ``passages`` holds the contiguous spans of hits, both as word
    indices and as code point offsets in the original text (zero-based, end-exclusive).
    ``item_ids`` is sorted. A document is contaminated if it has hits and they make up at least
    ``percent`` percent of its words.

    Null and empty texts have no words. Items with no words or a null id never match, and duplicate
    items count once. A benchmark larger than ``bytes_per_automaton`` is split into shards, each of
    which costs one more pass over the documents. Sharding does not affect the result.
    """
    id_type = benchmark.select("item_id").dtypes[0][1]
    schema = (
        f"n_words bigint, passages array<{_PASSAGE_TYPE}>, item_ids array<{id_type}>"
    )
    shards = _split_benchmark(benchmark, fields, bytes_per_automaton)
    scanned_df = _scan_documents(docs, next(shards), window, schema)
    if hit_dfs := [
        _hits_by_text(_scan_documents(docs, shard, window, schema)) for shard in shards
    ]:
        scanned_df = _merge_hits(scanned_df, union_by_name(hit_dfs))

    zero = lit(0).cast("bigint")
    n_hit = aggregate(
        "passages", zero, lambda acc, passage: acc + _passage_length(passage)
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= percent * col("n_words")
    )
    return scanned_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    nested_df = docs.select("text", struct("*").alias("row"))
    flagged_df = find_contamination(nested_df, benchmark, **options)
    return flagged_df.filter("not contaminated").select("row.*")


def _split_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[list]:
    """Yield shards of (id, text) pairs up to ``max_bytes``. An oversized item is its own shard."""
    items_df = benchmark.select("item_id", explode(array(*map(whole_text, fields))))
    shard, shard_bytes = [], 0
    for item_id, text in items_df.dropna().toLocalIterator():
        item_bytes = len(text.encode()) + 1
        if shard and shard_bytes + item_bytes > max_bytes:
            yield shard
            shard, shard_bytes = [], 0
        shard.append((item_id, text))
        shard_bytes += item_bytes
    yield shard


def _scan_documents(
    docs: DataFrame, items: list, window: int, schema: str
) -> DataFrame:
    items_bc = docs.sparkSession.sparkContext.broadcast(items)

    def init_scanner() -> BlockFunction:
        matcher = _build_matcher(items_bc.value, window)

        def scan_block(texts: pa.Array) -> Iterable[Sequence]:
            encoded = texts.cast(pa.binary()).to_pylist()
            return zip(*(_find_matches(matcher, text) for text in encoded), strict=True)

        return scan_block

    return with_computed_columns(docs, whole_text("text"), schema, init_scanner)


def _hits_by_text(scanned_df: DataFrame) -> DataFrame:
    keyed_df = scanned_df.select(
        digest(col("text")).alias("digest"), "passages", "item_ids"
    )
    # Explode instead of filtering, since a filter would make Spark scan the texts twice.
    hits_df = keyed_df.select(inline(when(size("item_ids") > 0, array(struct("*")))))
    return materialize_as_parquet(hits_df.distinct(), "benchmark-hits")


def _merge_hits(scanned_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Merge the scan results for one benchmark shard with the hits from the remaining shards."""
    aggs = (
        flatten(collect_list(name)).alias(name) for name in ("passages", "item_ids")
    )
    all_ids = array_sort(array_union("row.item_ids", "item_ids"))
    all_passages = _joined(concat("row.passages", "passages"))
    merged = (
        col("row").withField("item_ids", all_ids).withField("passages", all_passages)
    )
    return (
        scanned_df.select(digest(col("text")).alias("digest"), struct("*").alias("row"))
        .join(
            materialize_as_parquet(
                hits_df.groupBy("digest").agg(*aggs), "benchmark-hits"
            ),
            "digest",
            "left",
        )
        .select(
            when(col("item_ids").isNull(), col("row")).otherwise(merged).alias("row")
        )
        .select("row.*")
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(PUNCTUATION_SPLIT_TABLE).split()


def _to_padded_text(words: list[bytes]) -> str:
    """Join words as Latin-1 (one character per byte), space-padded so only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_matcher(items: list, window: int) -> _Matcher:
    item_ids_by_ngram = defaultdict(list)
    ngram_lengths = defaultdict(set)
    for item_id, text in items:
        if words := _split_words(text.encode()):
            length = min(len(words), window)
            for start in range(len(words) - length + 1):
                item_ids_by_ngram[
                    _to_padded_text(words[start : start + length])
                ].append(item_id)
            seed_length = length if length == len(words) else (window + 1) // 2
            for start in range(0, len(words) - seed_length + 1, seed_length):
                ngram_lengths[_to_padded_text(words[start : start + seed_length])].add(
                    length
                )
    automaton = ahocorasick.Automaton()
    for seed, lengths in ngram_lengths.items():
        automaton.add_word(seed, (seed.count(" ") - 1, tuple(lengths)))
    automaton.make_automaton()
    return _Matcher(automaton, item_ids_by_ngram)


def _find_matches(matcher: _Matcher, text: bytes) -> tuple[int, list, list]:
    """Return the word count, matching passages and matching benchmark item ids for a text."""
    words = _split_words(text)
    padded_text = _to_padded_text(words)
    seed_matches = list(matcher.automaton.iter(padded_text)) if matcher.owners else []
    if not seed_matches:
        return len(words), [], []

    space_offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
    candidates = set()
    for last_space, (seed_length, ngram_lengths) in seed_matches:
        end = bisect_left(space_offsets, last_space)
        for length in ngram_lengths:
            starts = range(
                max(end - length, 0), min(end - seed_length, len(words) - length) + 1
            )
            candidates.update((start, start + length) for start in starts)

    intervals, ngrams = [], set()
    for start, end in sorted(candidates):
        if (
            ngram := padded_text[space_offsets[start] : space_offsets[end] + 1]
        ) in matcher.owners:
            ngrams.add(ngram)
            if intervals and start <= intervals[-1][1]:
                intervals[-1][1] = max(intervals[-1][1], end)
            else:
                intervals.append([start, end])

    spans = [word.span() for word in _WORD.finditer(text.decode())] if ngrams else []
    passages = [
        (start, end, spans[start][0], spans[end - 1][1]) for start, end in intervals
    ]
    return (
        len(words),
        passages,
        sorted(set().union(*(matcher.owners[ngram] for ngram in ngrams))),
    )


def _passage_length(passage: Column) -> Column:
    return passage["end_word"] - passage["first_word"]


def _joined(passages: Column) -> Column:
    """Sort passages and merge those that overlap or are adjacent."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = named_struct(
            first_word=last["first_word"],
            end_word=greatest(last["end_word"], passage["end_word"]),
            start=last["start"],
            end=greatest(last["end"], passage["end"]),
        )
        merged_acc = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        should_merge = passage["first_word"] <= last["end_word"]
        return when(should_merge, merged_acc).otherwise(array_append(acc, passage))

    return aggregate(
        array_sort(passages), array().cast(f"array<{_PASSAGE_TYPE}>"), merge_passage
    )
