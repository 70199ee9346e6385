"""Model inference for postings, using live calls or recorded replies."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema

from jobloom.functions.text import digest
from jobloom.operators.ordering import with_running_totals
from jobloom.operators.prompts import user_prompt, with_excerpts
from jobloom.operators.replies import (
    validate_replies,
    get_latest_replies,
    is_likely_valid,
)
from jobloom.operators.shaping import union_by_name
from jobloom.operators.skew import salted_join
from jobloom.sources.scratch import materialize
from jobloom.sources.selection import bloom_prefilter

# Model calls are slow even for small prompts, so size tasks by prompt count rather than bytes.
# This also limits how many calls are repeated when an executor is lost.
PROMPTS_PER_TASK = 2_000
MAX_TASKS = 200_000
WAVE_GROWTH = 64

_RESPONSE_SCHEMA = pa.schema(
    {"id": "string", "fingerprint": "string", "donates": "bool", "raw_output": "string"}
)

# Called once per task. The returned callable handles one prompt at a time and may raise.
ModelFactory = Callable[[], Callable[[str], str]]


class Model(Protocol):
    """Model interface required by an extraction run."""

    def replies(self, candidates: DataFrame, postings: DataFrame) -> DataFrame:
        """Return ``id`` and ``raw_output`` for at least the candidates that need inference.

        Candidates sharing a ``fingerprint`` are tried in discovery order until a reusable one
        (``donates`` is true) gets a valid reply. ``postings`` provides their body text.
        """


@dataclass(frozen=True)
class RecordedModel:
    """Replay the latest recorded reply for each posting instead of calling a model.

    Lookups are cheap, so replies for duplicates are fetched up front and used only if needed.
    """

    recording: DataFrame

    def replies(self, candidates: DataFrame, postings: DataFrame) -> DataFrame:
        ids = candidates.select("id")
        candidate_replies = bloom_prefilter(self.recording, ids).join(
            ids, "id", "left_semi"
        )
        return get_latest_replies(candidate_replies).select("id", "raw_output")


@dataclass(frozen=True)
class LiveModel:
    """Call a model from the executors, sending the full cleaned text unless ``max_chars`` is set.

    The first wave sends the first posting for each fingerprint. If that fails, its duplicates are
    tried sequentially until one succeeds. Waves grow exponentially, so the texts of a large group
    are only sent to a task if its calls keep failing.
    """

    make_model: ModelFactory
    calls_per_task: int = 1
    max_chars: int | None = None

    def replies(self, candidates: DataFrame, postings: DataFrame) -> DataFrame:
        reusable_flag = col("donates").cast("int")
        ranked = with_running_totals(
            candidates.select("id", "scraped_at", "fingerprint", "donates"),
            {"donors": reusable_flag},
            ["scraped_at", "id"],
            ["fingerprint"],
        ).select(
            "id",
            "fingerprint",
            "donates",
            (col("donors") - reusable_flag).alias("turn"),
        )
        excerpts = with_excerpts(
            ranked.join(postings.select("id", "body_text"), "id"), self.max_chars
        )
        pending = excerpts.select(
            *ranked.columns, user_prompt(col("excerpt")).alias("prompt")
        )
        pending = materialize(pending)

        waves = []
        while not waves or not pending.isEmpty():
            # Calls in the first wave are independent, so each posting forms its own group.
            eligible = pending.where(col("turn") < WAVE_GROWTH ** len(waves))
            eligible = eligible.withColumn(
                "line", col("fingerprint" if waves else "id")
            )
            wave = materialize(validate_replies(self._ask_in_turn(eligible)))
            waves.append(wave.select("id", "raw_output"))
            resolved = wave.where(col("donates") & col("cause").isNull()).select(
                "fingerprint"
            )
            unresolved = salted_join(
                pending, resolved.distinct(), ["fingerprint"], "anti"
            )
            pending = materialize(unresolved.join(wave, "id", "left_anti"))
        return union_by_name(waves)

    def _ask_in_turn(self, prompts: DataFrame) -> DataFrame:
        """Call the model in order within each ``line`` group until a reusable reply looks valid."""

        def infer_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with _open_model_client(self.make_model, self.calls_per_task) as (
                call_model,
                map_fn,
            ):

                def infer_group(group: list[dict]) -> list[dict]:
                    for num_calls, row in enumerate(group, start=1):
                        row["raw_output"] = call_model(row["prompt"])
                        if row["donates"] and is_likely_valid(row["raw_output"]):
                            resolved_keys.add(row["line"])
                            return group[:num_calls]
                    return group

                resolved_keys = set()
                for batch in batches:
                    groups = groupby(batch.to_pylist(), itemgetter("line"))
                    unresolved = [
                        list(rows) for key, rows in groups if key not in resolved_keys
                    ]
                    results = [
                        row for rows in map_fn(infer_group, unresolved) for row in rows
                    ]
                    yield pa.RecordBatch.from_pylist(results, _RESPONSE_SCHEMA)

        partitioned = prompts.repartition(_get_num_partitions(prompts), "line")
        partitioned = partitioned.sortWithinPartitions("line", "turn", "donates")
        return partitioned.mapInArrow(
            infer_partition, from_arrow_schema(_RESPONSE_SCHEMA)
        )


def infer(
    df: DataFrame, prompt_column: str, make_model: ModelFactory, calls_per_task: int = 1
) -> DataFrame:
    """Replace ``prompt_column`` with the model's trimmed ``reply``.

    Identical prompts share one call. A call that raises yields null without affecting other
    prompts. Replies are materialized, so using the result never calls the model again. ``df``
    must have an ``id`` column and is read more than once.
    """
    keyed = df.withColumn("_digest", digest(col(prompt_column)))
    prompts = keyed.select("_digest", prompt_column).dropDuplicates(["_digest"])
    num_partitions = _get_num_partitions(df)
    reply = _call_model_udf(col(prompt_column), make_model, calls_per_task).alias(
        "reply"
    )
    # A shuffle on the digest itself would merge with the previous one and have its tasks coalesced.
    replies = materialize(
        prompts.repartition(num_partitions, F.hash("_digest")).select("_digest", reply)
    )
    return salted_join(keyed.drop(prompt_column), replies, ["_digest"]).drop("_digest")


def _get_num_partitions(prompts: DataFrame) -> int:
    parallelism = prompts.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, min(prompts.count() // PROMPTS_PER_TASK, MAX_TASKS))


@contextmanager
def _open_model_client(
    make_model: ModelFactory, calls_per_task: int
) -> Iterator[tuple[Callable, Callable]]:
    """Yield a model wrapper that returns None on failure, and a ``map`` function to run it with."""
    model, errors = make_model(), []

    def call_model(prompt: str) -> str | None:
        try:
            return model(prompt).strip().encode(errors="replace").decode()
        except Exception as error:
            errors.append(repr(error))
            return None

    with ThreadPoolExecutor(calls_per_task) as pool:
        yield call_model, pool.map if calls_per_task > 1 else map
    if errors:
        logging.getLogger(__name__).warning(
            "%d model calls failed: %s", len(errors), errors[0]
        )


def _call_model_udf(
    prompt: Column, make_model: ModelFactory, calls_per_task: int
) -> Column:
    @arrow_udf("string")
    def infer_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _open_model_client(make_model, calls_per_task) as (call_model, map_fn):
            for prompts in batches:
                yield pa.array(map_fn(call_model, prompts.to_pylist()), prompts.type)

    return infer_batches.asNondeterministic()(prompt)
