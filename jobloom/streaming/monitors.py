"""Streaming jobs that maintain metrics and alerts while crawls and extractions are running."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count_if,
    explode,
    inline,
    shiftright,
    when,
)

from jobloom.functions.basic import is_true, named_struct
from jobloom.functions.postings import has_status
from jobloom.operators import crawl_health
from jobloom.operators.pages import classify_fetches
from jobloom.operators.shaping import union_by_name
from jobloom.operators.updates import is_valid_change
from jobloom.sources.schemas import FETCH_LOG, POSTINGS, RECORDS, STATUS_CHANGES, Table
from jobloom.sources.scratch import materialize, materialize_as_parquet
from jobloom.sources.store import ADDED, Store
from jobloom.sources.tables import scan
from jobloom.streaming.runner import TRIGGER_ONCE, Pace, Stream, repartition_small_batch
from jobloom.vocabulary import STATUSES, BoardConfig

STATUS_COUNTS = Table(
    "status_counts",
    "extraction_status string, stored bigint, entered bigint, departed bigint, n bigint",
    key=("extraction_status",),
)
FETCH_HEALTH = Table(
    "fetch_health",
    "hour_start timestamp_ntz, attempts bigint, served bigint, blocked bigint, throttled bigint, "
    "no_response bigint, other bigint",
    key=("hour_start",),
)
TERM_DEMAND = Table(
    "term_demand",
    "kind string, term string, mentions bigint, records bigint, first_seen timestamp_ntz, "
    "last_seen timestamp_ntz",
    key=("kind", "term"),
)
BLOCK_ALERTS = Table(
    "block_alerts",
    "crawl_id bigint, first_seq bigint, alert_seq bigint, alert_at timestamp_ntz, failures bigint",
    key=("crawl_id", "first_seq"),
)
# Append-only log of fetch attempts that affect a streak, used to recompute streaks on late data.
STREAK_EVENTS = Table(
    "streak_events",
    "crawl_id bigint, seq bigint, ts timestamp_ntz, outcome string",
    FETCH_LOG.key,
)
# The log's partitions (2 ** SPAN_BITS ``seq`` values each), with their first and last streak ends.
SPAN_BITS = 16
STREAK_SPANS = Table(
    "streak_spans",
    "crawl_id bigint, span bigint, first_end bigint, last_end bigint",
    key=("crawl_id", "span"),
)


def stream_progress(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = TRIGGER_ONCE,
) -> DataFrame:
    """Maintain work queue counts in the ``status_counts`` table without rescanning the queue.

    Baseline counts come from the postings in the data directory. Each status change is then
    applied exactly once.
    """
    store = Store(spark, data_dir, store_dir)
    stream = Stream(store, "progress", pace)
    count_exprs = (
        named_struct(extraction_status=s, stored=count_if(has_status(s)))
        for s in STATUSES
    )
    baseline = (
        store.feed(POSTINGS)
        .agg(array(*count_exprs).alias("rows"))
        .select(inline("rows"))
    )
    baseline = materialize(baseline)

    def apply_deltas(deltas: DataFrame) -> DataFrame:
        # Use a union: a join might skip partitions of the deltas, leaving their state uncommitted.
        sums = (F.sum(name).alias(name) for name in ("stored", "entered", "departed"))
        counts = (
            union_by_name([baseline, deltas])
            .groupBy("extraction_status")
            .agg(*sums)
            .fillna(0)
        )
        return counts.withColumn("n", col("stored") + col("entered") - col("departed"))

    def write_batch(deltas: DataFrame, _: int) -> None:
        store.refresh()
        store.commit(replace={STATUS_COUNTS: apply_deltas(deltas)})

    deltas = _compute_status_deltas(stream.read(STATUS_CHANGES))
    stream.run(deltas.writeStream.outputMode("complete").foreachBatch(write_batch))
    counts = store.read(STATUS_COUNTS)
    return (
        counts
        if store.has(STATUS_COUNTS)
        else apply_deltas(counts.select(deltas.columns))
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = TRIGGER_ONCE,
) -> DataFrame:
    """Maintain hourly fetch counts by response type in the ``fetch_health`` table.

    A rise in blocked or throttled fetches means that the crawl rate should be reduced.
    """
    stream = Stream(Store(spark, data_dir, store_dir), "fetch_health", pace)
    return stream.keep_current(
        FETCH_HEALTH, crawl_health.aggregate_hourly_health(stream.read(FETCH_LOG))
    )


def stream_skill_demand(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = TRIGGER_ONCE,
) -> DataFrame:
    """Incrementally aggregate skill and tool counts into the ``term_demand`` table.

    Tracks each term's mention count, record count, and first and last extraction times. Includes
    records from the data directory and those that jobs append to the store. Counts are not
    retracted when a record is later replaced or deleted.
    """
    store = Store(spark, data_dir, store_dir)

    def process_batch(stored: DataFrame, landed: DataFrame, commit: Callable) -> None:
        deltas = materialize_as_parquet(
            _aggregate_term_demand(stored.union(landed)), "demand"
        )
        existing = store.read(TERM_DEMAND).join(
            deltas, list(TERM_DEMAND.key), "left_semi"
        )
        commit(
            upsert={TERM_DEMAND: _merge_term_demand(union_by_name([existing, deltas]))}
        )

    Stream(store, "skill_demand", pace).follow(RECORDS, [ADDED], process_batch)
    return store.read(TERM_DEMAND)


def stream_block_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = TRIGGER_ONCE,
    threshold: int = crawl_health.BLOCK_THRESHOLD,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Maintain alerts for streaks of failed fetches long enough to suggest the crawler is blocked.

    A late-arriving row is ordered within its crawl and may extend, split or retract an alert. The
    attempt history is partitioned by crawl and ``seq`` span. Each batch reads only the partitions
    between the streak ends surrounding its rows, so its cost does not grow with the history.
    """
    store = Store(spark, data_dir, store_dir)
    stream = Stream(store, "block_alerts", pace)
    history_path = f"{store.root}/{STREAK_EVENTS.name}"

    def process_batch(fetches: DataFrame, commit: Callable) -> None:
        outcomes = classify_fetches(repartition_small_batch(fetches), board)
        new_events = materialize(crawl_health.streak_events(outcomes))
        ranges = materialize_as_parquet(
            _find_affected_ranges(new_events, store.read(STREAK_SPANS)), "stretches"
        )
        spans = store.read(STREAK_SPANS).join(ranges, "crawl_id")
        spans = spans.filter(col("span").between(_span("since"), _span("until")))
        partitions = spans.select(_partition_key(col("span"))).collect()
        paths = [f"{history_path}/part={partition}" for (partition,) in partitions]
        events = materialize(
            scan(spark, STREAK_EVENTS.schema, paths).union(new_events).distinct()
        )

        def is_in_range(seq: str) -> Column:
            return (col(seq) >= col("since")) & (col(seq) < col("until"))

        affected_events = (
            events.join(ranges, "crawl_id")
            .filter(is_in_range("seq"))
            .select(events.columns)
        )
        alerts = store.read(BLOCK_ALERTS)
        unaffected_alerts = alerts.join(ranges, "crawl_id", "left").filter(
            ~is_true(is_in_range("first_seq"))
        )
        # Attempts are immutable and deduplicated on read, so a retried batch can append them again.
        partitioned = new_events.withColumn(
            "part", _partition_key(_span("seq"))
        ).repartition("part")
        partitioned.write.partitionBy("part").mode("append").parquet(history_path)
        updated_alerts = union_by_name(
            [unaffected_alerts, crawl_health.block_alerts(affected_events, threshold)]
        )
        commit(
            replace={BLOCK_ALERTS: updated_alerts},
            upsert={STREAK_SPANS: _aggregate_spans(events)},
        )

    stream.apply_batches(stream.read(FETCH_LOG), process_batch)
    return store.read(BLOCK_ALERTS)


def _compute_status_deltas(changes: DataFrame) -> DataFrame:
    deltas = array(
        named_struct(extraction_status=col("new_status"), enters=True),
        named_struct(extraction_status=col("old_status"), enters=False),
    )
    return (
        changes.filter(is_valid_change())
        .select("change_id", "old_status", "new_status")
        .dropDuplicates(["change_id"])
        .select(inline(deltas))
        .filter(col("extraction_status").isin(*STATUSES))
        .groupBy("extraction_status")
        .agg(
            count_if("enters").alias("entered"),
            count_if(~col("enters")).alias("departed"),
        )
    )


def _aggregate_term_demand(records: DataFrame) -> DataFrame:
    # Count each array twice: as is for the mention count, and deduplicated for the record count.
    term_arrays = [
        named_struct(kind=kind, distinct=distinct, terms=terms)
        for kind, column in {"skill": "skills", "tool": "frameworks_tools"}.items()
        for distinct, terms in {
            False: col(column),
            True: array_distinct(column),
        }.items()
    ]
    return (
        records.select("extracted_at", inline(array(*term_arrays)))
        .withColumn("term", explode("terms"))
        .filter(col("term").isNotNull())
        .groupBy("kind", "term")
        .agg(
            count_if(~col("distinct")).alias("mentions"),
            count_if("distinct").alias("records"),
            F.min("extracted_at").alias("first_seen"),
            F.max("extracted_at").alias("last_seen"),
        )
    )


def _merge_term_demand(demand: DataFrame) -> DataFrame:
    agg_fns = {
        "mentions": F.sum,
        "records": F.sum,
        "first_seen": F.min,
        "last_seen": F.max,
    }
    return demand.groupBy(*TERM_DEMAND.key).agg(
        *(fn(c).alias(c) for c, fn in agg_fns.items())
    )


def _span(seq: str) -> Column:
    return shiftright(seq, SPAN_BITS)


def _partition_key(span: Column) -> Column:
    return concat_ws("_", "crawl_id", span)


def _aggregate_spans(events: DataFrame) -> DataFrame:
    end_seq = when(crawl_health.is_streak_end(), col("seq"))
    spans = events.groupBy("crawl_id", _span("seq").alias("span"))
    return spans.agg(
        F.min(end_seq).alias("first_end"), F.max(end_seq).alias("last_end")
    )


def _find_affected_ranges(new_events: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each crawl's ``seq`` range ``[since, until)`` where new events may change streaks."""
    bounds = new_events.groupBy("crawl_id").agg(
        F.min("seq").alias("low"), F.max("seq").alias("high")
    )
    streak_ends = spans.select(
        "crawl_id", explode(array("first_end", "last_end")).alias("end")
    )
    end_seq = col("end")
    return (
        bounds.join(streak_ends, "crawl_id", "left")
        .groupBy("crawl_id")
        .agg(
            F.max(when(end_seq < col("low"), end_seq).otherwise(-(2**63))).alias(
                "since"
            ),
            F.min(when(end_seq > col("high"), end_seq).otherwise(2**63 - 1)).alias(
                "until"
            ),
        )
    )
