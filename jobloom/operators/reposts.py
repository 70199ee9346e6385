"""Near-duplicate detection for adverts that an employer reposted with small edits.

MinHash LSH groups an employer's similar texts into buckets. A repost needs only one earlier
match, so only the first few members of a bucket (its head) are compared pairwise, and the rest
are compared with the earliest member. This handles even huge near-duplicate groups in linear time.
Texts outside the head that remain unmatched get an exact search of their bucket using prefix
filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection",
2008), which ignores the boilerplate that inflated the bucket and stops at the first match. Every
reported pair is verified against the full texts.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    asc_nulls_first,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from jobloom.functions.basic import named_struct
from jobloom.functions.postings import (
    discovery_sort_key,
    is_hydrated,
    is_known,
    text_digest,
)
from jobloom.functions.similarity import jaccard_similarity, shingle_sketch
from jobloom.operators.ordering import with_running_totals
from jobloom.operators.shaping import union_by_name, with_computed
from jobloom.operators.skew import salted_join, with_group_facts
from jobloom.sources.scratch import COMPRESSION, materialize, materialize_as_parquet
from jobloom.sources.selection import bloom_prefilter, select_rows

MIN_SIMILARITY = 0.8
# Number of earliest members per bucket to compare pairwise. A bucket with a full head is large.
BUCKET_HEAD_SIZE = 8
FIRST_WAVE_CANDIDATES = 2
WAVE_GROWTH = 4

_PAIR_KEY = ("id", "repost_of")
_INDEX_KEY = ("bucket", "shingle", "in_core")


def find_edited_reposts(postings: DataFrame) -> DataFrame:
    """Return each repost's ``id``, ``company``, earlier match (``repost_of``) and ``similarity``.

    There are no false positives. The false negative rate right at the threshold is 1.2%.
    """
    adverts = materialize_as_parquet(
        _deduplicate_adverts(postings), "adverts", COMPRESSION
    )
    members = adverts.withColumn("band", explode("bands")).select(
        discovery_sort_key().alias("member"),
        xxhash64("company", "band").alias("bucket"),
    )
    # Find multi-member buckets from their hashes alone, so ids are shuffled only for those buckets.
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    bucket_heads = materialize(_bucket_fronts(bloom_prefilter(members, shared_buckets)))
    large_buckets = bucket_heads.filter(F.size("front") == BUCKET_HEAD_SIZE).select(
        "bucket",
        array_min("front").alias("earlier"),
        array_max("front").alias("last_in_front"),
    )
    head_pairs = bucket_heads.withColumn("member", explode("front"))
    head_pairs = head_pairs.select("member", explode("front").alias("earlier"))
    large_bucket_rows = bloom_prefilter(members, large_buckets.select("bucket"))
    large_bucket_rows = materialize(
        salted_join(large_bucket_rows, large_buckets, ["bucket"], "inner", ["member"])
    )

    matches = materialize(
        _verify_candidates(union_by_name([head_pairs, large_bucket_rows]), adverts)
    )
    unmatched = (
        large_bucket_rows.filter(col("member") > col("last_in_front"))
        .select("bucket", "member.id")
        .join(matches, "id", "left_anti")
    )
    unmatched = materialize(unmatched)
    return union_by_name(
        [matches, *_search_large_buckets(unmatched, large_bucket_rows, adverts)]
    )


def _deduplicate_adverts(postings: DataFrame) -> DataFrame:
    """Keep the earliest posting per known company and text, and add its LSH ``bands``."""
    row_num = row_number().over(
        Window.partitionBy("company", "digest").orderBy("scraped_at", "id")
    )

    def keep_earliest(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("digest", text_digest())
            .withColumn("turn", row_num)
            .filter("turn = 1")
        )

    eligible = postings.filter(is_hydrated() & is_known("company"))
    adverts = select_rows(
        eligible.select("id", "company", "scraped_at", "body_text"), keep_earliest
    )
    return adverts.chosen().withColumn("bands", shingle_sketch(col("body_text")).bands)


def _compute_shingles(adverts: DataFrame, ids: DataFrame) -> DataFrame:
    """Compute distinct ``shingles`` for ``ids``. They are larger than the text, so are not stored."""
    selected = bloom_prefilter(adverts, ids).join(ids.distinct(), "id", "left_semi")
    shingles = array_distinct(shingle_sketch(col("body_text")).shingles)
    return selected.select("id", "company", shingles.alias("shingles"))


def _bucket_fronts(members: DataFrame) -> DataFrame:
    """Collect the head of each multi-member bucket. Each task shuffles only its earliest members."""
    row_num = row_number().over(Window.partitionBy("bucket").orderBy("member"))
    return (
        members.withColumn("seat", row_num)
        .filter(col("seat") <= BUCKET_HEAD_SIZE)
        .groupBy("bucket")
        .agg(collect_list("member").alias("front"))
        .filter(F.size("front") > 1)
    )


def _search_large_buckets(
    unmatched: DataFrame, large_bucket_rows: DataFrame, adverts: DataFrame
) -> Iterator[DataFrame]:
    """Yield matches for the unmatched texts, checking candidates in exponentially growing batches.

    The search for a text ends once it has a match or all its earlier index entries are checked.
    """
    if unmatched.isEmpty():
        return
    index, probes = _build_inverted_index(unmatched, large_bucket_rows, adverts)
    start, stop = 0, FIRST_WAVE_CANDIDATES
    while not probes.isEmpty():
        batch = index.filter(col("seat").between(start + 1, stop))
        matches = materialize(
            _verify_candidates(salted_join(probes, batch, _INDEX_KEY, "inner"), adverts)
        )
        yield matches
        probes = materialize(
            probes.filter(col("ahead") > stop).join(matches, "id", "anti")
        )
        start, stop = stop, stop * WAVE_GROWTH


def _build_inverted_index(
    unmatched: DataFrame, large_bucket_rows: DataFrame, adverts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a per-bucket inverted index of prefix shingles, and the probes for unmatched texts.

    A probe with its shingle in the core prefix (``in_core``) scans all texts indexed under that
    shingle. Other probes scan only the texts that have it in their core prefix.
    """
    pending_buckets = unmatched.select("bucket").distinct()
    candidates = materialize(
        salted_join(
            large_bucket_rows, pending_buckets, ["bucket"], "left_semi", ["member"]
        )
        .select("bucket", "member", "member.id")
        .join(unmatched.withColumn("searches", lit(True)), ["bucket", "id"], "left")
    )
    entries = candidates.join(
        _select_prefix_shingles(_compute_shingles(adverts, candidates.select("id"))),
        "id",
    )
    in_core = col("in_core")
    rank = col("seat")
    core_rank = col("core_seat")
    increments = {"seat": lit(1), "core_seat": in_core.cast("int")}
    ranked = materialize(
        with_running_totals(entries, increments, ["member"], ["bucket", "shingle"])
    )

    index_positions = array(
        named_struct(in_core=True, seat=rank),
        named_struct(in_core=False, seat=when(in_core, core_rank)),
    )
    index = ranked.select(
        "bucket", "shingle", col("member").alias("earlier"), inline(index_positions)
    )
    probes = ranked.withColumn("ahead", when(in_core, rank - 1).otherwise(core_rank))
    probes = probes.filter(col("searches") & (col("ahead") > 0))
    return index, materialize(probes.select(*_INDEX_KEY, "member", "id", "ahead"))


def _select_prefix_shingles(adverts: DataFrame) -> DataFrame:
    """Select each text's prefix: enough of its rarest shingles to overlap with any similar text.

    In the shorter text of a pair, the shared shingle lies in the smaller core prefix (``in_core``).
    """
    size = F.size("shingles").alias("size")
    shingle = explode("shingles").alias("shingle")
    exploded = (
        materialize(adverts)
        .select("id", size, "shingles")
        .select("id", "size", shingle)
    )
    # A shingle unique to one text counts towards the prefix length, but need not be indexed.
    doc_frequency = when(count("*") > 1, count("*")).alias("shared_by")
    rarest_first = Window.partitionBy("id").orderBy(
        asc_nulls_first("shared_by"), "shingle"
    )

    def is_in_prefix(min_overlap: float) -> Column:
        return col("position") <= ceil(col("size") * (1 - min_overlap)) + 1

    core_overlap = 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    return (
        with_group_facts(exploded, ["shingle"], doc_frequency)
        .withColumn("position", row_number().over(rarest_first))
        .filter(is_in_prefix(MIN_SIMILARITY) & col("shared_by").isNotNull())
        .select("id", "shingle", is_in_prefix(core_overlap).alias("in_core"))
    )


def _verify_candidates(candidates: DataFrame, adverts: DataFrame) -> DataFrame:
    """Return the best ``earlier`` match for each ``member``, if it meets the Jaccard threshold."""
    ordered = candidates.filter(col("earlier") < col("member"))
    pairs = materialize(
        ordered.select("member.id", "earlier.id").toDF(*_PAIR_KEY).distinct()
    )
    # Either id of a pair may be a hot key, so fetch both texts with a single salted join.
    sides = pairs.withColumn("side", explode(array(*_PAIR_KEY)))
    shingles = _compute_shingles(
        adverts, sides.select("side").toDF("id")
    ).withColumnRenamed("id", "side")
    shingle_sets = col("both")
    return (
        salted_join(sides, shingles, ["side"], "inner", _PAIR_KEY)
        .groupBy(*_PAIR_KEY, "company")
        .agg(collect_list("shingles").alias("both"))
        .filter(F.size(shingle_sets) == 2)
        .transform(
            with_computed,
            similarity=jaccard_similarity(shingle_sets[0], shingle_sets[1]),
        )
        .filter(col("similarity") >= MIN_SIMILARITY)
        .groupBy("id", "company")
        .agg(F.max(struct("similarity", "repost_of")).alias("best"))
        .select("id", "company", "best.repost_of", "best.similarity")
    )
