"""Detect duplicate postings by content, title or URL, and measure their effect on metrics."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from jobloom.functions.basic import is_true, percent, named_struct
from jobloom.functions.postings import (
    canonical_url,
    stored_content_hash,
    discovery_sort_key,
    normalized_title,
    is_hydrated,
    is_known,
    title_key,
)
from jobloom.functions.text import digest
from jobloom.operators.components import connected_components
from jobloom.operators.market import top_skills
from jobloom.operators.shaping import with_membership
from jobloom.operators.skew import salted_join, with_group_facts
from jobloom.sources.scratch import materialize

DEDUP_KEYS = ("content", "title")
DEDUP_POLICIES = ("first_seen", "prefer_finnish")


def title_duplicates(postings: DataFrame) -> DataFrame:
    """Map hydrated postings with a duplicate title to the first in their group by title and id."""
    keyed = postings.filter(is_hydrated()).select(
        "id", "title", title_key().alias("key")
    )
    duplicate_of = when(count("*") > 1, F.min(struct("title", "id")).id).alias(
        "duplicate_of"
    )
    grouped = with_group_facts(materialize(keyed), ["key"], duplicate_of)
    return grouped.filter(col("id") != col("duplicate_of")).drop("key")


def dedupe_postings(postings: DataFrame, records: DataFrame) -> DataFrame:
    """Return each group's survivor and size for every combination of dedup key and policy."""
    survivors = array(
        *(named_struct(policy=policy, id=col(policy).id) for policy in DEDUP_POLICIES)
    )
    return _select_survivors(postings, records).select(
        "dedup_key", inline(survivors), "group_size"
    )


def find_duplicate_postings(
    postings: DataFrame, records: DataFrame, dedup_key: str, policy: str
) -> DataFrame:
    """Return each duplicate's ``id`` and ``survivor_id`` for the given dedup key and policy."""
    if dedup_key not in DEDUP_KEYS or policy not in DEDUP_POLICIES:
        raise ValueError(
            f"Choose a key of {DEDUP_KEYS} and a policy of {DEDUP_POLICIES}."
        )
    keyed = (
        _build_dedup_keys(postings)
        .select("id", "scraped_at", dedup_key)
        .dropna(subset=dedup_key)
    )
    is_preferred = col("finnish_language_required") & lit(policy == "prefer_finnish")
    members = materialize(
        with_membership(keyed, preferred=records.filter(is_preferred))
    )
    first_id = F.min(struct(~col("preferred"), "scraped_at", "id")).id
    survivor_id = when(count("*") > 1, first_id).alias("survivor_id")
    grouped = with_group_facts(members, [dedup_key], survivor_id)
    return grouped.filter(col("id") != col("survivor_id")).select("id", "survivor_id")


def dedup_sensitivity(postings: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the share of jobs requiring Finnish per dedup strategy and without deduplication."""

    def build_summary_row(
        label: str, policy: str, dedup_key: str, **metrics: Column
    ) -> Column:
        sums = {
            column: zeroifnull(
                F.sum(when(col("dedup_key") == dedup_key, metric.cast("bigint")))
            )
            for column, metric in metrics.items()
        }
        return named_struct(dedup_key=label, policy=policy, **sums)

    strategy_rows = [
        build_summary_row(
            key,
            policy,
            dedup_key=key,
            postings=lit(1),
            extracted=col(policy).extracted,
            finnish_required=col(policy).finnish,
        )
        for key in DEDUP_KEYS
        for policy in DEDUP_POLICIES
    ]
    # Any dedup key works for the baseline, since its groups contain every posting exactly once.
    baseline_row = build_summary_row(
        "none",
        "keep_all",
        dedup_key=DEDUP_KEYS[0],
        postings=col("group_size"),
        extracted=col("extracted"),
        finnish_required=col("finnish"),
    )
    return (
        _select_survivors(postings, records)
        .agg(array(*strategy_rows, baseline_row).alias("rows"))
        .select(inline("rows"))
        .withColumn("finnish_pct", percent(col("finnish_required"), col("extracted")))
    )


def duplicate_method_agreement(postings: DataFrame) -> DataFrame:
    """Cross-tabulate hydrated postings by duplicate content and duplicate title.

    Only postings that are unique under a key are tracked individually; the rest are counted by
    subtraction. This avoids joining large groups back to their members.
    """
    groups = _group_by_dedup_keys(_build_dedup_keys(postings)).agg(
        count("*").alias("size"), F.min("id").alias("id")
    )
    is_content_key = col("dedup_key") == "content"
    is_singleton = col("size") == 1
    flags = groups.groupBy("id").agg(
        F.sum(when(is_content_key, col("size"))).alias("postings"),
        bool_or(is_singleton & is_content_key).alias("own_content"),
        bool_or(is_singleton & ~is_content_key).alias("own_title"),
    )
    has_unique_content = col("own_content")
    has_unique_title = col("own_title")
    total = zeroifnull(F.sum("postings"))
    cells = {
        (False, False): count_if(has_unique_content & has_unique_title),
        (False, True): count_if(has_unique_content & ~has_unique_title),
        (True, False): count_if(~has_unique_content & has_unique_title),
        (True, True): total - count_if(has_unique_content | has_unique_title),
    }
    rows = (
        named_struct(
            same_content=same_content, same_title=same_title, n=n, pct=percent(n, total)
        )
        for (same_content, same_title), n in cells.items()
    )
    return flags.agg(array(*rows).alias("rows")).select(inline("rows"))


def unique_skill_demand(
    postings: DataFrame, records: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top skills after deduplicating by content, with their raw counts and shares."""
    content_hashes = postings.select(
        "id", "scraped_at", stored_content_hash().alias("content")
    )
    deduplicated = (
        records.select("id", "skills")
        .join(content_hashes, "id", "left")
        .groupBy("content", _null_key_discriminator(col("content")))
        .agg(min_by("skills", discovery_sort_key()).alias("skills"))
    )
    unique_counts = top_skills(deduplicated, limit).withColumnsRenamed(
        {"n": "unique_n", "pct": "unique_pct"}
    )
    raw_counts = (
        records.select(explode("skills").alias("skill")).groupBy("skill").count()
    )
    raw_pct = percent(col("count"), records.agg(count("skills")).scalar(), decimals=2)
    return raw_counts.join(unique_counts, "skill").select(
        *unique_counts.columns, col("count").alias("raw_n"), raw_pct.alias("raw_pct")
    )


def bilingual_posting_groups(postings: DataFrame, records: DataFrame) -> DataFrame:
    """Find company/title groups posted in both languages, flagging Finnish requirement conflicts."""
    is_english = col("is_english")
    requires_finnish = col("finnish_language_required")
    jobs = postings.filter(is_hydrated() & is_known("company"))
    return (
        jobs.select("id", "company", title_key().alias("title_key"))
        .dropna()
        .join(records.filter(is_english.isNotNull()), "id")
        .groupBy("company", "title_key")
        .agg(
            count_if(is_english).alias("english"),
            count_if(~is_english).alias("other"),
            count_if(is_english & requires_finnish).alias("english_required"),
            count_if(~is_english & requires_finnish).alias("other_required"),
            is_true(F.max(requires_finnish) != F.min(requires_finnish)).alias(
                "conflict"
            ),
        )
        .filter((col("english") > 0) & (col("other") > 0))
    )


def find_duplicate_clusters(postings: DataFrame) -> DataFrame:
    """Return each posting with the smallest id and size of its transitive duplicate cluster.

    Postings match on stored content hash, on URL ignoring the favourites suffix, or on company
    and title. Each match group is represented by its smallest id, and the graph is built from
    those ids only, so a group of a million duplicates is a single node.
    """
    job_key = concat_ws(":", length("company"), "company", normalized_title())
    match_keys = {
        "text": stored_content_hash(),
        "address": canonical_url(col("url")),
        "job": when(is_known("company") & is_known("title"), job_key),
    }
    hashed_keys = array(
        *(digest(concat(lit(kind), value)) for kind, value in match_keys.items())
    )
    members = postings.select("id", explode(hashed_keys).alias("link")).dropna()
    representative_id = when(count("*") > 1, F.min("id")).alias("leader")
    posting_nodes = materialize(
        with_group_facts(members, ["link"], representative_id)
        .groupBy("id")
        .agg(
            coalesce(F.min("leader"), "id").alias("node"),
            collect_set("leader").alias("all"),
        )
    )
    edges = posting_nodes.select(col("node").alias("a"), explode("all").alias("b"))
    roots = connected_components(edges)

    nodes = (
        posting_nodes.groupBy("node")
        .agg(count("*").alias("size"))
        .join(roots, "node", "left")
    )
    clusters = with_group_facts(
        materialize(nodes.withColumn("root", coalesce("root", "node"))),
        ["root"],
        F.min("node").alias("cluster_id"),
        F.sum("size").alias("cluster_size"),
        identity=["node"],
    )
    return salted_join(posting_nodes, clusters, ["node"]).select(
        "id", "cluster_id", "cluster_size"
    )


def _build_dedup_keys(postings: DataFrame) -> DataFrame:
    keys = (stored_content_hash().alias("content"), title_key().alias("title"))
    return postings.filter(is_hydrated()).select("id", "scraped_at", *keys)


def _null_key_discriminator(key: Column) -> Column:
    """Return the id where ``key`` is null, so postings with null keys are not grouped together."""
    return when(key.isNull(), col("id"))


def _group_by_dedup_keys(keyed: DataFrame) -> GroupedData:
    keys = array(*(named_struct(dedup_key=name, key=col(name)) for name in DEDUP_KEYS))
    return keyed.select("*", inline(keys)).groupBy(
        "dedup_key", "key", _null_key_discriminator(col("key"))
    )


def _select_survivors(postings: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per group with its counts and its survivor under each policy."""
    flags = records.select(
        "id", is_true(col("finnish_language_required")).alias("flag")
    )
    is_extracted = col("flag").isNotNull()
    requires_finnish = is_true(col("flag"))
    posting = struct(
        "scraped_at",
        "id",
        is_extracted.alias("extracted"),
        requires_finnish.alias("finnish"),
    )
    return _group_by_dedup_keys(
        _build_dedup_keys(postings).join(flags, "id", "left")
    ).agg(
        count("*").alias("group_size"),
        count_if(is_extracted).alias("extracted"),
        count_if(requires_finnish).alias("finnish"),
        F.min(posting).alias("first_seen"),
        coalesce(F.min(when(requires_finnish, posting)), F.min(posting)).alias(
            "prefer_finnish"
        ),
    )
