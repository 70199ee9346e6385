"""Streaming job that routes incoming model replies to accepted and rejected partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from jobloom.operators.replies import validate_replies
from jobloom.sources.schemas import MODEL_REPLIES
from jobloom.sources.store import Store
from jobloom.streaming.runner import TRIGGER_ONCE, Pace, Stream


def stream_reply_routing(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = TRIGGER_ONCE,
) -> DataFrame:
    """Deduplicate and validate incoming replies, and store each as accepted or rejected.

    Replies are written to the ``route=accepted`` and ``route=rejected`` partitions of
    ``routed_replies`` in the store, with their text and their answer or rejection cause. Returns
    the accepted and rejected counts for each posting.
    """
    store = Store(spark, data_dir, store_dir)
    stream = Stream(store, "reply_routing", pace)
    output_path = f"{store.root}/routed_replies"
    route = when(col("cause").isNull(), "accepted").otherwise("rejected")
    deduplicated = stream.read(MODEL_REPLIES).dropDuplicates(list(MODEL_REPLIES.key))
    routed = validate_replies(deduplicated).withColumn("route", route)
    stream.run(
        routed.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", output_path)
    )

    latest = F.max(struct("replied_at", "reply_id", "cause"))
    return (
        spark.read.schema(routed.schema)
        .parquet(output_path)
        .groupBy("id")
        .agg(
            *(
                count_if(col("route") == name).alias(name)
                for name in ("accepted", "rejected")
            ),
            latest.reply_id.alias("last_reply_id"),
            latest.cause.alias("last_cause"),
        )
    )
