"""Data quality checks on input feeds and topics, ahead of downstream analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignals.functions.lines import (
    has_user,
    is_late,
    first_validation_error,
    extract_payload_json,
)
from shopsignals.functions.payloads import FEEDS, payload_schema
from shopsignals.operators.messages import MESSAGE_ID_COLUMNS
from shopsignals.operators.parsing import (
    decode_json,
    infer_json_key_types,
    parse_lines,
    split_lines,
)
from shopsignals.sources.shop import Shop

# Maps each line validation status to its report column.
_VERDICT_COLUMNS = {
    "short_line": "short_lines",
    "bad_time": "bad_times",
    "bad_payload": "bad_payloads",
    "anonymous": "anonymous",
    "good": "good",
}
_JSON_TYPES = {"string": "string", "array": "array", "struct": "object"}
_PAYLOAD_OPENING, _PAYLOAD_CLOSING = " ~ <", ">`"


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, anonymous, valid, late and duplicate lines per feed and batch.

    The five validation status counts sum to ``lines``. A line is ``resent`` if the same text
    arrived earlier on its feed.
    """
    shop = Shop(spark, data_dir)
    batch_keys = ["feed", "batch_no"]
    status = F.coalesce(
        first_validation_error(), F.when(has_user(), "good").otherwise("anonymous")
    )
    status_counts = [
        F.count_if(F.col("verdict") == value).alias(column)
        for value, column in _VERDICT_COLUMNS.items()
    ]
    counts = (
        shop.requests()
        .withColumn("verdict", status)
        .groupBy(*batch_keys)
        .agg(
            F.count("*").alias("lines"),
            *status_counts,
            F.count_if(is_late()).alias("late"),
        )
    )
    # Deduplicate on hashes instead of full lines to reduce shuffle size.
    unique_counts = (
        shop.all_lines()
        .groupBy("feed", F.unhex(F.sha2("value", 256)))
        .agg(
            F.min(F.struct("received_at", "line_id", "batch_no"))["batch_no"].alias(
                "batch_no"
            )
        )
        .groupBy(*batch_keys)
        .agg(F.count("*").alias("originals"))
    )
    duplicate_count = F.col("lines") - F.coalesce("originals", F.lit(0))
    return (
        counts.join(unique_counts, batch_keys, "left")
        .withColumn("resent", duplicate_count)
        .drop("originals")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's observed top-level payload keys and JSON types with its schema.

    ``status`` is 'ok', 'other_type' or 'unknown'; the batch numbers show when a change began.
    """
    records = split_lines(Shop(spark, data_dir).all_lines())
    observed_fields = (
        infer_json_key_types(records, extract_payload_json(F.col("response_info")))
        .groupBy("feed", "field", "json_type")
        .agg(
            F.count("*").alias("lines"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
    )
    declared_type = _declared_json_type()
    is_expected = F.col("json_type").isin("null", declared_type)
    status = (
        F.when(declared_type.isNull(), "unknown")
        .when(is_expected, "ok")
        .otherwise("other_type")
    )
    return observed_fields.withColumn("status", status)


def _declared_json_type() -> Column:
    entries = [
        F.lit(text)
        for feed in FEEDS
        for field, spark_type in payload_schema(feed).items()
        for text in (f"{feed}.{field}", _JSON_TYPES[spark_type.partition("<")[0]])
    ]
    return F.try_element_at(F.create_map(*entries), F.concat_ws(".", "feed", "field"))


def recover_search_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse from raw text the search payloads that the standard parser loses or corrupts.

    The standard parser splits on every separator and strips every bracket, even inside a
    keyword. ``was_lost`` is true if it could not parse the payload at all.
    """
    value = F.col("value")
    fields = ("user_id", "client_args", "items")
    lines = Shop(spark, data_dir).lines("search")
    delimited_lines = lines.filter(
        value.endswith(_PAYLOAD_CLOSING) & value.contains(_PAYLOAD_OPENING)
    )
    start = F.instr(value, _PAYLOAD_OPENING) + len(_PAYLOAD_OPENING)
    raw_payload = value.substr(
        start, F.length(value) - len(_PAYLOAD_CLOSING) - start + 1
    )
    # Only the few lines whose raw and extracted payloads differ need JSON parsing.
    payload_differs = ~raw_payload.eqNullSafe(
        extract_payload_json(F.col("response_info"))
    )
    candidates = (
        split_lines(delimited_lines).filter(payload_differs).select("line_id", "value")
    )

    parsed_fields = F.struct("user_id", "client_args.keyword", "items")
    standard_parsed = parse_lines(candidates, "search", fields).select(
        "line_id",
        "value",
        parsed_fields.alias("standard"),
        (~F.col("readable")).alias("was_lost"),
    )
    return (
        decode_json(standard_parsed, raw_payload, payload_schema("search", fields))
        .filter(F.col("readable") & (parsed_fields != F.col("standard")))
        .select("line_id", "user_id", "client_args.keyword", "items", "was_lost")
    )


def topic_offset_audit(
    spark: SparkSession, data_dir: str, *, block_offsets: int = 1 << 16
) -> DataFrame:
    """Report offset gaps, duplicate fetches and out-of-order timestamps per topic partition.

    One partition can hold the entire dataset, so it is sorted in blocks of ``block_offsets``, and
    only each block's maximum offset and timestamp are carried forward to later blocks.
    """
    partition_keys = ["topic", "msg_partition"]
    fetched = Shop(spark, data_dir).table("signal_messages")
    fetched = fetched.withColumn("block", F.expr(f"msg_offset div {block_offsets}"))
    messages = fetched.groupBy(*MESSAGE_ID_COLUMNS, "block", "msg_ts").agg(
        F.count("*").alias("fetches")
    )

    def with_preceding_max(
        df: DataFrame, keys: list[str], order_by: str, prefix: str
    ) -> DataFrame:
        preceding = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                f"{prefix}_{name}": F.max(f"msg_{name}").over(preceding)
                for name in ("offset", "ts")
            }
        )

    blocks = fetched.groupBy(*partition_keys, "block").agg(
        F.max("msg_offset").alias("msg_offset"), F.max("msg_ts").alias("msg_ts")
    )
    prior_block_max = with_preceding_max(
        blocks, partition_keys, "block", "carried"
    ).drop("msg_offset", "msg_ts")
    in_block_max = with_preceding_max(
        messages, [*partition_keys, "block"], "msg_offset", "local"
    )
    offset = F.col("msg_offset")
    gap_size = F.coalesce(
        offset - F.greatest("local_offset", "carried_offset") - 1, F.lit(0)
    )
    is_out_of_order = F.col("msg_ts") < F.greatest("local_ts", "carried_ts")
    return (
        in_block_max.join(prior_block_max, [*partition_keys, "block"])
        .groupBy(*partition_keys)
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.count("*").alias("messages"),
            F.sum(F.col("fetches") - 1).alias("repeats"),
            F.count_if(gap_size > 0).alias("holes"),
            F.sum(gap_size).alias("missing"),
            F.max(gap_size).alias("longest_hole"),
            F.count_if(is_out_of_order).alias("out_of_order"),
        )
    )
