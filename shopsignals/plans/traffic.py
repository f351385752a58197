"""Traffic analytics: endpoint health, bot detection, referrers and identity resolution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignals.functions.lines import has_user, is_successful, has_timestamp
from shopsignals.functions.text import plain_count, referrer_host
from shopsignals.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    time_bucket,
    utc_day,
    utc_hour,
)
from shopsignals.operators.graphs import EDGE_COLUMNS, with_connected_component
from shopsignals.operators.joins import null_safe_lookup_join, with_group_share
from shopsignals.operators.parsing import split_lines
from shopsignals.operators.reach import count_with_reach
from shopsignals.operators.sequences import with_forward_counts, asof_join
from shopsignals.sources.shop import Shop
from shopsignals.workspace import materialize


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly requests, failures, server errors and exact latency percentiles per endpoint.

    Percentiles use a histogram, so their cost scales with distinct durations, not request volume.
    """
    group_keys = ["hour_start", "endpoint"]
    histogram = (
        split_lines(Shop(spark, data_dir).stored_lines())
        .filter(has_timestamp() & F.col("request_path").isNotNull())
        .groupBy(
            utc_hour("access_ts").alias("hour_start"),
            F.substring_index("request_path", "?", 1).alias("endpoint"),
            plain_count(F.col("response_info_duration")).cast("long").alias("duration"),
        )
        .agg(
            F.count("*").alias("requests"),
            (F.count("*") - F.count_if(is_successful())).alias("failures"),
            F.count_if(F.col("response_info_status").rlike(r"\A5\d\d\z")).alias(
                "server_errors"
            ),
        )
    )
    sample_count = F.sum(F.when(F.col("duration").isNotNull(), F.col("requests")))
    window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "measured": sample_count.over(window),
            "as_fast": sample_count.over(window.orderBy("duration")),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("as_fast") * 100 >= F.col("measured") * percent
        return F.min(F.when(reaches_percentile, F.col("duration"))).alias(
            f"duration_p{percent}"
        )

    return cumulative.groupBy(*group_keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("requests", "failures", "server_errors")
        ),
        percentile(50),
        percentile(95),
        F.max("duration").alias("duration_max"),
    )


def address_request_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request and user counts and the peak 60-second window per IP, to detect crawlers."""
    requests = materialize(_requests_with_ip(spark, data_dir).drop("feed", "line_id"))
    counts_by_timestamp = requests.groupBy("remote_ip", "access_ts").agg(
        F.count("*").alias("requests")
    )
    peak = F.min(F.struct((-F.col("ahead")).alias("negated"), "access_ts"))
    peaks = (
        with_forward_counts(counts_by_timestamp, ["remote_ip"], "requests", MINUTE_MS)
        .groupBy("remote_ip")
        .agg(F.sum("requests").alias("requests"), peak.alias("peak"))
    )
    user_counts = requests.groupBy("remote_ip").agg(
        F.count_distinct("user_id").alias("users")
    )
    return peaks.join(user_counts, "remote_ip").select(
        "remote_ip",
        "requests",
        "users",
        (-F.col("peak.negated")).alias("peak_requests"),
        F.col("peak.access_ts").alias("peak_start"),
    )


def user_automation_signs(
    spark: SparkSession, data_dir: str, *, max_active_hours: int = 18
) -> DataFrame:
    """Summarize activity per account to detect bots that distort the signals.

    A price scraper can run all day at a rate too low to cause a per-IP peak. An account is flagged
    ``sleepless`` if it sent requests in more than ``max_active_hours`` clock hours of one day.
    """
    hour_bit = F.pow(2, F.pmod(time_bucket("access_ts", HOUR_MS), 24)).cast("int")
    return (
        Shop(spark, data_dir)
        .user_requests()
        .groupBy("user_id", utc_day("access_ts"))
        .agg(
            F.count("*").alias("requests"),
            F.bit_count(F.bit_or(hour_bit)).alias("hours"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("active_days"),
            F.max("hours").alias("longest_day_hours"),
        )
        .withColumn("sleepless", F.col("longest_day_hours") > max_active_hours)
    )


def anonymous_line_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anonymous request to the last user seen on its IP in the prior 30 minutes."""
    requests = materialize(_requests_with_ip(spark, data_dir))
    anonymous = requests.filter(~has_user())
    signed_in = requests.filter(has_user())
    attributed = asof_join(
        anonymous, signed_in, ["remote_ip"], F.col("user_id"), on_tie=F.min
    )
    return attributed.select(
        "feed",
        "line_id",
        "remote_ip",
        F.col("match").alias("owner_id"),
        F.col("distance_ms").alias("age_ms"),
    )


def referrer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily product page traffic by referrer host, with each host's share of requests."""
    successful_requests = (
        Shop(spark, data_dir).events("detail").filter(has_timestamp() & is_successful())
    )
    group_columns = {
        "event_day": utc_day("access_ts"),
        "host": referrer_host("request_referrer"),
    }
    host_counts = count_with_reach(
        successful_requests.withColumns(group_columns),
        list(group_columns),
        requests=F.lit(True),
    )
    return with_group_share(materialize(host_counts), ["event_day"], "requests")


def visitor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts that share IPs, such as households and account rings.

    Each user is linked only to the minimum user ID on each of their IPs, so the edge count is
    linear in the number of users sharing an IP.
    """
    requests = (
        Shop(spark, data_dir).requests().filter(has_user() & (F.col("remote_ip") != ""))
    )
    user_ips = materialize(requests.select("user_id", "remote_ip").distinct())
    min_user_by_ip = user_ips.groupBy("remote_ip").agg(F.min("user_id").alias("leader"))
    edges = materialize(
        null_safe_lookup_join(user_ips, min_user_by_ip, ["remote_ip"]).select(
            "user_id", "leader"
        )
    )
    users = edges.groupBy("user_id").agg(
        F.count_if(F.col("user_id") == F.col("leader")).alias("addresses_led")
    )
    user_components = materialize(
        with_connected_component(users, "user_id", edges.toDF(*EDGE_COLUMNS))
    )
    component_stats = user_components.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_users"),
        F.sum("addresses_led").alias("group_addresses"),
    )
    return null_safe_lookup_join(user_components, component_stats, ["component"]).drop(
        "component", "addresses_led"
    )


def _requests_with_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = (
        Shop(spark, data_dir)
        .requests()
        .filter(has_timestamp() & F.col("remote_ip").isNotNull())
    )
    return requests.select("feed", "line_id", "remote_ip", "access_ts", "user_id")
