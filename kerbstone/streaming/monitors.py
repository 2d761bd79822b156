"""Incrementally maintained monitoring tables. Results are independent of arrival order, batching and restarts.

The ``maintain_*`` functions accept a report stream from any source and return their table after processing
all available data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    collect_list,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    substring,
    unix_micros,
)

from kerbstone.functions.columns import row_hash
from kerbstone.functions.dates import parse_date, to_utc_date, week_start
from kerbstone.operators.missing import missing_flags
from kerbstone.operators.upsert import latest_per_key
from kerbstone.streaming.feed import (
    read_feed_from_data_dir,
    deduplicate_stream,
    deduplicate_within_arrow_batches,
)
from kerbstone.streaming.sinks import (
    for_each_batch,
    read_batches,
    read_last_batch,
    write_batch,
)
from kerbstone.vocabulary import (
    AREA,
    CASUALTIES,
    ID_COLUMNS,
    KEY,
    PLACEHOLDERS,
    REPORT_ORDER,
    SEVERITY,
)
from kerbstone.workspace import new_scratch_path

__all__ = ["stream_double_entries", "stream_missing_monitor", "stream_monthly_severity"]

UNKNOWN = "unknown"
# Maps each monitored column to the name of its missing-value count.
MISSING_COUNT_COLUMNS = {
    "road_type": "no_road_type",
    "weather_conditions": "no_weather",
    "light_conditions": "no_lighting",
    "road_surface_conditions": "no_surface",
    "trunk_road_flag": "no_trunk_flag",
    "local_authority_highway": "no_highway",
    AREA: "no_area",
}
MONTHLY_SCHEMA = (
    f"accident_month string, {SEVERITY} string, accidents bigint, casualties bigint"
)


def stream_missing_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count reports and missing values by reporting week and police force to monitor data quality."""
    return maintain_weekly_missing_counts(
        read_feed_from_data_dir(spark, data_dir),
        output_dir or new_scratch_path(spark, "missing-monitor"),
    )


def stream_double_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find groups of reports with identical content under two or more accident IDs."""
    return maintain_duplicate_groups(
        read_feed_from_data_dir(spark, data_dir),
        output_dir or new_scratch_path(spark, "double-entries"),
    )


def stream_monthly_severity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count accidents and casualties by month and severity, using only the latest report for each accident."""
    return maintain_monthly_counts(
        read_feed_from_data_dir(spark, data_dir),
        output_dir or new_scratch_path(spark, "monthly-severity"),
    )


def maintain_weekly_missing_counts(feed: DataFrame, output_dir: str) -> DataFrame:
    """Count missing values in deduplicated reports. The result is small, so each batch writes a full snapshot."""
    reports = feed.select(
        "report_id",
        week_start(to_utc_date("reported_at")).alias("week_start"),
        coalesce("police_force", lit(UNKNOWN)).alias("police_force"),
        *[
            flag.alias(name)
            for name, flag in missing_flags(
                feed, MISSING_COUNT_COLUMNS, PLACEHOLDERS
            ).items()
        ],
    )
    weekly_counts = (
        deduplicate_stream(reports, ["report_id"])
        .groupBy("week_start", "police_force")
        .agg(
            count("*").alias("reports"),
            *[
                count_if(column).alias(name)
                for column, name in MISSING_COUNT_COLUMNS.items()
            ],
        )
    )
    table_dir = f"{output_dir}/table"
    for_each_batch(
        weekly_counts,
        "complete",
        lambda batch_df, batch_id: write_batch(batch_df, table_dir, batch_id),
        output_dir,
    )
    return read_last_batch(feed.sparkSession, table_dir, weekly_counts.schema)


def maintain_duplicate_groups(feed: DataFrame, output_dir: str) -> DataFrame:
    """Group duplicate reports by content hash, which keeps wide rows out of state and shuffles.

    Each batch writes only the groups it updated. Groups only grow, so the row with the most reports is the latest.
    """
    content_columns = [
        name for name in feed.columns if name not in (*ID_COLUMNS, *REPORT_ORDER)
    ]
    # Streaming aggregations do not support distinct counts. Unpivot each report into one row per ID and
    # deduplicate, so that plain counts equal distinct counts.
    unpivoted_ids = feed.select(
        row_hash(feed, content_columns).alias("digest"), "report_id", KEY
    ).selectExpr(
        "digest", f"stack(2, report_id, null, null, {KEY}) as (report_id, {KEY})"
    )
    groups = (
        deduplicate_stream(unpivoted_ids, unpivoted_ids.columns)
        .groupBy("digest")
        .agg(
            F.min("report_id").alias("first_report_id"),
            F.min(KEY).alias("first_index"),
            count(KEY).alias("accident_ids"),
            count("report_id").alias("reports"),
        )
    )
    table_dir = f"{output_dir}/table"
    duplicate_groups = groups.where("accident_ids > 1")
    for_each_batch(
        duplicate_groups,
        "update",
        lambda batch_df, batch_id: write_batch(batch_df, table_dir, batch_id),
        output_dir,
    )
    return latest_per_key(
        read_batches(feed.sparkSession, table_dir, groups.schema), "digest", ["reports"]
    ).drop("digest")


def maintain_monthly_counts(feed: DataFrame, output_dir: str) -> DataFrame:
    """Count each accident by its latest report, so that a correction moves it from one group to another.

    Each batch reads only the state for its own accidents and the previous batch's totals, never the full history.
    """
    spark = feed.sparkSession
    table_dir = f"{output_dir}/table"
    month = substring(parse_date("accident_date").cast("string"), 1, 7)
    reports = feed.select(
        KEY,
        unix_micros("reported_at").alias("reported_at"),
        "report_id",
        coalesce(month, lit(UNKNOWN)).alias("accident_month"),
        coalesce(SEVERITY, lit(UNKNOWN)).alias(SEVERITY),
        coalesce(CASUALTIES, lit(0)).cast("long").alias("casualties"),
    )

    def apply_deltas(deltas: DataFrame, batch_id: int) -> None:
        combined = read_last_batch(
            deltas.sparkSession, table_dir, MONTHLY_SCHEMA, before=batch_id
        ).union(deltas)
        totals = (
            combined.groupBy("accident_month", SEVERITY).sum().toDF(*combined.columns)
        )
        write_batch(totals.where("accidents > 0"), table_dir, batch_id)

    for_each_batch(_compute_count_deltas(reports), "update", apply_deltas, output_dir)
    return read_last_batch(spark, table_dir, MONTHLY_SCHEMA)


def _compute_count_deltas(reports: DataFrame) -> DataFrame:
    """Emit a +1 delta for each accident's latest report and a -1 delta for the report it supersedes.

    Streaming aggregations cannot retract rows, so the state stores each accident's reports with their batch
    timestamp, which is stable across replays. The previously counted report is the latest from any other batch.
    """
    batch_time = current_timestamp()
    entry = struct(
        struct(*reports.drop(KEY).columns).alias("report"),
        batch_time.alias("batch_time"),
    )
    entries = deduplicate_within_arrow_batches(
        reports, [KEY], greatest=REPORT_ORDER
    ).select(KEY, entry.alias("entry"))
    report_history = entries.groupBy(KEY).agg(collect_list("entry").alias("seen"))
    previous_entries = F.filter("seen", lambda x: x["batch_time"] != batch_time)
    latest_and_previous = report_history.select(
        array_max("seen.report").alias("newest"),
        array_max(previous_entries["report"]).alias("counted"),
    )
    signed_reports = latest_and_previous.selectExpr(
        "stack(2, 1L, newest, -1L, counted) as (sign, report)"
    )
    return signed_reports.where("report is not null").selectExpr(
        "report.accident_month",
        f"report.{SEVERITY}",
        "sign as accidents",
        "sign * report.casualties as casualties",
    )
