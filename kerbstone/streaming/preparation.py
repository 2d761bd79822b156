"""Impute and encode streaming reports using modes and label codes fitted on the year's accidents.

``filled_reports`` and ``encoded_reports`` accept a report stream from any source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbstone.operators.execution import checkpoint_with_stats
from kerbstone.operators.label_codes import encode_labels
from kerbstone.operators.lookups import Lookup
from kerbstone.operators.modes import GroupModes, fit_modes
from kerbstone.plans.imputation import MODE_RULES, MODE_TARGETS
from kerbstone.sources.areas import education_ranks_in
from kerbstone.sources.files import parquet_writer, read_parquet
from kerbstone.sources.tables import read_table
from kerbstone.sources.versions import current_version, publish
from kerbstone.streaming.feed import read_feed_from_data_dir, deduplicate_stream
from kerbstone.streaming.sinks import append_rows
from kerbstone.vocabulary import AREA, KEY, SEVERITY
from kerbstone.workspace import new_scratch_path

__all__ = ["stream_encode_and_enrich", "stream_impute_reports"]

ENCODED_COLUMNS = ("police_force", SEVERITY, "speed_limit", AREA)


def filled_reports(feed: DataFrame, modes: GroupModes) -> DataFrame:
    """Deduplicate reports and impute missing road type, weather, surface and highway values."""
    reports = _deduplicate_reports(
        feed, *MODE_TARGETS, *[rule.by for rule in MODE_RULES]
    )
    return modes.fill(reports, "values_filled").select(
        "report_id", KEY, *MODE_TARGETS, "values_filled"
    )


def encoded_reports(feed: DataFrame, lookup: DataFrame, ranks: DataFrame) -> DataFrame:
    """Deduplicate and label-encode reports, adding the minimum ``edust_rank`` of their area where available."""
    area_rank_lookup = Lookup(
        checkpoint_with_stats(
            ranks.groupBy("lsoacode").agg(F.min("edust_rank").alias("rank"))
        )
    )
    enriched = area_rank_lookup.add(
        _deduplicate_reports(feed, *ENCODED_COLUMNS), "education_rank", col(AREA)
    )
    return encode_labels(enriched, lookup, ENCODED_COLUMNS)


def stream_impute_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute road type, weather, surface and highway in incoming reports with group modes from the accidents table.

    The modes are saved as ``modes`` on the first run and reused, so imputed values are stable across restarts.
    """
    output_dir = output_dir or new_scratch_path(spark, "filled-reports")
    modes = _load_or_fit_modes(spark, data_dir, f"{output_dir}/modes")
    return append_rows(
        filled_reports(read_feed_from_data_dir(spark, data_dir), modes), output_dir
    )


def stream_encode_and_enrich(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode incoming reports with the saved lookup table and enrich them with their area's education rank.

    No report is dropped or duplicated: unknown labels map to null, and duplicate areas use their minimum rank.
    """
    lookup = read_table(spark, data_dir, "code_lookup")
    ranks = education_ranks_in(spark, data_dir)
    encoded = encoded_reports(read_feed_from_data_dir(spark, data_dir), lookup, ranks)
    return append_rows(
        encoded, output_dir or new_scratch_path(spark, "encoded-reports")
    )


def _deduplicate_reports(feed: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(
        feed.select("report_id", KEY, *dict.fromkeys(columns)), ["report_id"]
    )


def _load_or_fit_modes(spark: SparkSession, data_dir: str, path: str) -> GroupModes:
    if current_version(spark, path):
        return GroupModes.from_table(
            checkpoint_with_stats(read_parquet(spark, path)), MODE_RULES
        )
    modes = fit_modes(read_table(spark, data_dir, "accidents"), MODE_RULES)
    publish(spark, {path: parquet_writer(modes.table)})
    return modes
