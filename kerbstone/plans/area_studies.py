"""Analyses of how an area's education rank and mood indicator relate to accident severity and casualties."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from kerbstone.functions.bins import bin_label
from kerbstone.functions.columns import numeric_columns
from kerbstone.operators.bootstrap import bootstrap_mean_intervals
from kerbstone.operators.correlation import correlation_matrix
from kerbstone.operators.distributions import kernel_densities
from kerbstone.operators.execution import run_concurrently, checkpoint_with_stats
from kerbstone.operators.frequencies import count_rows, percent_within
from kerbstone.operators.label_codes import decode_labels
from kerbstone.operators.profile import summarise
from kerbstone.plans import enrichment, stages
from kerbstone.plans.enrichment import LEVEL, MOOD, MOOD_BAND, RANK
from kerbstone.sources.areas import education_ranks_in
from kerbstone.sources.tables import read_table, table_path
from kerbstone.vocabulary import AREA, CASUALTIES, EDUCATION_LEVELS, SEED, SEVERITY
from kerbstone.workspace import new_scratch_path

__all__ = [
    "casualty_mean_intervals",
    "education_rank_density",
    "education_severity_study",
    "feature_correlations",
    "mood_casualty_intervals",
    "mood_enrichment_study",
    "mood_feature_correlations",
    "paired_measure_summary",
]


def _read_features_and_lookup(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "encoded_accidents"), read_table(
        spark, data_dir, "code_lookup"
    )


def _education_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.pair_with_education(
        *_read_features_and_lookup(spark, data_dir), education_ranks_in(spark, data_dir)
    )


def _mood_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.pair_with_mood(
        *_read_features_and_lookup(spark, data_dir),
        read_table(spark, data_dir, "area_mood"),
    )


def _education_counts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Count accidents by area and ``columns``, then join education ranks. Pre-aggregating keeps the join small."""
    features, lookup = _read_features_and_lookup(spark, data_dir)
    counts = count_rows(features, AREA, *columns)
    return checkpoint_with_stats(
        enrichment.pair_with_education(
            counts, lookup, education_ranks_in(spark, data_dir)
        )
    ).frame


def _severity_by_band(
    counts: DataFrame, lookup: DataFrame, band_column: str, mean_column: str
) -> DataFrame:
    """Return accident counts and percentages by band and severity, with each band's mean casualties."""
    decoded = decode_labels(counts, lookup, [SEVERITY])
    totals = decoded.groupBy(band_column, SEVERITY).agg(
        F.sum("rows").alias("rows"),
        expr(f"sum(rows * double({CASUALTIES})) as casualties"),
        expr(f"sum(if({CASUALTIES} is null, 0, rows)) as counted"),
    )
    band_window = Window.partitionBy(band_column)
    mean = try_divide(
        F.sum("casualties").over(band_window), F.sum("counted").over(band_window)
    )
    # Accidents with a null severity count towards the mean, but not towards the percentages.
    non_null_totals = totals.withColumn(mean_column, mean).dropna(
        subset=[band_column, SEVERITY]
    )
    percent = percent_within(band_column).alias("severity_percent")
    return non_null_totals.select(
        band_column, SEVERITY, col("rows").alias("accidents"), percent, mean_column
    )


def _casualty_intervals(counts: DataFrame, band_column: str, seed: int) -> DataFrame:
    intervals = bootstrap_mean_intervals(counts, band_column, CASUALTIES, seed)
    return intervals.withColumnsRenamed(
        {"rows": "accidents", "mean": "mean_casualties"}
    )


def education_severity_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity distribution and mean casualties for each of the four education levels."""
    counts = enrichment.with_education_levels(
        _education_counts(spark, data_dir, SEVERITY, CASUALTIES)
    )
    labelled = counts.withColumn(LEVEL, bin_label(col(LEVEL), EDUCATION_LEVELS))
    return _severity_by_band(
        labelled,
        read_table(spark, data_dir, "code_lookup"),
        LEVEL,
        "level_mean_casualties",
    )


def casualty_mean_intervals(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return mean casualties per education level, with a 95% bootstrap confidence interval to quantify sampling noise."""
    counts = enrichment.with_education_levels(
        _education_counts(spark, data_dir, CASUALTIES)
    )
    return _casualty_intervals(counts, LEVEL, seed)


def education_rank_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of education rank across accidents, to help choose a scaling method."""
    return kernel_densities(
        _education_counts(spark, data_dir), [RANK], weight="rows"
    ).drop("column_name")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of all numeric features and the education rank."""
    enriched = _education_pairs(spark, data_dir)
    return correlation_matrix(enriched, numeric_columns(enriched))


def mood_enrichment_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the severity distribution and mean casualties for each of the four mood bands.

    Also writes the enriched accidents, with their mood indicator and band, to ``mood_features``.
    """
    input_paths = [
        table_path(data_dir, name)
        for name in ("area_mood", "encoded_accidents", "code_lookup")
    ]
    enriched = stages.enrich_with_mood(
        spark,
        *input_paths,
        f"{output_dir or new_scratch_path(spark, 'mood')}/mood_features",
    )
    counts = count_rows(enriched, MOOD_BAND, SEVERITY, CASUALTIES)
    return _severity_by_band(
        counts,
        read_table(spark, data_dir, "code_lookup"),
        MOOD_BAND,
        "band_mean_casualties",
    )


def mood_casualty_intervals(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return mean casualties per mood band, with a 95% bootstrap confidence interval."""
    features, lookup = _read_features_and_lookup(spark, data_dir)
    moods = read_table(spark, data_dir, "area_mood")
    counts = checkpoint_with_stats(
        enrichment.pair_with_mood(count_rows(features, AREA, CASUALTIES), lookup, moods)
    ).frame
    return _casualty_intervals(enrichment.with_mood_bands(counts), MOOD_BAND, seed)


def mood_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of all numeric features and the mood indicator, for areas with mood data."""
    enriched = _mood_pairs(spark, data_dir)
    return correlation_matrix(enriched, numeric_columns(enriched))


def paired_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, quartiles and skewness of the education rank and mood indicator across accidents, not areas.

    The ranges determine the band edges, and the skewness shows whether linear scaling is sufficient.
    """
    rank_summary, mood_summary = run_concurrently(
        spark,
        lambda: summarise(_education_pairs(spark, data_dir), [RANK]),
        lambda: summarise(_mood_pairs(spark, data_dir), [MOOD]),
    )
    return rank_summary.union(mood_summary)
