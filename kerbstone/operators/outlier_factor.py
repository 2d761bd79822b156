"""The local outlier factor (Breunig, Kriegel, Ng and Sander, SIGMOD 2000) on two numeric columns.

A factor near 1 means that a point's local density matches its neighbours'; a larger one means that it is isolated.

A factor depends on points up to three hops away in the k-nearest-neighbour graph. Most points have all of those in
their own tile and are scored locally, so their neighbour lists are never shuffled. The rest are scored using joins.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

from kerbstone.functions.numbers import finite_or_null
from kerbstone.operators.execution import (
    checkpoint,
    checkpoint_with_stats,
    register_module_by_value,
)
from kerbstone.operators.frequencies import count_rows
from kerbstone.operators.neighbours import (
    NEIGHBOUR_LISTS_SCHEMA,
    MAX_TILE_POINTS,
    LocalSearchResult,
    Tiles,
)

DEFAULT_NEIGHBOURS = 20
OUTLIER_THRESHOLD = 1.5
# Keeps the density finite when all of a point's neighbours share its coordinates.
MIN_REACHABILITY_DISTANCE = 1e-10

_LOCAL_SCORES_SCHEMA = (
    "id long, x double, y double, rows long, mass long, k_distance double, density double, outlier_factor double, "
    f"{NEIGHBOUR_LISTS_SCHEMA}, visits array<int>"
)

register_module_by_value(__name__)


def outlier_factors(
    df: DataFrame,
    x: str,
    y: str,
    count_repeats: bool,
    k: int = DEFAULT_NEIGHBOURS,
    tile_points: int = MAX_TILE_POINTS,
) -> DataFrame:
    """Return ``rows``, ``outlier_factor`` and ``is_outlier`` for each distinct pair of finite ``x`` and ``y``.

    With ``count_repeats``, every row is a point and rows at the same location are each other's neighbours;
    otherwise each location is one point. The search always runs on deduplicated locations, so heavily repeated
    coordinates add no cost. A point with no neighbours has no factor and is omitted.
    ``tile_points`` sets the number of locations per task and does not affect the result.
    """
    locations = count_rows(
        df.select(finite_or_null(x).alias("x"), finite_or_null(y).alias("y")).dropna(),
        "x",
        "y",
    )
    point_weight = col("rows") if count_repeats else lit(1).cast("long")
    tiles = Tiles.cut(
        checkpoint_with_stats(locations.withColumn("mass", point_weight)), tile_points
    )
    scores = tiles.search_at_home(
        k, partial(_score_within_tile, k=k), _LOCAL_SCORES_SCHEMA
    )
    if tiles.count > 1:
        scores = checkpoint(scores)
        boundary_scores = _score_across_tiles(
            tiles.edges(scores.where("outlier_factor is null"), k), scores, k
        )
        scores = scores.select(*boundary_scores.columns).union(boundary_scores)
    dtypes = dict(df.dtypes)
    return scores.dropna(subset=["outlier_factor"]).select(
        col("x").cast(dtypes[x]).alias(x),
        col("y").cast(dtypes[y]).alias(y),
        "rows",
        "outlier_factor",
        (col("outlier_factor") > OUTLIER_THRESHOLD).alias("is_outlier"),
    )


def _score_within_tile(search: LocalSearchResult, k: int) -> pa.Table:
    """Compute LOF metrics for one tile. Values that depend on another tile propagate as NaN and are returned as null."""
    indices = search.found
    distance = np.sqrt(search.squares)
    # Weight each location by how many of the k nearest neighbours it contributes, excluding the point itself.
    counts = search.points["mass"].to_numpy()[indices] - (
        indices == np.arange(len(indices))[:, None]
    )
    weight = np.clip(k - (counts.cumsum(axis=1) - counts), 0, counts)

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return (values * weight).sum(axis=1) / weight.sum(axis=1)

    with np.errstate(invalid="ignore", divide="ignore"):
        k_distance = np.where(
            search.is_final, distance.max(axis=1, where=weight > 0, initial=0), np.nan
        )
        density = 1 / (
            MIN_REACHABILITY_DISTANCE
            + weighted_mean(np.maximum(distance, k_distance[indices]))
        )
        factor = weighted_mean(density[indices]) / density
    metrics = {"k_distance": k_distance, "density": density, "outlier_factor": factor}
    return pa.table(
        {
            **{name: search.points[name] for name in ("id", "x", "y", "rows", "mass")},
            **{
                name: pa.array(values, mask=np.isnan(values))
                for name, values in metrics.items()
            },
            **search.lists(np.isnan(factor)),
        }
    )


def _score_across_tiles(edges: DataFrame, local_scores: DataFrame, k: int) -> DataFrame:
    """Compute outlier factors for the points in ``edges``, using ``local_scores`` for neighbours outside that set.

    In two dimensions, a point is among the k nearest neighbours of at most about 6k others, so the joins are not skewed.
    """
    neighbours = local_scores.select(
        col("id").alias("neighbour"), "x", "y", "rows", "mass", "k_distance", "density"
    )
    is_self = col("id") == col("neighbour")
    neighbour_count = col("mass") - is_self.cast("int")
    preceding_count = (
        F.sum(neighbour_count).over(Window.partitionBy("id").orderBy("place"))
        - neighbour_count
    )
    weight = greatest(lit(0), least(neighbour_count, k - preceding_count))
    edges = checkpoint(edges.join(neighbours, "neighbour").withColumn("weight", weight))

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(value * col("weight")), F.sum("weight"))

    def with_neighbour_metric(
        metric: str, source_edges: DataFrame, aggregate: Column
    ) -> DataFrame:
        computed = source_edges.groupBy(col("id").alias("neighbour")).agg(
            aggregate.alias("computed")
        )
        return edges.join(computed, "neighbour", "left").withColumn(
            metric, coalesce("computed", metric)
        )

    k_distance_edges = with_neighbour_metric(
        "k_distance", edges, F.max(when(col("weight") > 0, col("distance")))
    )
    density = 1 / (
        MIN_REACHABILITY_DISTANCE + weighted_mean(greatest("distance", "k_distance"))
    )
    point_aggs = {
        name: F.max(when(is_self, col(name))) for name in ("x", "y", "rows", "density")
    }
    factor = try_divide(weighted_mean(col("density")), point_aggs.pop("density")).alias(
        "outlier_factor"
    )
    points = with_neighbour_metric("density", k_distance_edges, density).groupBy("id")
    return points.agg(
        *[value.alias(name) for name, value in point_aggs.items()], factor
    ).drop("id")
