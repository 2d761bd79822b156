"""Exact distributed k-nearest-neighbour search for 2D points, robust to spatial skew.

1. Two range shuffles partition the plane into tiles with roughly equal point counts.
2. A local search in each tile gives an upper bound on the distance to each point's true neighbours.
3. If that search radius intersects another tile's bounding box, the point is also queried against that
   tile and the nearest results overall are kept. Only points near a boundary are sent to other tiles.

Each neighbour list starts with the point itself. Distance ties go to the smaller x, then y.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    inline,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    sqrt,
)

from kerbstone.operators.execution import Measured, checkpoint, register_module_by_value
from kerbstone.operators.nearest import (
    squared_box_distances,
    split_spatial_blocks,
    find_k_nearest,
)

MIN_TILE_POINTS = 10_000
MAX_TILE_POINTS = 200_000
# The tiles' bounding boxes are broadcast; this keeps them to about 50 MB.
MAX_STRIPS = 1024

NEIGHBOUR_LISTS_SCHEMA = "neighbours array<long>, squares array<double>"

register_module_by_value(__name__)


class LocalSearchResult(NamedTuple):
    """The neighbours found within one tile, as indices into ``points``, nearest first.

    A point's neighbour list is final if ``visits`` lists no other tiles to search for it.
    """

    points: pa.Table
    found: np.ndarray
    squares: np.ndarray
    visits: pa.ListArray

    @property
    def is_final(self) -> np.ndarray:
        return self.visits.value_lengths().to_numpy() == 0

    def lists(self, mask: np.ndarray) -> dict[str, pa.Array]:
        """Build the columns required by ``Tiles.edges``. Points excluded by ``mask`` get empty neighbour lists."""
        return {
            **_build_neighbour_lists(self.points, self.found, self.squares, mask),
            "visits": self.visits,
        }


@dataclass(frozen=True)
class Tiles:
    """Distinct ``x``, ``y`` points, each with a ``tile`` and an ``id`` ordered by x, then y.

    ``boxes`` has one column per tile: tile ID, point count, min x, min y, max x and max y.
    """

    points: DataFrame
    boxes: np.ndarray

    @classmethod
    def cut(cls, points: Measured, max_points: int = MAX_TILE_POINTS) -> "Tiles":
        num_cores = points.frame.sparkSession.sparkContext.defaultParallelism
        target_tiles = max(
            1, points.rows / max_points, min(num_cores, points.rows // MIN_TILE_POINTS)
        )
        num_strips = min(math.isqrt(math.ceil(target_tiles)), MAX_STRIPS)
        tiles_per_strip = min(math.ceil(target_tiles / num_strips), MAX_STRIPS)
        x_partitioned_df = points.frame.repartitionByRange(
            num_strips * tiles_per_strip, "x", "y"
        ).sortWithinPartitions("x", "y")
        strip_id = (spark_partition_id() / tiles_per_strip).cast("int")
        numbered_df = x_partitioned_df.withColumns(
            {"id": monotonically_increasing_id(), "strip": strip_id}
        )
        # Strip and partition IDs are both non-decreasing in this order, so their sum uniquely identifies each pair.
        y_partitioned_df = numbered_df.repartitionByRange(
            num_strips * tiles_per_strip, "strip", "y", "x"
        )
        tiled_df = checkpoint(
            y_partitioned_df.withColumn(
                "tile", col("strip") + spark_partition_id()
            ).drop("strip")
        )
        boxes_df = tiled_df.groupBy("tile").agg(
            F.count("*"), F.min("x"), F.min("y"), F.max("x"), F.max("y")
        )
        return cls(tiled_df, np.array(boxes_df.collect(), dtype=float).reshape(-1, 6).T)

    @property
    def count(self) -> int:
        return self.boxes.shape[1]

    def search_at_home(
        self,
        k: int,
        process_result: Callable[[LocalSearchResult], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run a local search in each tile and apply ``process_result`` in the same task."""
        broadcast_boxes = self.points.sparkSession.sparkContext.broadcast(self.boxes)

        def search(tile: pa.Table) -> pa.Table:
            return process_result(
                _search_local_tile(tile.sort_by("id"), broadcast_boxes.value, k)
            )

        return self._by_tile(self.points).applyInArrow(search, schema)

    def edges(self, local_results_df: DataFrame, k: int) -> DataFrame:
        """Complete the search across tiles and return ``id``, rank (``place``), ``neighbour`` and ``distance``.

        ``local_results_df`` holds the points with their ``LocalSearchResult.lists`` columns.
        """

        def search(queries: pa.Table, tile: pa.Table) -> pa.Table:
            return _search_remote_tile(queries, tile.sort_by("id"), k)

        queries_df = local_results_df.select(
            explode("visits").alias("tile"), "id", "x", "y"
        )
        tile_points_df = self.points.select(*queries_df.columns)
        cogrouped = self._by_tile(queries_df).cogroup(self._by_tile(tile_points_df))
        remote_results_df = cogrouped.applyInArrow(
            search, f"id long, {NEIGHBOUR_LISTS_SCHEMA}"
        )
        candidates_df = remote_results_df.union(
            local_results_df.select(*remote_results_df.columns)
        ).select(
            "id",
            inline(arrays_zip("neighbours", "squares")).alias("neighbour", "square"),
        )
        rank = row_number().over(
            Window.partitionBy("id").orderBy("square", "neighbour")
        )
        nearest_df = candidates_df.withColumn("place", rank).where(
            col("place") <= k + 1
        )
        return nearest_df.select(
            "id", "place", "neighbour", sqrt("square").alias("distance")
        )

    def _by_tile(self, points_df: DataFrame) -> GroupedData:
        return points_df.repartitionById(max(1, self.count), "tile").groupBy("tile")


def _coordinates(points: pa.Table) -> np.ndarray:
    return np.array([points["x"].to_numpy(), points["y"].to_numpy()])


def _build_neighbour_lists(
    points: pa.Table,
    neighbour_indices: np.ndarray,
    sq_dists: np.ndarray,
    mask: np.ndarray,
) -> dict[str, pa.Array]:
    offsets = np.append(0, mask.cumsum() * neighbour_indices.shape[1]).astype(np.int32)
    matrices = {
        "neighbours": points["id"].to_numpy()[neighbour_indices[mask]],
        "squares": sq_dists[mask],
    }
    return {
        name: pa.ListArray.from_arrays(offsets, matrix.ravel())
        for name, matrix in matrices.items()
    }


def _search_local_tile(tile: pa.Table, boxes: np.ndarray, k: int) -> LocalSearchResult:
    points = _coordinates(tile)
    neighbour_indices, sq_dists = find_k_nearest(points, points, k + 1)
    sq_radii = sq_dists[:, -1] if len(tile) > k else np.full(len(tile), np.inf)
    other_boxes = boxes[:, boxes[0] != tile["tile"][0].as_py()]
    return LocalSearchResult(
        tile,
        neighbour_indices,
        sq_dists,
        _find_candidate_tiles(points, sq_radii, other_boxes, k),
    )


def _search_remote_tile(queries: pa.Table, tile: pa.Table, k: int) -> pa.Table:
    neighbour_indices, sq_dists = find_k_nearest(
        _coordinates(queries), _coordinates(tile), k
    )
    return pa.table(
        {
            "id": queries["id"],
            **_build_neighbour_lists(
                tile, neighbour_indices, sq_dists, np.full(len(queries), True)
            ),
        }
    )


def _find_candidate_tiles(
    points: np.ndarray, sq_radii: np.ndarray, boxes: np.ndarray, k: int
) -> pa.ListArray:
    """Return, for each point, the tiles in ``boxes`` that may contain one of its ``k`` nearest neighbours."""
    box_sq_dists = squared_box_distances(
        points.min(axis=1, keepdims=True),
        points.max(axis=1, keepdims=True),
        boxes[2:4],
        boxes[4:],
    )
    boxes = boxes[:, box_sq_dists.argsort()]
    box_sq_dists = np.sort(box_sq_dists)

    candidate_tiles: list[list[int]] = [[] for _ in sq_radii]
    for block in split_spatial_blocks(points):
        nearby_boxes = boxes[
            :, : np.searchsorted(box_sq_dists, sq_radii[block].max(), side="right")
        ]
        query_points = points[:, block, None]
        box_mins = nearby_boxes[2:4, None]
        box_maxs = nearby_boxes[4:, None]
        # If a tile has at least k points, its farthest corner bounds the k-th nearest distance.
        corner_sq_dists = (
            np.maximum(query_points - box_mins, box_maxs - query_points) ** 2
        ).sum(axis=0)
        bound = np.minimum(
            sq_radii[block],
            corner_sq_dists[:, nearby_boxes[1] >= k].min(axis=1, initial=np.inf),
        )
        for point_idx, box_idx in zip(
            *np.nonzero(
                squared_box_distances(query_points, query_points, box_mins, box_maxs)
                <= bound[:, None]
            )
        ):
            candidate_tiles[block[point_idx]].append(int(nearby_boxes[0, box_idx]))
    return pa.array(candidate_tiles, pa.list_(pa.int32()))
