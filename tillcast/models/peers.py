"""Exact k-nearest-neighbour search over modelled machines, without a cross join.

Peers are indexed in a hierarchical grid. Each cell stores the bounding box of its peers and lists only the
first few by id. All query positions traverse the grid together, with one join per level: the listed peers
update a position's best candidates, and a cell is expanded only if its bounding box could contain a better one.
Dense or remote locations therefore need more levels rather than more candidate pairs. A cell's children are
stored in one row and pruned right after the join, so only the relevant ones reach the next shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import ATM_ID
from tillcast.functions.geo import (
    AXES,
    great_circle_metres,
    is_valid_location,
    unit_vector,
)
from tillcast.functions.numbers import non_negative_or_zero
from tillcast.models.catalog import SES
from tillcast.operators.skew import join_hot_keys_salted
from tillcast.session import checkpoint_dataframe

# Each level splits a cell into this many parts per axis, from half the Earth's radius down to millimetres.
# At the deepest level a cell is one exact position.
_GRID_SPLIT_FACTOR = 8
_MAX_DEPTH = 12


def _grid_cell(depth: Column) -> Column:
    """Return the grid cell containing the row's position at ``depth``. Depth 0 is a single cell for the whole Earth."""
    scale = F.when(
        depth > 0, 2 * F.pow(F.lit(_GRID_SPLIT_FACTOR), depth - 1)
    ).otherwise(0.0)
    grid_coords = F.array(
        *(F.floor(F.col(axis) * scale).cast("double") for axis in AXES)
    )
    return F.when(depth < _MAX_DEPTH, grid_coords).otherwise(F.array(*AXES))


def _build_spatial_index(peers: DataFrame, peers_per_cell: int) -> DataFrame:
    """Build an index with one row per depth and ``parent`` cell.

    ``children`` holds each non-empty child cell with its size, bounding box and first ``peers_per_cell`` peers by id.
    """
    depth = F.col("depth")
    cell_keys = ["depth", "parent", "cell"]
    peers_by_depth = peers.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.lit(_MAX_DEPTH)))
    )
    members = peers_by_depth.withColumns(
        {"parent": _grid_cell(depth - 1), "cell": _grid_cell(depth)}
    )
    bounding_boxes = members.groupBy(*cell_keys).agg(
        F.count("*").alias("size"),
        *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
    )
    listed_peers = (
        members.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*cell_keys).orderBy("peer_id")),
        )
        .filter(F.col("place") <= peers_per_cell)
        .groupBy(*cell_keys)
        .agg(
            F.collect_list(F.struct(*peers.columns)).alias("listed"),
            F.max("peer_id").alias("last_listed"),
        )
    )
    cells = bounding_boxes.join(listed_peers, cell_keys)
    child = F.struct(*cells.drop("depth", "parent").columns)
    return cells.groupBy("depth", "parent").agg(F.collect_list(child).alias("children"))


def _search_child_cells(
    searches: DataFrame, cells: DataFrame, n_neighbours: int
) -> DataFrame:
    """Search the children of each position's ``open`` cells, updating its ``best`` peers and ``open`` cells."""

    def to_candidate(peer: Column) -> Column:
        distance = great_circle_metres(*(F.col(axis) - peer[axis] for axis in AXES))
        return F.struct(
            distance.alias("distance_m"),
            peer.peer_id.alias("peer_id"),
            peer.level.alias("peer_level_kwd"),
        )

    def distance_to_bbox(child: Column) -> Column:
        nearest_point = (
            F.least(F.greatest(axis, child[f"min_{axis}"]), child[f"max_{axis}"])
            for axis in AXES
        )
        return great_circle_metres(
            *(F.col(axis) - coord for axis, coord in zip(AXES, nearest_point))
        )

    def is_within_search_radius(child: Column) -> Column:
        return F.coalesce(
            F.get("best", n_neighbours - 1).distance_m >= distance_to_bbox(child),
            F.lit(True),
        )

    def is_expandable(child: Column) -> Column:
        return (child["size"] > n_neighbours) & (F.col("depth") < _MAX_DEPTH)

    def to_lower_bound(child: Column) -> Column:
        # A cell's unlisted peers are no closer than its bounding box and have higher ids than its listed peers.
        return F.struct(
            distance_to_bbox(child).alias("distance_m"),
            child.last_listed.alias("peer_id"),
            child.cell.alias("cell"),
        )

    def prune_cells(lower_bounds: Column | str, best_column: str) -> Column:
        def may_improve(bound: Column) -> Column:
            worst = F.get(best_column, n_neighbours - 1)
            wins_tiebreak = (bound.distance_m == worst.distance_m) & (
                bound.peer_id < worst.peer_id
            )
            return (bound.distance_m < worst.distance_m) | wins_tiebreak

        return F.filter(lower_bounds, may_improve)

    new_candidates = F.slice(
        F.sort_array(F.transform(F.flatten("near.listed"), to_candidate)),
        1,
        n_neighbours,
    )
    all_candidates = F.concat(F.first("best"), F.flatten(F.collect_list("found")))
    frontier = searches.select(*AXES, "best", F.explode("open").alias("parent"))
    return (
        join_hot_keys_salted(frontier, cells, ["parent"], AXES)
        .withColumn("near", F.filter("children", is_within_search_radius))
        .withColumn("found", new_candidates)
        .withColumn(
            "rest",
            prune_cells(
                F.transform(F.filter("near", is_expandable), to_lower_bound), "found"
            ),
        )
        .groupBy(*AXES)
        .agg(
            F.slice(
                F.array_distinct(
                    F.slice(F.sort_array(all_candidates), 1, 2 * n_neighbours)
                ),
                1,
                n_neighbours,
            ).alias("best"),
            F.flatten(F.collect_list("rest")).alias("rest"),
        )
        .select(*AXES, "best", prune_cells("rest", "best")["cell"].alias("open"))
    )


def nearest_peers(register: DataFrame, params: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` nearest peers of each machine with a valid location, ranked by distance and then id.

    Peers are other machines that have a smoothing level.
    """
    position = (F.col("latitude"), F.col("longitude"))
    locations = checkpoint_dataframe(
        register.filter(is_valid_location(*position)).select(
            ATM_ID, *unit_vector(*position)
        )
    )
    levels = params.dropna(subset=[SES.amount]).select(
        ATM_ID, non_negative_or_zero(SES.amount).alias("level")
    )
    # Co-located machines share one search. Fetch one extra neighbour because each machine later excludes itself.
    n_neighbours = k + 1
    index = checkpoint_dataframe(
        _build_spatial_index(
            locations.join(levels, ATM_ID).withColumnRenamed(ATM_ID, "peer_id"),
            n_neighbours,
        )
    )

    empty_peers = F.array().cast(
        "array<struct<distance_m: bigint, peer_id: string, peer_level_kwd: double>>"
    )
    searches = (
        locations.select(*AXES)
        .distinct()
        .withColumns({"best": empty_peers, "open": F.array(_grid_cell(F.lit(0)))})
    )
    finished = []
    for depth in range(1, _MAX_DEPTH + 1):
        updated = checkpoint_dataframe(
            _search_child_cells(
                searches, index.filter(F.col("depth") == depth), n_neighbours
            )
        )
        finished.append(updated.filter(F.size("open") == 0))
        searches = updated.filter(F.size("open") > 0)
        if searches.isEmpty():
            break

    neighbours = F.slice(
        F.filter("best", lambda peer: peer.peer_id != F.col(ATM_ID)), 1, k
    )
    return (
        join_hot_keys_salted(
            locations, reduce(DataFrame.unionByName, finished), AXES, [ATM_ID]
        )
        .select(ATM_ID, F.posexplode(neighbours).alias("place", "peer"))
        .select(
            ATM_ID,
            (F.col("place") + 1).alias("peer_rank"),
            "peer.peer_id",
            "peer.distance_m",
            "peer.peer_level_kwd",
        )
    )
