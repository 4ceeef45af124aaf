"""Join operators with size-based broadcasting and skew handling for shuffle joins."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.errors import require_positive
from arpent.functions import geo
from arpent.operators.combine import union_by_name
from arpent.session import get_parallelism
from arpent.sources.workspace import stage, get_staged_size_bytes

BROADCAST_LIMIT_SETTING = "spark.arpent.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 2**20

# A grid cell's three indices are packed into one bigint. They fit for cells down to the size below.
_CELL_STRIDES = (2**42, 2**21, 1)
_SMALLEST_CELL_METRES = 10.0
_NEIGHBOUR_CELL_OFFSETS = [
    sum(delta * stride for delta, stride in zip(deltas, _CELL_STRIDES, strict=True))
    for deltas in product((-1, 0, 1), repeat=3)
]
_MAX_SALTS = 64


def look_up(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join to a computed lookup table that has one row per key.

    The table is staged so that Spark knows its size. A small table is broadcast; a large one uses
    a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return rows.join(stage(table), list(keys), "left")


def left_join_bypassing_null_keys(
    rows: DataFrame, table: DataFrame, *keys: str
) -> DataFrame:
    """Left join, keeping rows with a null join key out of the shuffle to avoid skew."""
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    return union_by_name(
        [
            rows.where(~has_null_key).join(table, list(keys), "left"),
            rows.where(has_null_key),
        ]
    )


def prefilter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter stored rows to those matching the batch on ``keys``, allowing false positives.

    The batch's key hashes are usually small enough to broadcast, so the stored table is scanned
    without a shuffle. The batch is read twice, so cache or materialize it first.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    batch_hashes_df = stage(batch_df.select(key_hash).distinct())
    return (
        stored_df.select("*", key_hash)
        .join(batch_hashes_df, "_key_hash", "left_semi")
        .drop("_key_hash")
    )


def filter_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose ``keys`` are not stored yet, using a null-safe anti join."""
    join_condition = F.expr(
        " AND ".join(f"new.`{key}` <=> stored.`{key}`" for key in keys)
    )
    existing_keys_df = prefilter_by_batch_keys(stored_df.select(*keys), batch_df, keys)
    return batch_df.alias("new").join(
        existing_keys_df.alias("stored"), join_condition, "left_anti"
    )


def _assign_grid_cells(
    rows: DataFrame, prefix: str, cell_size: float
) -> tuple[DataFrame, list[Column]]:
    """Filter to valid points and add their Cartesian coordinates and grid ``_cell``."""
    coord_names = [prefix + axis for axis in "xyz"]
    cell_sql = " + ".join(
        f"floor({name} / {cell_size}D) * {stride}L"
        for name, stride in zip(coord_names, _CELL_STRIDES, strict=True)
    )
    cartesian_df = rows.where(geo.is_valid_point("latitude", "longitude")).withColumns(
        dict(zip(coord_names, geo.to_cartesian("latitude", "longitude"), strict=True))
    )
    return cartesian_df.selectExpr("*", f"{cell_sql} AS _cell"), [
        F.col(name) for name in coord_names
    ]


def _explode_neighbour_cells(points_df: DataFrame) -> DataFrame:
    """Explode each point into 27 rows: one for its own ``_cell`` and one per adjacent cell."""
    exploded_df = points_df.withColumn(
        "_step", F.explode(F.lit(_NEIGHBOUR_CELL_OFFSETS))
    )
    return exploded_df.withColumn("_cell", F.expr("_cell + _step"))


def radius_join(
    points_df: DataFrame, places_df: DataFrame, radius_metres: float, point_key: str
) -> DataFrame:
    """Join each point to all places within a great-circle distance of ``radius_metres``.

    Both inputs need ``latitude`` and ``longitude``. The result has the point's columns, the
    place's non-coordinate columns and their ``distance`` in metres. Points are distributed across
    partitions by ``point_key``, which must be an integer column without skew.

    Space is divided into cubic cells as wide as the radius, so all matches for a point lie in the
    27 surrounding cells, even at the poles and across the date line, and an equi-join on the cell
    finds them. When places are broadcast, all pairs for a point are in one partition and can be
    grouped or ranked by ``point_key`` without a shuffle. Otherwise the join key is salted, because
    a city's points are concentrated in a few cells.
    """
    require_positive(radius_metres=radius_metres)
    max_chord = geo.arc_to_chord(radius_metres)
    cell_size = max(max_chord * 1.000001, _SMALLEST_CELL_METRES)
    spark = points_df.sparkSession
    num_partitions = get_parallelism(spark)
    broadcast_limit = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    place_columns = [
        name for name in places_df.columns if name not in ("latitude", "longitude")
    ]

    targets_df, place_coords = _assign_grid_cells(places_df, "_place_", cell_size)
    targets_df = stage(targets_df.drop("latitude", "longitude"))
    probes_df, point_coords = _assign_grid_cells(points_df, "_point_", cell_size)
    # Set the partition count explicitly: Spark would size it by the points, but pairs far outnumber them.
    if get_staged_size_bytes(targets_df) <= broadcast_limit:
        probes_df = _explode_neighbour_cells(
            probes_df.repartition(num_partitions, point_key)
        )
        candidates_df = probes_df.join(F.broadcast(targets_df), "_cell")
    else:
        join_keys = ["_cell", "_salt"]
        num_salts = min(num_partitions, _MAX_SALTS)
        probes_df = probes_df.selectExpr(
            "*", f"pmod(xxhash64({point_key}), {num_salts}) AS _salt"
        )
        targets_df = targets_df.selectExpr(
            "*", f"explode(sequence(0L, {num_salts - 1}L)) AS _salt"
        )
        probes_df = _explode_neighbour_cells(probes_df).repartition(
            num_partitions, *join_keys
        )
        candidates_df = probes_df.join(
            targets_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )

    squared_chord = geo.squared_chord(point_coords, place_coords)
    pairs_df = candidates_df.where(squared_chord <= max_chord * max_chord)
    distance = geo.squared_chord_to_arc(squared_chord).alias("distance")
    return pairs_df.select(*points_df.columns, *place_columns, distance)
