"""Exact fixed-radius neighbor sums that avoid a pairwise join in dense areas.

Locations are converted to unit vectors, so the poles and antimeridian need no special handling.
Points are grouped into cells with a bounding box and totals. For each target, a cell is

* pruned if it is entirely outside the radius;
* counted using its totals if it is entirely inside the radius;
* searched within one task for all its targets if it crosses the boundary and is sparse; or
* subdivided and checked again if it crosses the boundary and is dense, unless so few pairs remain
  in the whole job that computing their distances directly is faster.

Only boundary cells are expanded, so a cluster of n locations costs about n * sqrt(n), not n^2.
That work is local to each task: until cells become dense, each location is shuffled about once.
"""

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fieldmark.frames import broadcast_if_small, union_all
from fieldmark.functions.metrics import sum_if
from fieldmark.functions.votes import total
from fieldmark.operators.joins import join_lookup
from fieldmark.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
SLICES_PER_AXIS = 4

# Top-level cells are cubes this many search radii wide, so most search areas fit in a single one.
CUBE_WIDTH_IN_RADII = 16

# Limits on the points, targets and distances held in memory while searching a cell.
SPARSE_CELL_POINTS = 50_000
TARGETS_PER_SEARCH = 50_000
DISTANCES_AT_ONCE = 20_000

# Computing up to this many distances is faster than launching jobs for another subdivision level.
DISTANCES_PER_LEVEL = 20_000_000

_AXES = "xyz"


def sum_within_radius(
    targets: DataFrame,
    points: DataFrame,
    radius_km: float,
    group_column: str,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Sum ``sum_columns`` over the points within ``radius_km`` of each target that has any.

    Both inputs must have one row per ``group_column``, ``lat`` and ``lon``. Only points in the same
    group as the target are included. Uses great-circle distance.
    """
    chord = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    target_keys = [group_column, "lat", "lon"]
    probes = _build_initial_probes(targets.select(*target_keys), group_column, chord)
    points = points.withColumns(_unit_vector())
    cube_key = _cube_key(
        group_column, [_cube_index(col(axis), chord) for axis in _AXES]
    )
    point_columns = ["lat", "lon", *_AXES, *sum_columns]
    points = points.select(
        cube_key.alias("parent"), cube_key.alias("cell"), *point_columns
    )

    min_dist_sq, max_dist_sq = _squared_distances_to_box()
    is_within_radius = (
        total((col(axis) - col(f"at_{axis}")) ** 2 for axis in _AXES) <= chord**2
    )
    is_dense = col("points") > SPARSE_CELL_POINTS
    is_inside = col("is_inside")
    probe_columns = [*probes.drop("parent").columns, "cell"]
    partial_sums, should_subdivide = [], True
    while should_subdivide:
        points = materialize(points)
        cells = materialize(_summarize_cells(points, sum_columns))
        overlaps = materialize(
            join_lookup(probes, cells, ["parent"], target_keys, "inner")
            .where(min_dist_sq <= chord**2)
            .select(
                *probe_columns,
                "points",
                *sum_columns,
                (max_dist_sq <= chord**2).alias("is_inside"),
            )
        )
        partial_sums.append(overlaps.where(is_inside))

        boundary_probes = overlaps.where(~is_inside)
        dense_pair_count = boundary_probes.agg(sum_if("points", is_dense)).first()[0]
        should_subdivide = dense_pair_count > DISTANCES_PER_LEVEL

        cell_bounds = cells.drop("parent", *sum_columns)
        points_with_bounds = join_lookup(
            points.drop("parent"), cell_bounds, ["cell"], _AXES, "inner"
        )
        sparse_inputs = boundary_probes.where(~is_dense), points_with_bounds.where(
            ~is_dense
        )
        partial_sums.append(
            _search_cells(*sparse_inputs, chord, target_keys, sum_columns)
        )

        probes = boundary_probes.where(is_dense).select(*probe_columns)
        points = points_with_bounds.where(is_dense)
        if should_subdivide:
            probes = probes.withColumnRenamed("cell", "parent")
            points = points.select(
                col("cell").alias("parent"),
                _child_cell_key().alias("cell"),
                *point_columns,
            )
        elif dense_pair_count:
            points = points.select("cell", *_AXES, *sum_columns)
            partial_sums.append(
                join_lookup(probes, points, ["cell"], target_keys, "inner").where(
                    is_within_radius
                )
            )

    return (
        union_all(df.select(*target_keys, *sum_columns) for df in partial_sums)
        .groupBy(*target_keys)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )


def _unit_vector(prefix: str = "") -> dict[str, Column]:
    lat, lon = radians("lat"), radians("lon")
    vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return {prefix + axis: value for axis, value in zip(_AXES, vector)}


def _cube_index(coordinate: Column, chord: float) -> Column:
    return floor(coordinate / (CUBE_WIDTH_IN_RADII * chord))


def _cube_key(group_column: str, indexes: Sequence[Column | str]) -> Column:
    return concat_ws(" ", group_column, *indexes)


def _build_initial_probes(
    targets: DataFrame, group_column: str, chord: float
) -> DataFrame:
    """Explode each target into the cubes its search area may overlap: one or two per axis."""
    probes = target_vectors = targets.withColumns(_unit_vector("at_"))
    padded_chord = chord * (1 + 1e-9)
    for axis in _AXES:
        index_bounds = (
            _cube_index(col(f"at_{axis}") + offset, chord)
            for offset in (-padded_chord, padded_chord)
        )
        probes = probes.withColumn(f"cube_{axis}", explode(sequence(*index_bounds)))
    cube_key = _cube_key(group_column, [f"cube_{axis}" for axis in _AXES])
    return probes.select(*target_vectors.columns, cube_key.alias("parent"))


def _summarize_cells(points: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    return points.groupBy("parent", "cell").agg(
        count("*").alias("points"),
        *(F.sum(name).alias(name) for name in sum_columns),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _squared_distances_to_box() -> tuple[Column, Column]:
    """Return the minimum and maximum squared distances from a probe to a cell's bounding box."""
    min_terms, max_terms = [], []
    for axis in _AXES:
        coordinate, low, high = (
            col(f"{prefix}_{axis}") for prefix in ("at", "low", "high")
        )
        min_terms.append(greatest(low - coordinate, coordinate - high, lit(0.0)) ** 2)
        max_terms.append(greatest(coordinate - low, high - coordinate) ** 2)
    return total(min_terms), total(max_terms)


def _child_cell_key() -> Column:
    """Return a point's child cell key. Slicing the bounding box, not the cube, splits any cluster."""
    slice_indexes = []
    for axis in _AXES:
        low = col(f"low_{axis}")
        high = col(f"high_{axis}")
        relative_position = try_divide(col(axis) - low, high - low)
        slice_indexes.append(
            least(floor(relative_position * SLICES_PER_AXIS), lit(SLICES_PER_AXIS - 1))
        )
    return concat_ws(" ", "cell", *slice_indexes)


def _search_cells(
    probes: DataFrame,
    points: DataFrame,
    chord: float,
    target_keys: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Sum over each probe's neighbors in its cell, without materializing pairs as rows.

    Probes without neighbors are omitted. Hot cells are salted, with points replicated per salt.
    """
    hot_cells = broadcast_if_small(
        probes.groupBy("cell")
        .agg(ceil(count("*") / TARGETS_PER_SEARCH).alias("shares"))
        .where(col("shares") > 1)
    )
    num_salts = coalesce("shares", lit(1))
    salted_probes = probes.join(hot_cells, "cell", "left").select(
        "cell", pmod(xxhash64(*target_keys), num_salts).alias("share"), *target_keys
    )
    replicated_points = points.join(hot_cells, "cell", "left").select(
        "cell",
        explode(sequence(lit(0), num_salts - 1)).alias("share"),
        "lat",
        "lon",
        *sum_columns,
    )
    combined = salted_probes.withColumn("is_point", lit(False)).unionByName(
        replicated_points.fillna(0, sum_columns).withColumn("is_point", lit(True)),
        allowMissingColumns=True,
    )
    schema = probes.select(*target_keys, *sum_columns).schema
    arrow_schema = to_arrow_schema(schema)

    def search_cell(cell: pa.Table) -> pa.Table:
        cell_probes = cell.filter(pc.invert(cell["is_point"]))
        cell_points = cell.filter(cell["is_point"])
        neighbor_counts, *sums = _sum_within_chord(
            _to_matrix(cell_probes, _AXES),
            _to_matrix(cell_points, _AXES),
            _to_matrix(cell_points, ["is_point", *sum_columns]),
            chord,
        )
        result = pa.table(
            [*cell_probes.select(target_keys).columns, *sums], schema=arrow_schema
        )
        return result.filter(neighbor_counts > 0)

    # Compute unit vectors after repartitioning, since lat/lon is smaller to shuffle.
    return (
        combined.repartition("cell", "share")
        .withColumns(_unit_vector())
        .groupBy("cell", "share")
        .applyInArrow(search_cell, schema)
    )


def _to_matrix(table: pa.Table, columns: Iterable[str]) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in columns])


def _sum_within_chord(
    targets: np.ndarray, points: np.ndarray, values: np.ndarray, chord: float
) -> np.ndarray:
    """Sum ``values`` over each target's neighbors. Matrices have one column per target or point.

    Points within ``chord`` of the targets' entire bounding box contribute to every target. Only
    boundary points are rechecked, recursing on each half of the targets until few pairs remain.
    """
    low = targets.min(axis=1, keepdims=True, initial=np.inf)
    high = targets.max(axis=1, keepdims=True, initial=-np.inf)
    is_inside = _is_within_chord(np.maximum(points - low, high - points), chord)
    is_boundary = _is_within_chord(points - points.clip(low, high), chord) & ~is_inside
    sums = (
        values[:, is_inside].sum(axis=1, keepdims=True).repeat(targets.shape[1], axis=1)
    )
    points = points[:, is_boundary]
    values = values[:, is_boundary]
    if targets.shape[1] * points.shape[1] <= DISTANCES_AT_ONCE:
        is_neighbor = _is_within_chord(map(np.subtract.outer, points, targets), chord)
        return sums + np.matmul(values, is_neighbor, dtype=sums.dtype)
    widest_axis_order = targets[np.argmax(high - low)].argsort()
    for half in np.array_split(widest_axis_order, 2):
        sums[:, half] += _sum_within_chord(targets[:, half], points, values, chord)
    return sums


def _is_within_chord(deltas: Iterable[np.ndarray], chord: float) -> np.ndarray:
    """Return whether the Euclidean norm of the x, y and z deltas is at most ``chord``."""
    dx, dy, dz = deltas
    return dx * dx + dy * dy + dz * dz <= chord**2
