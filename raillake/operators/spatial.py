"""Exact nearest-neighbour search within a great-circle radius.

Positions are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no special
handling, and indexed in a grid of cubic cells. Each probe (query point) is compared only with the sites in
the eight surrounding cells. Positions are deduplicated first. Cells that are still dense are not joined to
probes site by site: they are checked by bounding box and subdivided only for probes where that is inconclusive.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.functions.geo import EARTH_RADIUS_KM, great_circle_km, is_position
from raillake.operators.joins import lookup, union_all
from raillake.operators.ranking import with_row_number
from raillake.runtime import repartition_small_scan, stage

EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000
AXES = ("x", "y", "z")
POSITION = ("lat", "lon")
PROBE = ("probe_lat", "probe_lon")
# Well above the floating-point error of a distance and well below the one-metre rounding precision.
TOLERANCE_M = 1e-6
MIN_CUBE_SIZE_M = 1e-5
_RANKS = 1 << 38


def nearest_within(
    probes: DataFrame, sites: DataFrame, radius_m: int, cell_capacity: int = 128
) -> DataFrame:
    """Add the nearest ``site``, its ``distance_m`` and the number of ``candidates`` to each probe.

    Both DataFrames have ``lat`` and ``lon``; ``sites`` also has a sortable ``site`` column, whose lowest
    value breaks ties. Candidates are all sites whose distance, rounded to whole metres, is within the
    radius. Rows with invalid coordinates never match. ``cell_capacity`` is the number of distinct
    positions above which a cell is subdivided; it affects performance only.
    """
    if radius_m < 0:
        raise ValueError("The radius must not be negative.")
    is_valid = is_position(F.col("lat"), F.col("lon"))
    deduped = (
        sites.filter(is_valid)
        .groupBy(*POSITION)
        .agg(F.min("site").alias("site"), F.count("*").alias("sites"))
    )
    # Distance and rank are packed into one integer so a hash aggregate can find the minimum without a sort.
    site_points = stage(
        _with_cartesian_coordinates(with_row_number(deduped, ["site"], "rank")),
        "places",
    )
    probe_points = _with_cartesian_coordinates(
        probes.filter(is_valid).select(*POSITION).distinct()
    )
    matches = (
        _search_sites(probe_points, site_points.drop("site"), radius_m, cell_capacity)
        .filter(F.col("distance_m") <= radius_m)
        .groupBy(*PROBE)
        .agg(
            F.expr(f"min(distance_m * {_RANKS} + rank) as nearest"),
            F.sum("sites").alias("candidates"),
        )
        .selectExpr(
            *PROBE,
            f"nearest % {_RANKS} as rank",
            f"int(nearest div {_RANKS}) as distance_m",
            "candidates",
        )
        .withColumnsRenamed(dict(zip(PROBE, POSITION)))
    )
    nearest_sites = lookup(matches, site_points.select("rank", "site"), ["rank"]).drop(
        "rank"
    )
    return lookup(probes, nearest_sites, POSITION).fillna({"candidates": 0})


def _search_sites(
    probe_points: DataFrame, site_points: DataFrame, radius_m: int, cell_capacity: int
) -> DataFrame:
    """Return partial results per probe, each with a candidate site's ``rank``, a ``sites`` count, or both."""
    cell_size_m = 2.0 * (radius_m + 1)
    probe_cells = probe_points.withColumnsRenamed(dict(zip(POSITION, PROBE))).select(
        *PROBE,
        F.struct(*AXES).alias("origin"),
        _explode_octants([F.floor(F.col(axis) / cell_size_m - 0.5) for axis in AXES]),
        F.lit(False).alias("counted"),
    )
    results = []
    while True:
        site_points = site_points.withColumn(
            "cube", _xyz_struct([F.floor(F.col(axis) / cell_size_m) for axis in AXES])
        )
        dense_cells = _compute_bounding_boxes(site_points).filter(
            F.col("positions") > cell_capacity
        )
        if cell_size_m < MIN_CUBE_SIZE_M or dense_cells.isEmpty():
            return union_all([*results, _compute_distances(probe_cells, site_points)])
        dense_cells = stage(dense_cells, "boxes")
        box_bounds = repartition_small_scan(
            stage(
                _with_distance_bounds(
                    lookup(probe_cells, dense_cells, ["cube"], "inner"), radius_m
                ),
                "visits",
            ),
            *PROBE,
        )
        results += [
            _compute_distances(
                probe_cells, lookup(site_points, dense_cells, ["cube"], "anti")
            ),
            _resolve_contained_boxes(box_bounds, radius_m),
        ]
        probe_cells = _subdivide_unresolved_boxes(box_bounds, radius_m)
        site_points = stage(
            lookup(site_points, box_bounds.select("cube").distinct(), ["cube"], "semi"),
            "places",
        )
        cell_size_m /= 2


def _with_cartesian_coordinates(positions: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    xy_radius = EARTH_RADIUS_M * F.cos(lat)
    return positions.withColumns(
        {
            "x": xy_radius * F.cos(lon),
            "y": xy_radius * F.sin(lon),
            "z": EARTH_RADIUS_M * F.sin(lat),
        }
    )


def _xyz_struct(coordinates: list[Column]) -> Column:
    return F.struct(
        *(coordinate.alias(axis) for coordinate, axis in zip(coordinates, AXES))
    )


def _explode_octants(min_indices: list[Column]) -> Column:
    """Generate one row per cell of the 2 x 2 x 2 block that starts at ``min_indices``."""
    offsets = F.lit([list(corner) for corner in product((0, 1), repeat=3)])
    cells = F.transform(
        offsets,
        lambda offset: _xyz_struct(
            [index + offset[i] for i, index in enumerate(min_indices)]
        ),
    )
    return F.explode(cells).alias("cube")


def _compute_bounding_boxes(site_points: DataFrame) -> DataFrame:
    return site_points.groupBy("cube").agg(
        F.count("*").alias("positions"),
        F.sum("sites").alias("sites"),
        F.min("rank").alias("rank"),
        _xyz_struct([F.min(axis) for axis in AXES]).alias("low"),
        _xyz_struct([F.max(axis) for axis in AXES]).alias("high"),
    )


def _round_to_metres(distance_m: Column) -> Column:
    return F.floor(distance_m + 0.5).cast("int")


def _compute_distances(probe_cells: DataFrame, site_points: DataFrame) -> DataFrame:
    """Compute the distance from each probe to every site position in the sparse cells it searches."""
    distance_km = great_circle_km(*map(F.col, PROBE + POSITION))
    return lookup(probe_cells, site_points, ["cube"], "inner").select(
        *PROBE,
        _round_to_metres(distance_km * 1000).alias("distance_m"),
        "rank",
        F.when(~F.col("counted"), F.col("sites")).alias("sites"),
    )


def _with_distance_bounds(probe_cells: DataFrame, radius_m: int) -> DataFrame:
    """Add lower (``near``) and upper (``far``) probe-to-box distance bounds and prune boxes outside the radius."""

    def compute_arc_length(offsets: list[Column]) -> Column:
        chord = F.sqrt(sum(offset * offset for offset in offsets))
        return (
            2
            * EARTH_RADIUS_M
            * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
        )

    axis_offsets = [
        (
            F.col("low")[axis] - F.col("origin")[axis],
            F.col("origin")[axis] - F.col("high")[axis],
        )
        for axis in AXES
    ]
    min_distance = compute_arc_length(
        [F.greatest(below, above, F.lit(0.0)) for below, above in axis_offsets]
    )
    max_distance = compute_arc_length(
        [F.least(below, above) for below, above in axis_offsets]
    )
    box_bounds = probe_cells.withColumns(
        {
            "near": _round_to_metres(min_distance - TOLERANCE_M),
            "far": _round_to_metres(max_distance + TOLERANCE_M),
        }
    )
    return box_bounds.filter(F.col("near") <= radius_m).drop("low", "high", "positions")


def _resolve_contained_boxes(box_bounds: DataFrame, radius_m: int) -> DataFrame:
    """Return the site count of each box fully within the radius, plus its minimum rank if all sites are equidistant."""
    return box_bounds.filter(F.col("far") <= radius_m).select(
        *PROBE,
        F.col("far").alias("distance_m"),
        F.when(F.col("near") == F.col("far"), F.col("rank")).alias("rank"),
        F.when(~F.col("counted"), F.col("sites")).alias("sites"),
    )


def _subdivide_unresolved_boxes(box_bounds: DataFrame, radius_m: int) -> DataFrame:
    """Split a cell into octants if its box crosses the search radius or may contain the nearest site."""
    upper_bounds = box_bounds.groupBy(*PROBE).agg(F.min("far").alias("assured"))
    is_contained = F.col("far") <= radius_m
    return (
        lookup(box_bounds, upper_bounds, PROBE)
        .filter(
            (F.col("near") < F.col("far"))
            & (~is_contained | (F.col("near") <= F.col("assured")))
        )
        .select(
            *PROBE,
            "origin",
            _explode_octants([F.col("cube")[axis] * 2 for axis in AXES]),
            (F.col("counted") | is_contained).alias("counted"),
        )
    )
