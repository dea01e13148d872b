"""Exact nearest-neighbour search and distance-based clustering on the sphere.

Both use a 3D grid of cubes as a spatial index. Dense cubes are subdivided recursively instead of
being compared site by site, and sub-cubes that cannot contain a result are pruned by bounding box.
A city with a third of all sites costs a few more iterations rather than a quadratic join.

Sites have `site_id` and `site` columns. Probes (query points) have `probe_id` and `probe`. See
`functions.sphere.position`.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from siltworks.functions.sphere import arc_to_chord_km, great_circle_km
from siltworks.operators.graph import connected_components
from siltworks.operators.joins import salted_join
from siltworks.operators.keyed import first_per_key
from siltworks.session import checkpoint, measured_checkpoint

AXES = "xyz"
# A cube with more sites than this is split SPLIT_FACTOR ways along each axis.
MAX_LEAF_SITES = 64
SPLIT_FACTOR = 4
# Floating-point tolerance (one micrometre). Distances that differ by less are treated as equal.
TOLERANCE_KM = 1e-9


def find_nearest_sites(
    probes: DataFrame, sites: DataFrame, max_km: float, leaf_sites: int = MAX_LEAF_SITES
) -> DataFrame:
    """Return `probe_id`, `site_id` and `distance_km` of each probe's nearest site within `max_km`.

    The lowest `site_id` breaks ties. Probes with no site in range are omitted.
    """
    unique_sites = _deduplicate_sites(sites)
    radius = arc_to_chord_km(max_km) + TOLERANCE_KM
    side = 2 * radius
    # The search diameter equals the cube side, so the search spans two cubes along each axis.
    corner_cube = _cube_index_sql("probe", side, shift=-radius)
    probe_cubes = probes.selectExpr("probe_id", "probe", f"{corner_cube} AS cube")
    probe_cubes = _explode_cube_offsets(probe_cubes, list(product((0, 1), repeat=3)))
    candidates = salted_join(
        probe_cubes,
        _aggregate_cubes(unique_sites, side),
        ["cube"],
        "inner",
        ["probe_id"],
    )
    return first_per_key(
        _search_cubes(
            candidates, unique_sites, side, max_km, leaf_sites, any_will_do=False
        ),
        ["probe_id"],
        [f"round(distance_km / {TOLERANCE_KM})", "site_id"],
        ["site_id", "distance_km"],
    )


def cluster_by_distance(
    sites: DataFrame, link_km: float, leaf_sites: int = MAX_LEAF_SITES
) -> DataFrame:
    """Cluster sites connected by links of at most `link_km` (single-linkage clustering).

    Returns `site_id`, `cluster_id` (the cluster's lowest `site_id`) and `cluster_size`. Cubes are
    small enough that all sites in one are linked, which reduces the problem to a sparse graph of
    cubes. `sites` is read several times.
    """
    side = (arc_to_chord_km(link_km) - TOLERANCE_KM) / math.sqrt(3)
    indexed_sites = sites.selectExpr(
        "site_id", "site", f"{_cube_index_sql('site', side)} AS cube"
    )
    cubes = checkpoint(_aggregate_cubes(sites, side))
    components = connected_components(
        _build_cube_edges(sites, cubes, side, link_km, leaf_sites)
    )
    labelled_cubes = checkpoint(
        cubes.join(
            components.toDF("site_id", "component"), "site_id", "left"
        ).selectExpr(
            "cube", "site_id", "sites", "coalesce(component, site_id) AS component"
        )
    )
    clusters = labelled_cubes.groupBy("component").agg(
        F.min("site_id").alias("cluster_id"), F.sum("sites").alias("cluster_size")
    )
    cube_clusters = salted_join(
        labelled_cubes, clusters, ["component"], "inner", ["site_id"]
    ).select("cube", "cluster_id", "cluster_size")
    return salted_join(
        indexed_sites, cube_clusters, ["cube"], "inner", ["site_id"]
    ).select("site_id", "cluster_id", "cluster_size")


def _build_cube_edges(
    sites: DataFrame, cubes: DataFrame, side: float, link_km: float, leaf_sites: int
) -> DataFrame:
    """Return edges between cubes with linked sites, identifying cubes by their lowest `site_id`."""
    forward_offsets = [
        offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    origin_cubes = cubes.selectExpr(
        "cube", "cube AS home", "site_id AS home_id", "site AS home_site"
    )
    cube_pairs = checkpoint(
        _explode_cube_offsets(origin_cubes, forward_offsets)
        .join(cubes, "cube")
        .withColumn("linked", great_circle_km("home_site", "site") <= link_km)
    )
    # If two cubes' representative sites are too far apart, probe one with every site of the other.
    unique_sites = _deduplicate_sites(sites)
    probes = unique_sites.selectExpr(
        "site_id AS spot_id",
        "site AS probe",
        f"{_cube_index_sql('site', side)} AS home",
    )
    candidates = salted_join(
        probes, cube_pairs.where("NOT linked"), ["home"], "inner", ["spot_id"]
    ).selectExpr("*", "struct(home_id AS a, site_id AS b, spot_id) AS probe_id")
    matches = _search_cubes(
        candidates, unique_sites, side, link_km, leaf_sites, any_will_do=True
    )
    direct_edges = cube_pairs.where("linked").selectExpr("home_id AS a", "site_id AS b")
    return direct_edges.unionByName(matches.select("probe_id.a", "probe_id.b"))


def _search_cubes(
    candidates: DataFrame,
    unique_sites: DataFrame,
    side: float,
    max_km: float,
    leaf_sites: int,
    any_will_do: bool,
) -> DataFrame:
    """Return sites within `max_km` from each probe's candidate cubes, including the nearest one.

    With `any_will_do`, a probe's search stops as soon as it finds any site in range.
    """
    matches = []
    while True:
        split_condition = f"sites > {leaf_sites}" if side > TOLERANCE_KM else "false"
        candidates, step_counts = measured_checkpoint(
            _plan_search_steps(
                candidates, arc_to_chord_km(max_km), split_condition, any_will_do
            ),
            scans="count_if(step = 'scan')",
            splits="count_if(step = 'split')",
        )
        matches.append(candidates.where("step = 'stop'"))
        pending = candidates.drop("site_id", "site")
        indexed_sites = unique_sites.selectExpr(
            "*", f"{_cube_index_sql('site', side)} AS cube"
        )
        if step_counts["scans"]:
            to_scan = pending.where("step = 'scan'")
            matches.append(
                salted_join(to_scan, indexed_sites, ["cube"], "inner", ["probe_id"])
            )
        if not step_counts["splits"]:
            break
        side /= SPLIT_FACTOR
        child_cubes = _aggregate_cubes(
            indexed_sites.withColumnRenamed("cube", "parent"), side, "parent"
        )
        to_split = pending.where("step = 'split'").withColumnRenamed("cube", "parent")
        candidates = salted_join(
            to_split, child_cubes, ["parent"], "inner", ["probe_id"]
        )
    return (
        reduce(DataFrame.unionByName, matches)
        .select(
            "probe_id", "site_id", great_circle_km("probe", "site").alias("distance_km")
        )
        .where(f"distance_km <= {max_km}")
    )


def _plan_search_steps(
    candidates: DataFrame, radius: float, split_condition: str, any_will_do: bool
) -> DataFrame:
    """Prune each probe's candidate cubes and label the rest with the next search `step`.

    Every cube has a representative site, and `best` is the distance to the nearest of those. A cube
    whose bounding box is further away is pruned. The steps are 'stop' (use the representative
    site), 'scan' (compare all sites) and 'split' (subdivide the cube).
    """
    box_distance = _norm_sql("greatest(low_{0} - probe.{0}, probe.{0} - high_{0}, 0)")
    site_distance = _norm_sql("site.{0} - probe.{0}")
    stop_condition = (
        f"sites = 1 OR best < {radius - TOLERANCE_KM}" if any_will_do else "sites = 1"
    )
    step = f"CASE WHEN {stop_condition} THEN 'stop' WHEN {split_condition} THEN 'split' ELSE 'scan' END"
    return (
        candidates.selectExpr("*", f"{box_distance} AS to_box")
        .where(f"to_box <= {radius + TOLERANCE_KM}")
        .selectExpr("*", f"min({site_distance}) OVER (PARTITION BY probe_id) AS best")
        .where(f"to_box <= best + {TOLERANCE_KM}")
        .selectExpr("probe_id", "probe", "cube", "site_id", "site", f"{step} AS step")
    )


def _deduplicate_sites(sites: DataFrame) -> DataFrame:
    """Keep the lowest `site_id` per position, since splitting cannot separate co-located sites."""
    return checkpoint(sites.groupBy("site").agg(F.min("site_id").alias("site_id")))


def _aggregate_cubes(sites: DataFrame, side: float, *group_columns: str) -> DataFrame:
    """Return each non-empty cube's site count, bounding box and representative (lowest-id) site."""
    return sites.groupBy(
        *group_columns, expr(f"{_cube_index_sql('site', side)} AS cube")
    ).agg(
        expr("count(*) AS sites"),
        expr("min(site_id) AS site_id"),
        expr("min_by(site, site_id) AS site"),
        *(expr(f"min(site.{axis}) AS low_{axis}") for axis in AXES),
        *(expr(f"max(site.{axis}) AS high_{axis}") for axis in AXES),
    )


def _cube_index_sql(point: str, side: float, shift: float = 0.0) -> str:
    """Return SQL for the grid indexes of the cube that contains a position."""
    indexes = (
        f"floor(({point}.{axis} + {shift}D) / {side}D) AS {axis}" for axis in AXES
    )
    return f"struct({', '.join(indexes)})"


def _explode_cube_offsets(df: DataFrame, offsets: list[tuple[int, ...]]) -> DataFrame:
    """Return one copy of each row per offset, with its `cube` shifted by that offset."""
    shifted_indexes = ", ".join(
        f"cube.{axis} + _step[{n}] AS {axis}" for n, axis in enumerate(AXES)
    )
    return df.selectExpr(
        "*",
        f"explode(array({', '.join(f'array{offset}' for offset in offsets)})) AS _step",
    ).selectExpr("* EXCEPT (cube, _step)", f"struct({shifted_indexes}) AS cube")


def _norm_sql(component_template: str) -> str:
    """Return SQL for a vector's Euclidean norm, given a template for its per-axis component."""
    return f"sqrt({' + '.join(f'pow({component_template.format(axis)}, 2)' for axis in AXES)})"
