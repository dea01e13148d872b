"""Compare graph and geospatial algorithms with brute-force implementations."""

from __future__ import annotations

import math
from itertools import combinations, pairwise
from random import Random

import pytest

from siltworks.functions.sphere import position
from siltworks.operators.graph import connected_components, find_nearest_source
from siltworks.operators.proximity import cluster_by_distance, find_nearest_sites
from tests.support import create_df, values


def compute_distance_km(point_a: tuple, point_b: tuple) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat = math.radians(latitude)
        lng = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
    )


def generate_coordinates(
    seed: int, count: int, degrees: float
) -> list[tuple[float, float]]:
    """Generate points near a pole, across the antimeridian, and in a region with a dense centre."""
    rng = Random(seed)

    def sample_offset(scale: float = 1.0) -> float:
        return rng.uniform(-degrees, degrees) * scale

    points = []
    for _ in range(count):
        points.append((90 - abs(sample_offset()), rng.uniform(-180, 180)))
        points.append((sample_offset(), (sample_offset() + 360) % 360 - 180))
        points.append((45 + sample_offset(), 9 + sample_offset()))
        points.append((45 + sample_offset(0.05), 9 + sample_offset(0.05)))
    return points


def create_positions_df(spark, points: list[tuple], name: str):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return create_df(spark, f"{name}_id int, lat double, lng double", rows).select(
        f"{name}_id", position("lat", "lng").alias(name)
    )


def groups(nodes, edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.mark.parametrize("leaf_sites", [6, 1000])
def test_nearest_sites_match_brute_force(spark, leaf_sites):
    sites = (
        generate_coordinates(1, 40, degrees=0.8)
        + [(45.0, 9.0)] * 30
        + [(90.0, 50.0), (90.0, -20.0)]
    )
    probes = generate_coordinates(2, 40, degrees=1.6) + [
        (45.0, 9.0),
        (90.0, 0.0),
        (-40.0, 0.0),
    ]
    nearest = [
        min((round(compute_distance_km(p, s), 8), n) for n, s in enumerate(sites))
        for p in probes
    ]
    result_df = find_nearest_sites(
        create_positions_df(spark, probes, "probe"),
        create_positions_df(spark, sites, "site"),
        50,
        leaf_sites,
    )
    assert values(result_df) == [
        (probe, site, pytest.approx(distance, abs=1e-6))
        for probe, (distance, site) in enumerate(nearest)
        if distance <= 50
    ]


@pytest.mark.parametrize("leaf_sites", [2, 1000])
def test_distance_clusters_match_brute_force(spark, leaf_sites):
    sites = generate_coordinates(3, 70, degrees=0.14) + [(45.0, 9.0)] * 3
    # Add lines of sites whose nearest endpoints are just under and just over 3 km apart.
    for start in (0, 0.0369, 0.0739):
        sites += [(start + step * 0.001, 60.0) for step in (5, 0, 1, 2, 8, 9, 10)]
    pairs = combinations(range(len(sites)), 2)
    edges = [
        (src, dst)
        for src, dst in pairs
        if compute_distance_km(sites[src], sites[dst]) <= 3
    ]
    cluster_by_site = groups(range(len(sites)), edges)
    assert values(
        cluster_by_distance(create_positions_df(spark, sites, "site"), 3, leaf_sites)
    ) == [
        (site, min(members), len(members)) for site, members in cluster_by_site.items()
    ]


def test_connected_components_handle_long_chain_star_and_loops(spark):
    edges = [
        *pairwise(range(150)),
        *((200, n) for n in range(201, 900)),
        (900, 900),
        (149, 148),
    ]
    components = connected_components(create_df(spark, "a int, b int", edges)).groupBy(
        "component"
    )
    assert values(
        components.agg({"node": "min", "*": "count"}), "`min(node)`", "`count(1)`"
    ) == [
        (0, 150),
        (200, 700),
    ]


def test_finds_nearest_source_and_breaks_ties_by_lowest_id(spark):
    edges_df = create_df(
        spark, "a int, b int", [*pairwise([9, 2, 3, 4, 1]), (3, 5), (5, 5), (7, 8)]
    )
    sources_df = create_df(spark, "node int", [(9,), (1,), (6,)])
    assert values(
        find_nearest_source(edges_df, sources_df), "node", "steps", "source"
    ) == [
        (1, 0, 1),
        (2, 1, 9),
        (3, 2, 1),
        (4, 1, 1),
        (5, 3, 1),
        (6, 0, 6),
        (9, 0, 9),
    ]
