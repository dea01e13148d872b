"""Graph analysis of land borders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from siltworks.operators.graph import connected_components, find_nearest_source
from siltworks.operators.joins import salted_join
from siltworks.session import checkpoint


def build_border_edges(countries: DataFrame) -> DataFrame:
    """Return directed edges (a, b) between stored countries, where a lists b as a neighbour."""
    edges = countries.selectExpr("code_iso3 AS a", "explode(borders) AS b")
    return edges.join(countries.selectExpr("code_iso3 AS b"), "b", "left_semi")


def find_landmasses(countries: DataFrame) -> DataFrame:
    """Assign each country to a landmass: a connected component labelled by its lowest code."""
    components = connected_components(build_border_edges(countries)).toDF(
        "code_iso3", "component"
    )
    members = checkpoint(
        countries.join(components, "code_iso3", "left").selectExpr(
            "code_iso3", "population", "coalesce(component, code_iso3) AS component"
        )
    )
    totals = members.groupBy("component").agg(
        F.min("code_iso3").alias("landmass"),
        count("*").alias("landmass_countries"),
        F.sum("population").alias("landmass_population"),
    )
    joined = salted_join(members, totals, ["component"], "inner", ["code_iso3"])
    return joined.drop("component", "population")


def count_crossings_to_coast(countries: DataFrame) -> DataFrame:
    """Return each country's minimum border crossings to a coastal country, or null if unreachable."""
    coastal_nodes = countries.where("NOT landlocked").selectExpr("code_iso3 AS node")
    nearest_coast = find_nearest_source(
        build_border_edges(countries), coastal_nodes
    ).selectExpr("node AS code_iso3", "steps AS crossings", "source AS coast_iso3")
    return countries.select("code_iso3").join(nearest_coast, "code_iso3", "left")
