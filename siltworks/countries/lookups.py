"""Batch lookups against the stored countries table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siltworks.functions.terms import normalize_search_terms
from siltworks.operators.joins import lookup_join
from siltworks.operators.keyed import first_per_key
from siltworks.operators.substring import substring_join

# Normalized capital name, used as the lookup key for the air-quality API.
CAPITAL_SQL = "lower(trim(get(capital, 0)))"


def lookup_by_code(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Match each 'code' request to countries by two- or three-letter ISO code."""
    codes = countries.selectExpr(
        "explode(array_distinct(array(lower(code_iso2), lower(code_iso3)))) AS term",
        "code_iso3",
        "name_common",
        "population",
        "landlocked",
        "languages IS NOT NULL AS has_languages",
        "currencies IS NOT NULL AS has_currencies",
    )
    code_requests = normalize_search_terms(requests, "code")
    return lookup_join(code_requests, codes, ["term"], "inner", ["request_id"]).drop(
        "term", "kind"
    )


def lookup_by_name(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Match each 'name' request to countries whose common or official name contains its term."""
    names = countries.selectExpr(
        "explode(array(lower(name_common), lower(name_official))) AS text",
        "code_iso3",
        "name_common",
        "name_official",
        "region",
        "population",
    )
    name_requests = normalize_search_terms(requests, "name")
    matches = substring_join(name_requests, names, "code_iso3").drop("text").distinct()
    return lookup_join(name_requests, matches, ["term"], "inner", ["request_id"]).drop(
        "term", "kind"
    )


def lookup_by_area(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Match each 'region' or 'subregion' request to the countries in that area."""
    value_cols = ["name_common", "region", "subregion", "area", "population"]
    area_countries = countries.selectExpr(
        "stack(2, 'region', lower(region), 'subregion', lower(subregion)) AS (kind, term)",
        "code_iso3",
        *value_cols,
    )
    area_requests = normalize_search_terms(requests, "region", "subregion")
    return lookup_join(
        area_requests, area_countries, ["kind", "term"], "inner", ["request_id"]
    ).select("request_id", "code_iso3", "kind", *value_cols)


def join_country_columns(
    df: DataFrame, countries: DataFrame, code_col: str, *value_cols: str
) -> DataFrame:
    """Left join `value_cols` from `countries` on the two-letter country code in `code_col`.

    Countries that share a code are deduplicated to the lowest `code_iso3` to prevent join fan-out.
    `df` must have an `id` column.
    """
    deduplicated = first_per_key(countries, ["code_iso2"], ["code_iso3"], value_cols)
    return lookup_join(
        df,
        deduplicated.withColumnRenamed("code_iso2", code_col),
        [code_col],
        "left",
        ["id"],
    )


def get_capitals(countries: DataFrame) -> DataFrame:
    """Return each country's first capital in lowercase, for querying the air-quality API."""
    return (
        countries.selectExpr(f"{CAPITAL_SQL} AS capital", "code_iso2")
        .where("capital IS NOT NULL AND code_iso2 IS NOT NULL")
        .distinct()
    )
