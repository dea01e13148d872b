"""Summary reports on the countries table and the latest country API responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, desc_nulls_first, rank

from siltworks.feeds.countries import (
    POLITICAL,
    get_accepted_records,
    extract_all_records,
)
from siltworks.functions.statistics import decimal_mean
from siltworks.operators.keyed import last_per_key
from siltworks.schemas import RUN_KEY

# Filter condition and row limit for each preview.
PREVIEW_SPECS = {
    "first": ("true", 10),
    "new": ("version = 1", 10),
    "landlocked": ("landlocked", 1),
}


def region_summary(countries: DataFrame) -> DataFrame:
    """Aggregate population and area by region, most populous first. Averages ignore nulls."""
    return (
        countries.groupBy("region")
        .agg(
            count("*").alias("country_count"),
            F.sum("population").alias("total_population"),
            avg("population").alias("avg_population"),
            F.max("population").alias("largest_population"),
            decimal_mean("area").alias("avg_area"),
        )
        .orderBy(desc_nulls_first("total_population"), "region")
    )


def rank_regions(region_stats: DataFrame) -> DataFrame:
    """Rank the few regions requested in each run by population and by country count."""
    run_window = Window.partitionBy(*RUN_KEY)
    return region_stats.select(
        *RUN_KEY,
        "region",
        "total_countries",
        "total_population",
        rank()
        .over(run_window.orderBy(desc("total_population")))
        .alias("population_rank"),
        rank()
        .over(run_window.orderBy(desc("total_countries")))
        .alias("countries_rank"),
    )


def audit_versions(countries: DataFrame) -> DataFrame:
    """Label each country as inserted or updated, most recently modified first."""
    return countries.selectExpr(
        "code_iso3",
        "name_common",
        "first_loaded_at",
        "last_updated_at",
        "version",
        "CASE WHEN version = 1 THEN 'inserted' WHEN version > 1 THEN 'updated' END AS state",
        "(last_updated_at > first_loaded_at) IS TRUE AS updated_since_load",
    ).orderBy(desc_nulls_first("last_updated_at"), "code_iso3")


def build_previews(countries: DataFrame) -> DataFrame:
    """Return sample rows for spot-checking a load, selected in code order for determinism."""
    previews = (
        countries.where(condition)
        .selectExpr(
            f"'{name}' AS preview", "code_iso3", "name_common", "region", "population"
        )
        .orderBy("code_iso3")
        .limit(row_limit)
        for name, (condition, row_limit) in PREVIEW_SPECS.items()
    )
    return reduce(DataFrame.unionByName, previews)


def get_latest_political_status(responses: DataFrame) -> DataFrame:
    """Return each country's latest political record and the number of runs it appeared in."""
    records = get_accepted_records(
        extract_all_records(responses, [POLITICAL]), POLITICAL
    )
    return last_per_key(
        records.where("code_iso3 IS NOT NULL"),
        ["code_iso3"],
        ["run_ts", "response_id", "position"],
        ["code_iso2", *POLITICAL.values, "run_ts AS last_seen_at"],
        runs_seen="count(DISTINCT run_ts, execution_id)",
    )
