"""Country report entry points. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.countries import borders, changes, lookups, reports
from siltworks.feeds.countries import compute_region_statistics
from siltworks.plans.maintenance import import_table
from siltworks.schemas import COUNTRIES, COUNTRY_RESPONSES, LOOKUP_REQUESTS
from siltworks.session import new_scratch_path
from siltworks.sources.tables import read_responses, read_table, read_tables


def countries_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up requested countries by ISO code, with the fields used to spot-check a load."""
    return lookups.lookup_by_code(
        *read_tables(spark, data_dir, LOOKUP_REQUESTS, COUNTRIES)
    )


def countries_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up requested countries by name substring."""
    return lookups.lookup_by_name(
        *read_tables(spark, data_dir, LOOKUP_REQUESTS, COUNTRIES)
    )


def countries_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries in each requested region or subregion."""
    return lookups.lookup_by_area(
        *read_tables(spark, data_dir, LOOKUP_REQUESTS, COUNTRIES)
    )


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country count, population and mean area per region."""
    return reports.region_summary(read_table(spark, data_dir, COUNTRIES))


def rank_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the regions in each run by population and by country count."""
    responses = read_responses(spark, data_dir, COUNTRY_RESPONSES)
    return reports.rank_regions(compute_region_statistics(responses))


def country_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored country has been updated since it was inserted."""
    return reports.audit_versions(read_table(spark, data_dir, COUNTRIES))


def preview_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first rows of all, newly inserted and landlocked countries."""
    return reports.build_previews(read_table(spark, data_dir, COUNTRIES))


def country_political_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest numeric code, independence status and UN membership."""
    return reports.get_latest_political_status(
        read_responses(spark, data_dir, COUNTRY_RESPONSES)
    )


def population_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's staged populations that differ from the stored values."""
    responses = read_responses(spark, data_dir, COUNTRY_RESPONSES)
    return changes.population_differences(
        responses, read_table(spark, data_dir, COUNTRIES)
    )


def population_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return populations that changed by more than 10 percent from their last known value."""
    responses = read_responses(spark, data_dir, COUNTRY_RESPONSES)
    return changes.population_alerts(responses, read_table(spark, data_dir, COUNTRIES))


def country_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 country history to a scratch table and read it back."""
    history = changes.build_change_history(
        read_responses(spark, data_dir, COUNTRY_RESPONSES)
    )
    return import_table(
        history, new_scratch_path(spark, "warehouse"), changes.COUNTRY_CHANGES
    ).read()


def country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested country's state as of the request time."""
    responses = read_responses(spark, data_dir, COUNTRY_RESPONSES)
    return changes.lookup_as_of_request_time(
        read_table(spark, data_dir, LOOKUP_REQUESTS), responses
    )


def border_landmasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into landmasses connected by land borders."""
    return borders.find_landmasses(read_table(spark, data_dir, COUNTRIES))


def borders_to_coast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the border crossings from each country to the nearest coastal country."""
    return borders.count_crossings_to_coast(read_table(spark, data_dir, COUNTRIES))
