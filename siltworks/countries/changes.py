"""Track country changes across runs. The versioned table stores only the latest state."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from siltworks.feeds.countries import BASIC, get_accepted_records, extract_run_records
from siltworks.functions.times import truncate_to_day
from siltworks.operators.asof import asof_join
from siltworks.operators.joins import lookup_join
from siltworks.operators.keyed import last_per_key
from siltworks.operators.ordered import build_validity_ranges, with_previous
from siltworks.schemas import COUNTRIES, RUN_KEY, Table
from siltworks.session import checkpoint

TRACKED_COLUMNS = (
    "name_common",
    "capital",
    "region",
    "subregion",
    "area",
    "population",
)
ALERT_CHANGE_RATIO = Decimal("0.1")

COUNTRY_CHANGES = Table(
    "country_changes",
    f"""code_iso3 string, change_no int, {COUNTRIES.schema_of(*TRACKED_COLUMNS)},
    valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean""",
    key=("code_iso3", "change_no"),
)


def _get_staged_records(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    records = extract_run_records(responses, [BASIC], ["code_iso3", *columns])
    return get_accepted_records(records, BASIC).where("code_iso3 IS NOT NULL")


def _sightings(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate staged records to one row per run and country, keeping the last record."""
    return last_per_key(
        _get_staged_records(responses, columns),
        [*RUN_KEY, "code_iso3"],
        ["position"],
        columns,
    )


def population_differences(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Return staged records whose population is non-null and differs from the stored value."""
    stored = countries.selectExpr(
        "code_iso3", "name_common AS stored_name", "population AS stored_population"
    )
    staged = _get_staged_records(responses, ["name_common", "population"])
    return (
        lookup_join(staged, stored, ["code_iso3"], "inner", ["response_id", "position"])
        .where("population <> stored_population")
        .selectExpr(
            "response_id",
            "position",
            "execution_id",
            "code_iso3",
            "name_common AS staged_name",
            "stored_name",
            "population AS staged_population",
            "stored_population",
            "'DIFFERENT' AS status",
        )
    )


def population_alerts(
    responses: DataFrame,
    countries: DataFrame,
    threshold_ratio: Decimal = ALERT_CHANGE_RATIO,
) -> DataFrame:
    """Return per-run population changes that exceed `threshold_ratio` of the last known value."""
    populations = checkpoint(
        _sightings(responses, ["population"]).where("population IS NOT NULL")
    )
    lagged = with_previous(
        populations, ["code_iso3"], RUN_KEY, truncate_to_day("run_ts"), ["population"]
    )
    stored = countries.selectExpr("code_iso3", "population AS stored_population")
    old_value_sql = "CAST(old_population AS decimal(20,0))"
    return (
        lookup_join(lagged, stored, ["code_iso3"], "left", RUN_KEY)
        .selectExpr(
            *RUN_KEY,
            "code_iso3",
            "coalesce(previous.population, stored_population) AS old_population",
            "population AS new_population",
        )
        .where(
            f"abs(new_population - {old_value_sql}) > abs({old_value_sql}) * {threshold_ratio}"
        )
        .selectExpr(
            "*",
            f"try_divide(double(new_population - {old_value_sql}), {old_value_sql}) AS relative_change",
        )
    )


def build_change_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per country state and its validity range."""
    snapshots = _sightings(responses, TRACKED_COLUMNS)
    return build_validity_ranges(
        snapshots, ["code_iso3"], RUN_KEY, truncate_to_day("run_ts"), TRACKED_COLUMNS
    )


def lookup_as_of_request_time(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each 'code' request to its country's latest staged record as of the request time."""
    value_cols = ["name_common", "region", "population"]
    staged = _get_staged_records(responses, value_cols)
    snapshots = checkpoint(
        last_per_key(
            staged, ["code_iso3", "run_ts"], ["execution_id", "position"], value_cols
        )
    )
    code_requests = requests.where("kind = 'code' AND term IS NOT NULL").selectExpr(
        "request_id", "requested_at", "upper(trim(term)) AS code_iso3"
    )
    return (
        asof_join(
            code_requests,
            snapshots,
            ["code_iso3"],
            "requested_at",
            "run_ts",
            spread_by=["request_id"],
        )
        .where("before IS NOT NULL")
        .selectExpr(
            *code_requests.columns, *(f"before.{column}" for column in value_cols)
        )
    )
