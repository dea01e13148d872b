"""Extract country records from country API responses.

The API returns only a few fields per call, so each run requests several field sets. Each response
body is a JSON array with one record per country.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from siltworks.functions.documents import (
    LIST_TYPE,
    OBJECT_TYPE,
    Field,
    json_cast_sql,
    json_element_sql,
    parse_json,
    record_schema,
    typed_columns,
)
from siltworks.operators.keyed import last_per_key
from siltworks.schemas import RUN_KEY

# JSON path and data type of each country column.
FIELDS = {
    field.column: field
    for field in (
        Field("code_iso2", "cca2", "string"),
        Field("code_iso3", "cca3", "string"),
        Field("code_numeric", "ccn3", "string"),
        Field("name_common", "name.common", "string"),
        Field("name_official", "name.official", "string"),
        Field("name_native", "name.nativeName", OBJECT_TYPE),
        Field("capital", "capital", LIST_TYPE),
        Field("region", "region", "string"),
        Field("subregion", "subregion", "string"),
        Field("latitude", "latlng[0]", "decimal(10,6)"),
        Field("longitude", "latlng[1]", "decimal(10,6)"),
        Field("area", "area", "decimal(15,2)"),
        Field("landlocked", "landlocked", "boolean"),
        Field("population", "population", "bigint"),
        Field("languages", "languages", OBJECT_TYPE),
        Field("currencies", "currencies", OBJECT_TYPE),
        Field("timezones", "timezones", LIST_TYPE),
        Field("borders", "borders", LIST_TYPE),
        Field("flag_emoji", "flag", "string"),
        Field("flag_svg", "flags.svg", "string"),
        Field("independent", "independent", "boolean"),
        Field("un_member", "unMember", "boolean"),
    )
}

# JSON keys that must hold an object or array when present, each mapped to one nested column.
CONTAINER_COLUMNS = {"name": "name_common", "latlng": "latitude", "flags": "flag_svg"}


@dataclass(frozen=True)
class FieldSet:
    """An API request type and the columns it returns in addition to the two country codes."""

    name: str
    values: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return ["code_iso2", "code_iso3", *self.values]

    @property
    def accepts_sql(self) -> str:
        """SQL predicate matching this field set's successfully flattened records."""
        return f"field_set = '{self.name}' AND reason IS NULL"

    @property
    def members(self) -> list[str]:
        """The top-level JSON keys of a record, as named by the API."""
        return list(dict.fromkeys(FIELDS[column].member for column in self.columns))


_NAME_COLUMNS = ("name_common", "name_official", "name_native")
_REGION_AND_SIZE_COLUMNS = ("region", "subregion", "area", "population")
_STATUS_COLUMNS = ("independent", "un_member")

BASIC = FieldSet("basic", (*_NAME_COLUMNS, "capital", *_REGION_AND_SIZE_COLUMNS))
GEO = FieldSet("geo", ("latitude", "longitude", "landlocked", "borders"))
CULTURE = FieldSet(
    "culture",
    (
        "code_numeric",
        "languages",
        "currencies",
        "timezones",
        "flag_emoji",
        "flag_svg",
        *_STATUS_COLUMNS,
    ),
)
POLITICAL = FieldSet("political", ("code_numeric", *_STATUS_COLUMNS))
WIDE = FieldSet("wide", (*BASIC.values, "latitude", "longitude", "flag_svg"))
REGION = FieldSet("region", (*_REGION_AND_SIZE_COLUMNS, "landlocked", *_STATUS_COLUMNS))

STAGED_FIELD_SETS = (BASIC, GEO, CULTURE)
FIELD_SETS = (*STAGED_FIELD_SETS, POLITICAL, WIDE, REGION)


def extract_run_records(
    responses_df: DataFrame,
    field_sets: Sequence[FieldSet],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the records to stage from the latest usable response per run and field set.

    A retry supersedes earlier calls unless it failed or returned no records. Each row has its
    response ID, run key, `position` and the typed `columns` (default: all in the field sets).
    Elements that cannot be flattened have a rejection `reason` and their raw JSON in `element`.
    """
    return _extract_records(
        responses_df, field_sets, columns, one_response_per=[*RUN_KEY, "field_set"]
    )


def extract_all_records(
    responses_df: DataFrame,
    field_sets: Sequence[FieldSet],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Like `extract_run_records`, but for every distinct response, including superseded ones."""
    return _extract_records(
        responses_df, field_sets, columns, one_response_per=["response_id"]
    )


def filter_responses(
    responses_df: DataFrame, field_sets: Sequence[FieldSet]
) -> DataFrame:
    """Return the responses for the given field sets, including failed calls."""
    return responses_df.where(col("field_set").isin([fs.name for fs in field_sets]))


def _parse_ok_responses(
    responses_df: DataFrame, field_sets: Sequence[FieldSet]
) -> DataFrame:
    return parse_json(filter_responses(responses_df, field_sets).where("ok"), "body")


def _extract_records(
    responses_df: DataFrame,
    field_sets: Sequence[FieldSet],
    columns: Sequence[str] | None,
    one_response_per: Sequence[str],
) -> DataFrame:
    if columns is None:
        columns = [
            name for name in FIELDS if any(name in fs.columns for fs in field_sets)
        ]
    fields = [FIELDS[column] for column in columns]
    lineage_cols = ["response_id", *RUN_KEY, "field_set"]

    # Prune response bodies to the required fields before the shuffle.
    container_fields = [FIELDS[column] for column in CONTAINER_COLUMNS.values()]
    records_sql = json_cast_sql(f"array<{record_schema([*fields, *container_fields])}>")
    entry_sql = f"struct(record, {_rejection_reason_sql(field_sets)} AS rejection)"
    entries_sql = f"transform({records_sql}, (record, position) -> {entry_sql})"
    non_empty_df = (
        _parse_ok_responses(responses_df, field_sets)
        .where(f"{json_element_sql('0')} IS NOT NULL")
        .selectExpr(*lineage_cols, f"{entries_sql} AS entries")
    )
    value_cols = [
        column for column in non_empty_df.columns if column not in one_response_per
    ]
    return (
        last_per_key(non_empty_df, one_response_per, ["response_id"], value_cols)
        .selectExpr(*lineage_cols, "posexplode(entries) AS (position, entry)")
        .selectExpr(*lineage_cols, "position", "entry.*")
        .selectExpr(*lineage_cols, "position", *typed_columns(fields), "rejection.*")
    )


def _rejection_reason_sql(field_sets: Sequence[FieldSet]) -> str:
    """Build SQL for the rejection reason and raw JSON of `record` at `position` (null if valid)."""
    element_sql = json_element_sql("position")
    rules = {"not_object": "record IS NULL"}
    for json_key in CONTAINER_COLUMNS:
        if field_set_names := [
            f"'{fs.name}'" for fs in field_sets if json_key in fs.members
        ]:
            # A key set to JSON null counts as present; only a variant distinguishes it from absent.
            rules[f"bad_{json_key}"] = f"""field_set IN ({", ".join(field_set_names)})
                AND record.{json_key} IS NULL
                AND try_variant_get({element_sql}, '$.{json_key}') IS NOT NULL"""
    when_clauses = (
        f"WHEN {condition} THEN struct('{reason}' AS reason, to_json({element_sql}) AS element)"
        for reason, condition in rules.items()
    )
    return f"CASE {' '.join(when_clauses)} END"


def get_accepted_records(records_df: DataFrame, field_set: FieldSet) -> DataFrame:
    """Return the successfully flattened records of one field set."""
    return records_df.where(field_set.accepts_sql).drop(
        "field_set", "reason", "element"
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the records that could not be flattened, with their country code or UNKNOWN."""
    return records_df.where("reason IS NOT NULL").selectExpr(
        "response_id",
        "position",
        *RUN_KEY,
        "field_set",
        "coalesce(code_iso3, 'UNKNOWN') AS code",
        "reason",
        "element",
    )


def join_field_sets(records_df: DataFrame) -> DataFrame:
    """Join each run's basic, geographic and cultural records into one row per country.

    A country must appear in all three field sets. Duplicate codes would fan out in a plain join,
    with each combination an upsert that overwrites the previous one. Instead, a single aggregation
    takes the last record per field set, and `upserts` is the product of their record counts.
    """
    last_record_aggs, count_exprs = [], []
    for field_set in STAGED_FIELD_SETS:
        value_cols = (
            ["code_iso2", *field_set.values] if field_set is BASIC else field_set.values
        )
        values_sql = ", ".join(
            column for column in value_cols if column in records_df.columns
        )
        position_sql = f"IF(field_set = '{field_set.name}', position, NULL)"
        last_record_aggs.append(
            expr(f"max_by(struct({values_sql}), {position_sql}) AS {field_set.name}")
        )
        count_exprs.append(f"count({position_sql})")
    return (
        records_df.where("reason IS NULL AND code_iso3 IS NOT NULL")
        .groupBy(*RUN_KEY, "code_iso3")
        .agg(expr(f"{' * '.join(count_exprs)} AS upserts"), *last_record_aggs)
        .where("upserts > 0")
        .select(
            *RUN_KEY,
            "code_iso3",
            "upserts",
            *(f"{fs.name}.*" for fs in STAGED_FIELD_SETS),
        )
    )


def compute_region_statistics(responses_df: DataFrame) -> DataFrame:
    """Compute totals per run and requested region from the latest response with a JSON array body.

    Missing values count as zero or false, so the mean is taken over all countries in the region.
    """
    arrays_df = _parse_ok_responses(
        responses_df.where("region_name IS NOT NULL"), [REGION]
    ).where(f"{json_cast_sql('array<struct<>>')} IS NOT NULL")
    keys = [*RUN_KEY, "region_name"]
    flag_cols = ("landlocked", *_STATUS_COLUMNS)
    # Keep areas at full precision until they are summed.
    fields = [replace(FIELDS["area"], type="decimal(31,18)")]
    fields += [FIELDS[column] for column in ("population", *flag_cols)]
    members = expr(json_cast_sql(f"array<{record_schema(fields)}>"))
    mean_sql = "try_divide(CAST(total_population AS decimal(20,0)), total_countries)"
    arrays_df = arrays_df.withColumn("members", members)
    group_cols = [*keys, "response_id"]
    return (
        last_per_key(arrays_df, keys, ["response_id"], ["response_id", "members"])
        .selectExpr(*group_cols, "posexplode_outer(members) AS (position, record)")
        .selectExpr(*group_cols, "position", *typed_columns(fields))
        .groupBy(*group_cols)
        .agg(
            expr("int(count(position)) AS total_countries"),
            expr("try_sum(coalesce(population, 0)) AS total_population"),
            expr("try_cast(sum(coalesce(area, 0)) AS decimal(15,2)) AS total_area"),
            *(expr(f"int(count_if({flag})) AS {flag}_count") for flag in flag_cols),
        )
        .withColumnRenamed("region_name", "region")
        .selectExpr(
            "*",
            f"IF(total_countries = 0, 0, bigint(round(round({mean_sql}, 2)))) AS avg_population",
        )
    )
