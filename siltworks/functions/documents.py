"""Strict JSON parsing against declared schemas.

Each JSON string is parsed once into a variant, then cast to a declared struct whose leaves hold
the raw values. Leaves are converted independently, so one malformed value never affects other
fields, and numbers are cast to decimal without an intermediate floating-point conversion.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from siltworks.session import prepare_session

NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d{1,3})?\z"
TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d)?\z"

LIST_TYPE = "array<string>"
# Field type for a JSON object that is stored as a JSON string instead of being flattened.
OBJECT_TYPE = "object"
# Schema that matches any JSON object, for when only the keys are needed.
ANY_OBJECT_TYPE = "map<string,struct<>>"


def parse_json(df: DataFrame, json_col: str) -> DataFrame:
    """Add a `parsed` column for `json_cast_sql`, null unless `json_col` is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    input is wrapped in an array with its hash as a sentinel, which must parse as the second element.
    """
    prepare_session(df.sparkSession)
    wrapped_sql = (
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    )
    hash_matches = f"try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64({json_col})"
    return df.selectExpr("*", f"{wrapped_sql} AS _sealed").selectExpr(
        "* EXCEPT (_sealed)", once(f"IF({hash_matches}, _sealed, NULL)", "parsed")
    )


def once(expression: str, alias: str) -> str:
    """Build a select expression that is evaluated once per row, however it is used downstream.

    The optimizer inlines a plain expression into every filter that references it. Wrapping the
    expression in a generator prevents this.
    """
    return f"explode(array({expression})) AS {alias}"


def json_cast_sql(schema: str, path: str = "") -> str:
    """Build SQL casting the parsed document, or its value at `path`, to `schema` (null on mismatch)."""
    return f"try_variant_get(parsed, '$[0]{path}', '{schema}')"


def json_element_sql(index_sql: str) -> str:
    """Build SQL for the parsed array's element at `index_sql`, as a variant (null if absent)."""
    return f"try_variant_get(parsed, concat('$[0][', {index_sql}, ']'))"


@dataclass(frozen=True)
class Field:
    """A column's name, JSON path (such as `city.geo[0]`) and data type.

    The `*_sql` properties read from a `record` column whose type is built by `record_schema`.
    """

    column: str
    path: str
    type: str

    @property
    def steps(self) -> list[str]:
        """The cumulative path prefixes, such as `city` and `city.geo`."""
        return list(accumulate(self.path.partition("[")[0].split("."), "{}.{}".format))

    @property
    def member(self) -> str:
        """The top-level JSON key that contains the value."""
        return self.steps[0]

    @property
    def raw_sql(self) -> str:
        """SQL for the raw value, which is null if missing or JSON null."""
        name, _, index = self.path.rstrip("]").partition("[")
        leaf = f"get(record.{name}, {index})" if index else f"record.{name}"
        return f"string({leaf})" if self.type == "string" else leaf

    @property
    def is_number(self) -> bool:
        return self.type in ("int", "bigint") or self.type.startswith("decimal")

    @property
    def value_sql(self) -> str:
        """SQL for the typed value. Invalid values become null, or empty for lists and objects.

        Numbers and booleans can be coerced to strings, but objects and arrays cannot.
        """
        raw = self.raw_sql
        if self.is_number:
            # Cast via decimal to round half away from zero; a direct integer cast would truncate.
            decimal_type = (
                self.type if self.type.startswith("decimal") else "decimal(20,0)"
            )
            number_sql = f"try_cast(IF({raw} RLIKE r'{NUMBER_PATTERN}', {raw}, NULL) AS {decimal_type})"
            return f"try_cast({number_sql} AS {self.type})"
        return {
            "string": _text_sql(f"record.{self.path}"),
            "boolean": f"CASE {raw} WHEN 'true' THEN true WHEN 'false' THEN false END",
            "timestamp_ntz": (
                f"try_cast(IF({raw} RLIKE r'{TIME_PATTERN}', {raw}, NULL) AS timestamp_ntz)"
            ),
            LIST_TYPE: f"coalesce(transform({raw}, item -> {_text_sql('item')}), array())",
            OBJECT_TYPE: f"IF(json_object_keys({raw}) IS NULL, '{{}}', {raw})",
        }[self.type]

    @property
    def fault_sql(self) -> str:
        """SQL for the error when a non-null value fails to cast: 'too_large' or 'unreadable'."""
        well_formed = (
            f"{self.raw_sql} RLIKE r'{NUMBER_PATTERN}'" if self.is_number else "false"
        )
        cast_failed = f"{self.column} IS NULL AND {self.raw_sql} IS NOT NULL"
        return f"IF({cast_failed}, IF({well_formed}, 'too_large', 'unreadable'), NULL)"


def _text_sql(variant: str) -> str:
    # Only the variant's schema distinguishes an object or array from a string that looks like one.
    # Checking the first character avoids that lookup for most values.
    is_scalar = f"left({variant}::string, 1) NOT IN ('{{', '[')"
    return f"IF({is_scalar} OR schema_of_variant({variant}) = 'STRING', {variant}::string, NULL)"


def record_schema(fields: Iterable[Field]) -> str:
    """Build a nested struct schema containing only the given fields."""
    tree: dict = {}
    for field in fields:
        name, indexed, _ = field.path.partition("[")
        *parents, leaf = name.split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        raw_type = LIST_TYPE if indexed else "string"
        node[leaf] = {"string": "variant", LIST_TYPE: "array<variant>"}.get(
            field.type, raw_type
        )
    return _struct_type(tree)


def _struct_type(tree: dict | str) -> str:
    if isinstance(tree, str):
        return tree
    return f"struct<{','.join(f'{name}:{_struct_type(child)}' for name, child in tree.items())}>"


def typed_columns(fields: Iterable[Field]) -> list[str]:
    """Return one select expression per field, casting it to its declared type."""
    return [f"{field.value_sql} AS {field.column}" for field in fields]
