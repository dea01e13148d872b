"""Count rule and constraint violations before data is written."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.operators.keyed import key_not_null_sql
from siltworks.schemas import Table


class ConstraintError(ValueError):
    """Raised when rows violate a table constraint."""


def count_rule_violations(
    df: DataFrame, rules: Mapping[str, str], entity_column: str
) -> DataFrame:
    """Return `checked_rows`, `violations` and the count of distinct violating `entities` per rule.

    `rules` maps rule names to SQL predicates that are true for violating rows. All rules are
    evaluated in a single scan, and each produces a row even when the input is empty.
    """
    entity_counts = df.groupBy(entity_column).agg(
        F.expr("count(*) AS _rows"),
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in rules.items()
        ),
    )
    results_sql = ", ".join(
        f"""struct('{name}' AS rule_name, coalesce(sum(_rows), 0) AS checked_rows,
        coalesce(sum({name}), 0) AS violations, count_if({name} > 0) AS entities)"""
        for name in rules
    )
    return entity_counts.selectExpr(f"array({results_sql}) AS results").selectExpr(
        "inline(results)"
    )


def count_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count `violations` per `rule_name` for the table's not-null, unique and length rules."""
    length_rules = {
        f"{column}_too_long": f"length({column}) > {limit}"
        for column, limit in table.max_chars.items()
    }
    key_counts = df.groupBy(*table.key).agg(
        F.expr("count(*) AS _rows"),
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in length_rules.items()
        ),
    )
    count_exprs = {
        "key_missing": f"IF({key_not_null_sql(table.key)}, 0, _rows)",
        "key_repeated": f"IF({key_not_null_sql(table.key)}, _rows - 1, 0)",
        **{name: name for name in length_rules},
    }
    totals = key_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in count_exprs.items())
    )
    return totals.unpivot([], list(count_exprs), "rule_name", "violations")


def enforce_constraints(df: DataFrame, table: Table) -> None:
    """Raise `ConstraintError` listing every constraint of `table` that `df` violates, if any."""
    violations = dict(
        count_constraint_violations(df, table).where("violations > 0").collect()
    )
    if violations:
        raise ConstraintError(f"rows for {table.name} break constraints: {violations}")
