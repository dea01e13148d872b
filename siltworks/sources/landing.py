"""Read and write the JSON Lines files in which external collectors deliver responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.operators.keyed import key_not_null_sql
from siltworks.schemas import RUN_KEY, Table
from siltworks.session import checkpoint

# Spark's default format would truncate timestamps to milliseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

MALFORMED_LINES = Table("broken_lines", "file string, line string")


def write_json_lines(responses_df: DataFrame, path: str) -> None:
    """Append files with one JSON record per response to `path`. Bodies are kept as strings."""
    responses_df.write.option("timestampNTZFormat", TIME_FORMAT).json(
        path, mode="append"
    )


def read_json_lines(
    spark: SparkSession, path: str, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Read `path` as valid records and `MALFORMED_LINES` (corrupt, or missing an ID or run key)."""
    reader = spark.read.schema(f"{table.schema}, line string").options(
        mode="PERMISSIVE", columnNameOfCorruptRecord="line"
    )
    null_key_line_sql = (
        f"IF({key_not_null_sql([*table.key, *RUN_KEY])}, NULL, to_json(struct(*)))"
    )
    # Parse once with all columns, because corrupt record detection depends on the columns read.
    records_df = checkpoint(
        reader.json(path).selectExpr(
            *table.columns,
            f"coalesce(line, {null_key_line_sql}) AS line",
            "_metadata.file_path AS file",
        )
    )
    return (
        records_df.where("line IS NULL").select(*table.columns),
        records_df.where("line IS NOT NULL").select(*MALFORMED_LINES.columns),
    )
