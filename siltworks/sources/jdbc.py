"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import re
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from siltworks.schemas import Table
from siltworks.session import measured_checkpoint

CONFIG_PREFIX = "spark.siltworks.jdbc."
BATCH_SIZE = 5_000
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database. `connections` limits how many tasks access it concurrently."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(
        cls, spark: SparkSession, or_in_memory: bool = False
    ) -> JdbcDatabase:
        """The database that `spark.siltworks.jdbc.url`, `.user` and `.password` name.

        With `or_in_memory`, a session that names none gets a new embedded one, provided that its
        tasks run in its own process: no other can see that database.
        """
        names = ("url", "user", "password")
        config = {name: spark.conf.get(CONFIG_PREFIX + name, None) for name in names}
        config = {name: value for name, value in config.items() if value is not None}
        if "url" in config:
            return cls(config.pop("url"), config)
        if or_in_memory and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            return cls(f"jdbc:derby:memory:siltworks_{uuid4().hex};create=true")
        raise ValueError(
            f"set {CONFIG_PREFIX}url to a database that all executors reach"
        )

    def read(
        self, spark: SparkSession, table: str, split: tuple[str, int, int] | None = None
    ) -> DataFrame:
        """Read a table, in parallel if `split` gives an integer partition column and its bounds."""
        properties = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": str(BATCH_SIZE),
        }
        partition_args = (*split, self.connections) if split else ()
        return spark.read.jdbc(self.url, table, *partition_args, properties=properties)

    def read_as(self, spark: SparkSession, source: str, table: Table) -> DataFrame:
        """Read a database table or `(SELECT ...) alias` subquery and cast it to `table`'s schema.

        The read is partitioned by ranges of `id`. Arrays are expected as JSON strings.
        """
        bounds_query = f'(SELECT min("id") AS low, max("id") AS high FROM {source}) ids'
        min_id, max_id = self.read(spark, bounds_query).first()
        df = self.read(spark, source, split=("id", int(min_id or 0), int(max_id or 0)))

        def cast_column(name: str, type_: str) -> Column:
            is_json = (
                type_.startswith("array") and df.schema[name].dataType == StringType()
            )
            return from_json(name, type_) if is_json else col(name).cast(type_)

        return df.select(
            *(
                cast_column(name, type_).alias(name)
                for name, type_ in table.types.items()
            )
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(
            self.read(spark, f"(SELECT count(*) AS n FROM {table}) counted").first()[0]
        )

    def replace(self, rows: DataFrame, table: str) -> int:
        """Overwrite a table with `rows`, creating it if needed, and return the row count.

        Tasks first load a staging table. A task whose executor is lost just after committing inserts
        duplicates, so the row count is verified and the load is retried on a mismatch. A single
        transaction then empties and refills the target table, so any failure leaves its old rows
        intact. Nested values are stored as JSON strings.
        """
        spark = rows.sparkSession
        nested_types = (ArrayType, MapType, StructType)
        json_columns = {
            c.name: to_json(c.name)
            for c in rows.schema
            if isinstance(c.dataType, nested_types)
        }
        batch_df, metrics = measured_checkpoint(
            rows.withColumns(json_columns), size="count(*)"
        )
        schema, dot, _ = table.rpartition(".")
        staging_table = f"{schema}{dot}load_{uuid4().hex[:24]}"
        self._write(batch_df.limit(0), table, "ignore")
        self._write(batch_df.limit(0), staging_table, "error")
        try:
            self._fill(batch_df, staging_table, metrics["size"])
            dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
                self.url
            )
            columns = ", ".join(map(dialect.quoteIdentifier, batch_df.columns))
            insert_sql = (
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            self.execute(spark, f"DELETE FROM {table}", insert_sql)
        finally:
            self.execute(spark, f"DROP TABLE {staging_table}")
        return metrics["size"]

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        properties = getattr(spark._jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        driver_manager = getattr(spark._jvm, "java.sql.DriverManager")
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _fill(self, batch_df: DataFrame, table: str, size: int) -> None:
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._write(batch_df, table, "overwrite")
            loaded_count = self.count(batch_df.sparkSession, table)
            if loaded_count == size:
                return
        raise RuntimeError(f"{table} holds {loaded_count} rows after loading {size}")

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        options = {
            "truncate": True,
            "batchsize": BATCH_SIZE,
            "numPartitions": self.connections,
        }
        rows.write.options(**options).jdbc(self.url, table, mode, dict(self.properties))
