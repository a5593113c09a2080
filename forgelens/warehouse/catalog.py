"""A Spark catalog database whose tables are stored under one root directory."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelens.scratch import get_checkpoint_dir
from forgelens.sources.tables import table_path


@dataclass(frozen=True)
class Warehouse:
    """The database and storage location for tables and views.

    The files are the source of truth. Jobs register the objects they need, so the catalog may be
    a shared metastore or Spark's in-memory catalog.
    """

    spark: SparkSession
    location: str
    database: str = "activity"

    def __post_init__(self) -> None:
        check_identifier(self.database)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Return a new, empty warehouse in the cluster's checkpoint directory, for trial runs."""
        name = f"activity_{uuid.uuid4().hex}"
        return cls(spark, f"{get_checkpoint_dir(spark)}/{name}", name)

    def create_database(self) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :location",
            args={"location": str(self.location)},
        )

    def full_name(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        check_identifier(name)
        return f"{self.database}.{name}"

    def path_of(self, name: str) -> str:
        """Return a table's data directory."""
        return table_path(self.location, name)

    def read(self, name: str) -> DataFrame:
        """Read a table or view from the database."""
        return self.spark.table(self.full_name(name))

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as an external table, without copying them."""
        self.create_database()
        self.spark.catalog.createTable(self.full_name(name), path, "parquet", schema)

    def create_or_replace_view(self, name: str, query: str) -> None:
        """Create or replace a view. It is not materialized, so it reflects later loads."""
        self.create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run SQL, resolving unqualified table and view names against this database.

        ``parameters`` are bound to ``:name`` markers as values, never interpolated as SQL text.
        Naive datetimes are treated as UTC, matching the tables' timestamps.
        """
        bind_values = {
            name: _to_bind_value(value) for name, value in (parameters or {}).items()
        }
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement, args=bind_values)
        finally:
            catalog.setCurrentDatabase(previous_database)


def _to_bind_value(value: Any) -> Any:
    if not isinstance(value, datetime):
        return value
    naive_utc = value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    return F.expr(f"TIMESTAMP_NTZ '{naive_utc.isoformat()}'")


def check_identifier(name: str) -> None:
    """Raise ``ValueError`` unless ``name`` is a lower-case SQL identifier that needs no quoting."""
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores."
        )
