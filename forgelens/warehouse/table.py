"""Partitioned, sorted Parquet tables with append, partition overwrite and upsert operations.

Every write is a plain Spark append or partition overwrite. Each table allows a single writer: a
concurrent writer fails with ``TableBusy`` without modifying the table.
"""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelens.scratch import Scratch
from forgelens.sources.files import Folder
from forgelens.warehouse.catalog import Warehouse, check_identifier
from forgelens.warehouse.journal import Journal, RecoveryPlan, TableBusy
from forgelens.warehouse.partitions import NO_PARTITIONS, Partitions

log = logging.getLogger(__name__)

Arrange = Callable[[DataFrame], DataFrame]

# Spark includes the same UUID in the name of every file produced by a write.
_WRITE_ID_PATTERN = r"part-\d+-([0-9a-f-]{36})"

# An append commits all completed task output found under its attempt ID, which defaults to 0.
# A unique ID prevents it from also committing orphaned files left by a killed append.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"

_ADDED_COLUMNS = "added_columns"


@dataclass(frozen=True, kw_only=True)
class TableLayout:
    """A table's name, schema, partitioning and sort order.

    Partition columns come last in ``columns``. ``derived`` columns are computed on write.
    ``added`` columns come from schema evolution and default to null when missing from the input.
    """

    name: str
    columns: StructType
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    added: tuple[str, ...] = ()

    def widened(self, columns: StructType) -> Self:
        """Return a layout with extra columns. Previously added columns must keep their types."""
        new_columns = [column for column in columns if column.name not in self.added]
        for column in columns:
            check_identifier(column.name)
            if column.name in self.columns.names and (
                column in new_columns or column not in self.columns
            ):
                raise ValueError(
                    f"Table {self.name} has another column named {column.name}."
                )
        fields = self.columns.fields
        insert_at = len(self.columns) - len(self.partition_by)
        schema = StructType([*fields[:insert_at], *new_columns, *fields[insert_at:]])
        return replace(
            self, columns=schema, added=(*self.added, *StructType(new_columns).names)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the schema and select the columns by name, without casting."""
        for name in set(self.added) - set(df.columns):
            df = df.withColumn(name, F.lit(None).cast(self.columns[name].dataType))
        input_types = {column.name: column.dataType for column in df.schema}
        mismatches = [
            f"{column.name} {column.dataType.simpleString()}"
            for column in self.columns
            if column.name not in self.derived
            and input_types.get(column.name) != column.dataType
        ]
        if mismatches:
            raise TypeError(
                f"Rows for table {self.name} lack the columns: {', '.join(mismatches)}"
            )
        derived = {name: derive().alias(name) for name, derive in self.derived.items()}
        return df.select(*(derived.get(name, name) for name in self.columns.names))


class Table:
    """A warehouse table. Instantiating it creates or updates its catalog entry."""

    def __init__(self, warehouse: Warehouse, layout: TableLayout):
        self.spark = warehouse.spark
        self.layout = layout
        self.name = warehouse.full_name(layout.name)
        self._folder = Folder(self.spark, warehouse.path_of(layout.name))
        self.location = self._folder.path
        writer_id = f"{self.spark.sparkContext.applicationId}/{self.name}"
        self._journal = Journal(
            Folder(self.spark, self.control_path("journal")), writer_id
        )
        if self.spark.catalog.tableExists(self.name):
            self._check_location()
            if self._journal.written_elsewhere():
                self.spark.catalog.recoverPartitions(self.name)
        else:
            warehouse.create_database()
            self._declare()
        self._take_up_added_columns()

    def for_writing(self) -> Self:
        """Recover from any interrupted write. Writers must call this before reading the table.

        Subsequent writes are rejected if another job has written in the meantime.
        """
        plan = self._journal.take_over()
        self._take_up_added_columns()
        if not plan:
            return self
        log.warning("Repairing %d partitions of %s", len(plan.scope), self.name)
        self.spark.catalog.recoverPartitions(self.name)
        if plan.earlier_writes:
            file_name = F.col("_metadata.file_name")
            write_id = F.when(
                file_name.rlike(_WRITE_ID_PATTERN),
                F.regexp_extract(file_name, _WRITE_ID_PATTERN, 1),
            )
            is_earlier_write = write_id.otherwise(file_name).isin(
                list(plan.earlier_writes)
            )
            self.replace(self.read(plan.scope).filter(is_earlier_write), plan.scope)
        else:
            with self._journal.writing(plan):
                self._overwrite(plan)
        if plan.staged:
            log.warning("The stopped job's copy is no longer needed: %s", plan.staged)
        return self

    def unsettled(self) -> Partitions:
        """Return the partitions affected by an in-progress or interrupted write."""
        plan = self._journal.unfinished()
        return plan.scope if plan else NO_PARTITIONS

    def control_path(self, name: str) -> str:
        """Return a path for metadata that must be stored and moved with the table's files."""
        return f"{self.location}/_control/{name}"

    def progress(self) -> dict[str, Any]:
        """Return the checkpoint metadata that writes committed via their ``progress`` argument."""
        return self._journal.progress()

    def note(self, progress: Mapping[str, Any]) -> None:
        """Commit checkpoint metadata without modifying any rows."""
        self._journal.finish(self._journal.begin(RecoveryPlan(NO_PARTITIONS), progress))

    def add_columns(self, columns: StructType) -> None:
        """Add columns persistently without rewriting files. They are null for existing rows."""
        layout = self.layout.widened(columns)
        if layout.added != self.layout.added:
            added_schema = StructType([layout.columns[name] for name in layout.added])
            self.note({_ADDED_COLUMNS: added_schema.jsonValue()})
            self._take_up_added_columns()

    def files(self) -> DataFrame:
        """List each data file's ``path``, ``length`` and partition values without opening it."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        partition_values = [
            F.regexp_extract("path", f".*/{name}=([^/]+)/", 1).alias(name)
            for name in self.layout.partition_by
        ]
        return reader.load(self.location).select("path", "length", *partition_values)

    def partitions_where(
        self, predicate: Callable[[dict[str, str]], bool]
    ) -> Partitions:
        """Return the existing partitions whose string values satisfy ``predicate``."""
        matching = filter(predicate, self._declared_partitions())
        return Partitions.listing(self.layout.partition_by, matching)

    def read(self, scope: Partitions | None = None) -> DataFrame:
        """Read all columns of the table, optionally limited to the partitions in ``scope``."""
        df = self.spark.table(self.name)
        return df if scope is None else df.filter(scope.condition())

    def rows(self) -> DataFrame:
        """Read the table without its derived columns."""
        return self.read().drop(*self.layout.derived)

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the partitions that ``df`` would be written to."""
        has_partition_columns = set(self.layout.partition_by) <= set(df.columns)
        return Partitions.of(
            df if has_partition_columns else self.conform(df), self.layout.partition_by
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, as every write does; see ``TableLayout.conform``."""
        return self.layout.conform(df)

    def append(
        self,
        df: DataFrame,
        undo: Partitions = NO_PARTITIONS,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Append rows, which become visible only if all tasks succeed.

        ``undo`` lists the target partitions. If the job is killed during the commit, they are
        rolled back and ``progress`` is not saved.
        """
        df = self.conform(df)
        plan = RecoveryPlan(undo, earlier_writes=self._writes_in(undo))
        with ExitStack() as rollback, self._journal.writing(
            plan, progress
        ) as attempt_id:
            rollback.callback(self.for_writing)
            self._write(df, "append", {_ATTEMPT_ID_KEY: attempt_id})
            rollback.pop_all()

    def insert_missing(self, df: DataFrame) -> Partitions:
        """Append rows not already in the table, and return the partitions of all input rows.

        This is idempotent. ``df`` is evaluated twice, so materialize it first if it is expensive.
        """
        df = self.conform(df)
        scope = self.partitions_of(df)
        if scope:
            self.append(df.join(self.read(scope), df.columns, "left_anti"))
        return scope

    def replace(
        self,
        df: DataFrame,
        scope: Partitions,
        progress: Mapping[str, Any] | None = None,
        arrange: Arrange | None = None,
    ) -> None:
        """Overwrite the partitions in ``scope`` with ``df``, leaving all others unchanged.

        ``df`` may be derived from this table because it is fully staged first. A failure during
        staging leaves the table unchanged; after staging, the next writer rolls the write forward.
        ``progress`` is committed atomically with the data. ``arrange`` distributes rows across
        tasks, each of which writes one file per partition.
        """
        staging = Scratch(self.spark, self.control_path("staging"))
        plan = RecoveryPlan(scope, staging.new_path())
        try:
            self._stage(df, plan)
        except Exception:
            staging.discard()
            raise
        with ExitStack() as stack:
            try:
                stack.enter_context(self._journal.writing(plan, progress))
            except TableBusy:
                staging.discard()
                raise
            self._overwrite(plan, arrange)
        staging.discard()

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        remove: DataFrame | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert ``df`` by ``keys``, and delete existing rows whose keys appear in ``remove``.

        The keys must determine the partition, so that only affected partitions are rewritten.
        """
        df = self.conform(df)
        changes_df = df if remove is None else df.unionByName(self.conform(remove))
        if scope := self.partitions_of(changes_df):
            unchanged_df = self.read(scope).join(changes_df, list(keys), "left_anti")
            self.replace(unchanged_df.unionByName(df), scope, progress)

    def _stage(self, df: DataFrame, plan: RecoveryPlan) -> None:
        staged_partitions = Partitions.seen_by(
            lambda observed_df: observed_df.write.parquet(plan.staged),
            self.conform(df),
            self.layout.partition_by,
        )
        if out_of_scope := [
            partition for partition in staged_partitions if partition not in plan.scope
        ]:
            raise ValueError(
                f"Rows lie outside the partitions to replace, as in {out_of_scope[0]}"
            )

    def _writes_in(self, scope: Partitions) -> list[str]:
        """Return the write IDs of the files in ``scope``, falling back to the file name.

        The result may also include writes from other partitions.
        """
        if not scope:
            return []
        values = {
            name: {partition[name] for partition in scope} for name in scope.columns
        }
        partition_glob = "/".join(
            name + "={" + ",".join(values.get(name, "*")) + "}"
            for name in self.layout.partition_by
        )
        matches = {
            name: re.search(_WRITE_ID_PATTERN, name)
            for name in self._folder.sizes(f"{partition_glob}/*")
        }
        return sorted({match[1] if match else name for name, match in matches.items()})

    def _declare(self) -> None:
        has_files = self._folder.first_name(f"{self.layout.partition_by[0]}=*")
        self._folder.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.layout.columns.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.layout.partition_by)}) LOCATION :location",
            args={"location": self.location},
        )
        if has_files:
            self.spark.catalog.recoverPartitions(self.name)

    def _take_up_added_columns(self) -> None:
        if not (schema_json := self.progress().get(_ADDED_COLUMNS)):
            return
        added_schema = StructType.fromJson(schema_json)
        catalog_columns = self.read().columns
        self.layout = self.layout.widened(added_schema)
        if missing := [
            column for column in added_schema if column.name not in catalog_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(missing).toDDL()})"
            )

    def _check_location(self) -> None:
        table_info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        location = next(
            (row.data_type for row in table_info if row.col_name == "Location"), None
        )
        if location is None or Folder(self.spark, location).path != self.location:
            raise ValueError(
                f"{self.name} exists, but at {location} and not at {self.location}"
            )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        options: Mapping[str, Any],
        arrange: Arrange | None = None,
    ) -> Partitions:
        """Write a small number of sorted files per partition, splitting large ones across tasks.

        Files are written by path, then their partitions are registered. ``insertInto`` would do
        both, but it ignores writer options, and without them an overwrite replaces the whole table.
        """
        partition_by = list(self.layout.partition_by)

        def write_sorted(balanced_df: DataFrame) -> None:
            sorted_df = balanced_df.sortWithinPartitions(
                *partition_by, *self.layout.sort_by
            )
            sorted_df.write.options(**options).parquet(
                self.location, mode, partition_by
            )

        balanced_df = arrange(df) if arrange else df.hint("rebalance", *partition_by)
        written_partitions = Partitions.seen_by(write_sorted, balanced_df, partition_by)
        if written_partitions:
            clauses = " ".join(map(_partition_clause, written_partitions))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
            self.spark.catalog.refreshTable(self.name)
        return written_partitions

    def _overwrite(self, plan: RecoveryPlan, arrange: Arrange | None = None) -> None:
        written_partitions = NO_PARTITIONS
        if plan.staged:
            staged_df = self.spark.read.schema(self.layout.columns).parquet(plan.staged)
            options = {"partitionOverwriteMode": "dynamic"}
            written_partitions = self._write(staged_df, "overwrite", options, arrange)
        # Dynamic overwrite skips partitions that receive no rows, so clear them explicitly.
        for partition in self._declared_partitions():
            if partition in plan.scope and partition not in written_partitions:
                self._clear(partition)

    def _declared_partitions(self) -> list[dict[str, str]]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [dict(part.split("=") for part in path.split("/")) for (path,) in rows]

    def _clear(self, partition: Mapping[str, str]) -> None:
        clause = _partition_clause(partition)
        nulls = ", ".join(
            "NULL" for name in self.layout.columns.names if name not in partition
        )
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name} {clause} SELECT {nulls} WHERE false"
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clause}")


def _partition_clause(partition: Mapping[str, str]) -> str:
    values = ", ".join(f"{column} = '{value}'" for column, value in partition.items())
    return f"PARTITION ({values})"
