"""Sets of table partitions, whose size scales with the date range rather than the row count."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from forgelens.session import job_settings

_SEPARATOR = "/"


@dataclass(frozen=True)
class Partitions:
    """A set of partitions identified by their values in ``columns``.

    Each entry in ``keys`` joins those values, e.g. ``202402/2024-02-01``. ``columns`` may be a
    subset of the table's partition columns, which must hold numbers or dates.
    """

    columns: tuple[str, ...]
    keys: frozenset[str]

    @classmethod
    def having(cls, column: str, values: Iterable[object]) -> Self:
        """Return the partitions where ``column`` matches one of ``values``."""
        return cls((column,), frozenset(map(str, values)))

    @classmethod
    def listing(
        cls, columns: Sequence[str], partitions: Iterable[Mapping[str, str]]
    ) -> Self:
        """Build a set from partition specs that map column names to string values."""
        keys = (
            _SEPARATOR.join(spec[column] for column in columns) for spec in partitions
        )
        return cls(tuple(columns), frozenset(keys))

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> Self:
        """Return the partitions that ``rows`` belong to. This triggers a scan."""
        return cls.seen_by(_force_evaluation, rows.select(*columns), columns)

    @classmethod
    def seen_by(
        cls,
        action: Callable[[DataFrame], None],
        rows: DataFrame,
        columns: Sequence[str],
    ) -> Self:
        """Run an action (e.g. a write) on ``rows``, collecting partitions in the same pass."""
        observation = Observation()
        keys = F.transform(
            F.collect_set(F.struct(*columns)),
            lambda spec: _partition_key(spec[name] for name in columns),
        )
        with job_settings(rows.sparkSession):
            action(rows.observe(observation, keys.alias("keys")))
        return cls(tuple(columns), frozenset(observation.get["keys"]))

    def __len__(self) -> int:
        return len(self.keys)

    def __iter__(self) -> Iterator[dict[str, str]]:
        return (
            dict(zip(self.columns, key.split(_SEPARATOR))) for key in sorted(self.keys)
        )

    def __contains__(self, partition: Mapping[str, str]) -> bool:
        return (
            _SEPARATOR.join(partition[column] for column in self.columns) in self.keys
        )

    def key(self) -> Column:
        """Return an expression for each row's partition key."""
        return _partition_key(map(F.col, self.columns))

    def condition(self) -> Column:
        """Return a partition pruning predicate that selects only these partitions."""
        return self.key().isin(sorted(self.keys))


NO_PARTITIONS = Partitions((), frozenset())


def _partition_key(values: Iterable[Column]) -> Column:
    return F.concat_ws(_SEPARATOR, *(value.cast("string") for value in values))


def _force_evaluation(rows: DataFrame) -> None:
    rows.write.format("noop").mode("append").save()
