"""Date ranges and gap filling for reports that must include days with no activity."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fill gaps in chunks of this many steps so that an outlier date cannot create one huge array.
_STRIDE = 1_000


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}."
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def fill_gaps(
    counts: DataFrame, key: str, step: int = 1, groups: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps in each group's date or integer ``key`` with rows of zeros, ``step`` apart.

    The window processes at most one row per calendar step, regardless of the event volume.
    """
    current_key = F.col(key)
    next_key = F.lead(key).over(Window.partitionBy(*groups).orderBy(key))
    max_offset = F.coalesce((next_key - current_key).cast("int"), F.lit(1)) - 1
    stride = _STRIDE * step
    chunk_offsets = F.sequence(
        "stride", F.least(F.col("stride") + stride - 1, "last"), F.lit(step)
    )
    filled = (
        counts.withColumn("last", max_offset)
        .withColumn("stride", F.explode(F.sequence(F.lit(0), "last", F.lit(stride))))
        .withColumn("ahead", F.explode(chunk_offsets))
    )
    metric_cols = [name for name in counts.columns if name not in (key, *groups)]
    zero_filled = {
        name: F.when(F.col("ahead") == 0, F.col(name)).otherwise(0)
        for name in metric_cols
    }
    return filled.withColumns(
        {key: current_key + F.col("ahead"), **zero_filled}
    ).select(*counts.columns)
