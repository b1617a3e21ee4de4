"""Window-style computations expressed without single-task windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.common import qcol, stored


def global_position(df: DataFrame, order_by: list[Column], name: str = "position", num_partitions: int | None = None,
                    total: str | None = None) -> DataFrame:
    """1-based position of every row in one global sort order, computed in parallel.

    An ``OVER (ORDER BY ...)`` window with no partition runs in one task.
    Here Spark deals the rows over key ranges and sorts each range; the sorted
    rows are written below the checkpoint folder with their place in their range,
    and each range is shifted by the row counts of the ranges before it (a table
    with one row per range).  With ``total`` the overall row count is added as
    that column.  ``order_by`` takes columns or sort orders; plain columns sort
    ascending, nulls first.
    """
    ranges = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # monotonically_increasing_id is the range's number times 2^33 plus the row's place in it.
    rows = stored(df.repartitionByRange(ranges, *order_by).sortWithinPartitions(*order_by)
                  .withColumn("_place", F.monotonically_increasing_id()), "positions")
    counts = rows.groupBy(F.shiftright("_place", 33).alias("_range")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                            F.sum("_n").over(Window.partitionBy()).alias("_total"))
    place = F.col("_place").bitwiseAND(F.lit(2**33 - 1)) + F.col("_before") + 1
    placed = rows.withColumn("_range", F.shiftright("_place", 33)).join(F.broadcast(offsets), "_range")
    return placed.select(*[qcol(c) for c in df.columns], place.alias(name), *([F.col("_total").alias(total)] if total else []))


def group_position(df: DataFrame, by: list[str], order_by: list[Column], name: str = "position",
                   size: str | None = None) -> DataFrame:
    """1-based position of every row within its group, for groups of any size.

    One global order by group and then ``order_by`` spreads a large group over
    many tasks; a group's first position is then taken from those of its rows.
    Rows with null in ``by`` form groups like any other.  With ``size`` the
    group's row count is added as that column.
    """
    placed = global_position(df, [qcol(c) for c in by] + order_by, "_at")
    groups = placed.groupBy(*[qcol(c).alias(f"_by{i}") for i, c in enumerate(by)]).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_size"))
    same = [qcol(c).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate(by)]
    return placed.join(groups, same).select(
        *[qcol(c) for c in df.columns], (F.col("_at") - F.col("_first") + 1).alias(name),
        *([F.col("_size").alias(size)] if size else []))


def slice_rows(df: DataFrame, order_by: list[Column], start: int = 0, stop: int | None = None) -> DataFrame:
    """Rows ``start`` to ``stop`` (exclusive) of the table in the given order.

    Both count from 0; negative values count from the end, so ``start=-5`` is
    the tail of five rows.  A slice beyond the table is empty.
    """
    end = lambda at: F.lit(at) if at >= 0 else F.col("_total") + at
    placed = global_position(df, order_by, "_at", total="_total").where(F.col("_at") > end(start))
    if stop is not None:
        placed = placed.where(F.col("_at") <= end(stop))
    return placed.orderBy("_at").select(*[qcol(c) for c in df.columns])


def lag_pairs(df: DataFrame, by: list[str], order_by: list[Column], value: str, prev_name: str) -> DataFrame:
    """Pair each row's ``value`` with the previous row's in its group; first rows dropped."""
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(prev_name, F.lag(value, 1).over(w)).withColumn("_rn", F.row_number().over(w)) \
        .where(F.col("_rn") > 1).drop("_rn")


def run_sequence(df: DataFrame, by: list[str], order_by: list[Column], name: str = "position") -> DataFrame:
    """Zero-based position of each row within its group."""
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("long"))


def daily_spine(counts: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """Gap-free daily series per key between its first and last day, zero-filled.

    ``counts`` holds ``(key, day, value)`` for days that have data.  Each of its
    rows gives its own day and the empty days up to the key's next row, so only
    ``counts`` is shuffled, not the longer series.  A null key's series is all zeros.
    """
    following = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    # greatest() skips nulls, so a key's last row ends on its own day.
    until = F.greatest(F.date_sub(following, 1), day)
    spans = counts.where(F.col(day).isNotNull()).select(key, day, value, until.alias("_until"))
    days = spans.select("*", F.explode(F.sequence(day, "_until")).alias("_day"))
    has_data = F.col(key).isNotNull() & (F.col("_day") == F.col(day))
    return days.select(key, F.col("_day").alias(day), F.when(has_data, F.col(value)).alias(value)).fillna(0, [value])


def adjacent_sum(series: DataFrame, key: str, day: str, value: str, name: str, days: int = 2) -> DataFrame:
    """Adds each row's ``value`` and those of the ``days - 1`` rows before it in its key's series.

    ``series`` has a row per key and day, see ``daily_spine``; the first days of a key
    sum what there is.
    """
    recent = Window.partitionBy(key).orderBy(day).rowsBetween(1 - days, 0)
    return series.withColumn(name, F.sum(value).over(recent))
