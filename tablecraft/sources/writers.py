"""Sinks: delimited files in output order, text lines, and named tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_ordered_partition(df: DataFrame) -> DataFrame:
    """All rows in one partition, in the DataFrame's current order.

    ``coalesce(1)`` after a sort can interleave partitions (it groups them by
    preferred location), so rows are tagged with ``monotonically_increasing_id``
    -- increasing in partition and row order -- moved to one partition and
    re-sorted by the tag.  For small report tables only: one task holds them.
    """
    tagged = df.withColumn("_order", F.monotonically_increasing_id())
    return tagged.repartition(1).sortWithinPartitions("_order").drop("_order")


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = True,
                    single_file: bool = False, null_text: str = "") -> None:
    """Write a CSV/TSV folder, replacing what was there.

    The rows keep the DataFrame's order: a sorted DataFrame writes its range
    partitions as ordered part files.  ``single_file`` funnels the rows
    through one task and is meant for small report tables only.
    """
    out = one_ordered_partition(df) if single_file else df
    (out.write.mode("overwrite").option("sep", sep).option("header", str(header).lower())
        .option("escape", '"').option("nullValue", null_text).csv(path))


def text_line(cols: list[str], sep: str = "\t", null_text: str = "") -> Column:
    """Fields joined into one unquoted text line; nulls become ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(null_text)) for c in cols])


def write_lines(df: DataFrame, path: str, sep: str = "\t", null_text: str = "", header: bool = False,
                single_file: bool = False) -> None:
    """Write each row as one unquoted delimited text line, in the DataFrame's order.

    With ``header`` the first line names the columns.  Rows are tagged with
    ``monotonically_increasing_id`` -- increasing in the DataFrame's existing
    order -- the header line gets a smaller tag, and the lines are sorted on
    the tag before writing.
    """
    cols = df.columns
    lines = df.select(text_line(cols, sep, null_text).alias("value"))
    if header:
        tagged = lines.withColumn("_o", F.monotonically_increasing_id())
        head = df.sparkSession.createDataFrame([(sep.join(cols), -1)], "value string, _o long")
        both = head.unionByName(tagged)
        lines = (both.repartition(1).sortWithinPartitions("_o") if single_file else both.orderBy("_o")).select("value")
    elif single_file:
        lines = one_ordered_partition(lines)
    lines.write.mode("overwrite").text(path)


def save_table(df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None,
               path: str | None = None) -> None:
    """Create, append to or replace a named table that later queries read."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write (replace) a Parquet table folder, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write (replace) a table as JSON Lines."""
    df.write.mode("overwrite").json(path)
