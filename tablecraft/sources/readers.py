"""Readers for raw text formats: JSON Lines, CSV/TSV and plain lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import SCHEMAS


def read_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """One JSON object per line, parsed with a declared schema (no inference job)."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_named_jsonl(spark: SparkSession, path: str, table: str) -> DataFrame:
    """JSON Lines for one of the known raw tables, with that table's schema."""
    return read_jsonl(spark, path, SCHEMAS[table])


def read_csv_strings(spark: SparkSession, path: str, columns: list[str] | None = None, sep: str = ",",
                     header: bool = True) -> DataFrame:
    """CSV with every column kept as a string, to be cast inside queries.

    With ``columns`` the names are declared (positional for headerless files);
    otherwise the header supplies them.  Doubled quotes inside fields are
    unescaped as in RFC 4180.
    """
    reader = spark.read.option("header", str(header).lower()).option("sep", sep).option("escape", '"')
    if columns is not None:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, folder or glob, in column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def split_fields(df: DataFrame, line_col: str, names: list[str], sep: str = "\t") -> DataFrame:
    """Pick fields by position from delimited lines; missing fields are null.

    Adds ``n_fields`` so callers can reject short lines.
    """
    parts = F.split(F.col(line_col), sep, -1)
    out = df.withColumn("n_fields", F.size(parts))
    for i, name in enumerate(names):
        out = out.withColumn(name, F.get(parts, i))
    return out


def read_csv_typed(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",",
                   multiline: bool = False) -> DataFrame:
    """CSV with a header and either a declared schema or inferred types."""
    reader = spark.read.option("header", "true").option("sep", sep).option("escape", '"').option("multiLine", str(multiline).lower())
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_locale(spark: SparkSession, path: str, numeric: list[str], sep: str = ";", decimal: str = ",",
                    thousands: str = ".") -> DataFrame:
    """Semicolon-separated CSV with decimal commas: numbers parsed as doubles, the rest kept as strings."""
    raw = spark.read.option("header", "true").option("sep", sep).option("escape", '"').csv(path)
    out = raw
    for c in numeric:
        s = F.col(f"`{c}`")
        if thousands:
            s = F.regexp_replace(s, "[" + "\\" + thousands + "]", "")
        s = F.regexp_replace(s, "[" + "\\" + decimal + "]", ".")
        out = out.withColumn(c, s.try_cast("double"))
    return out


def read_json_documents(spark: SparkSession, path: str, schema: str, records_field: str | None = None) -> DataFrame:
    """One JSON document per file: an object, a record array, or an object holding one (``records_field``)."""
    df = spark.read.schema(schema).option("multiLine", "true").json(path)
    if records_field:
        df = df.select(F.explode(records_field).alias("_r")).select("_r.*")
    return df


def json_column(df: DataFrame, col: str, schema: str, name: str | None = None) -> DataFrame:
    """Parse a JSON string column with a declared schema."""
    return df.withColumn(name or col, F.from_json(F.col(col), schema))


def json_path(col: str, path: str):
    """Value at a nested object / array path such as ``$.a.b[0].c``, as a string."""
    return F.get_json_object(F.col(col), path)


def sql_views(spark: SparkSession, query: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run SQL over named DataFrames (registered as temporary views), with bound parameters."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})
