"""Stored encyclopedia pages: one record of facts per page, and every table as named cells.

Each page is read on its own inside a pandas UDF; ids and the cells' rows stay in Spark.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.distributions import with_workers
from tablecraft.functions.elements import FOOTNOTE, read_elements, table_grid
from tablecraft.functions.html import collapse
from tablecraft.sources.tables import read_table

FACTS = "title string, latin_name string, headings array<string>, facts array<struct<key: string, value: string>>"
CELLS = "array<struct<table_no: int, row_no: int, column_no: int, column_name: string, value: string>>"


def page_facts(html: str | None) -> dict:
    """Title, Latin name, top-level section headings and key-value facts of one page.

    The facts are the ``td`` cells of the first table whose class contains
    ``toccolours``, without the first two, which are its headings.  A repeated key
    keeps its first place and its last value; a last cell without a partner is dropped.
    """
    page = read_elements(html)
    title = next(page.elements("title"), None)
    latin = next((e for e in page.elements("i") if "la" in e.attributes.get("lang", "")), None)
    headings = [next((e for e in item.elements() if e.has_class("toctext")), None)
                for item in page.elements("li") if item.has_class("toclevel-1")]
    table = next((e for e in page.elements("table") if "toccolours" in e.attributes.get("class", "")), None)
    cells = [cell.text(closed="table") for cell in table.elements("td", closed="table")][2:] if table else []
    return {"title": title and title.text(), "latin_name": latin and latin.text(),
            "headings": [h.text() for h in headings if h],
            "facts": [{"key": k, "value": v} for k, v in dict(zip(cells[::2], cells[1::2])).items()]}


def page_cells(html: str | None) -> list[dict]:
    """Every place below the header row of every table of one page, with its column's name and its text.

    Tables are numbered by their start tags; one inside a cell is a table of its own.
    """
    cells = []
    for table_no, table in enumerate(read_elements(html).elements("table")):
        header, *rows = table_grid(table) or [{}]
        names = {column: cell.text(closed="table") for column, cell in header.items()}
        for row_no, row in enumerate(rows, 1):
            for column, cell in sorted(row.items()):
                value = collapse(FOOTNOTE.sub("", cell.text(closed="table")))
                cells.append({"table_no": table_no, "row_no": row_no, "column_no": column, "column_name": names.get(column),
                              "value": value or None})
    return cells


def _facts(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([page_facts(page) for page in html], columns=["title", "latin_name", "headings", "facts"])


def _cells(html: pd.Series) -> pd.Series:
    return html.map(page_cells)


def extract_facts(articles: DataFrame) -> DataFrame:
    """One record per page, see ``page_facts``."""
    return with_workers(articles).select("article_id", F.pandas_udf(_facts, FACTS)("html").alias("page")).select("article_id", "page.*")


def article_facts_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, Latin name, section headings and facts of every stored page."""
    return extract_facts(read_table(spark, base_dir, "articles"))


def extract_cells(articles: DataFrame) -> DataFrame:
    """One row per table place, see ``page_cells``.  Pages without tables give none."""
    return with_workers(articles).select("article_id", F.inline(F.pandas_udf(_cells, CELLS)("html")))


def article_table_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cells of every table on the stored pages, named by its header row."""
    return extract_cells(read_table(spark, base_dir, "articles"))
