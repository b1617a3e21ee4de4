"""Stored web pages: titles, links and structured content, one pass per page.

Pages are parsed inside ``mapInPandas`` tasks (one Arrow batch of pages at a
time, each page on its own); link filtering and counting stay in Spark.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.distributions import with_workers
from tablecraft.sources.tables import read_table

PARSED_SCHEMA = "page_id bigint, title string, hrefs array<string>"
STRUCTURED_SCHEMA = (
    "page_id bigint, first_heading string, outline array<string>, key_values map<string,string>, "
    "tables array<array<map<string,string>>>"
)


def _parse_titles(batches):
    from tablecraft.functions.html import read_page

    for b in batches:
        titles, hrefs = [], []
        for h in b["html"]:
            p = read_page(h)
            titles.append(p.title)
            hrefs.append(p.hrefs)
        yield pd.DataFrame({"page_id": b["page_id"], "title": titles, "hrefs": hrefs})


def _parse_structure(batches):
    from tablecraft.functions.html import header_rows, key_values, read_page

    for b in batches:
        heads, outlines, kvs, tables = [], [], [], []
        for h in b["html"]:
            p = read_page(h)
            heads.append(p.first_heading)
            outlines.append(p.outline)
            first = p.tables[0] if p.tables else []
            kvs.append(key_values([c for row in first for c in row]) if first else {})
            tables.append([header_rows(t) for t in p.tables])
        yield pd.DataFrame({"page_id": b["page_id"], "first_heading": heads, "outline": outlines,
                            "key_values": kvs, "tables": tables})


def title_links(pages: DataFrame, href_pattern: str = "^https?://") -> DataFrame:
    """Title and number of links whose href matches ``href_pattern``, per page."""
    parsed = with_workers(pages).select("page_id", "html").mapInPandas(_parse_titles, PARSED_SCHEMA)
    n = F.size(F.filter("hrefs", lambda x: x.rlike(href_pattern))).cast("long")
    return parsed.select("page_id", "title", n.alias("n_links"))


def page_title_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title and number of absolute links of every stored page."""
    return title_links(read_table(spark, base_dir, "pages"))


def structured_extract(pages: DataFrame) -> DataFrame:
    """First heading, outline, key-value pairs of the first table, and header-named tables."""
    return with_workers(pages).select("page_id", "html").mapInPandas(_parse_structure, STRUCTURED_SCHEMA)


def page_structured_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """First heading, outline, key-value pairs and header-named tables of every page."""
    return structured_extract(read_table(spark, base_dir, "pages"))
