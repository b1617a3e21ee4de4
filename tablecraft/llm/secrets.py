"""Secret scans with an incremental ledger of content-addressed texts.

Versions of files are addressed by the hash of their content.  The ledger holds
what each rule version found in each content, so a scan reads only contents and
rule versions it has not seen, and findings are joined back to every path.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import documents, new_folder, whole_text


class Rule(NamedTuple):
    """A pattern whose matches count when group ``value`` has ``least`` characters or more.

    ``hints`` are lower-case strings one of which any match contains.
    """

    name: str
    version: int
    pattern: str
    value: int
    least: int
    hints: tuple[str, ...] = ()


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20, ("akia",)),
    # Runs shorter than the least length are left to the regular expression.
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)

FINDINGS = "array<struct<start: int, end: int>>"
LEDGER = f"content_id string, rule string, version int, findings {FINDINGS}"


def find_spans(text: Column, rule: Rule) -> Column:
    """Code point spans of a rule's matches, leftmost first, ends exclusive.

    The texts between matches and the matches alternate, so their lengths add up
    to the positions.  Matches that are too short are dropped after matching.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("hit"),
        F.regexp_extract_all(text, pattern, rule.value).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FINDINGS).alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        found = F.when(F.length(part["value"]) >= rule.least, F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    likely = F.lit(False) if rule.hints else text.rlike(rule.pattern)
    for hint in rule.hints:
        likely = likely | F.lower(text).contains(hint)
    return F.when(likely, F.aggregate(parts, start, step, lambda s: s["found"])).otherwise(start["found"])


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the contents of ``versions`` (``content_id, text``) that the ledger folder lacks, and return the ledger.

    Every pair of content and rule version is scanned once, however many paths
    or runs hold it.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    old = spark.read.schema(LEDGER).parquet(ledger)
    contents = versions.distinct()
    if not old.isEmpty():
        seen = old.groupBy("content_id").agg(F.collect_set(F.struct("rule", "version")).alias("seen"))
        contents = contents.join(seen, "content_id", "left")
    else:
        contents = contents.withColumn("seen", F.lit(None).cast("array<struct<rule: string, version: int>>"))
    scans = [
        F.when(~F.coalesce(F.array_contains("seen", F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"))),
                           F.lit(False)),
               F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"),
                        find_spans(F.col("text"), r).alias("findings")))
        for r in rules
    ]
    new = contents.select("content_id", F.inline(F.filter(F.array(*scans), lambda s: s.isNotNull())))
    new.write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings per document: ``doc_id, content_id, spans`` (array of ``start, place, rule, end``), in order.

    ``ledger`` is the folder of the ledger; a later scan with the same folder reads
    only new contents.  Null texts are empty and hold nothing.  Repeated rows
    each give a row.
    """
    versions = docs.select("doc_id", F.sha2(whole_text(), 256).alias("content_id"), whole_text().alias("text"))
    book = update_ledger(versions.select("content_id", "text"), ledger, rules)
    place = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(f"{r.name}@{r.version}"), F.lit(i))])
    hits = (
        book.where(F.size("findings") > 0)
        .withColumn("place", place[F.concat_ws("@", "rule", "version")])
        .where("place is not null")
        .dropDuplicates(["content_id", "rule", "version"])
        .groupBy("content_id")
        .agg(F.sort_array(F.flatten(F.collect_list(F.transform(
            "findings", lambda s: F.struct(s["start"].alias("start"), F.col("place").alias("place"),
                                           F.col("rule").alias("rule"), s["end"].alias("end")))))).alias("spans")))
    return versions.drop("text").join(hits, "content_id", "left").select(
        "doc_id", "content_id",
        F.coalesce("spans", F.array().cast("array<struct<start: int, place: int, rule: string, end: int>>")).alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all stored documents, with counts per rule and the spans as text."""
    found = scan_secrets(documents(spark, base_dir), new_folder(spark, "secret-ledger"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter("spans", lambda s: s["rule"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
