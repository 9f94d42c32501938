"""Secret scanning of every version of every file, with a ledger of scanned contents.

Each distinct text is addressed by its SHA-256 digest and scanned once per rule
version, however many paths and versions hold it.  The ledger records what was
scanned, also where nothing was found; a later run scans only pairs of text and
rule version that the ledger lacks.  Findings are joined back to all paths.
All steps are Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    shortest: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assignments to telling names, cloud access keys, and long hexadecimal runs.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
)
_SPAN = "struct<rule:string,start:bigint,end:bigint>"


def blob_id(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(text: Column, rule: Rule) -> Column:
    """Every match of one rule in order, with the length of the text since the match before it."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    one = lambda match, i: F.struct(
        F.lit(rule.key).alias("rule"), i.alias("i"), F.length(F.get(gaps, i)).alias("gap"), F.length(match).alias("size"),
        (F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.shortest).alias("kept"))
    return F.when(text.rlike(rule.pattern), F.transform(found, one)).otherwise(F.array())


def scan_unseen(texts: DataFrame, text_col: str = "text", ledger: DataFrame | None = None,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger entries ``(blob_id, scanned, spans)`` for the texts of all rows.

    ``scanned`` lists the rule versions applied now, ``spans`` what they found:
    code-point positions with an exclusive end.  Texts and rule versions that
    ``ledger`` already pairs are not scanned again.
    """
    text = F.coalesce(texts[text_col].cast("string"), F.lit(""))
    blobs = (texts.select(blob_id(text).alias("blob_id"), text.alias("text"))
             .groupBy("blob_id").agg(F.first("text").alias("text")))
    due = F.array(*(F.lit(r.key) for r in rules))
    if ledger is not None:
        done = ledger.groupBy("blob_id").agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("done"))
        blobs = blobs.join(done, "blob_id", "left")
        due = F.array_except(due, F.coalesce("done", F.array().cast("array<string>")))
    blobs = blobs.withColumn("scanned", due).where(F.size("scanned") > 0)
    found = F.concat(*(F.when(F.array_contains("scanned", r.key), _matches(F.col("text"), r)).otherwise(F.array())
                       for r in rules))
    rows = blobs.select("blob_id", "scanned", F.explode_outer(found).alias("m")).select("blob_id", "scanned", "m.*")
    before = Window.partitionBy("blob_id", "rule").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    span = F.struct("rule", (F.col("end") - F.col("size")).alias("start"), "end").cast(_SPAN)
    return (rows.withColumn("end", end).groupBy("blob_id")
            .agg(F.first("scanned").alias("scanned"), F.collect_list(F.when(F.col("kept"), span)).alias("spans")))


def found_spans(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(blob_id, spans)`` for every text in which the current rules found something.

    ``spans`` are ``(start, rank, kind, end)`` in text order; kinds that start
    together follow the order of ``rules``.
    """
    ranks = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)))
    spans = F.array_sort(F.transform(
        F.filter("spans", lambda s: F.array_contains(F.array(*(F.lit(r.key) for r in rules)), s["rule"])),
        lambda s: F.struct(s["start"].alias("start"), ranks[s["rule"]].alias("rank"),
                           F.split_part(s["rule"], F.lit("@"), F.lit(1)).alias("kind"), s["end"].alias("end"))))
    known = ledger.where(F.size("spans") > 0).groupBy("blob_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return known.select("blob_id", spans.alias("spans"))


def findings(docs: DataFrame, ledger: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, spans)`` for every row: what ``found_spans`` has for its text, empty for a clean, null or empty one."""
    paths = docs.select(docs[id_col].alias("doc_id"), blob_id(docs[text_col].cast("string")).alias("blob_id"))
    return paths.join(found_spans(ledger, rules), "blob_id", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every found secret replaced by ``[secret]``; overlapping spans are replaced together."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def step(done, span):
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        new = F.concat(done["text"], gap, F.lit("[secret]"))
        return F.struct(F.when(span["start"] >= done["at"], new).otherwise(done["text"]).alias("text"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
