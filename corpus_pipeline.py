"""From raw documents to packed training sequences, in five stages.

Every stage takes what its predecessor kept and returns the same columns; the
last returns the packed pieces with their token ids.  ``run`` stores each
stage's result as a table before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import jaccard_join, language_id, packing, repeated_passages, secret_scan
from tripmart.llm.tables import small, stored, table

ROW = "__corpus_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, by its place in the stored table.

    Ids may be null or repeat, so the stages tell rows apart by this number.
    """
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and its length; columns keep their order."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language; null texts and texts without any letter go, whatever their id."""
    languages, model = language_id.learn(docs)
    return docs.where(language_id.language(docs.text, languages, model) != language_id.UNKNOWN) if languages else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near copies: the one with the smallest id, rows without an id last.

    Rows that repeat an id are rows like all others: of exact copies one
    stays, and a different text under the same id stays too.
    """
    rows = _numbered(docs)
    found = stored(jaccard_join.similar_documents(rows, id_col=ROW), "near-copies")
    groups = found.where("component_id != doc_id").select("component_id").distinct()
    members = found.join(groups, "component_id", "left_semi").select(F.col("doc_id").alias(ROW), "component_id")
    named = stored(rows.select(ROW, "doc_id").join(small(stored(members, "copies")), ROW), "named-copies")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias("kept"))
    gone = stored(named.join(first, "component_id").where(F.col(ROW) != F.col("kept")).select(ROW), "dropped-copies")
    return rows.join(small(gone), ROW, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All rows, with passages of 50 words or more left only where they come first in the table."""
    rows = _numbered(docs)
    found = stored(repeated_passages.repeated_passages(rows, id_col=ROW), "passages")
    return _with_text(repeated_passages.without_passages(rows, found, id_col=ROW), F.col("text")).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All rows, with secrets replaced by a mark.

    Findings belong to a text, not to an id, so rows without an id or with one
    that another text has too are redacted like all others.
    """
    ledger = stored(secret_scan.scan_unseen(docs), "secret-ledger")
    found = stored(secret_scan.found_spans(ledger).select(F.col("blob_id").alias("__blob"), F.col("spans").alias("__spans")), "secrets")
    marked = docs.join(small(found), secret_scan.blob_id(docs.text) == F.col("__blob"), "left")
    return _with_text(marked, F.when(F.col("__spans").isNull(), F.col("text"))
                      .otherwise(secret_scan.redacted(F.col("text"), F.col("__spans")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's tokens, placed in sequences of 1024 that keep to the mixture of sources."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_languages),
    ("near-copy removal", drop_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("secret redaction", redact_secrets),
    ("mixture packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
