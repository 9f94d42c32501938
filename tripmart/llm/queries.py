"""The operators applied to the stored tables of one folder, with production settings.

Every function takes a session and the folder that holds the Parquet tables
(``documents``, ``embeddings``, ``labels``) and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    jaccard_join,
    language_id,
    lm_scoring,
    packing,
    piece_counts,
    pieces,
    repeated_passages,
    secret_scan,
    vector_dedup,
    vector_search,
)
from tripmart.llm.tables import small, stored, table


def document_similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model of the documents that are not held out."""
    docs = table(spark, folder, "documents")
    languages, model = language_id.learn(docs.where(~language_id.held_out(docs.doc_id)))
    return language_id.identify(docs, languages, model).select(
        "doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a digest of all positions."""
    docs = table(spark, folder, "documents")
    ledger = stored(secret_scan.scan_unseen(docs), "secret-ledger")
    found = secret_scan.findings(docs, ledger)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed, 256).alias("base_sha256"),
                        listed.alias("spans"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return vector_dedup.near_vectors(table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.vec_id % 20 == 0)


def piece_model() -> str:
    """Path of the SentencePiece model in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, with a digest of the text that they decode to."""
    encoded = pieces.encode(table(spark, folder, "documents"), piece_model())
    return pieces.decode(encoded, piece_model()).select("doc_id", "ids", F.sha2("text", 256).alias("text_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pieces of every document."""
    return piece_counts.count_tokens(table(spark, folder, "documents"), piece_model())


def document_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like the labelled good ones than like the corpus."""
    docs = table(spark, folder, "documents")
    good = table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id", F.lit(True).alias("labelled_good"))
    docs = docs.select("doc_id", "text").join(small(good), "doc_id", "left")
    return lm_scoring.cross_entropy_difference(docs, docs.labelled_good)


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents or places share."""
    return repeated_passages.repeated_passages(table(spark, folder, "documents"))
