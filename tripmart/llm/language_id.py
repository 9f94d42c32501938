"""Languages of a text as a mixture, estimated from character trigrams.

A trigram model per language is learned from labelled texts.  A text's words
are then explained by a mixture of languages: expectation-maximisation finds
the proportions, and languages leave the mixture one by one as long as the
likelihood lost is worth less than the parameter saved.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.hashing import mix
from tripmart.llm.tables import texts

SLOTS = 1 << 16
_CHUNK = 1 << 20
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(sys.maxunicode + 1)), dtype=bool)


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slot of the trigram around every letter, and where each word starts among them.

    Characters that are no letters count as blanks.
    """
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    at = np.flatnonzero(letter)
    slots = mix((codes[at - 1] << np.uint64(42)) | (codes[at] << np.uint64(21)) | codes[at + 1]) % np.uint64(SLOTS)
    return slots.astype(np.int64), np.flatnonzero(~letter[at - 1])


def _chunks(text: str | None):
    text = text or ""
    for at in range(0, len(text), _CHUNK):
        yield text[at:at + _CHUNK]


def learn(labelled: DataFrame, label_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
          per_language: int = 2000) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of every trigram slot in each, ``SLOTS`` by languages.

    About ``per_language`` texts of a language are read, or all if it has fewer;
    a hash of their ids decides.  Rows without a label or text teach nothing.
    """
    rows = labelled.select(labelled[id_col].alias("id"), labelled[label_col].cast("string").alias("lang"),
                           labelled[text_col].cast("string").alias("text")).where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").count()
    rows = (rows.join(F.broadcast(sizes), "lang")
            .where(F.pmod(F.xxhash64("id"), F.col("count")) < per_language).select("lang", "text"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for chunk in _chunks(text):
                    found = np.bincount(_trigrams(chunk)[0], minlength=SLOTS)
                    totals[lang] = totals[lang] + found if lang in totals else found
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()),
                                          pa.array([x.astype("<i8").tobytes() for x in totals.values()], pa.binary())],
                                         names=["lang", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), dtype="<i8") for x in group.column("counts"))
        return pa.table({"lang": group.column("lang").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})

    found = sorted(rows.mapInArrow(count, "lang string, counts binary").groupBy("lang")
                   .applyInArrow(add, "lang string, counts binary").collect())
    if not found:
        return [], np.zeros((SLOTS, 0))
    counts = np.stack([np.frombuffer(r.counts, dtype="<i8") for r in found], axis=1) + 0.1
    return [r.lang for r in found], np.log(counts / counts.sum(axis=0))


def _proportions(likelihood: np.ndarray, steps: int = 12) -> tuple[np.ndarray, float]:
    """Mixture proportions after expectation-maximisation over the words, and the log-likelihood they reach."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(steps):
        each = likelihood * share
        total = each.sum(axis=1)
        new = (each / total[:, None]).mean(axis=0)
        done = np.abs(new - share).max() < 1e-4
        share = new
        if done:
            break
    return share, float(np.log(np.maximum(likelihood @ share, 1e-300)).sum())


def mixture(text: str | None, model: np.ndarray, penalty: float = 2.0) -> dict[int, float]:
    """Proportion of each language in a text, by its column in ``model``; empty without letters.

    A language stays only if it raises the log-likelihood by more than
    ``penalty`` times the logarithm of the number of words.
    """
    words = []
    for chunk in _chunks(text):
        slots, starts = _trigrams(chunk)
        if len(slots):
            words.append(np.add.reduceat(model[slots], starts, axis=0))
    if not words or not model.shape[1]:
        return {}
    logs = np.concatenate(words)
    top = logs.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(logs - top, -30))
    cost = penalty * np.log(len(logs) + 1)
    langs = np.arange(model.shape[1])
    share, reached = _proportions(likelihood)
    while len(langs) > 1:
        keep = np.arange(len(langs)) != share.argmin()
        new, lower = _proportions(likelihood[:, keep])
        if reached - lower > cost:
            break
        langs, likelihood, share, reached = langs[keep], likelihood[:, keep], new, lower
    return dict(zip(langs.tolist(), share.tolist()))


def language(text: Column, languages: list[str], model: np.ndarray, penalty: float = 2.0) -> Column:
    """The leading language of each text, as ``identify`` finds it, in a column to filter rows by."""
    shared = SparkSession.active().sparkContext.broadcast((languages, model))

    @F.arrow_udf("string")
    def leading(texts: pa.Array) -> pa.Array:
        names, table = shared.value
        found = (mixture(t.as_py(), table, penalty) for t in texts)
        return pa.array([names[max(m, key=m.get)] if m else UNKNOWN for m in found], pa.string())

    return leading(text.cast("string"))


def identify(docs: DataFrame, languages: list[str], model: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
             penalty: float = 2.0) -> DataFrame:
    """``(doc_id, lang_pred, score, languages)``: leading language, its proportion, and all proportions.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast((languages, model))

    def predict(batches):
        names, table = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = [mixture(t, table, penalty) for t in batch.column(1).slice(at, 256).to_pylist()]
                best = [max(m, key=m.get) if m else None for m in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, 256), pa.array([UNKNOWN if b is None else names[b] for b in best]),
                     pa.array([m.get(b, 0.0) for m, b in zip(found, best)], pa.float64()),
                     pa.array([[(names[k], v) for k, v in m.items()] for m in found], pa.map_(pa.string(), pa.float64()))],
                    names=["doc_id", "lang_pred", "score", "languages"])

    return texts(docs, id_col, text_col).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages map<string,double>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure accuracy: a fixed quarter by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
