"""Negative examples that lie close to an anchor, but not as close as its positives.

Vectors are cut into segments, of which only the mean and the deviation are kept.
The product of two segments lies within the product of their deviations around the
product of their means, so a few numbers bound a score from above and below.  Vectors
that cannot be among the best are dropped at every level; the rest
are bounded again by shorter segments, and those left at the end are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import stored
from tripmart.llm.vectors import matrix

SEGMENTS = (4, 16, 32)
BLOCK_NUMBERS = 1 << 20


def summaries(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of the segments of every row, weighted by length, from few segments to many."""
    levels = []
    for count in SEGMENTS:
        if count < x.shape[1]:
            cuts = np.linspace(0, x.shape[1], count + 1).astype(int)[:-1]
            width = np.diff(np.append(cuts, x.shape[1]))
            mean = np.add.reduceat(x, cuts, axis=1) / width
            apart = np.add.reduceat((x - np.repeat(mean, width, axis=1)) ** 2, cuts, axis=1)
            levels.append((mean * np.sqrt(width), np.sqrt(apart)))
    return levels


def candidates(query: list, rows: list, among: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, slack: float) -> np.ndarray:
    """Those of ``among`` that can have one of the ``k`` largest scores from ``low[i]`` to ``high[i]`` for some ``i``."""
    for (mean, apart), (means, aparts) in zip(query, rows):
        if len(among) <= k:
            break
        middle, reach = means[among] @ mean[0], aparts[among] @ apart[0] + slack
        least, most = middle - reach, middle + reach
        alive = np.zeros(len(among), dtype=bool)
        for lo, hi in zip(low, high):
            sure = least[(least >= lo) & (most <= hi)]
            bar = max(lo, np.partition(sure, len(sure) - k)[len(sure) - k]) if len(sure) >= k else lo
            alive |= (most >= bar) & (least <= hi)
        among = among[alive]
    return among


def _dealt(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """Vectors and anchors in groups of limited size, so that every anchor meets every vector of its length once."""
    def blocks(df: DataFrame) -> int:
        return max(1, -(-(df.agg(F.sum("size")).first()[0] or 0) // BLOCK_NUMBERS))

    def own_and_all(df: DataFrame, own: str, n: int, every: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
                .withColumn(every, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))))

    n, m = blocks(rows), blocks(asked)
    both = own_and_all(rows.withColumn("positives", F.lit(None).cast(asked.schema["positives"].dataType)), "block", n, "turn", m)
    return both.unionByName(own_and_all(asked, "turn", m, "block", n)).repartition(max(n * m, 1), "size", "block", "turn")


def _search(rows: DataFrame, asked: DataFrame, k: int, same_label: bool, low: float, high: float) -> DataFrame:
    """For every anchor and each of its ``positives``, the ``k`` best rows of every group within its bounds."""

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("positives").is_valid().to_numpy()
        ids, labels, x = group.column("vec_id").to_numpy(), np.array(group.column("label").to_pylist()), matrix(group.column("v"))
        own, own_labels, data = ids[~asks], labels[~asks], x[~asks]
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0))]
        if len(own) and asks.any():
            known, norm = summaries(data), np.sqrt((data ** 2).sum(axis=1).max())
            of_label = {label: np.flatnonzero((own_labels == label) == same_label) for label in set(labels[asks].tolist())}
            wanted = group.column("positives").filter(pa.array(asks)).to_pylist()
            for anchor, label, v, positives in zip(ids[asks], labels[asks].tolist(), x[asks], wanted):
                bounds = np.array([p["score"] for p in positives])
                lo, hi = (np.array([-np.inf]), np.array([np.inf])) if same_label else (low * bounds / 100, high * bounds / 100)
                slack = 1e-9 * norm * np.sqrt(v @ v)
                among = of_label[label]
                among = candidates(summaries(v[None]), known, among[own[among] != anchor], lo - slack, hi + slack, k, slack)
                score = data[among] @ v
                by = np.lexsort((own[among], -score))
                among, score = among[by], score[by]
                for p in positives:
                    fits = np.flatnonzero(same_label | ((low * p["score"] <= 100 * score) & (100 * score <= high * p["score"])))[:k]
                    out.append((np.full(len(fits), anchor), np.full(len(fits), p["id"]), np.full(len(fits), p["score"]),
                                own[among[fits]], score[fits]))
        return pa.table([np.concatenate(c) for c in zip(*out)], names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    found = _dealt(rows, asked).groupBy("size", "block", "turn").applyInArrow(
        search, "anchor_id long, positive_id long, positive_score double, vec_id long, score double")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: float = 30, high: float = 90,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``is_anchor`` picks.

    Scores are inner products in double precision, exact for whole numbers; ties go to the smaller id.  An
    anchor's positives are its ``positives`` best other rows with its label.  For
    each, the result has the ``negatives`` best rows of other labels that score from
    ``low`` to ``high`` percent of the positive.  Rows with a null id or label, a null or empty vector, or
    a null or non-finite component take no part.  Of rows that share an id, the one with
    the smallest label and vector counts.  Vectors of different lengths are not compared.  Every anchor meets every vector, so
    the work grows with both.
    """
    v = vectors[vector_col].cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (vectors.where(vectors[id_col].isNotNull() & vectors[label_col].isNotNull() & (F.size(v) > 0) & finite)
            .groupBy(vectors[id_col].cast("long").alias("vec_id"))
            .agg(F.min(F.struct(vectors[label_col].alias("label"), v.alias("v"), is_anchor.alias("asks"))).alias("row")))

    def packed(batches):
        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy()
            numbers = lists.values.to_numpy()
            found = [numbers[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary()), pa.array(np.diff(ends)),
                                              batch.column(3)], names=["vec_id", "label", "v", "size", "asks"])

    label = vectors.schema[label_col].dataType.simpleString()
    table = stored(rows.select("vec_id", "row.label", "row.v", "row.asks")
                   .mapInArrow(packed, f"vec_id long, label {label}, v binary, size int, asks boolean"), "labelled-vectors")
    anchors, table = table.where("asks").drop("asks"), table.drop("asks")
    all_rows = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(0.0).alias("score")))
    best = _search(table, anchors.withColumn("positives", all_rows), positives, True, low, high)
    best = stored(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives")), "positives")
    found = _search(table, anchors.join(best, "vec_id"), negatives, False, low, high)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
