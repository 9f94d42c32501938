"""Nearest vectors by inner product, abandoning candidates after a few dimensions.

Vectors are dealt to lists around centroids fitted on a bounded sample, and
rotated so that their first columns hold most of their length.  A query first
visits the lists whose centroids promise most, and then every other list that
can still hold a vector as near as those found.  In a list, partial products
grow by blocks of columns.  After each block, candidates are dropped whose
remaining columns are too short to reach the best found so far.  Both bounds
are certain, so no near vector is lost, whatever the vectors look like.
Survivors are scored exactly on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import stored
from tripmart.llm.vectors import digest, matrix, usable

BLOCK = 4096


def centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Directions of ``lists`` clusters of the sample's rows."""
    x = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centres = x[np.random.default_rng(7).choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(rounds):
        of = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, of, x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def tails(x: np.ndarray, columns: int) -> np.ndarray:
    """Length of every row of ``x`` from each block of ``columns`` columns on; zero after the last."""
    squares = np.add.reduceat(x ** 2, np.arange(0, x.shape[1], columns), axis=1)
    return np.sqrt(np.pad(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))


def scan(queries: np.ndarray, x: np.ndarray, bars: np.ndarray, columns: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every query row and row of ``x`` whose inner product is at least the query's bar, with the product.

    Products are of all pairs at once until few pairs are left.
    """
    mine, theirs = tails(queries, columns), tails(x, columns)
    bars = bars - 1e-9 * mine[:, 0] * theirs[:, 0].max()
    partial, pairs = np.zeros((len(queries), len(x))), None
    for b, at in enumerate(range(0, x.shape[1], columns), 1):
        part = slice(at, at + columns)
        if pairs is None:
            partial += queries[:, part] @ x[:, part].T
            keep = partial + mine[:, b, None] * theirs[:, b] >= bars[:, None]
            if b == theirs.shape[1] - 1 or np.count_nonzero(keep) < keep.size / 32:
                pairs, partial = np.nonzero(keep), partial[keep]
        else:
            i, j = pairs
            partial = partial + (queries[i, part] * x[j, part]).sum(axis=1)
            keep = partial + mine[i, b] * theirs[j, b] >= bars[i]
            pairs, partial = (i[keep], j[keep]), partial[keep]
    return *pairs, partial


def first_of_each(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of every owner, ties by smaller id."""
    order = np.lexsort((ids, -score, owner))
    owner = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(owner, owner) < k]


def _groups(items: DataFrame, asked: DataFrame, queries: int) -> DataFrame:
    """Vectors and the queries that probe their ``list``, in groups ``(list, block, turn)`` of limited size.

    Every query meets every vector of its lists in one group.  Of ``queries``
    queries in all, a group has about ``4 * BLOCK`` at most.
    """
    turns = max(1, -(-queries // (4 * BLOCK)))
    blocks = F.broadcast(items.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    count = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    items = (items.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
             .withColumn("turn", count(F.lit(turns).cast("long"))))
    asked = (asked.join(blocks, "list").withColumn("block", count(F.col("blocks")))
             .withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.lit(turns).cast("long"))))
    bar = F.col("bar") if "bar" in asked.columns else F.lit(None).cast("double")
    return (items.select("list", "block", "turn", "vec_id", "v", F.lit(None).cast("double").alias("bar"), F.lit(False).alias("asks"))
            .union(asked.select("list", "block", "turn", "vec_id", "v", bar, F.lit(True))))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            lists: int = 64, probes: int = 4, sample: int = 20_000, columns: int = 16) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``is_query`` picks, the ``k`` nearest other rows.

    ``score`` is the inner product in double precision; ties go to the smaller
    id.  Centroids are fitted on about ``sample`` vectors, all of a smaller
    table.  ``probes`` lists are visited first, the others where they can hold
    nearer vectors.  Vectors that are null or zero or hold a null or non-finite
    component take no part.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), is_query.alias("asks"),
                          vectors[vector_col].cast("array<double>").alias("v")).where("vec_id is not null")

    def clean(batches):
        for batch in batches:
            at, x = usable(batch.column(2))
            kept = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1), pa.array([digest(v) for v in x], pa.binary()),
                 pa.array([v.tobytes() for v in x], pa.binary())], names=["vec_id", "asks", "same", "v"])

    table = stored(rows.mapInArrow(clean, "vec_id long, asks boolean, same binary, v binary"), "vectors")
    total = table.count()
    picked = table.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(total, 1))) < sample).select("v").toArrow()
    if not picked.num_rows:
        picked = table.select("v").limit(1).toArrow()
    if not picked.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = matrix(picked.column("v"))
    centres = centroids(known, lists)
    turn = np.linalg.eigh(known.T @ known)[1][:, ::-1]

    def listed(batches):
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1))
                near = x @ centres.T
                best = near.argmax(axis=1)
                along = near[np.arange(len(x)), best]
                aside = np.linalg.norm(x - along[:, None] * centres[best], axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(best, pa.int32()), pa.array(along),
                                                  pa.array(aside)], names=["vec_id", "v", "list", "along", "aside"])

    # Of equal vectors, only the smallest k + 1 ids can be among the k nearest of any query.
    copies = Window.partitionBy("same").orderBy("vec_id")
    items = stored(table.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).select("vec_id", "v")
                   .mapInArrow(listed, "vec_id long, v binary, list int, along double, aside double"), "listed-vectors")
    extent = {r["list"]: r[1:] for r in items.groupBy("list").agg(F.min("along"), F.max("along"), F.max("aside")).collect()}
    used = np.array(sorted(extent))
    least, most, width = np.array([extent[i] for i in used]).T

    def visited(first: bool):
        """The ``probes`` most promising lists of each query, or the others that can reach its bar."""
        def choose(batches):
            for batch in batches:
                if batch.num_rows:
                    x, bar = matrix(batch.column(1)), batch.column(2).to_numpy()
                    near = x @ centres[used].T
                    place = np.argsort(np.argsort(-near, axis=1, kind="stable"), axis=1)
                    length = np.linalg.norm(x, axis=1)[:, None]
                    across = np.sqrt(np.maximum(length ** 2 - near ** 2, 0)) + 1e-7 * length
                    reach = np.maximum(near * least, near * most) + across * width
                    take = place < probes if first else (place >= probes) & (reach >= bar[:, None] - 1e-9 * np.abs(reach))
                    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2),
                                                      pa.array([used[t].tolist() for t in take], pa.list_(pa.int32()))],
                                                     names=["vec_id", "v", "bar", "lists"])
        return choose

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids, x, bars = group.column("vec_id").to_numpy(), matrix(group.column("v")), group.column("bar").to_numpy()
        own, data, asking, queries, bars = ids[~asks], x[~asks], ids[asks], x[asks], bars[asks]
        turned, found = data @ turn, []
        for at in range(0, len(queries) if len(own) else 0, 128):
            part = slice(at, at + 128)
            q, bar = queries[part] @ turn, bars[part]
            head = q @ turned[:8 * k].T
            if head.shape[1] > k:
                bar = np.maximum(bar, np.partition(head, -k - 1, axis=1)[:, -k - 1])
            i, j, about = scan(q, turned, bar, columns)
            # The products of turned vectors are rounded differently: look a little beyond the k nearest.
            other = own[j] != asking[part][i]
            i, j, about = i[other], j[other], about[other]
            best = first_of_each(i, about, own[j], k)
            last = np.full(len(q), np.inf)
            np.minimum.at(last, i[best], about[best])
            slack = 1e-9 * np.linalg.norm(q, axis=1) * np.linalg.norm(turned, axis=1).max()
            near = about >= (last - slack)[i]
            i, j = i[near], j[near]
            score = np.concatenate([(data[j[s:s + BLOCK]] * queries[part][i[s:s + BLOCK]]).sum(axis=1)
                                    for s in range(0, len(i), BLOCK)] or [np.empty(0)])
            best = first_of_each(i, score, own[j], k)
            found.append((asking[part][i[best]], own[j[best]], score[best]))
        columns_found = zip(*found) if found else ([np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(np.concatenate(c)) for c in columns_found))))

    def visit(queries: DataFrame, first: bool) -> DataFrame:
        asked = (queries.mapInArrow(visited(first), "vec_id long, v binary, bar double, lists array<int>")
                 .select("vec_id", "v", "bar", F.explode("lists").alias("list")))
        return (_groups(items, asked, count).groupBy("list", "block", "turn")
                .applyInArrow(search, "query_id long, vec_id long, score double"))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    queries = table.where("asks").select("vec_id", "v")
    count = queries.count()
    nothing = F.lit(float("-inf"))
    near = stored(best(visit(queries.withColumn("bar", nothing), True)), "near-vectors")
    bars = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bar"))
    others = visit(queries.join(bars, "vec_id", "left").withColumn("bar", F.coalesce("bar", nothing)), False)
    return best(near.drop("rank").union(others)).select("query_id", "rank", "vec_id", "score")
