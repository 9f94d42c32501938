"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by sign flips and fast Hadamard transforms; its hash is the
axis it then lies closest to.  Two such hashes name a bucket of a table.  Each
vector also goes to the buckets of its second-best axes.  Vectors that meet in a
bucket are compared exactly, and a pair that meets more than once counts once.

Equal vectors are collapsed first.  Large buckets are cut into blocks, and every
pair of blocks is compared in a task of its own.  Tasks return link counts and
components, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.tables import joined_small, stored
from tripmart.llm.vectors import digest, matrix, usable

BLOCK = 1024


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random sign flips and a Hadamard transform, on a power of two of dimensions."""
    size = 1 << max(1, x.shape[1] - 1).bit_length()
    y = np.zeros((len(x), size))
    y[:, :x.shape[1]] = x
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        y = y * flip
        h = 1
        while h < size:
            y = y.reshape(len(x), -1, 2, h)
            y = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(x), size)
            h *= 2
    return y


def bucket_codes(x: np.ndarray, tables: int) -> np.ndarray:
    """Three bucket codes per table for every row: the closest axes, and each second-best axis in turn."""
    codes = []
    for table in range(tables):
        best = []
        for part in range(2):
            y = rotate(x, 2 * table + part)
            size = y.shape[1]
            top = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :2]
            best.append(top + size * (np.take_along_axis(y, top, 1) < 0))
        a, b = best
        for i, j in ((0, 0), (1, 0), (0, 1)):
            codes.append((table * 2 * size + a[:, i]) * 2 * size + b[:, j])
    return np.stack(codes, axis=1).astype(np.int64)


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For ``n`` points and links ``i``-``j``, the first point of each point's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cell: np.ndarray, side: np.ndarray, code: int, unit: np.ndarray, codes: np.ndarray, least: float):
    """Linked pairs of one bucket cell that do not meet in a bucket with a smaller code."""
    x = unit[cell]
    if side[cell[0]] == side[cell[-1]]:
        i, j = np.nonzero(np.triu(x @ x.T >= least, 1))
    else:
        cut = np.searchsorted(side[cell], side[cell[-1]])
        i, j = np.nonzero(x[:cut] @ x[cut:].T >= least)
        j = j + cut
    i, j = cell[i], cell[j]
    first = np.ones(len(i), dtype=bool)
    for at in range(0, codes.shape[1], 3):  # codes of different tables differ
        a, b = codes[i, at:at + 3], codes[j, at:at + 3]
        met = np.where((a[:, :, None] == b[:, None, :]).any(axis=2), a, np.iinfo(np.int64).max).min(axis=1)
        first &= met >= code
    return i[first], j[first]


def _cells(firsts: DataFrame, parts: int) -> DataFrame:
    """Rows with a ``code``, each copied to every cell of its bucket that compares its block, and dealt to parts.

    There are at least ``parts`` parts, and more as cells have more rows, so that
    a part holds about four blocks however large a bucket is.
    """
    sizes = firsts.groupBy("code").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n"))
    sizes = stored(sizes.where("n > 1"), "bucket-sizes")
    rows = sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    return (joined_small(firsts, sizes.drop("n"), "code")
            .withColumn("side", F.pmod(F.xxhash64("vec_id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("cell", F.least("side", "other") * F.col("blocks") + F.greatest("side", "other"))
            .withColumn("part", F.pmod(F.xxhash64("code", "cell"), F.lit(max(parts, rows // (4 * BLOCK))))))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
                 tables: int = 8, parts: int = 256) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    ``n_links`` counts the other vectors with at least the given cosine that
    were found; ``component_id`` is the smallest id reachable over them.  A
    vector that is null or zero or holds a null or non-finite component links
    with nothing.
    """

    def hashed(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                rows, x = usable(batch.column(1))
                same, data, codes = ([None] * batch.num_rows for _ in range(3))
                if len(rows):
                    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                    for i, v, u, c in zip(rows, x, unit, bucket_codes(unit, tables).tolist()):
                        same[i], data[i], codes[i] = digest(v), u.tobytes(), c
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(same, pa.binary()), pa.array(data, pa.binary()),
                                                  pa.array(codes, pa.list_(pa.int64()))],
                                                 names=["vec_id", "same", "unit", "codes"])

    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].cast("array<double>").alias("v"))
    table = stored(rows.mapInArrow(hashed, "vec_id long, same binary, unit binary, codes array<long>"), "vector-codes")
    equal = stored(table.where("same is not null and vec_id is not null").groupBy("same")
                   .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "equal-vectors")
    firsts = (table.drop("same").join(equal.select(F.col("first").alias("vec_id"), "copies"), "vec_id")
              .dropDuplicates(["vec_id"]).select("*", F.explode("codes").alias("code")))
    cells = _cells(firsts, parts)

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by([("code", "ascending"), ("cell", "ascending"), ("side", "ascending")])
        get = lambda name: group.column(name).to_numpy()
        ids, code, cell, side, copies = (get(c) for c in ("vec_id", "code", "cell", "side", "copies"))
        unit = matrix(group.column("unit"))
        codes = group.column("codes").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        starts = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (cell[1:] != cell[:-1])))
        found = [_compare(np.arange(a, b), side, code[a], unit, codes, cosine)
                 for a, b in zip(starts, np.append(starts[1:], len(ids))) if b - a > 1]
        i, j = (np.concatenate([f[k] for f in found]) if found else np.empty(0, dtype=np.int64) for k in (0, 1))
        names, at = np.unique(ids, return_inverse=True)
        links = np.bincount(at[i], copies[j], len(names)) + np.bincount(at[j], copies[i], len(names))
        root = names[_roots(len(names), at[i], at[j])]
        some = links > 0
        return pa.table({"vec_id": names[some], "links": links[some].astype(np.int64), "root": root[some]})

    linked = stored(cells.select("part", "vec_id", "copies", "unit", "codes", "code", "cell", "side").groupBy("part")
                    .applyInArrow(link, "vec_id long, links long, root long"), "vector-links")
    counts = linked.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first")
    reached = components(linked, "vec_id", "root").withColumnRenamed("node", "first")
    known = equal.join(counts, "first", "left").join(reached, "first", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return table.select("vec_id", "same").join(known, "same", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
