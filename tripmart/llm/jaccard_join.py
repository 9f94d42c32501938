"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Two documents link when their sets of five-word shingles share at least 75 %
of their union.  Candidates come from a prefix index:

* A count sketch of fixed size over all documents orders shingles from rare to
  frequent and splits them into two classes.  The sketch only steers cost; any
  order gives the same links.
* A set's prefix holds its rarest shingles, just long enough that two linked
  sets must share one.  Longer by one, they must share two.  Short documents,
  which common lines can dominate, use the longer prefix: rare shingles are
  indexed singly, frequent ones only as pairs, so a common line alone joins
  nothing.  Long documents index single shingles, as their pairs would grow
  with the square of the length.
* Every key's documents are first compared with the key's smallest document.
  Only keys whose documents then lie in different components are compared
  further, across the components that are left, so no pair is left unchecked
  that could join two components.
* Keys that still have many documents then are first compared with the document
  that has the smallest share of shingles of its own, most likely the text that
  the others are edits of.  Groups of copies thus cost two comparisons per document.
* Shingles that a document shares with no other one under such keys bound what it
  can have in common with any of them.  Edits too far from all others leave by
  that bound, before any pairs are made.

Pairs are first held against small bitmaps of both sets, which bound the size of
their intersection from above, then, if both sets are large, against bitmaps
that grow with them, and last against the whole sets.  Documents with equal sets
are collapsed to one before indexing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.hashing import mix, shingles
from tripmart.llm.tables import joined_small, small, stored, texts, with_ids

SKETCH_SLOTS = 1 << 20
_BLOCKS = 64
_TASKS = 256  # counts of so many tasks are added up at once
_LONG = 64  # sets above this size index single shingles only
_FIRST = 8
_CROWD = 64  # documents under a key; with fewer, comparing them all costs less than sharing out all their shingles
_MARK_BITS = 2048
_BRIEF_BITS = 1024
_BRIEF = 1024  # sets up to this size carry a smaller bitmap along with their keys, larger ones have a wide one


def _each_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str | None]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield from zip(part.column(0).to_pylist(), part.column(1).to_pylist())


def count_sketch(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents hold a shingle, by the shingle's slot among ``SKETCH_SLOTS``."""

    def count(batches):
        total = np.zeros(SKETCH_SLOTS, dtype=np.int64)
        pending, held = [], 0
        for _, text in _each_text(batches):
            pending.append(shingles(text, words) % np.uint64(SKETCH_SLOTS))
            held += len(pending[-1])
            if held > 500_000:
                total += np.bincount(np.concatenate(pending).astype(np.int64), minlength=SKETCH_SLOTS)
                pending, held = [], 0
        if pending:
            total += np.bincount(np.concatenate(pending).astype(np.int64), minlength=SKETCH_SLOTS)
        blocks = [x.astype(np.uint32).tobytes() for x in np.split(total, _BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array(blocks, pa.binary())],
                                         names=["block", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), dtype=np.uint32).astype(np.int64) for x in group.column("counts"))
        return pa.table({"block": group.column("block").slice(0, 1),
                         "counts": pa.array([np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()], pa.binary())})

    shape = "block int, counts binary"
    some = docs.mapInArrow(count, shape).withColumn("tasks", F.floor(F.spark_partition_id() / _TASKS))
    rows = some.groupBy("block", "tasks").applyInArrow(add, shape).groupBy("block").applyInArrow(add, shape).collect()
    if not rows:
        return np.zeros(SKETCH_SLOTS, dtype=np.uint32)
    return np.concatenate([np.frombuffer(r.counts, dtype=np.uint32) for r in sorted(rows, key=lambda r: r.block)])


def index_keys(tokens: np.ndarray, counts: np.ndarray, frequent: float, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Index keys of one set: any two sets as similar as ``percent`` share a key.

    The first array holds keys of rare shingles, each in at most ``frequent``
    documents as the sketch never counts too few; the second holds the others.
    The number ranks the last shingle of the plain prefix among all shingles.
    """
    n = len(tokens)
    need = -(-percent * n // 100)
    none = np.empty(0, dtype=np.uint64)
    if n < 2:  # only an equal set can be similar enough
        return none, none, 0
    seen = counts[(tokens % np.uint64(SKETCH_SLOTS)).astype(np.int64)]
    order = np.argsort(seen, kind="stable")
    end = order[n - need]
    last = int(seen[end]) << 31 | int(tokens[end]) >> 33
    rare, others = [none], [none]
    if n * 100 >= percent * (_LONG + 1):
        prefix = order[:n - need + 1]
        keys = mix(tokens[prefix] + np.uint64(1))
        rare.append(keys[seen[prefix] <= frequent])
        others.append(keys[seen[prefix] > frequent])
    if n <= _LONG:
        prefix = order[:n - need + 2]
        rare.append(tokens[prefix[seen[prefix] <= frequent]])
        common = tokens[prefix[seen[prefix] > frequent]]
        first, second = np.triu_indices(len(common), 1)
        others.append(mix(common[first] * np.uint64(3) + mix(common[second])))
    return np.concatenate(rare), np.concatenate(others), last


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).view(np.int64)))


def _bitmap(tokens: np.ndarray, size: int) -> np.ndarray:
    """One flag for each of ``size`` places, set where a shingle falls."""
    bits = np.zeros(size, dtype=np.uint8)
    bits[((tokens >> np.uint64(20)) % np.uint64(size)).astype(np.int64)] = 1
    return bits


def _wide(tokens: np.ndarray) -> list[int] | None:
    """Bitmap of a large set with four to eight places for each shingle, so that most have one of their own."""
    if len(tokens) <= _BRIEF:
        return None
    return np.packbits(_bitmap(tokens, 1 << (4 * len(tokens) - 1).bit_length())).view(np.int64).tolist()


def _index(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, same_set, rare, others, marks, wide)`` per document: digest, index keys and bitmaps of its set."""
    counts = count_sketch(docs, words)
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    frequent = 4 * float(counts.mean()) + 32

    def build(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, sizes, sets, rare, others, lasts, marks, brief, wide = [], [], [], [], [], [], [], [], []
                for i, text in _each_text([batch.slice(at, 256)]):
                    tokens = shingles(text, words)
                    ids.append(i)
                    sizes.append(len(tokens))
                    sets.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None)
                    for keys, found in zip((rare, others, lasts), index_keys(tokens, shared.value, frequent, percent)):
                        keys.append(found)
                    bits = _bitmap(tokens, _MARK_BITS)
                    marks.append(np.packbits(bits).view(np.uint64))
                    folded = np.packbits(bits.reshape(-1, _BRIEF_BITS).any(axis=0)).view(np.int64).tolist()
                    brief.append(folded if len(tokens) <= _BRIEF else None)
                    wide.append(_wide(tokens))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                     _lists(rare), _lists(others), pa.array(lasts, pa.int64()), _lists(marks),
                     pa.array(brief, pa.list_(pa.int64())), pa.array(wide, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "same_set", "rare", "others", "last", "marks", "brief", "wide"])

    return docs.mapInArrow(build, "doc_id long, n_shingles long, same_set binary, rare array<long>, "
                                  "others array<long>, last long, marks array<long>, brief array<long>, wide array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, tokens)``: every shingle of each document."""

    def build(batches):
        for i, text in _each_text(batches):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), _lists([shingles(text, words)])],
                                             names=["doc_id", "tokens"])

    return docs.mapInArrow(build, "doc_id long, tokens array<long>")


def _shared_keys(index: DataFrame) -> DataFrame:
    """``(key, doc_id, hub)`` for keys of several documents; ``hub`` is the smallest of them.

    Rare keys have few documents, so a window takes them in one shuffle.  Other
    keys may belong to any share of all documents: their smallest document is
    aggregated first and joined back, which splits across tasks.
    """
    rows = lambda keys: index.select("doc_id", F.explode(keys).alias("key"))
    group = Window.partitionBy("key")
    rare = (rows("rare").withColumn("hub", F.min("doc_id").over(group)).withColumn("top", F.max("doc_id").over(group)))
    hubs = rows("others").groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("top"))
    others = rows("others").join(hubs.where("hub < top"), "key")
    return rare.where("hub < top").unionByName(others).select("key", "doc_id", "hub")


def _folded(marks: Column, words: Column) -> Column:
    """A bitmap brought down to so many 64-bit words: the set's bitmap of that size."""
    joined = lambda i: F.aggregate(F.sequence(i, F.size(marks) - 1, words), F.lit(0).cast("long"),
                                   lambda bits, k: bits.bitwiseOR(F.get(marks, k)))
    return F.when(F.size(marks) <= words, marks).otherwise(F.transform(F.sequence(F.lit(0), words - 1), joined))


def _room(n: Column, marks: Column, n_b: Column, marks_b: Column, percent: int) -> Column:
    """Whether two sets' bitmaps leave room for enough shared shingles.

    Every bit set in one bitmap alone stands for a shingle that only that set holds.
    """
    alone = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))),
                                     F.lit(0), lambda total, k: total + k)
    both = F.least(n - alone(marks, marks_b), n_b - alone(marks_b, marks))
    return 100 * both >= percent * (n + n_b - both)


def _possible(pairs: DataFrame, index: DataFrame, percent: int, marks: str) -> DataFrame:
    """The pairs ``(a, b)`` whose bitmaps in column ``marks``, if both have one, leave room for enough shared shingles."""
    of = lambda name: index.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                   F.col(marks).alias(f"marks_{name}"))
    known = stored(joined_small(of("b"), pairs, "b"), "marked-pairs")
    words = F.least(F.size("marks_a"), F.size("marks_b"))
    room = _room(F.col("n_a"), _folded(F.col("marks_a"), words), F.col("n_b"), _folded(F.col("marks_b"), words), percent)
    return (joined_small(of("a"), known, "a")
            .where(F.col("marks_a").isNull() | F.col("marks_b").isNull() | room).select("a", "b").distinct())


def _linked(pairs: DataFrame, docs: DataFrame, index: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough, by their whole sets.

    A pair goes to the set of its ``b`` first, so that a document in many pairs, always
    their ``a``, meets each of them in a join that splits hot keys.
    """
    pairs = stored(pairs, "pairs")
    for marks in ("marks", "wide"):
        pairs = stored(_possible(pairs, index, percent, marks), "possible-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(_sets(with_ids(docs, ids), words), "shingle-sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (joined_small(right, pairs, "b").join(left, "a")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))


def _mixed(postings: DataFrame, near: DataFrame) -> DataFrame:
    """``postings`` with the component of every document, for keys of several components; ``crowded`` if they have many documents."""
    placed = (postings.join(near.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                     (F.count("*") > _CROWD).alias("crowded"))
    return placed.join(keys.where("low < high").select("key", "crowded"), "key")


def _common(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n, common)`` for the distinct ``ids``: a document's shingles, and at most how many any other of them has too."""
    sets = stored(_sets(with_ids(docs, ids), words), "open-sets")
    own = (sets.select("doc_id", F.explode("tokens").alias("token")).groupBy("token")
           .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")).where("holders = 1")
           .groupBy("doc_id").agg(F.count("*").alias("own")))
    # An id with several texts has no single set, so nothing is taken off for it.
    single = sets.groupBy("doc_id").agg(F.count("*").alias("texts"), F.max(F.size("tokens")).alias("n"))
    return single.join(own, "doc_id", "left").select(
        "doc_id", "n", (F.col("n") - F.when(F.col("texts") == 1, F.coalesce("own", F.lit(0))).otherwise(0)).alias("common"))


def _able(mixed: DataFrame, percent: int) -> DataFrame:
    """Rows of documents that have enough in common with others to be similar to the smallest set under their key."""
    least = mixed.groupBy("key").agg(F.min("n").alias("least"))
    return mixed.join(least, "key").where(f"{100 + percent} * common >= {percent} * (n + least)").drop("least")


def _central(able: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each key's document with the smallest share of shingles of its own and those of other components."""
    centre = able.groupBy("key").agg(F.min(F.struct((1 - F.col("common") / F.col("n")).alias("own"), "doc_id", "component")).alias("centre"))
    return (able.join(centre, "key").where("component != centre.component")
            .select(F.col("centre.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())


def _across(able: DataFrame, postings: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components that share a key and can still be similar enough.

    ``common`` is null under keys of few documents.

    Of two long documents, look at the one whose prefix ends first: what it
    shares with the other one there is among its shared keys, and two similar
    sets must share more of them the closer their sizes are.  Shorter
    documents carry a small bitmap that rules pairs out.

    The words of one copied passage give many keys with the same documents.
    One key of each such set, known by its size, ends and sums of hashed ids,
    yields all their pairs.  Near copies still share many keys: every document carries its
    ``_FIRST`` smallest ones, and a key is passed over if a smaller one there yields the pair.
    """
    code = F.xxhash64("doc_id")
    keys = (able.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min(F.struct((1 - F.col("common") / F.col("n")).alias("own"), "doc_id", "component"))["component"].alias("main"),
        F.count("*").alias("rows"), F.min("hub").alias("first"), F.max("doc_id").alias("top"),
        F.sum(F.shiftrightunsigned(code, 32)).alias("code_high"),
        F.sum(code.bitwiseAND(F.lit(0xFFFFFFFF))).alias("code_low")).where("low < high"))
    mixed = keys.groupBy("main", "rows", "first", "top", "code_high", "code_low").agg(F.min("key").alias("key"))
    placed = stored(able.drop("n").join(mixed.select("key", "main"), "key").where("doc_id != hub"), "placed-keys")
    held = postings.groupBy("doc_id").agg(F.count("*").alias("held"))
    facts = index.select("doc_id", F.col("n_shingles").alias("n"), "last", "brief").repartition("doc_id").distinct()
    by_key = Window.partitionBy("doc_id").orderBy("key")
    first = (placed.select("doc_id", "key", F.row_number().over(by_key).alias("place")).where(F.col("place") <= _FIRST)
             .groupBy("doc_id").agg(F.collect_list("key").alias("first")))
    placed = stored(placed.join(held, "doc_id").join(first, "doc_id").join(facts, "doc_id"), "mixed-keys")
    apart = placed.where("component != main").select(
        "key", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "n", "common", "last", "held", "component", "brief", "first")))
    least = f"ceil({percent} * (n + n_b) / {100 + percent}) - ceil({percent} * {{n}} / 100) + 1"
    enough = (f"n <= {_LONG} or n_b <= {_LONG} or (last <= last_b and held >= {least.format(n='n')})"
              f" or (last_b <= last and held_b >= {least.format(n='n_b')})")
    return (placed.join(apart, "key")
            .where("component != component_b and (component = main or doc_id < doc_id_b)")
            .where(f"common is null or {100 + percent} * least(common, common_b) >= {percent} * (n + n_b)")
            .where(f"100 * least(n, n_b) >= {percent} * greatest(n, n_b)").where(enough)
            .where("not exists(first, k -> k < key and array_contains(first_b, k))")
            .where(F.coalesce(_room(F.col("n"), F.col("brief"), F.col("n_b"), F.col("brief_b"), percent), F.lit(True)))
            .select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b")).distinct())


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's
    own id included.  A null, empty or wordless text has no shingles and links
    with nothing.  Rows without an id keep a null component.  Rows that repeat
    an id count as one document for linking.
    """
    docs = texts(docs, id_col, text_col)
    index = stored(_index(docs, words, percent), "shingle-index")
    alike = index.where("n_shingles > 0 and doc_id is not null").groupBy("same_set").agg(F.min("doc_id").alias("first"))
    alike = stored(alike, "equal-sets")
    # The ids of copies are few and short; long lists of keys stay where they are.
    copies = (index.where("n_shingles > 0 and doc_id is not null").select("doc_id")
              .join(alike.select(F.col("first").alias("doc_id")), "doc_id", "left_anti").distinct())
    distinct = (index.where("doc_id is not null").select("doc_id", "rare", "others")
                .join(small(stored(copies, "copies")), "doc_id", "left_anti"))
    postings = stored(_shared_keys(distinct), "shared-keys")

    stars = postings.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    near = components(_linked(stars, docs, index, words, percent))

    mixed = stored(_mixed(postings, near), "open-keys")
    crowded = mixed.where("crowded")
    common = stored(_common(docs, crowded.select("doc_id").distinct(), words), "common-shingles")
    able = stored(_able(joined_small(crowded, common, "doc_id"), percent), "able-keys")
    stars = near.select(F.col("component").alias("a"), F.col("node").alias("b"))
    near = components(stars.union(_linked(_central(able), docs, index, words, percent)))

    able = able.unionByName(mixed.where("not crowded"), allowMissingColumns=True)
    able = able.drop("component").join(near.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    able = stored(able.withColumn("component", F.coalesce("component", "doc_id")), "able-keys")
    links = near.select(F.col("component").alias("a"), F.col("node").alias("b")).union(
        _linked(_across(able, postings, index, percent), docs, index, words, percent))
    reached = components(links).select(F.col("node").alias("first"), F.col("component"))
    named = alike.join(reached, "first", "left").select("same_set", F.coalesce("component", "first").alias("component"))
    return (index.select("doc_id", "n_shingles", "same_set").join(named, "same_set", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))
