"""Passages that repeat within or across documents, found with a sparse suffix array.

Of all suffixes of all texts, only those that start at a minimiser are looked at
first: the 16-word run with the smallest hash among 35 neighbouring ones.  A
repeated passage of 50 words holds such a place, and in every copy the same one.
Where the 16 words occur once, no passage repeats.  The suffixes that start a
50-word passage around the other places are sorted by a hash of these 50 words,
equal ones by document and position, so that all copies of a passage stand
together and the first copy leads.  Sorting is by range, so copies of one passage
spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.hashing import windows, words_of
from tripmart.llm.tables import joined_small, small, stored, texts

RUN = 16


def places(runs: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` neighbouring runs, the position of the smallest hash, the first on ties."""
    if len(runs) < span:
        return np.empty(0, dtype=np.int64)
    low = np.lib.stride_tricks.sliding_window_view(runs, span)
    return np.concatenate([low[i:i + 50_000].argmin(axis=1) + np.arange(i, min(i + 50_000, len(low)))
                           for i in range(0, len(low), 50_000)])


def _suffixes(docs: DataFrame, least: int) -> DataFrame:
    """``(doc_id, at, key)``: word position and hash of the run at every minimiser."""

    def find(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                ids, at, keys = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
                for i, text in zip(*(batch.column(c).slice(start, 256).to_pylist() for c in (0, 1))):
                    runs = windows(words_of(text)[0], RUN)
                    at.append(np.unique(places(runs, least - RUN + 1)))
                    keys.append(runs[at[-1]])
                    ids.append(np.full(len(at[-1]), i if i is not None else -1))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, at, [k.view(np.int64) for k in keys])],
                                                 names=["doc_id", "at", "key"])

    return docs.where("doc_id is not null").mapInArrow(find, "doc_id long, at long, key long")


def _passages(docs: DataFrame, least: int) -> DataFrame:
    """For rows ``(doc_id, text, places)``, first word and hash of every ``least`` words with their minimiser in ``places``."""

    def find(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                i, text, known = (batch.column(c)[row].as_py() for c in range(3))
                words = words_of(text)[0]
                at = np.flatnonzero(np.isin(places(windows(words, RUN), least - RUN + 1), known))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), i)), pa.array(at),
                                                  pa.array(windows(words, least)[at].view(np.int64))], names=["doc_id", "at", "key"])

    return docs.mapInArrow(find, "doc_id long, at long, key long")


def _neighbours(suffixes: DataFrame, order: list[str], least: int) -> DataFrame:
    """Word ranges ``(doc_id, first_word, end_word, later)`` of suffixes with the key of a neighbour in the sort order.

    The first and last suffix of every sorted part are set aside and compared
    among themselves, so that no pair is lost where two parts meet.
    """
    ordered = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(_compared(ordered, least), "neighbours")
    ends = found.where("edge is not null").select("edge.*").coalesce(1).sortWithinPartitions(*order)  # two rows a part
    return found.union(_compared(ends, least)).where("edge is null").drop("edge")


def _compared(ordered: DataFrame, least: int) -> DataFrame:
    """Ranges of neighbouring rows with equal keys in each part; in ``edge``, the part's first and last row.

    A range is ``later`` if an equal one comes before it.  Where the two overlap
    in one document, only the words after the earlier one are in it.
    """

    def compare(batches):
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is None:
                yield edge(batch.slice(0, 1))
            else:
                batch = pa.concat_batches([last, batch])
            last = batch.slice(batch.num_rows - 1)
            ids, at, keys = (batch.column(c).to_numpy() for c in range(3))
            same = ids[1:] == ids[:-1]
            again = np.append(False, (keys[1:] == keys[:-1]) & ~(same & (at[1:] == at[:-1])))
            lead = np.flatnonzero(again[1:] & ~again[:-1])
            later = np.flatnonzero(again)
            start = np.where(same[later - 1], np.maximum(at[later], at[later - 1] + least), at[later])
            out = [(ids[lead], ids[later]), (at[lead], start), (at[lead] + least, at[later] + least),
                   (np.zeros(len(lead), bool), np.ones(len(later), bool))]
            columns = [pa.array(np.concatenate(x)) for x in out]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(columns[0]), last.to_struct_array().type)], names=names)
        if last is not None:
            yield edge(last)

    def edge(row: pa.RecordBatch) -> pa.RecordBatch:
        empty = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.bool_())]
        return pa.RecordBatch.from_arrays([*empty, row.to_struct_array()], names=names)

    names = ["doc_id", "first_word", "end_word", "later", "edge"]
    return ordered.mapInArrow(compare, "doc_id long, first_word long, end_word long, later boolean, "
                                       f"edge {ordered.schema.simpleString()}")


def _occurring_again(suffixes: DataFrame) -> DataFrame:
    """The rows of ``suffixes`` whose key other rows have too.

    Keys with over a thousandth of all rows, of which there are fewer than a
    thousand, go to every task, so that their rows are not shuffled.
    """
    again = stored(suffixes.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "repeated-keys")
    busy = F.col("n") * 1000 > suffixes.count()
    few = F.broadcast(again.where(busy).select("key"))
    return (suffixes.join(few, "key", "left_anti").join(again.where(~busy), "key", "left_semi")
            .union(suffixes.join(few, "key", "left_semi")))


def _joined(ranges: DataFrame) -> DataFrame:
    """``(doc_id, repeats, removable)`` from ranges, joined where they overlap or touch."""
    spans = "array<struct<first_word:bigint,end_word:bigint>>"

    def lists(rows: int, row: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.ListArray:
        apart = row * (end.max(initial=0) + 2)  # ranges of different rows never touch
        order = np.argsort(first + apart, kind="stable")
        row, first, end, apart = row[order], first[order], end[order], apart[order]
        reach = np.maximum.accumulate(end + apart)
        new = np.flatnonzero(np.append(True, (first + apart)[1:] > reach[:-1])[:len(row)])
        stop = np.append(new[1:], len(row))[:len(new)] - 1
        pairs = pa.StructArray.from_arrays([pa.array(first[new]), pa.array(reach[stop] - apart[stop])], names=["first_word", "end_word"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[new], np.arange(rows + 1)).astype(np.int32)), pairs)

    def join(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                found = batch.column(1)
                row = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
                first, end, later = (x.to_numpy(zero_copy_only=False) for x in found.flatten().flatten())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), lists(batch.num_rows, row, first, end),
                     lists(batch.num_rows, row[later], first[later], end[later])], names=["doc_id", "repeats", "removable"])

    return (ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word", "later")).alias("found"))
            .mapInArrow(join, f"doc_id long, repeats {spans}, removable {spans}"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50) -> DataFrame:
    """``(doc_id, repeats, removable)`` for every document with a passage of ``least`` words that occurs again.

    Both are lists of word ranges ``(first_word, end_word)`` with an exclusive
    end, joined where they touch.  ``repeats`` holds every occurrence,
    ``removable`` all those with an equal passage earlier, by id and then by
    position, so that only the first copy of a passage stays.  Null, empty and
    shorter texts have no passages; rows without an id take no part.  Rows that
    repeat an id and its text count as one document.
    """
    docs = texts(docs, id_col, text_col)
    suffixes = stored(_suffixes(docs, least), "suffixes")
    again = _occurring_again(suffixes).groupBy("doc_id").agg(F.collect_set("at").alias("places"))
    found = stored(_passages(joined_small(docs, stored(again, "places"), "doc_id").select("doc_id", "text", "places"), least),
                   "passage-starts")
    return _joined(_neighbours(found, ["key", "doc_id", "at"], least))


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the removable passages cut from their texts; other columns stay as they are.

    ``passages`` is a stored table.  Only texts with cuts leave the JVM.  Ranges
    that lie beyond the end of a text, as rows that share an id can have, are left out.
    """
    ranges = "__cut_ranges"
    cuts = passages.where(F.size("removable") > 0).select(F.col("doc_id").alias("__cut_id"), F.col("removable").alias(ranges))

    def cut(text: str, first: list[int], stop: list[int]) -> str:
        _, start, end = words_of(text)
        data, out, at = text.encode("utf-8", "replace"), [], 0
        for i, k in zip(first, stop):
            if k <= len(end):
                out.append(data[at:start[i]])
                at = end[k - 1]
        return b"".join([*out, data[at:]]).decode("utf-8")

    @F.arrow_udf("string")
    def without(texts: pa.Array, first: pa.Array, stop: pa.Array) -> pa.Array:
        return pa.array([None if f is None else cut(t.as_py(), f, e) if t.is_valid else None
                         for t, f, e in zip(texts, first.to_pylist(), stop.to_pylist())], pa.string())

    text = F.col(text_col).cast("string")
    found = docs.join(small(cuts), docs[id_col].cast("long") == F.col("__cut_id"), "left")
    new = without(F.when(F.col(ranges).isNotNull(), text), F.col(ranges)["first_word"], F.col(ranges)["end_word"])
    return (found.withColumn("__cut_text", new)
            .withColumn(text_col, F.when(F.col(ranges).isNull(), F.col(text_col)).otherwise(F.col("__cut_text")))
            .select(*docs.columns))
