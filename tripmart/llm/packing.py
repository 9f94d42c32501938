"""Mixture-controlled packing of documents into token sequences of fixed length.

Every source is a queue of tokens: its documents one after another, each ended
by a separator.  Sources take turns of ``turn`` tokens.  The next turn always
goes to the source that is furthest behind its target share of the tokens given
out so far, so every window keeps to the target proportions within about one
turn per source, and what a source lacks in one window it gets in a later one.
A source that runs dry leaves its turns to the others.

Turns are dealt on two levels: first among groups of sources, whose shares are those
of their members together, then within the group.  With n sources, placing a turn
takes some sqrt(n) steps instead of n, and every source keeps a share of its own.

Whose turn comes when follows from the sources' totals alone.  Each task can
therefore place its own documents: the position of a turn in the packed stream
is the number of tokens in all turns before it.  No queue passes through one
task, and only the last sequence can be short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm import byte_pairs
from tripmart.llm.tables import joined_small, stored

_SHARES = 1 << 22
_TURNS_AT_ONCE = 4096


def _tokenized(docs: DataFrame, tokenizer: str, separator: int) -> DataFrame:
    """Token ids per document, with where they start among its task's tokens of the same queue."""

    def encode(batches):
        part, given = TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, queues = (batch.column(i).slice(at, 256) for i in (0, 1))
                before, sizes, tokens = [], [], []
                for queue, text in zip(queues.to_pylist(), batch.column(2).slice(at, 256).to_pylist()):
                    own = np.array([*byte_pairs.encode(tokenizer, text or ""), separator], dtype=np.uint32)
                    before.append(given.get(queue, 0))
                    given[queue] = before[-1] + len(own)
                    sizes.append(len(own))
                    tokens.append((own.astype(np.uint16) if own.max() < 1 << 16 else own).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [ids, queues, pa.array([part] * len(ids), pa.int64()), pa.array(before, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(tokens, pa.binary())],
                    names=["doc_id", "queue", "part", "before", "doc_tokens", "tokens"])

    return docs.mapInArrow(encode, "doc_id long, queue string, part long, before long, doc_tokens long, tokens binary")


def turn_positions(totals: np.ndarray, shares: np.ndarray, group: np.ndarray, member: np.ndarray, turns: np.ndarray,
                   turn: int) -> np.ndarray:
    """Where the given turns of queues start in the stream of their group.

    ``totals`` and ``shares`` have a row per group and a column per member.
    Turn ``i`` of a queue with share ``w`` is due at ``(2i + 1) / w``, earlier
    queues first on ties; whole numbers keep every task's order the same.
    """
    found = [np.zeros(0, dtype=np.int64)]
    for i in range(0, len(turns), _TURNS_AT_ONCE):
        g, own, t = (x[i:i + _TURNS_AT_ONCE, None] for x in (group, member, turns))
        others = shares[g[:, 0]]
        due = (2 * t + 1) * others
        due -= np.arange(shares.shape[1]) >= own  # a tie counts as earlier only for queues listed before
        earlier = (due // np.take_along_axis(others, own, 1) + 1) // 2
        np.put_along_axis(earlier, own, t, 1)
        found.append(np.minimum(earlier * turn, totals[g[:, 0]]).sum(axis=1))
    return np.concatenate(found)


def _cut(start: np.ndarray, size: np.ndarray, unit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches cut at multiples of ``unit``: the stretch that each part comes from, its start and its size."""
    first = start // unit
    parts = (start + size - 1) // unit - first + 1
    source = np.repeat(np.arange(len(start)), parts)
    unit_no = first[source] + np.arange(len(source)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.maximum(start[source], unit_no * unit)
    return source, begin, np.minimum((start + size)[source], (unit_no + 1) * unit) - begin


class Deal:
    """Places of the tokens of many queues in one stream, by turns among groups and then within them."""

    def __init__(self, totals: np.ndarray, shares: np.ndarray, turn: int, length: int) -> None:
        self.turn, self.length = turn, length
        self.size = max(1, int(np.ceil(np.sqrt(len(totals)))))
        groups = -(-len(totals) // self.size)
        self.members = [np.pad(x, (0, groups * self.size - len(x))).reshape(groups, self.size) for x in (totals, shares)]
        self.groups = [x.sum(axis=1)[None, :] for x in self.members]

    def pieces(self, queue: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces of documents of ``size`` tokens that follow ``start`` others in their queue.

        Returns the document's row, the piece's start in it, its length and its stream position.
        """
        row, begin, at = np.arange(len(queue)), np.zeros(len(queue), dtype=np.int64), start
        group, member = np.divmod(queue, self.size)
        for tables, of, which in ((self.members, group, member), (self.groups, 0 * group, group)):
            source, low, size = _cut(at, size, self.turn)
            row, begin = row[source], begin[source] + low - at[source]
            at = turn_positions(*tables, of[row], which[row], low // self.turn, self.turn) + low % self.turn
        source, low, size = _cut(at, size, self.length)
        row, begin, at = row[source], begin[source] + low - at[source], low
        fresh = np.ones(len(at), dtype=bool)  # turns in a row within one sequence make one piece
        fresh[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + size[:-1]) | (at[1:] % self.length == 0)
        first = np.flatnonzero(fresh)
        return row[first], begin[first], np.add.reduceat(size, first) if len(first) else size, at[first]


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         length: int = 1024, turn: int = 256, separator: int = 0, shares: dict[str | None, float] | None = None) -> DataFrame:
    """Pieces of all documents, placed in sequences of ``length`` tokens.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file, which
    every executor can read.  ``shares`` gives each source's target share;
    sources it lacks, and all sources by default, aim at their share of the
    corpus.  The driver and every task hold one number per source.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (unsigned little-endian 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A null or
    empty text is a single separator; a null source is a source of its own.
    """
    if not 0 < turn <= length:
        raise ValueError("a turn must have between 1 token and a whole sequence")
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[source_col].cast("string").alias("queue"),
                       docs[text_col].cast("string").alias("text"))
    tokens = stored(_tokenized(rows, tokenizer, separator), "tokens")
    parts = tokens.groupBy("part", "queue").agg(F.sum("doc_tokens").alias("part_tokens"))
    so_far = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select("part", F.col("queue").alias("of_queue"), "part_tokens",
                                F.coalesce(F.sum("part_tokens").over(so_far), F.lit(0)).alias("base")), "queue-parts")
    found = sorted(parts.groupBy("of_queue").agg(F.sum("part_tokens")).collect(), key=lambda r: (r[0] is not None, r[0]))
    numbers = {r[0]: i for i, r in enumerate(found)}
    totals = np.array([r[1] for r in found], dtype=np.int64)
    aims = np.array([(shares or {}).get(r[0], r[1] / totals.sum()) for r in found], dtype=float)
    weights = np.maximum(1, np.round(aims / max(aims.sum(), 1e-300) * _SHARES)).astype(np.int64)
    deal = docs.sparkSession.sparkContext.broadcast((numbers, Deal(totals, weights, turn, length)))

    def place(batches):
        numbers, places = deal.value
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                before, base, sizes = (part.column(i).to_numpy() for i in (2, 3, 4))
                queues = np.array([numbers[q] for q in part.column(1).to_pylist()], dtype=np.int64)
                row, start, size, at = places.pieces(queues, base + before, sizes)
                tokens = [np.frombuffer(raw, dtype=np.uint16 if len(raw) == 2 * n else np.uint32).astype("<u4").tobytes()
                          for raw, n in zip(part.column(5).to_pylist(), sizes.tolist())]
                ids = [tokens[r][4 * a:4 * (a + n)] for r, a, n in zip(row.tolist(), start.tolist(), size.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(start), pa.array(size), pa.array(ids, pa.binary()),
                     pa.array(sizes[row]), pa.array(at // length), pa.array(at % length)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = joined_small(tokens, parts, (tokens.part == parts.part) & tokens.queue.eqNullSafe(parts.of_queue))
    return placed.select("doc_id", "queue", "before", "base", "doc_tokens", "tokens").mapInArrow(
        place, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids)``: the packed sequences, their pieces' ids joined in order, without padding."""
    return (pieces.groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", "length",
                    F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")))
