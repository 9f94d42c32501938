"""Stretches of words that repeat with a fixed period, found with a suffix array.

The texts of a batch become one sequence of numbers in which no two texts share
one.  Its suffix array and the common lengths of neighbouring suffixes give, for
every common length, the suffixes that share it, split into two sides.  For each
suffix of the smaller side, the inverse suffix array tells whether the suffix that
many words before or after it lies on the other side.  If so, the two start a
square that no word extends to the right.  Shifting squares to the left
completes the runs, and squares of the same run are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import texts

BATCH_WORDS = 100_000
PAIRS = 1 << 20
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def suffix_array(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes of ``s`` in order, and the place of each suffix; the last number of ``s`` occurs once."""
    n = len(s)
    order = np.argsort(s, kind="stable")
    new = np.append(True, s[order][1:] != s[order][:-1])
    place = np.empty(n, dtype=np.int64)
    place[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied, known = np.flatnonzero(~(new & np.append(new[1:], True))), 1
    while len(tied):
        at = order[tied]
        key = place[at] * n + place[at + known]
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[tied] = at
        new = np.append(True, key[1:] != key[:-1])
        place[at] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        tied, known = tied[~(new & np.append(new[1:], True))], 2 * known
    return order, place


def equal_length(s: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many numbers of ``s`` are equal from ``a`` and from ``b`` on, read forwards or backwards.

    The first and the last number of ``s`` occur once, which ends every comparison.
    """
    length, left, width = np.zeros(len(a), dtype=np.int64), np.arange(len(a)), 4
    while len(left):
        out = []
        for part in np.array_split(left, 1 + len(left) * width // PAIRS):
            reach = step * (length[part][:, None] + np.arange(width))
            same = np.take(s, a[part][:, None] + reach, mode="clip") == np.take(s, b[part][:, None] + reach, mode="clip")
            whole = same.all(axis=1)
            length[part] += np.where(whole, width, same.argmin(axis=1))
            out.append(part[whole])
        left, width = np.concatenate(out), min(2 * width, 4096)
    return length


def common_lengths(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many numbers each suffix shares with the one before it in ``order``.

    Only where the numbers before both suffixes differ is anything compared;
    elsewhere the length is one less than that of the suffix one word earlier.
    """
    n = len(s)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    fresh = (before <= 0) | (np.arange(n) == 0)
    fresh |= np.roll(s, 1) != s[before - 1]
    shared = np.zeros(n, dtype=np.int64)
    compared = np.flatnonzero(fresh & (before >= 0))
    shared[compared] = equal_length(s, compared, before[compared], 1)
    last = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    return (shared[last] - (np.arange(n) - last))[order]


def _sides(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each border between suffixes, how far those reach on either side that share at least as much."""
    left, right, open_ = [0] * len(shared), [len(shared)] * len(shared), []
    for place, length in enumerate(shared):
        while open_ and shared[open_[-1]] >= length:
            right[open_.pop()] = place
        left[place] = open_[-1] if open_ else 0
        open_.append(place)
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """End and period of every square that its next word does not continue.

    Texts whose suffixes share fewer than ``least`` words have none of interest;
    their suffixes, which stand together, are left out.
    """
    text = np.cumsum(shared == 0)
    kept = np.flatnonzero(np.isin(text, text[shared >= least]))
    left, right = _sides(shared[kept].tolist())
    border = np.flatnonzero(shared[kept] > 0)
    left, right, depth = left[border], right[border], shared[kept[border]]
    small = border - left <= right - border
    first = np.where(small, left, border)
    size = np.where(small, border, right) - first
    other = np.where(small, border, left), np.where(small, right, border)
    where = np.full(len(order), -1)
    where[kept] = np.arange(len(kept))
    ends, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    total = np.cumsum(size)
    start = 0
    while start < len(size):
        stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS, "right")))
        each = np.repeat(np.arange(start, stop), size[start:stop])
        ahead = np.arange(len(each)) - np.repeat(np.cumsum(size[start:stop]) - size[start:stop], size[start:stop])
        at, d = order[kept[first[each] + ahead]], depth[each]
        for begin, partner in ((at, at + d), (at - d, at - d)):
            inside = (partner >= 0) & (partner < len(order))
            to = where[place[np.where(inside, partner, 0)]]
            hit = inside & (to >= other[0][each]) & (to < other[1][each])
            ends.append(begin[hit] + 2 * d[hit])
            periods.append(d[hit])
        start = stop
    return np.concatenate(ends), np.concatenate(periods)


def runs(s: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of ``least`` numbers or more that repeats ``times`` times.

    The first and the last number of ``s`` occur once.
    """
    order, place = suffix_array(s)
    end, period = squares(order, place, common_lengths(s, order), least - least // times)
    by = np.lexsort((period, end))
    end, period = end[by], period[by]
    found = [np.empty((3, 0), np.int64)]
    while len(end):
        lead = np.append(True, end[1:] != end[:-1])
        e, q = end[lead], period[lead]
        start = e - 2 * q - equal_length(s, e - 2 * q - 1, e - q - 1, -1)
        found.append(np.stack([start, e, q]))
        of = np.cumsum(lead) - 1
        same_run = (period % q[of] == 0) & (end - 2 * period >= start[of])
        end, period = end[~lead & ~same_run], period[~lead & ~same_run]
    start, end, period = np.concatenate(found, axis=1)
    long = end - start >= np.maximum(least, times * period)
    by = np.lexsort((period[long], start[long]))
    return start[long][by], end[long][by], period[long][by]


def _numbered(split: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, each text with its own, set apart by numbers that occur once; starts of texts."""
    parts, starts, free, at = [[0]], [], 1, 1
    for words in split:
        ids = dict(zip(dict.fromkeys(words), range(free, free + len(words))))
        free += len(ids) + 1
        parts += [list(map(ids.__getitem__, words)), [free - 1]]
        starts.append(at)
        at += len(words) + 1
    return np.fromiter((x for part in parts for x in part), dtype=np.int64, count=at), np.array(starts, dtype=np.int64)


def _rows(ids: list, split: list[list[bytes]], least: int, times: int) -> pa.RecordBatch:
    s, starts = _numbered(split)
    start, end, period = runs(s, least, times)
    again = np.zeros(len(s) + 1, dtype=np.int64)
    np.add.at(again, start + period, 1)
    np.add.at(again, end, -1)
    kept = np.cumsum(again) == 0
    of = np.searchsorted(starts, start, "right") - 1
    lists = np.searchsorted(of, np.arange(len(split) + 1)).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array(x) for x in (start - starts[of], end - start, period)], names=["start", "length", "period"])
    text = []
    for i, words in enumerate(split):
        if lists[i] < lists[i + 1]:
            words = [words[k] for k in np.flatnonzero(kept[starts[i]:starts[i] + len(words)])]
        text.append(b" ".join(words).decode("utf-8"))
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([len(w) for w in split], pa.int64()),
                                       pa.ListArray.from_arrays(lists, found), pa.array(text, pa.string())],
                                      names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists, by start and then by period, every stretch of words in
    which words ``period`` apart are identical, which no neighbouring word
    extends, and which has ``least`` words and ``times`` periods or more.
    ``collapsed`` is the text with only the first period of each run, words joined
    by one space.  Words end at spaces and the control characters 9 to 13, and case counts.  A
    null or empty text has no runs and collapses to an empty one; repeated rows and
    rows without an id are kept.  A text is held in memory whole, with some 200 bytes a word.
    """
    def find(batches):
        for batch in batches:
            ids, split, count = [], [], 0
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                if ids and count + len(words) > BATCH_WORDS:
                    yield _rows(ids, split, least, times)
                    ids, split, count = [], [], 0
                ids.append(i)
                split.append(words)
                count += len(words)
            if ids:
                yield _rows(ids, split, least, times)

    return texts(docs, id_col, text_col).mapInArrow(find, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")


def strongest(found: Column) -> Column:
    """The run with the most periods, compared exactly; the first of several, null if there is none."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(found, F.lit(None).cast(RUN), lambda best, run: F.when(more(best, run), run).otherwise(best))
