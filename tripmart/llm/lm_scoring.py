"""Cross-entropy difference of documents under a target and a background language model.

Both models predict a character from the four before it and are counted over
whole texts: the target model over chosen documents, the background model over
all.  They share one vocabulary, the characters of the corpus, so their losses
compare character by character.  A document that reads more like the target
than like the corpus has a negative score.

A gram is a character, a context of four characters, or a run: a context with
the character after it.  Every gram of the corpus has a row of its own in the
table of counts, so the models grow with the corpus.  Characters and the most
frequent other grams go to every task; what a document holds of the rest is
joined with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.hashing import mix
from tripmart.llm.tables import stored

SHARED = 1 << 21  # at most so many contexts and runs go to every task
_CHUNK = 1 << 17  # characters of a text or of several taken at once
_TOGETHER = 16  # so many texts are scored at once: arrays that fit the processor's cache
_HELD = 1 << 21  # characters counted at once
_ORDER = 5
_LEADING = 21  # bits of a hash by which it is looked up
_TRUST = 4.0  # how many sightings of a context weigh as much as the character's own frequency
_HASHED = np.uint64(1 << 63)  # set in 64-bit hashes, never in characters, which stand for themselves
_REST = "run long, context long, times long, own long, seen double, seen_target double, alone double, alone_target double"


def _parts(text: str | None) -> Iterator[str]:
    """A text in chunks, each after the characters that its first one follows."""
    text = text or ""
    for at in range(0, len(text), _CHUNK):
        yield text[max(0, at - _ORDER + 1):at].rjust(_ORDER - 1, "\n") + text[at:at + _CHUNK]


def _batches(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """The parts of many texts, about ``_CHUNK`` characters at once, with the place of each part's text."""
    places, parts, held = [], [], 0
    for place, text in enumerate(texts):
        for part in _parts(text):
            places.append(place)
            parts.append(part)
            held += len(part)
            if held >= _CHUNK:
                yield places, parts
                places, parts, held = [], [], 0
    if parts:
        yield places, parts


def _grams(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The character, its context and both together, for each character of the parts."""
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    pairs = (codes[:-1] << np.uint64(21)) | codes[1:]
    context = mix(mix(pairs[:-3] + np.uint64(1)) + pairs[2:-1])
    letter = codes[_ORDER - 1:]
    run = mix(context ^ (letter << np.uint64(40)))
    starts = np.cumsum([len(part) for part in parts[:-1]], dtype=np.int64)
    inside = np.ones(len(letter), dtype=bool)
    inside[(starts[:, None] - np.arange(1, _ORDER)).ravel()] = False
    letter, context, run = letter[inside], context[inside] | _HASHED, run[inside] | _HASHED
    return letter.view(np.int64), context.view(np.int64), run.view(np.int64)


def count_grams(rows: DataFrame) -> DataFrame:
    """``(gram, background, target)`` over ``(row, doc_id, text, is_target)``: how often each gram occurs in all and in target texts."""

    def counted(held, target):
        grams, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(times), pa.array(times * target)],
                                          names=["gram", "background", "target"])

    def count(batches):
        held, size = ([], []), [0, 0]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for target in (0, 1):
                    for _, parts in _batches(part.filter(pc.equal(part.column("is_target"), bool(target))).column("text").to_pylist()):
                        grams = _grams(parts)
                        held[target].extend(grams)
                        size[target] += len(grams[0])
                        if size[target] >= _HELD:
                            yield counted(held[target], target)
                            held[target].clear()
                            size[target] = 0
        for target in (0, 1):
            if held[target]:
                yield counted(held[target], target)

    return (rows.mapInArrow(count, "gram long, background long, target long")
            .groupBy("gram").agg(F.sum("background").alias("background"), F.sum("target").alias("target")))


def frequent_grams(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """Sorted grams, their background and target counts, and whether these are all grams.

    All characters are among them, and of the others those from a frequency on
    that at most ``SHARED`` reach.  A run is never more frequent than its
    context, so the context of a run among them is there too.
    """
    level = F.when(F.col("gram") < 0, F.floor(4 * F.log2("background")))
    sizes = sorted(((r.level, r["count"]) for r in counts.groupBy(level.alias("level")).count().collect()
                    if r.level is not None), reverse=True)
    fits = int((np.cumsum([n for _, n in sizes]) <= SHARED).sum())
    least = sizes[fits - 1][0] if fits else math.inf
    taken = counts.where((F.col("gram") >= 0) | (level >= F.lit(least)))
    found = taken.toArrow()
    grams = found.column("gram").to_numpy()
    order = np.argsort(grams)
    return (grams[order], np.stack([found.column(c).to_numpy()[order] for c in ("background", "target")]), fits == len(sizes))


def _totals(keys: np.ndarray, times: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """For each key the summed ``times`` (1 if None) of all equal ones, and where one of every distinct key stands, in order."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    totals = np.empty(len(keys), dtype=np.int64)
    sizes = np.diff(first, append=len(keys))
    totals[order] = np.repeat(sizes if times is None else np.add.reduceat(times[order], first), sizes)
    return totals, np.sort(order[first])


def tally(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """The distinct runs of every text, text by text.

    For each run: the place of its text, the run, its context and last
    character, and how often the text holds each of these three.
    """
    found = []

    def distinct(place, run, context, letter, times):
        times, at = _totals(run + mix(place.astype(np.uint64)).view(np.int64), times)
        return place[at], run[at], context[at], letter[at], times[at]

    for places, parts in _batches(texts):
        letter, context, run = _grams(parts)
        place = np.repeat(places, [len(part) - _ORDER + 1 for part in parts])
        found.append(distinct(place, run, context, letter, None))
    if not found:
        return (np.empty(0, dtype=np.int64),) * 7
    place, run, context, letter, times = (found[0] if len(found) == 1
                                          else distinct(*(np.concatenate(x) for x in zip(*found))))
    salt = mix(place.astype(np.uint64)).view(np.int64)
    return place, run, context, letter, times, _totals(context + salt, times)[0], _totals(place << 21 | letter, times)[0]


def _directory(grams: np.ndarray) -> np.ndarray:
    """Where the sorted hashes with each value of their leading bits begin, and where the last ones end."""
    leading = (grams[grams < 0] & np.iinfo(np.int64).max) >> (63 - _LEADING)
    return np.searchsorted(leading, np.arange((1 << _LEADING) + 1)).astype(np.int32)


def _places(grams: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted hash stands among the sorted grams; -1 if it is not there."""
    leading = (wanted & np.iinfo(np.int64).max) >> (63 - _LEADING)
    at, end = starts[leading], starts[leading + 1]
    found = np.full(len(wanted), -1, dtype=np.int64)
    left = np.flatnonzero(at < end)
    while len(left):
        here = at[left]
        hit = grams[here] == wanted[left]
        found[left[hit]] = here[hit]
        left = left[~hit]
        at[left] += 1
        left = left[at[left] < end[left]]
    return found


def _rest_losses(partial: DataFrame, counts: DataFrame) -> DataFrame:
    """``(row, more, more_target)``: summed losses of the runs that were not at hand in every task."""
    rest = partial.select("row", "is_target", F.inline("rest"))
    of = lambda gram, names: counts.select(F.col("gram").alias(gram), *(F.col(c).alias(n) for c, n in zip(("background", "target"), names)))
    rest = rest.join(of("run", ("n", "n_target")), "run")
    far = rest.where("seen is null").drop("seen", "seen_target").join(of("context", ("seen", "seen_target")), "context")
    rest = rest.where("seen is not null").unionByName(far.withColumns({c: F.col(c).cast("double") for c in ("seen", "seen_target")}))

    def loss(n, seen, alone, taken):
        left = F.col(n) - taken * F.col("times"), F.col(seen) - taken * F.col("own")
        return F.sum(-F.col("times") * F.log((left[0] + _TRUST * F.col(alone)) / (left[1] + _TRUST)))

    return rest.groupBy("row").agg(loss("n", "seen", "alone", F.lit(1)).alias("more"),
                                   loss("n_target", "seen_target", "alone_target", F.col("is_target").cast("int")).alias("more_target"))


def cross_entropy_difference(docs: DataFrame, is_target: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_chars, target_loss, background_loss, score)`` for every row.

    Losses are means per character in nats and ``score`` is target minus
    background.  A document's own text is taken out of the counts before it is
    scored.  A null or empty text has no characters and null losses.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].cast("long").alias("doc_id"),
                       docs[text_col].cast("string").alias("text"), F.coalesce(is_target, F.lit(False)).alias("is_target"))
    counts = stored(count_grams(rows), "gram-counts")
    grams, seen, complete = frequent_grams(counts)
    shared = docs.sparkSession.sparkContext.broadcast((grams, _directory(grams), seen))
    characters = grams >= 0
    totals, vocabulary = seen[:, characters].sum(axis=1), int(characters.sum())

    def losses(texts, targets):
        """Summed background and target loss of each text over the runs at hand, and the columns of all others by text."""
        place, run, context, letter, times, own, own_letter = tally(texts)
        grams, starts, seen = shared.value
        at, at_context = (_places(grams, starts, x) for x in (run, context))
        at_letter = starts[-1] + np.searchsorted(grams[starts[-1]:], letter)
        here, sums, rest = at >= 0, [], []
        away = ~here
        length = np.array([len(text or "") for text in texts])
        for k, taken in ((0, np.ones(len(texts), dtype=np.int64)), (1, targets.astype(np.int64))):
            left, taken = totals[k] - taken * length + 0.5 * vocabulary, taken[place]
            alone = (seen[k][at_letter] - taken * own_letter + 0.5) / left[place]
            n, around = seen[k][at] - taken * times, seen[k][at_context] - taken * own
            loss = -times * np.log((n + _TRUST * alone) / (around + _TRUST), where=here, out=np.zeros(len(n)))
            sums.append(np.bincount(place, loss, minlength=len(texts)))
            rest.append((pa.array(seen[k][at_context[away]].astype(float), mask=at_context[away] < 0), pa.array(alone[away])))
        ends = np.concatenate([[0], np.cumsum(np.bincount(place[away], minlength=len(texts)))])
        columns = [*(pa.array(x[away]) for x in (run, context, times, own)), rest[0][0], rest[1][0], rest[0][1], rest[1][1]]
        return length, *sums, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names))

    names = [x.split()[0] for x in _REST.split(", ")]

    def score(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts, targets = part.column("text").to_pylist(), np.array(part.column("is_target").to_pylist(), dtype=bool)
                found = [losses(texts[i:i + _TOGETHER], targets[i:i + _TOGETHER]) for i in range(0, len(texts), _TOGETHER)]
                length, background, target, rest = zip(*found)
                length = np.concatenate(length)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), part.column("is_target"), pa.array(length, pa.int64()),
                     *(pa.array(np.concatenate(x), pa.float64(), mask=length == 0) for x in (background, target)),
                     pa.concat_arrays(rest)],
                    names=["row", "doc_id", "is_target", "n_chars", "background_sum", "target_sum", "rest"])

    found = rows.mapInArrow(score, "row long, doc_id long, is_target boolean, n_chars long, background_sum double, "
                                   f"target_sum double, rest array<struct<{', '.join(x.replace(' ', ': ') for x in _REST.split(', '))}>>")
    if not complete:
        found = stored(found, "partial-losses")
        found = (found.drop("rest").join(_rest_losses(found, counts), "row", "left")
                 .withColumn("background_sum", F.col("background_sum") + F.coalesce("more", F.lit(0.0)))
                 .withColumn("target_sum", F.col("target_sum") + F.coalesce("more_target", F.lit(0.0))))
    return found.select("doc_id", "n_chars", (F.col("target_sum") / F.col("n_chars")).alias("target_loss"),
                        (F.col("background_sum") / F.col("n_chars")).alias("background_loss"),
                        ((F.col("target_sum") - F.col("background_sum")) / F.col("n_chars")).alias("score"))
