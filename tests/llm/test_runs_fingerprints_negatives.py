"""Periodic runs, order-sensitive fingerprints and hard negatives against brute force, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import hard_negatives, order_minhash, periodic_runs

ODD = [None, "", " \t\n ", "one", "é 日本語 😀\t\n  two \x85 words\x0b", "w" * 5000]


def brute_runs(words: list[str], least: int, times: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, by comparing the words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, times * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_texts() -> list[str | None]:
    rng = random.Random(9)
    texts = list(ODD) + ["same " * 3000, "a b " * 12 + "a", "once more " * 20 + "end"] * 2
    for letters in ("ab", "abc", "abcdefghij") * 12:
        words = rng.choices(letters, k=rng.randint(0, 60))
        for _ in range(rng.randint(1, 4)):
            words += (rng.choices(letters, k=rng.randint(1, 11)) * 12)[:rng.randint(1, 90)] + rng.choices(letters, k=2)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("least, times", [(24, 3), (5, 2)])
def test_runs_match_comparing_all_distances(spark, least, times):
    texts = dict(enumerate(periodic_texts()))
    docs = spark.createDataFrame([(i, t, [1]) for i, t in texts.items()], "doc_id long, text string, runs array<int>").repartition(3)
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs, least=least, times=times)
           .withColumn("top", periodic_runs.strongest(F.col("runs"))).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        words = [w.decode() for w in (text or "").encode().split()]
        want = brute_runs(words, least, times)
        assert [tuple(r) for r in got[i].runs] == want
        again = {k for start, length, period in want for k in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)
        assert got[i].n_words == len(words)
        best = max(want, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (tuple(got[i].top) if got[i].top else None) == best


def test_runs_of_no_rows_and_of_rows_without_id(spark):
    shape = "doc_id long, text string"
    assert periodic_runs.periodic_runs(spark.createDataFrame([], shape)).count() == 0
    rows = periodic_runs.periodic_runs(spark.createDataFrame([(None, "x " * 30)] * 2, shape)).collect()
    assert [(r.doc_id, r.collapsed, len(r.runs)) for r in rows] == [(None, "x", 1)] * 2


def test_equal_texts_share_fingerprints_and_edits_lower_the_likeness(spark):
    rng = random.Random(4)
    base = ["".join(rng.choices("abcdefg", k=5)) for _ in range(400)]
    texts = [" ".join(base), "  " + "\n".join(base) + " ", " ".join(base[:380] + base[:20]), " ".join(base[:200] + base[:1] * 200),
             " ".join(base[200:] + base[:200]), " ".join(base[::-1]), "spam " * 400, "spam " * 200]
    rows = spark.createDataFrame([(t,) for t in texts + ODD], "text string").withColumn("f", order_minhash.fingerprint(F.col("text")))
    first = order_minhash.fingerprint(F.lit(texts[0]))
    near = {r.text: r.near for r in rows.select("text", order_minhash.likeness(F.col("f"), first).alias("near")).collect()}
    same, spaced, little, half, moved, backwards, *other = (near[t] for t in texts)
    assert same == spaced == 1.0
    assert 1 > little > half > 0
    assert 1 > moved > backwards == 0
    assert set(other) == {0.0} and {near[t] for t in ODD} == {0.0}
    made = {r.text: r.f for r in rows.collect()}
    assert all(len(made[t]) == 64 for t in texts) and made[None] == made[""] == made[" \t\n "] == []
    text = rows.select(order_minhash.as_text(F.col("f")).alias("t")).collect()
    assert {len(r.t) for r in text} == {0, 512}


def test_likeness_of_empty_fingerprints_is_defined(spark):
    pairs = spark.createDataFrame([([], []), ([], [1]), ([1, 2], [1, 3])], "a array<int>, b array<int>")
    assert [r[0] for r in pairs.select(order_minhash.likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 0.5]


def brute_negatives(rows: dict, anchors: list[int], positives: int, negatives: int) -> set:
    ids = np.array(sorted(rows))
    labels, x = np.array([rows[i][0] for i in ids]), np.array([rows[i][1] for i in ids])
    found = set()
    for anchor in anchors:
        at = int(np.searchsorted(ids, anchor))
        score = x @ x[at]
        order = [i for i in np.lexsort((ids, -score)) if i != at]
        others = [i for i in order if labels[i] != labels[at]]
        for p in [i for i in order if labels[i] == labels[at]][:positives]:
            fit = [i for i in others if 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:negatives]
            found |= {(anchor, ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("numbers", [1 << 20, 4000])
def test_hard_negatives_match_all_scores(spark, monkeypatch, numbers):
    """Vectors around a few centres, with ties; the smaller blocks make many groups."""
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", numbers)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 40)) * 9
    rows = {i: (i % 5, np.round(centres[i % 6] + rng.normal(size=40) * 6).tolist()) for i in range(700)}
    rows |= {i: rows[i % 50] for i in range(700, 800)}
    odd = [(None, 1, [1.0] * 40), (900, None, [1.0] * 40), (901, 1, None), (902, 1, [float("nan")] * 40), (903, 1, [None] + [1.0] * 39),
           (904, 1, []), (910, 1, [5.0, 5.0])]
    data = [(i, *r) for i, r in rows.items()] + [(i, *r) for i, r in list(rows.items())[:90]] + odd
    vectors = spark.createDataFrame([(*r, "clash") for r in data], "vec_id long, label int, embedding array<double>, v string").repartition(4)
    got = hard_negatives.hard_negatives(vectors, vectors.vec_id % 10 == 0).collect()
    want = brute_negatives(rows, [i for i in rows if i % 10 == 0], 5, 10)
    assert len(got) == len(want) > 1000
    assert {tuple(r) for r in got} == want


def test_hard_negatives_of_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(empty, empty.vec_id % 10 == 0).count() == 0


def test_segments_bound_every_score():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 50))
    for mean, apart in hard_negatives.summaries(x):
        middle, reach = mean @ mean.T, apart @ apart.T + 1e-9
        assert (np.abs(x @ x.T - middle) <= reach).all()
