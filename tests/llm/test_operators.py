"""Operators against brute force, round trips and the tokenizer libraries, on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tripmart.llm import (byte_pairs, jaccard_join, language_id, lm_scoring, packing, piece_counts, pieces, repeated_passages,
                          secret_scan, vector_dedup, vector_search)

BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = [None, "", "   ", "a", "one two", "x" * 3000, "é 日本語 😀\t\n  two  spaces <|endoftext|>"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeho", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, a repeated row, copies with edits, and a passage that several texts share."""
    rng = random.Random(5)
    base, passage = words(rng, 120), words(rng, 60)
    texts = list(ODD) + ["one two"]
    for edits in range(12):
        copy = list(base)
        for at in rng.sample(range(120), edits):
            copy[at] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 80) + passage + words(rng, 70)) for _ in range(4)]
    rows = [(i, t, None if i == 3 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string").repartition(3), dict(enumerate(texts))


@pytest.mark.parametrize("crowd", [64, 8, 1])
def test_similar_documents_match_all_pairs(documents, monkeypatch, crowd):
    monkeypatch.setattr(jaccard_join, "_CROWD", crowd)
    docs, texts = documents
    sets = {i: (lambda w: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())(
        re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_edits_of_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    """Made-up edits of a text, some too far from all others; the smallest id is such an edit."""
    rng = random.Random(12)
    base, rows = words(rng, 150), []
    for i in range(240):
        copy = list(base)
        for at in range(3, 3 + 12 * (0 if i == 120 else 7 if i % 3 == 0 else 4), 12):
            copy[at + rng.randrange(6)] = f"edit{i}x{at}"
        rows.append((i, " ".join(copy)))
    compared, linked = [], jaccard_join._linked

    def counted(pairs, *rest):
        pairs = pairs.localCheckpoint()
        compared.append(pairs.count())
        return linked(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_linked", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: i if i % 3 == 0 and i != 120 else 1 for i in range(240)}
    assert sum(compared) < 5 * 240


def test_only_crowded_keys_have_their_shingles_shared_out(spark, monkeypatch):
    """Made-up texts with two beginnings, one of three texts and one of eighty, and ends too long for near copies."""
    rng = random.Random(21)
    few, many = words(rng, 160), words(rng, 160)
    rows = [(i, " ".join((few if i < 3 else many) + [f"end{i}x{k}" for k in range(40)])) for i in range(83)]
    shared, bound = [], jaccard_join._common

    def noted(docs, ids, size):
        shared.extend(r.doc_id for r in ids.collect())
        return bound(docs, ids, size)

    monkeypatch.setattr(jaccard_join, "_common", noted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r.doc_id == r.component_id for r in jaccard_join.similar_documents(docs).collect())
    assert sorted(shared) == list(range(3, 83))


def test_large_sets_are_told_apart_by_bitmaps_that_grow_with_them(spark):
    """Made-up texts of 3,000 words: one and a near copy, half of it with other words, and a longer text."""
    rng = random.Random(8)
    text = [f"w{rng.randrange(10**9)}" for _ in range(3000)]
    other = [f"v{rng.randrange(10**9)}" for _ in range(4500)]
    rows = [(1, text), (2, text[:2900] + other[:100]), (3, text[:1500] + other[:1500]), (4, text[:2500] + other[:1800])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    index = jaccard_join._index(docs, 5, 75).localCheckpoint()
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (2, 3)], "a long, b long")
    left = {tuple(r) for r in jaccard_join._possible(pairs, index, 75, "wide").collect()}
    assert left == {(1, 2)}
    assert [r.component_id for r in jaccard_join.similar_documents(docs).orderBy("doc_id").collect()] == [1, 1, 3, 4]


def test_repeated_passages_match_all_runs(documents):
    docs, texts = documents
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for i, t in texts.items()}
    places: dict[tuple, list] = {}
    for i, w in split.items():
        for at in range(len(w) - 49):
            places.setdefault(tuple(w[at:at + 50]), []).append((i, at))
    want = {(i, k) for found in places.values() if len(found) > 1 for i, at in found for k in range(at, at + 50)}
    found = repeated_passages.repeated_passages(docs).collect()
    assert want and {(r.doc_id, k) for r in found for s in r.repeats for k in range(s.first_word, s.end_word)} == want
    cut = repeated_passages.without_passages(docs, repeated_passages.repeated_passages(docs))
    assert cut.columns == docs.columns and cut.count() == len(texts)


def test_packed_sequences_hold_every_token_once(documents):
    from tokenizers import Tokenizer
    docs, texts = documents
    tokenizer = Tokenizer.from_file(BYTES)
    pieces_of: dict[int, list] = {}
    packed = packing.pack(docs, BYTES, length=128, turn=32).collect()
    for r in sorted(packed, key=lambda r: r.start):
        pieces_of.setdefault(r.doc_id, []).append(r)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert b"".join(bytes(r.ids) for r in pieces_of[i]) == ids.tobytes()
    filled = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    at = 0
    for sequence, offset, length in filled:
        assert sequence * 128 + offset == at and offset + length <= 128
        at += length
    assert byte_pairs.encode(BYTES, "") == []


def placed(deal, queue, start, size):
    """``(start, length, position)`` of the pieces of one document."""
    return list(zip(*(x.tolist() for x in deal.pieces(*(np.array([x]) for x in (queue, start, size)))[1:])))


def dealt(totals, shares, turn):
    """Queue of every token, by giving each turn to the queue where it is due first."""
    due = sorted(((2 * i + 1) / share, queue, min(turn, total - i * turn))
                 for queue, (total, share) in enumerate(zip(totals, shares)) for i in range(-(-total // turn)))
    return [queue for _, queue, size in due for _ in range(size)]


@pytest.mark.parametrize("n", [1, 2, 7, 30])
def test_turns_are_dealt_in_order_of_their_shares(n):
    rng = random.Random(n)
    totals, shares = [rng.randrange(1, 400) for _ in range(n)], [2 ** rng.randrange(5) for _ in range(n)]
    deal = packing.Deal(np.array(totals), np.array(shares), 8, 64)
    group_of = lambda values: [sum(values[i:i + deal.size]) for i in range(0, n, deal.size)]
    within = [iter(dealt(totals[i:i + deal.size], shares[i:i + deal.size], 8)) for i in range(0, n, deal.size)]
    want = [g * deal.size + next(within[g]) for g in dealt(group_of(totals), group_of(shares), 8)]
    got = [None] * sum(totals)
    for queue, total in enumerate(totals):
        cut = rng.randrange(total)
        for start, size in ((0, cut), (cut, total - cut)):
            for begin, length, at in placed(deal, queue, start, size) if size else ():
                assert at // 64 == (at + length - 1) // 64 and got[at:at + length] == [None] * length
                got[at:at + length] = [queue] * length
    assert got == want


def test_ten_thousand_sources_keep_their_shares():
    totals = np.full(10_000, 640)
    shares = np.where(np.arange(10_000) % 2, 300, 100)
    deal = packing.Deal(totals, shares, 64, 1024)
    for queue in range(0, 10_000, 7):
        early = sum(n for _, n, at in placed(deal, queue, 0, 640) if at < 1_600_000)
        assert abs(early - 1_600_000 * shares[queue] / shares.sum()) <= 64  # no more than a turn off


def test_unigram_ids_and_counts_equal_the_tokenizer(spark, documents, tmp_path):
    """The BPE file's pieces as a unigram model: once with scores that seldom tie, once with many equal ones."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    docs, texts = documents
    texts = texts | {1000: " ".join(words(random.Random(1), 40_000)), 1001: "日本" * 300 + "aaaa" * 500}
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(i, texts[i]) for i in (1000, 1001)], "doc_id long, text string"))
    with open(PIECES, "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for name, score in (("few", lambda i: -3 - i ** 0.5 / 17), ("many", lambda i: -1.0 - i % 3)):
        for i, piece in enumerate(proto.pieces):
            if piece.type == piece.NORMAL:
                piece.score = score(i)
        path = tmp_path / f"{name}.model"
        path.write_bytes(proto.SerializeToString())
        library = sentencepiece.SentencePieceProcessor(model_file=str(path))
        want = {i: library.encode(t or "") for i, t in texts.items()}
        encoded = pieces.encode(docs, str(path))
        assert {r.doc_id: r.ids for r in encoded.collect()} == want
        assert {r.doc_id: r.text for r in pieces.decode(encoded, str(path)).collect()} == {i: t or "" for i, t in texts.items()}
        assert {r.doc_id: r.n_tokens for r in piece_counts.count_tokens(docs, str(path)).collect()} == {i: len(v) for i, v in want.items()}


def test_piece_ids_and_counts_equal_the_tokenizer(spark, documents):
    import sentencepiece
    docs, texts = documents
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoded = pieces.encode(docs, PIECES)
    want = {i: library.encode(t or "") for i, t in texts.items()}
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    assert {r.doc_id: r.text for r in pieces.decode(encoded, PIECES).collect()} == {i: t or "" for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in piece_counts.count_tokens(docs, PIECES).collect()} == {i: len(v) for i, v in want.items()}


def test_secrets_are_found_once_and_joined_to_all_paths(spark):
    """The credentials are made up for this test."""
    rows = [(1, "é token='ABCDEFGH12' AKIA000000000000"), (2, "é token='ABCDEFGH12' AKIA000000000000"), (3, None), (4, ""),
            (5, "password: deadbeefdeadbeefdeadbeefdeadbeef x"), (6, "token = token: abcdefgh1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = secret_scan.scan_unseen(docs.where("doc_id < 5"))
    assert ledger.count() == 2
    fresh = secret_scan.scan_unseen(docs, ledger=ledger)
    assert fresh.count() == 2
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.findings(docs, ledger.union(fresh)).collect()}
    same = [("assign", 2, 19), ("access", 21, 37)]
    assert found == {1: same, 2: same, 3: [], 4: [], 5: [("assign", 0, 42), ("hex", 10, 42)], 6: []}


def test_languages_of_mixed_and_odd_texts(spark):
    """Two made-up languages with letters of their own."""
    rng = random.Random(3)
    text = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    docs = spark.createDataFrame([(i, text("abcd" if i % 2 else "wxyz", 50), "ab" if i % 2 else "wx") for i in range(40)],
                                 "doc_id long, text string, lang string")
    names, model = language_id.learn(docs)
    asked = spark.createDataFrame([(1, text("abcd", 30) + " " + text("wxyz", 10)), (2, None), (3, "12 !"), (4, text("wxyz", 9))],
                                  "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.identify(asked, names, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["ab", "und", "und", "wx"]
    assert abs(found[1].score - 0.75) < 0.05 and found[2].score == 0
    assert language_id.learn(docs.limit(0))[0] == []


def test_documents_like_the_target_score_lower(spark):
    rng = random.Random(4)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=4)) for _ in range(200))
    rows = [(i, text("abc" if i % 2 else "xyz"), i % 2 == 1 and i < 20) for i in range(40)] + [(99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    score = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(docs, docs.good).collect()}
    assert max(score[i] for i in range(21, 40, 2)) < min(score[i] for i in range(20, 40, 2)) and score[99] is None


def expected_losses(rows):
    """Target and background loss of each ``(id, text, good)`` row, by counting every run of five characters as it is."""
    def counts(texts):
        runs = [("\n" * 4 + t)[i:i + 5] for t in texts for i in range(len(t))]
        return Counter(runs), Counter(r[:4] for r in runs), Counter(r[4] for r in runs)

    everything, good = counts([t or "" for _, t, _ in rows]), counts([t for _, t, g in rows if g])
    found = {}
    for i, text, is_good in rows:
        losses = []
        for model, own in ((good, is_good), (everything, True)):
            runs, contexts, letters = (a - b if own else a for a, b in zip(model, counts([text or ""])))
            total = 0.0
            for at in range(len(text or "")):
                run = ("\n" * 4 + text)[at:at + 5]
                alone = (letters[run[4]] + 0.5) / (letters.total() + 0.5 * len(everything[2]))
                total -= math.log((runs[run] + 4 * alone) / (contexts[run[:4]] + 4))
            losses.append(total / len(text) if text else None)
        found[i] = losses
    return found


@pytest.mark.parametrize("shared", [0, 40, 1 << 21])
def test_losses_count_every_run_of_characters(spark, monkeypatch, shared):
    """Made-up texts in letters 4096 apart, however many runs are at hand in every task."""
    monkeypatch.setattr(lm_scoring, "SHARED", shared)
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices("ab" + chr(97 + 4096) + chr(98 + 4096) + "\U0001F600", (9, 5, 3, 2, 1), k=rng.randrange(1, 90))), i % 3 == 0)
            for i in range(40)] + [(50, None, False), (51, "", True), (52, "q", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean").repartition(3)
    found = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(docs, docs.good).collect()}
    wanted = expected_losses(rows)
    assert len(found) == len(rows) and found[50].score is None and found[51].n_chars == 0
    for i, (target, background) in wanted.items():
        if target is not None:
            assert [found[i].target_loss, found[i].background_loss] == pytest.approx([target, background], rel=1e-9)


@pytest.mark.parametrize("chunk", [7, 1 << 15])
def test_runs_of_many_texts_are_tallied_at_once(monkeypatch, chunk):
    """Made-up texts, in one piece or cut into chunks, keep counts of their own; all their hashes are found again."""
    monkeypatch.setattr(lm_scoring, "_CHUNK", chunk)
    rng = random.Random(9)
    texts = ["".join(rng.choices("ab\n", k=n)) for n in (60, 1, 5, 33)] + [None, "", "abab"]
    place, run, context, letter, *times = lm_scoring.tally(texts)
    for i, text in enumerate(texts):
        runs = Counter(("\n" * 4 + (text or ""))[at:at + 5] for at in range(len(text or "")))
        contexts, letters = Counter(), Counter()
        for r, n in runs.items():
            contexts[r[:4]] += n
            letters[r[4]] += n
        wanted = sorted((ord(r[4]), n, contexts[r[:4]], letters[r[4]]) for r, n in runs.items())
        assert sorted(zip(*(x[place == i].tolist() for x in (letter, *times)))) == wanted
    grams = np.unique(np.concatenate([run, context, letter]))
    starts = lm_scoring._directory(grams)
    assert (grams[lm_scoring._places(grams, starts, run)] == run).all()
    assert lm_scoring._places(grams[grams != run[0]], lm_scoring._directory(grams[grams != run[0]]), run[:1])[0] == -1


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 16))
    x[100:140] = x[100] + 0.05 * rng.normal(size=(40, 16))
    x[140:150] = x[140]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in vector_dedup.near_vectors(vectors).collect()}
    assert [found[i].n_links for i in range(300)] == (near.sum(axis=1) - 1).tolist()
    assert found[149].component_id == 140 and not found[149].kept and found[901].n_links == 0 and found[901].kept
    nearest = vector_search.nearest(vectors, vectors.vec_id % 20 == 0, k=5, probes=64).collect()
    product = x @ x.T
    for q in range(0, 300, 20):
        order = [i for i in np.lexsort((np.arange(300), -product[q])) if i != q][:5]
        assert len({r.vec_id for r in nearest if r.query_id == q} & set(order)) >= 4


def test_nearest_vectors_are_those_of_all_pairs_whatever_the_vectors(spark):
    """Without clusters, with very different lengths, and all in nearly one direction."""
    rng = np.random.default_rng(5)
    plain = rng.normal(size=(1500, 32))
    for x in (plain, plain * rng.lognormal(size=(1500, 1)), np.abs(plain) + 3):
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        found = {(r.query_id, r["rank"]): r.vec_id for r in vector_search.nearest(vectors, vectors.vec_id % 100 == 0).collect()}
        want = {}
        for q in range(0, 1500, 100):
            product = (x * x[q]).sum(axis=1)
            product[q] = -np.inf
            want |= {(q, n): i for n, i in enumerate(np.lexsort((np.arange(1500), -product))[:20].tolist(), 1)}
        assert found == want


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert jaccard_join.similar_documents(docs).count() == 0
    assert repeated_passages.repeated_passages(docs).count() == 0
    assert packing.pack(docs, BYTES).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_dedup.near_vectors(vectors).count() == 0
    assert vector_search.nearest(vectors, vectors.vec_id % 20 == 0).count() == 0


def test_passages_are_found_where_sorted_parts_meet(spark):
    from tripmart.llm.repeated_passages import _neighbours
    # One place each in 40 texts made up for the test, all alike: with a part per
    # row, every pair of neighbours lies in two parts.
    rows = [(i, 0, 5, bytearray(68), bytearray(68), 50) for i in range(40)]
    suffixes = spark.createDataFrame(rows, "doc_id long, at long, key long, after binary, before binary, words long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        found = _neighbours(suffixes, ["key", "after", "before", "doc_id", "at"], 50).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert {r.doc_id for r in found} == set(range(40))
    assert {r.doc_id for r in found if r.later} == set(range(1, 40))


def test_a_row_given_twice_does_not_repeat_itself(spark):
    text = " ".join(words(random.Random(3), 200))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert repeated_passages.repeated_passages(docs).isEmpty()


def test_only_the_first_copy_of_a_passage_stays(spark):
    rng = random.Random(8)
    passage = words(rng, 60)
    rows = [(i, " ".join(words(rng, 69) + [f"x{i}", *passage, f"y{i}"] + words(rng, 70))) for i in range(50)] + [(50, "again " * 200)]
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: [tuple(s) for s in r.removable] for i, r in found.items()} == {0: [], **{i: [(70, 130)] for i in range(1, 50)}, 50: [(50, 200)]}
    assert [tuple(s) for s in found[0].repeats] == [(70, 130)] and [tuple(s) for s in found[50].repeats] == [(0, 200)]


def test_copies_are_found_among_better_partial_matches(spark):
    """Two texts share 56 words; eight others share 49 with the first, half of them reaching further back, half further on."""
    rng = random.Random(9)
    texts, want = [], {}
    for group in range(12):
        shared = words(rng, 66)  # the passage with five words more on both sides
        for part in (shared, shared[5:61], *[shared[:49]] * 4, *[shared[17:]] * 4):
            i = len(texts)
            texts.append((i, " ".join(words(rng, 40) + [f"x{i}", *part, f"y{i}"] + words(rng, 40))))
        want |= {i - 9: [(46, 102)], i - 8: [(41, 97)]}
    found = repeated_passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(s) for s in r.repeats] for r in found} == want


def test_groups_of_vectors_stay_small_in_large_tables(spark, monkeypatch):
    """One bucket and one list hold all rows."""
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    rows = spark.range(3000).selectExpr("id as vec_id", "7L as code", "0 as list", "cast(null as binary) as v")
    cells = vector_dedup._cells(rows.select("vec_id", "code"), 256)
    assert cells.groupBy("part").count().agg({"count": "max"}).first()[0] < 32 * 16
    groups = vector_search._groups(rows.where("vec_id < 100"), rows.where("vec_id >= 100"), 2900)
    sizes = groups.groupBy("list", "block", "turn").agg({"asks": "count", "*": "count"}).collect()
    assert max(r[3] for r in sizes) < 12 * 16
    pairs = groups.where("not asks").alias("a").join(groups.where("asks").alias("b"), ["list", "block", "turn"])
    assert pairs.count() == pairs.select("a.vec_id", "b.vec_id").distinct().count() == 100 * 2900


def test_secrets_go_whatever_the_id_of_their_row(spark):
    """The credentials are made up for this test."""
    import corpus_pipeline
    clean = "nothing to hide in this text"
    rows = [(None, "a AKIA000000000000"), (1, "AKIA000000000000 b"), (1, clean), (1, "key AKIA111111111111"), (2, None)]
    done = corpus_pipeline.redact_secrets(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    want = [(None, "a [secret]"), (1, "[secret] b"), (1, clean), (1, "key [secret]"), (2, None)]
    assert sorted(map(str, map(tuple, done))) == sorted(map(str, want))


def test_encoded_documents_carry_a_digest_of_their_decoded_text(spark, documents, tmp_path):
    from hashlib import sha256

    from tripmart.llm import queries
    docs, texts = documents
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.text_sha256 for r in queries.encoded_documents(spark, str(tmp_path)).collect()}
    assert found == {i: sha256((t or "").encode()).hexdigest() for i, t in texts.items()}


def test_pipeline_stages_tell_rows_with_one_id_apart(spark, tmp_path):
    """Ids that are null or repeat, exact copies, one id with two texts, and columns named like helpers."""
    import corpus_pipeline
    rng = random.Random(12)
    base, shared = words(rng, 150), words(rng, 60)
    text = " ".join(base)
    near = " ".join([*base[:149], "changed"])
    longer = " ".join(words(rng, 90) + shared + words(rng, 90))
    again = " ".join(words(rng, 30) + shared)
    other = " ".join(words(rng, 9))
    rows = [(1, text), (1, text), (2, near), (2, other), (3, longer), (4, again), (4, "short one"), (None, " ".join(words(rng, 12))), (None, "..."),
            (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", "mine", b"mine") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, spans string, blob_id binary")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    got = []
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "spans", "blob_id"]
        docs.write.parquet(f"{tmp_path}/{at}")
        docs = spark.read.parquet(f"{tmp_path}/{at}")
        got.append(sorted(map(str, ((r.doc_id, r.text) for r in docs.collect()))))
        assert {(r.spans, bytes(r.blob_id)) for r in docs.collect()} == {("mine", b"mine")}
    known = [r for r in rows if r[1] not in (None, "", "...")]
    assert got[0] == sorted(map(str, known))
    assert got[1] == sorted(map(str, [r for r in known if r[1] != near][1:]))
    assert len(got[2]) == len(got[1]) and len(set(got[2]) & set(got[1])) == len(got[1]) - 1
    assert sum(" ".join(shared) in x for x in got[2]) == 1
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).select("doc_id").distinct().count() == 5
