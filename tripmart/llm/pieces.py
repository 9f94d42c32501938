"""SentencePiece encoding and decoding by a streaming Viterbi search.

An Aho-Corasick automaton finds all pieces that end at a character; the best one
becomes the character's back pointer.  Only a window of back pointers is kept:
whenever the paths of all positions that a later piece can still follow meet in
one boundary, the ids up to there are final and are given out.

In models of the unigram kind the scores of a path's pieces add up, and the best
sum wins.  Sums are rounded as the tokenizer rounds them, and of equal ones that with
the longest last piece stays, so ties fall the same way in texts of any length.

In models of the BPE kind scores order merges and do not add up along a path.  A
piece may therefore follow another only if merging their joined text yields just
these two.  Exactly one path to every position passes this test, and it is the
tokenizer's own.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from ctypes import c_float
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from tripmart.llm.tables import texts

SPACE = "▁"
UNKNOWN = -1
_UNKNOWN_PENALTY = 10.0  # how far below the lowest piece's score the tokenizer puts an unknown letter
_SUM_LIMIT = 100_000.0  # below minus this, the tokenizer counts a path's sum from zero again
_WINDOW = 256
_CACHED = 600_000
_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceModel:
    """Pieces of a SentencePiece unigram or BPE model file with byte fallback and no text normalisation."""

    def __init__(self, data: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(data)
        kinds = type(proto.pieces[0])
        self.unigram = proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM
        if not self.unigram and proto.trainer_spec.model_type != proto.trainer_spec.BPE:
            raise ValueError("the model must be of the unigram or the BPE kind")
        if self.unigram and any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("a unigram model must have no user-defined and no unused pieces")
        if not proto.trainer_spec.byte_fallback or proto.normalizer_spec.precompiled_charsmap or (
                proto.normalizer_spec.remove_extra_whitespaces):
            raise ValueError("the model must have byte fallback and keep texts as they are")
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.text = [p.piece for p in proto.pieces]
        self.score = [p.score for p in proto.pieces]
        self.bytes = {i: int(p.piece[1:-1], 16) for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.data = [bytes([self.bytes[i]]) if i in self.bytes else t.encode() for i, t in enumerate(self.text)]
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.longest = max(map(len, self.ids))
        self.unknown_score = c_float(min(self.score[i] for i in self.ids.values()) - _UNKNOWN_PENALTY).value
        # Sums over a whole text are rounded, so a unigram path depends on all words before.
        self.within_words = not self.unigram and not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self._follows: dict[int, bool] = {}
        self._encoded: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges: always the best-scored adjacent pair first, the leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.score[i], -at) for at in range(len(parts) - 1)
                        if (i := self.ids.get(parts[at] + parts[at + 1])) is not None), default=None)
            if best is None:
                break
            at = -best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, left: int, right: int) -> bool:
        """Whether merging leaves the two pieces as they are; ``left`` may be ``UNKNOWN``, as at the start."""
        key = left * len(self.text) + right
        known = self._follows.get(key)
        if known is None:
            pair = [self.text[i] for i in (left, right) if i != UNKNOWN]
            if len(self._follows) > _CACHED:
                self._follows.clear()
            known = self._follows[key] = self.merged("".join(pair)) == pair
        return known

    def last_pieces(self, text: str) -> Iterator[tuple[int, int, int]]:
        """For every position after a character: the position, and size and id of its path's last piece."""
        return self._best_sums(text) if self.unigram else self._merge_paths(text)

    def _best_sums(self, text: str) -> Iterator[tuple[int, int, int]]:
        """The last pieces of the paths with the highest sums of scores."""
        sums, last = {0: 0.0}, {}  # of the positions that pieces found so far lead to
        starting: dict[int, list[tuple[int, int]]] = {}
        matches = self.automaton.iter(text)
        match = next(matches, None)
        for start in range(len(text)):
            while match and match[0] < start + self.longest:
                at, found = match
                starting.setdefault(at + 1 - found[0], []).append(found)
                match = next(matches, None)
            here = sums.pop(start)
            if here < -_SUM_LIMIT:
                sums = {end: c_float(total - here).value for end, total in sums.items()}
                here = 0.0
            found = starting.pop(start, [])
            steps = [(size, piece, self.score[piece]) for size, piece in found]
            if all(size > 1 for size, _ in found):
                steps.append((1, UNKNOWN, self.unknown_score))
            for size, piece, score in steps:
                total, end = c_float(score + here).value, start + size
                if end not in sums or total > sums[end]:
                    sums[end], last[end] = total, (size, piece)
            yield start + 1, *last.pop(start + 1)

    def _merge_paths(self, text: str) -> Iterator[tuple[int, int, int]]:
        """The last pieces of the only paths that merging leaves as they are."""
        last = {0: UNKNOWN}
        known, count, reach = self._follows, len(self.text), self.longest
        done = 0
        for at, (size, piece) in self.automaton.iter(text):
            if at < done:  # this position has its piece
                continue
            while done < at:  # letters that no piece has
                done += 1
                last[done] = UNKNOWN
                yield done, 1, UNKNOWN
            left = last[at + 1 - size]
            fits = known.get(left * count + piece)
            if fits or fits is None and self.follows(left, piece):
                done = at + 1
                last[done] = piece
                if done > reach:
                    del last[done - reach - 1]
                yield done, size, piece
        for done in range(done + 1, len(text) + 1):
            yield done, 1, UNKNOWN

    def ids_of(self, piece: int, letter: str) -> list[int]:
        """The piece's id, or those of the bytes of a letter that no piece has."""
        return [piece] if piece != UNKNOWN else [self.byte_ids[b] for b in letter.encode("utf-8", "replace")]

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of an already escaped text, in lists that are final when given out."""
        back: dict[int, tuple[int, int]] = {}
        done = 0

        def path(to: int) -> list[int]:
            steps, at = [], to
            while at > done:
                size, piece = back[at]
                steps.append(self.ids_of(piece, text[at - 1]))
                at -= size
            return [i for step in reversed(steps) for i in step]

        for end, size, piece in self.last_pieces(text):
            back[end] = size, piece
            if end - done >= _WINDOW and not end % 64:
                open_ends = {p for p in range(end - self.longest + 1, end + 1) if p in back}
                while len(open_ends) > 1:
                    last = max(open_ends)
                    open_ends.remove(last)
                    open_ends.add(last - back[last][0])
                meet = open_ends.pop()
                if meet > done:
                    yield path(meet)
                    for p in range(done + 1, meet + 1):
                        back.pop(p, None)
                    done = meet
        yield path(len(text))

    def segments(self, text: str | None) -> list[str]:
        """The escaped text, cut before each space after a word if no piece crosses such a place."""
        escaped = self.prefix + text.replace(" ", SPACE) if text else ""
        return _SEGMENT.findall(escaped) if self.within_words else [escaped]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; those of short segments are kept for later texts."""
        out = []
        for segment in self.segments(text):
            ids = self._encoded.get(segment)
            if ids is None:
                ids = b"".join(array("i", part).tobytes() for part in self.stream(segment))
                if len(segment) <= 32:
                    if len(self._encoded) > _CACHED:
                        self._encoded.clear()
                    self._encoded[segment] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space put before it."""
        text = b"".join(map(self.data.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(self.prefix).replace(SPACE, " ")


@cache
def load(path: str) -> PieceModel:
    """The model stored at ``path``, loaded once per process."""
    with open(path, "rb") as f:
        return PieceModel(f.read())


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for every row; a null or empty text has no ids.

    ``model`` is the path of a SentencePiece model that every executor can read.
    """

    def run(batches):
        pieces = load(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                ids = [pieces.encode(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))],
                                                 names=["doc_id", "ids"])

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``(doc_id, ids, text)`` from ``(doc_id, ids)``; null ids give an empty text."""

    def run(batches):
        pieces = load(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                ids = part.column(1).flatten().to_numpy().tolist()
                ends = np.cumsum(part.column(1).value_lengths().fill_null(0).to_numpy()).tolist()
                found = [pieces.decode(ids[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
