"""Token counts of documents without their tokens.

The search over a SentencePiece vocabulary is that of the encoder, with its
rules for ties, but every position carries only the number of pieces on its best
path, and positions that no later piece can reach are forgotten.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.pieces import _CACHED, UNKNOWN, PieceModel, load
from tripmart.llm.tables import texts


def count_pieces(model: PieceModel, text: str) -> int:
    """Number of ids of an already escaped text."""
    counts = {0: 0}
    for end, size, piece in model.last_pieces(text):
        new = 1 if piece != UNKNOWN else len(text[end - 1].encode("utf-8", "replace"))
        counts[end] = counts[end - size] + new
        counts.pop(end - model.longest, None)
    return counts[len(text)]


def count_tokens(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens)`` for every row; a null or empty text has none.

    ``model`` is the path of a SentencePiece model that every executor can read.
    """

    def run(batches):
        pieces, known = load(model), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, found = batch.slice(at, 256), []
                for text in part.column(1).to_pylist():
                    total = 0
                    for segment in pieces.segments(text):
                        n = known.get(segment)
                        if n is None:
                            n = count_pieces(pieces, segment)
                            if len(known) > _CACHED:
                                known.clear()
                            if len(segment) <= 32:
                                known[segment] = n
                        total += n
                    found.append(total)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.int64())], names=["doc_id", "n_tokens"])

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_tokens long")
