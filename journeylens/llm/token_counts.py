"""Token counts of whole texts under a SentencePiece BPE vocabulary.

A text splits into pre-tokens at its blanks, which no piece of such a
vocabulary crosses.  The pre-tokens that a worker has not met before are merged
together as ragged arrays; each text's count is the sum over its pre-tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField

from journeylens.llm.pair_merging import PairMerger, look_up
from journeylens.llm.textarrays import extend, row_chunks, row_sums, text_buffers

CACHED_PIECES = 200_000
BLANK = "▁"  # stands for a space in the vocabulary


class PieceCounter:
    """Counts the tokens of pre-tokens by the pieces and scores of a vocabulary."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        special = [i for i in ids if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)]
        normal = {vocabulary.id_to_piece(i): vocabulary.get_score(i) for i in sorted(set(ids) - set(special))}
        characters = sorted({c for piece in normal for c in piece} | {BLANK})
        if any(BLANK in piece.lstrip(BLANK) for piece in normal):
            raise ValueError("a piece of this vocabulary crosses a blank; texts can't be split there")
        number = {piece: i for i, piece in enumerate(dict.fromkeys([*characters, *normal]))}
        # One token for a piece; a character without a piece is written as its UTF-8 bytes.
        # The last four numbers stand for characters that no piece holds, by their length.
        self.tokens = np.array([1 if p in normal else len(p.encode()) for p in number] + [1, 2, 3, 4])
        self.unknown = len(number) - 1
        rank = {score: i for i, score in enumerate(sorted(set(normal.values()), reverse=True))}
        pairs = [
            (number[piece[:i]], number[piece[i:]], rank[score], number[piece])
            for piece, score in normal.items()
            for i in range(1, len(piece))
            if piece[:i] in number and piece[i:] in number
        ]
        self.merger = PairMerger(*np.array(pairs, dtype=np.int64).reshape(-1, 4).T)
        self.points = np.array([ord(c) for c in characters])
        joined = {c for piece in normal if len(piece) > 1 for c in piece}
        #: ASCII bytes that never merge and so stand alone
        self.alone = np.array([b < 128 and b != 32 and chr(b) not in joined for b in range(256)])
        self.known: dict[bytes, int] = {}

    def _learn(self, pieces: list[bytes]) -> list[int]:
        counts = []
        for i in range(0, len(pieces), 50_000):
            texts = [p.replace(b" ", BLANK.encode()).decode() for p in pieces[i : i + 50_000]]
            points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
            at = np.minimum(np.searchsorted(self.points, points), len(self.points) - 1)
            width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
            symbols = np.where(self.points[at] == points, at, self.unknown + width)
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            left, sizes = self.merger.merge(symbols, np.cumsum(lengths) - lengths)
            counts += row_sums(self.tokens[left], np.append(0, np.cumsum(sizes))).tolist()
        return counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a blank before the text belongs to it, as in training."""
        rows = [f" {t.replace(BLANK, ' ')}".encode() if t else b"" for t in texts]
        blob = b"".join(rows)
        data = np.frombuffer(blob, np.uint8)
        offsets = np.append(0, np.cumsum([len(r) for r in rows], dtype=np.int64))
        blank, alone = data == 32, self.alone[data]
        opens = blank | alone
        opens[1:] &= ~blank[:-1] | alone[1:]
        opens[1:] |= alone[:-1]
        opens[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(opens)
        if not len(starts):
            return np.zeros(len(texts), np.int64)
        counts = look_up(blob, starts, self.known, self._learn, lambda: None, CACHED_PIECES)
        return row_sums(counts, np.searchsorted(starts, offsets))


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", limit: int = 4096, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with the UTF-8 size (``n_bytes``) and token count (``n_tokens``) of each whole text.

    ``over_limit`` tells whether a text has more than ``limit`` tokens.  The
    vocabulary file is read here, once; it needs to be on no other machine.
    A null or empty text has no bytes and no tokens.  Repeated rows are counted
    each by itself, an empty table gives an empty one.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def compute(column: pa.Array) -> list[pa.Array]:
        _, offsets = text_buffers(column)
        counter = _counter(model)
        tokens = [counter.count(column.slice(a, b - a).to_pylist()) for a, b in row_chunks(offsets)]
        counted = np.concatenate(tokens)
        return [pa.array(np.diff(offsets)), pa.array(counted), pa.array(counted > limit)]

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
    return extend(docs, text, fields, compute, carry)
