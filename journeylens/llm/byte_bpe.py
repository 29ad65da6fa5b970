"""Byte-level BPE encoding and decoding of whole texts.

Texts are first cut into pieces (a word with its leading blank, a number, a run
of signs, white space, an English contraction).  The cutting rule is a small
automaton over character classes.  Its steps are functions from state to state,
and as those can be combined in any grouping, a long text is cut in blocks side
by side: first each block's combined function, then the state in which each
block begins, then the states inside all blocks at once.

Each distinct piece is merged once per worker; a text's ids are those of its
pieces in order.
"""

from __future__ import annotations

import base64
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from journeylens.llm.pair_merging import PairMerger, look_up
from journeylens.llm.textarrays import extend, ragged, row_chunks, text_buffers

CACHED_PIECES = 200_000
BLOCK = 256  # characters that one lane of the scan walks through

# Character classes.  White space counts by what follows it: only its last
# character before something else can belong to the next piece.  An apostrophe
# counts by the contraction that it may begin ('s 't 'm 'd, or 're 've 'll).
LETTER, NUMBER, SIGN, SPACE_LAST, WHITE_LAST, WHITE_INNER, SHORT, LONG = range(8)
# States: what the piece under way may go on with.
FRESH, IN_LETTERS, IN_NUMBERS, IN_SIGNS, AFTER_SPACE, IN_WHITE, ONE_MORE, TWO_MORE = range(8)


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this character."""
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return FRESH, False
    if kind == WHITE_INNER:
        return IN_WHITE, state != IN_WHITE
    if kind in (SPACE_LAST, WHITE_LAST):
        return (AFTER_SPACE if kind == SPACE_LAST else FRESH), True
    joined = state == AFTER_SPACE
    if kind in (SHORT, LONG) and not joined and state != IN_SIGNS:
        return (ONE_MORE if kind == SHORT else TWO_MORE), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(kind, IN_SIGNS)
    return run, not joined and state != run


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that steps combine to, numbered.

    Gives the number of "a, then b" by (a, b), the function's values by (number,
    state), and the begins-a-piece table by (class, state).  Number ``c`` is the
    step of class ``c``; ``c + 8`` is that step at the start of a text.
    """
    single = [tuple(_step(s, c)[0] for s in range(8)) for c in range(8)]
    first = [(f[FRESH],) * 8 for f in single]
    functions = [*single, *first]  # repeated ones do no harm
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    done = 0
    while done < len(functions):
        f = functions[done]
        for g in single + first:
            h = tuple(g[x] for x in f)
            if h not in number:
                number[h] = len(functions)
                functions.append(h)
        done += 1
    then = np.array([[number[tuple(g[x] for x in f)] for g in functions] for f in functions], np.uint16)
    begins = np.array([[_step(s, c)[1] for s in range(8)] for c in range(8)])
    return then, np.array(functions, np.uint8), begins


# Letters and numbers that Unicode 16 added, as first and last code points; Python's own table may be older.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4),
    (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1),
    (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF),
    (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
)
NEW_NUMBERS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
)


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """LETTER, NUMBER, SIGN or WHITE_INNER of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], SIGN) for i in range(0x110000)), np.uint8, 0x110000)
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for low, high in ranges:
            table[low : high + 1] = kind
    # the Unicode property White_Space
    white = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    table[white] = WHITE_INNER
    return table


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pieces begin in an array of code points; ``first`` holds the starts of the texts in it."""
    count = len(points)
    kinds = _character_classes()[points]
    opening = np.zeros(count + 1, bool)
    opening[first] = opening[count] = True
    white = kinds == WHITE_INNER
    last = white & ~np.append(white[1:], True) & ~opening[1:]
    kinds[last] = np.where(points[last] == 32, SPACE_LAST, WHITE_LAST)
    quote = np.flatnonzero(points == ord("'"))
    one, two = (np.where(quote + i < count, points[np.minimum(quote + i, count - 1)], 0) for i in (1, 2))
    one[opening[np.minimum(quote + 1, count)]] = 0
    two[opening[np.minimum(quote + 2, count)]] = 0
    kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = one.astype(np.int64) << 32 | two
    kinds[quote[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG

    then, values, begins = _functions()
    steps = kinds + 8 * opening[:count].astype(np.uint8)
    lanes = -(-count // BLOCK)
    grid = np.zeros(lanes * BLOCK, np.uint16)
    grid[:count] = steps
    grid = np.ascontiguousarray(grid.reshape(lanes, BLOCK).T)
    whole = grid[0]
    for row in grid[1:]:
        whole = then[whole, row]
    state = np.zeros(lanes, np.uint8)
    for i, f in enumerate(whole[:-1].tolist()):
        state[i + 1] = values[f, state[i]]
    states = np.empty(grid.shape, np.uint8)
    for i, row in enumerate(grid):
        states[i] = state
        state = values[row, state]
    return np.flatnonzero(begins[kinds, states.T.reshape(-1)[:count]] | opening[:count])


class ByteBpe:
    """A vocabulary of byte strings whose numbers are also their merging ranks."""

    def __init__(self, ranks_text: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks_text.splitlines() if line.strip())}
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.merger = PairMerger(*np.array(pairs, dtype=np.int64).reshape(-1, 4).T)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        by_id = {i: token for token, i in ranks.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.array([len(t) for t in tokens])
        self.start = np.cumsum(self.size) - self.size
        self.known: dict[bytes, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.ids, self.edges = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, pieces: list[bytes]) -> list[int]:
        first = len(self.edges) - 1
        ids, edges = [self.ids], [self.edges]
        for i in range(0, len(pieces), 50_000):
            some = pieces[i : i + 50_000]
            lengths = np.fromiter(map(len, some), np.int64, len(some))
            symbols = self.of_byte[np.frombuffer(b"".join(some), np.uint8)]
            left, sizes = self.merger.merge(symbols, np.cumsum(lengths) - lengths)
            ids.append(left.astype(np.int32))
            edges.append(edges[-1][-1] + np.cumsum(sizes))
        self.ids, self.edges = np.concatenate(ids), np.concatenate(edges)
        return list(range(first, first + len(pieces)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids before each text."""
        joined = "".join(texts)
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        blob = joined.encode()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        first = (np.cumsum(lengths) - lengths)[lengths > 0]
        starts = piece_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), first)
        in_bytes = np.flatnonzero((np.frombuffer(blob, np.uint8) & 0xC0) != 0x80)[starts]
        slots = look_up(blob, in_bytes, self.known, self._learn, self._forget, CACHED_PIECES)
        sizes = self.edges[slots + 1] - self.edges[slots]
        before = np.append(0, np.cumsum(sizes))
        return self.ids[ragged(self.edges[slots], sizes)], before[np.searchsorted(starts, np.append(0, np.cumsum(lengths)))]

    def decode(self, ids: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all rows of ids end to end, and the number of bytes before each row."""
        if len(ids) and not (0 <= ids.min() and ids.max() < len(self.size)):
            raise ValueError("an id is not in the vocabulary")
        sizes = self.size[ids]
        return self.bytes[ragged(self.start[ids], sizes)], np.append(0, np.cumsum(sizes))[before]


@lru_cache(maxsize=2)
def _vocabulary(ranks_text: bytes) -> ByteBpe:
    return ByteBpe(ranks_text)


def _read(ranks_file: str) -> bytes:
    with open(ranks_file, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_file: str, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text without special tokens.

    ``ranks_file`` has a base64 token and its rank in each line.  It is read
    here, once.  A null or empty text has an empty list.  Repeated rows are
    encoded each by itself, an empty table gives an empty one.
    """
    ranks_text = _read(ranks_file)

    def compute(column: pa.Array) -> list[pa.Array]:
        _, offsets = text_buffers(column)
        vocabulary = _vocabulary(ranks_text)
        parts = []
        for a, b in row_chunks(offsets):
            ids, before = vocabulary.encode([t or "" for t in column.slice(a, b - a).to_pylist()])
            parts.append(pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(ids, pa.int32())))
        return [pa.concat_arrays(parts)]

    return extend(docs, text, [StructField("token_ids", ArrayType(IntegerType()))], compute, carry)


def decode_ids(encoded: DataFrame, ranks_file: str, ids: str = "token_ids", carry: list[str] | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that each list of ids stands for (none for a null list).

    An id outside the vocabulary, or a null among the ids, is an error.
    """
    ranks_text = _read(ranks_file)

    def compute(column: pa.Array) -> list[pa.Array]:
        edges = np.append(0, np.cumsum([len(x) if x is not None else 0 for x in column]))
        data, before = _vocabulary(ranks_text).decode(column.flatten().to_numpy(), edges)
        return [pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(before.astype(np.int32)), pa.py_buffer(data)])]

    return extend(encoded, ids, [StructField("decoded", BinaryType())], compute, carry)


def token_digests(encoded: DataFrame) -> DataFrame:
    """``n_tokens`` and the SHA-256 of the ids and of the decoded bytes, to compare encodings by."""
    return encoded.withColumns({
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }).drop("token_ids", "decoded")
