"""Numpy views of Arrow text columns, and the word arrays built on them.

The text operators work on whole Arrow batches: the UTF-8 bytes of all rows
lie end to end in one array, with row offsets beside it, so a word, a window
or a piece is a pair of positions and no Python object is made per character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 1 << 20  # of text worked on at once: small enough for the caches
BATCH_BYTES = 1 << 23  # of text handed to a Python worker at once

# space, tab, line feed, vertical tab, form feed, carriage return
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_MIX_1 = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def byte_table(members: bytes, invert: bool = False) -> np.ndarray:
    """A 256-entry truth table of the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return ~table if invert else table


NOT_WHITE = byte_table(WHITE_SPACE, invert=True)
WORD_BYTES = byte_table(bytes(b for b in range(256) if b > 127 or bytes([b]).isalnum()))
LOWER_A_Z = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)  # ASCII letters only


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end, and the offsets of the rows (one more than rows).

    A null row is an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, ends, values = column.buffers()
    if not len(column) or values is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows that hold about ``size`` bytes each; a longer row stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, min(last, rows)
        row = min(last, rows)


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of word bytes, and the number of words before each row.

    ``in_word`` is a 256-entry truth table.  Words never cross rows.
    """
    inside = in_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    hashes = hashes * _MIX_2
    hashes ^= hashes >> _HALF
    return hashes * _MIX_1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded.data, strides=(1,))
    length = ends - starts
    out = length.astype(np.uint64) * _MIX_1
    left, done = np.arange(len(starts)), 0
    while len(left):
        rest = length[left] - done
        part = eight[starts[left] + done] & _LOW_BYTES[np.minimum(rest, 8)]
        out[left] = mixed(out[left] ^ part)
        left = left[rest > 8]
        done += 8
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive hashes, by its first position."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out *= _MIX_1
        out += hashes[i : i + count]
    return mixed(out)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all given runs, end to end."""
    total = int(lengths.sum())
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(total)


def row_sums(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Sums of the values of each row; ``before`` has the number of values before each row."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[before])


def bound_batches(docs: DataFrame) -> None:
    """Has the session hand texts to Python in batches of ``BATCH_BYTES`` at most, unless it has a setting of its own.

    By default a batch has 10,000 rows, which for long texts is more than a
    worker should hold several times over.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(name, None) is None:
        conf.set(name, str(BATCH_BYTES))


def extend(
    docs: DataFrame,
    text: str,
    fields: list[StructField],
    compute: Callable[[pa.Array], list[pa.Array]],
    carry: list[str] | None = None,
) -> DataFrame:
    """``docs`` with new columns computed from its text column, batch by batch.

    ``carry`` names the columns to keep (default: all); leaving out what is not
    needed saves its way through Python.  A carried column with the name of a
    new one gives way to it.
    """
    bound_batches(docs)
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() not in new]
    read = kept if text in kept else [*kept, text]
    source = docs.select(*[F.col(f"`{c}`") for c in read])
    schema = StructType([source.schema[c] for c in kept] + fields)
    names, at = [*kept, *(f.name for f in fields)], read.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *compute(batch.column(at))], names=names)

    return source.mapInArrow(run, schema)
