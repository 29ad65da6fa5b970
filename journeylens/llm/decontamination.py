"""Benchmark questions in documents, also with other numbers, names or units.

Texts are brought to a template form: numbers, names and units give way to a
placeholder of their type.  Documents and benchmark items meet on hashes of
short windows of that form.  What stood in the placeholders must then correspond
one to one along the match: where the item says a name twice, so must the
document.

A window needs an ordinary word to say anything in that form, since any two rows
of figures look alike.  Windows of placeholders alone stand for what they hide:
they match word for word, and count only for items that have no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.llm.textarrays import LOWER_A_Z, WORD_BYTES, bound_batches, byte_table, row_chunks, span_hashes, text_buffers, window_hashes, word_spans

# after a number these count as its unit
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams lb lbs pound pounds ounce ounces ton tons "
    "l ml liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years percent dollar dollars cent cents euro euros degree degrees watt watts volt volts joule joules newton newtons"
)
FILTER_BITS = 1 << 22  # of the bitmap that sorts out windows of no item

_NUMBER, _NAME, _UNIT = np.arange(1, 4, dtype=np.uint64)
_DIGIT, _CAPITAL = byte_table(b"0123456789"), byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_IN_NUMBER, _SENTENCE_END = byte_table(b".,"), byte_table(b".!?:\n")


def _spans_of(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), WORD_BYTES)
    return np.sort(span_hashes(data, starts, ends))


_UNIT_HASHES = _spans_of(UNITS)


def template_form(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its hash or its placeholder, and what the placeholder hides (else 0); and the words before each row.

    A number may hold points and commas between digits.  A name is a capitalised
    word inside a sentence; words in capitals throughout are ordinary ones.
    """
    inside = WORD_BYTES[data]
    digit = _DIGIT[data]
    inside[1:-1] |= _IN_NUMBER[data[1:-1]] & digit[:-2] & digit[2:]
    marked = np.where(inside, 1, 0).astype(np.uint8)
    starts, ends, before = word_spans(marked, offsets, byte_table(b"\x01"))
    hashes = span_hashes(LOWER_A_Z[data], starts, ends)
    form, hidden = hashes | np.uint64(4), np.zeros(len(hashes), np.uint64)
    number = digit[starts]
    fresh = np.ones(len(starts), bool)
    if len(starts):
        fresh[1:] = _SENTENCE_END[data[ends[:-1]]] | _SENTENCE_END[data[starts[1:] - 1]]
        fresh[before[:-1][before[:-1] < len(starts)]] = True
    second = np.where(ends - starts > 1, data[np.minimum(starts + 1, max(0, len(data) - 1))], 0) if len(starts) else np.zeros(0, np.uint8)
    name = _CAPITAL[data[starts]] & ~_CAPITAL[second] & ~fresh
    unit = np.append(False, number[:-1])[: len(number)] & np.isin(hashes, _UNIT_HASHES)
    for kind, here in ((_NUMBER, number), (_NAME, name), (_UNIT, unit & ~number)):
        form[here], hidden[here] = kind, hashes[here]
    return form, hidden, before


def _windows(texts: DataFrame, width: int, wanted: np.ndarray | None = None) -> DataFrame:
    """Windows of the template form of ``id``, ``row`` and ``text``: ``window``, place ``at``, ``slots``, whether it is ``telling`` and the row's ``total`` of those.

    Telling are windows with an ordinary word, or all of a row without any.  A
    text of fewer words is one window.  ``wanted`` is a bitmap of the windows to
    return.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(2))
            for a, b in row_chunks(offsets):
                form, hidden, before = template_form(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                words = np.diff(before)
                total = np.where(words < width, np.minimum(words, 1), words - width + 1)
                row = np.repeat(np.arange(b - a), total)
                at = np.arange(len(row)) - np.repeat(np.cumsum(total) - total, total)
                # short texts are filled up with zeros, which no word hashes to
                form, hidden = (np.append(x, np.zeros(width, np.uint64)) for x in (form, hidden))
                plain = np.where(form > _UNIT, form, hidden)
                first = before[:-1][row] + at
                ordinary = np.append(0, np.cumsum(form > _UNIT))
                telling = ordinary[np.minimum(first + width, before[1:][row])] > ordinary[first]
                window = np.where(telling, window_hashes(form, width)[first], window_hashes(plain, width)[first])
                short = np.flatnonzero(words[row] < width)
                for i in short:
                    own = np.zeros(width, np.uint64)
                    own[: words[row[i]]] = (form if telling[i] else plain)[first[i] : first[i] + words[row[i]]]
                    window[i] = window_hashes(own, width)[0]
                told = np.bincount(row[telling], minlength=b - a)
                telling |= told[row] == 0
                total = np.where(told, told, total)
                if wanted is not None:
                    some = wanted[window % np.uint64(FILTER_BITS)]
                    row, at, first, window, telling = row[some], at[some], first[some], window[some], telling[some]
                slots = hidden[first[:, None] + np.arange(width)]
                slots[np.arange(width) >= words[row][:, None]] = 0
                edges = pa.array(np.arange(len(row) + 1) * width, pa.int32())
                where = pa.array(row + a)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(where), batch.column(1).take(where), pa.array(window.view(np.int64)), pa.array(at),
                        pa.ListArray.from_arrays(edges, pa.array(slots.reshape(-1).view(np.int64))), pa.array(telling), pa.array(total[row]),
                    ],
                    names=["id", "row", "window", "at", "slots", "telling", "total"],
                )

    bound_batches(texts)
    return texts.mapInArrow(cut, "id long, row long, window long, at long, slots array<long>, telling boolean, total long")


def _phrases(texts: DataFrame, width: int, wanted: np.ndarray | None = None) -> DataFrame:
    """Texts of fewer than ``width`` words as one ``phrase`` each, with numbers, names and units as they stand.

    With ``wanted``, a bitmap of phrases, every run of so few words in a text of any length, once for each text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for a, b in row_chunks(offsets):
                form, hidden, before = template_form(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                plain = np.where(form > _UNIT, form, hidden | np.uint64(4))
                for size in range(1, width):
                    phrase = window_hashes(plain, size)
                    row = np.searchsorted(before, np.arange(len(phrase)), side="right") - 1
                    if wanted is None:
                        some = np.diff(before)[row] == size
                        some &= before[row] == np.arange(len(phrase))
                    else:
                        some = wanted[phrase % np.uint64(FILTER_BITS)] & (np.arange(len(phrase)) + size <= before[row + 1])
                    row, phrase = np.unique(np.stack([row[some], phrase[some].view(np.int64)]), axis=1)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + a)), pa.array(phrase)], names=["id", "phrase"])

    bound_batches(texts)
    return texts.select("id", "text").mapInArrow(cut, "id long, phrase long")


def _bitmap(table: DataFrame, column: str) -> np.ndarray:
    """Which remainders the hashes of a column leave: of bounded size, however many there are."""
    bits = table.select(F.expr(f"({column} % {FILTER_BITS} + {FILTER_BITS}) % {FILTER_BITS}").alias("bit")).distinct()
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[bits.toPandas()["bit"].to_numpy(np.int64)] = True
    return wanted


def _slots(steps: Column) -> Column:
    return F.array_distinct(F.flatten(steps["pairs"]))


def _one_to_one(slots: Column) -> Column:
    return (F.size(slots) == F.size(F.array_distinct(slots["item_slots"]))) & (F.size(slots) == F.size(F.array_distinct(slots["slots"])))


def _differing(slots: Column) -> Column:
    return F.filter(slots, lambda x: x["item_slots"] != x["slots"])


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    item: str = "item_id",
    text: str = "text",
    width: int = 5,
    share: float = 0.5,
    run: int = 13,
) -> DataFrame:
    """Which documents hold which benchmark items: ``key``, ``item``, ``share``, ``changed`` and ``mentioned``.

    A document holds an item if at least ``share`` of the item's windows of
    ``width`` words in template form stand in it, in runs along which numbers,
    names and units correspond one to one.  Of a long item, ``run`` words in a row
    that correspond in this way are enough, whatever their share; no more than
    half as many numbers, names and units may differ in them, or any two tables of
    figures would match.  ``changed`` tells whether any of them differs, as in a
    question with new figures.

    An item shorter than a window is found wherever all its words stand in a row;
    with other numbers, names or units only if it is all there is to the document,
    as the few words left would fit many texts that have nothing to do with it.
    ``mentioned`` marks short items in longer texts, which may stand there by
    chance, as "Yes" does.  Very long texts are searched whole.  Null and empty
    texts match nothing; an empty table on either side gives an empty result.  Repeated rows of either table give one result for
    each key and item, rows without a key or item id none.
    """
    sides = []
    for table, name in ((benchmark, item), (docs, key)):
        rows = table.select(F.col(name).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
        sides.append(rows.where("id is not null"))
    items = _windows(sides[0].dropDuplicates(["id", "text"]), width)
    wanted = _bitmap(items, "window")

    of_item = items.select("window", F.col("id").alias("item"), F.col("row").alias("item_row"), F.col("at").alias("item_at"), F.col("slots").alias("item_slots"), F.col("total").alias("item_total"), "telling")
    # what tells of the item decides, not what tells of the document
    met = _windows(sides[1], width, wanted).drop("total", "telling").join(of_item, "window")
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"] != 0)
    ordinary = F.filter(F.transform("item_slots", lambda x, i: F.when(x == 0, F.col("item_at") + i)), lambda x: x.isNotNull())
    step = F.struct("item_at", pairs.alias("pairs"), "telling", ordinary.alias("ordinary"))
    matches = met.groupBy("id", "row", "item", "item_row", "item_total", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.sort_array(F.collect_list(step)).alias("steps")
    )
    size = max(1, run - width + 1)  # windows in a run

    def corresponds(start: Column) -> Column:
        steps = F.slice("steps", start, size)
        gapless = F.element_at(steps, -1)["item_at"] - F.element_at(steps, 1)["item_at"] == size - 1
        return gapless & F.exists(steps, lambda x: x["telling"]) & _one_to_one(_slots(steps)) & (2 * F.size(_differing(_slots(steps))) <= run)

    starts = F.when(F.size("steps") >= size, F.sequence(F.lit(1), F.size("steps") - size + 1)).otherwise(F.array().cast("array<int>"))
    matches = matches.withColumn("runs", F.filter(starts, corresponds))
    in_runs = F.array_distinct(F.flatten(F.transform("runs", lambda start: F.slice("steps", start, size))))
    slots = _slots(F.col("steps"))
    differing, words = F.size(_differing(slots)), F.size(F.array_distinct(F.flatten("steps.ordinary")))
    alike = _one_to_one(slots) & ((differing == 0) | (2 * words > width) & (2 * words >= differing))
    fitting = matches.withColumn("steps", F.when(alike, F.col("steps")).otherwise(in_runs))
    places = fitting.select(
        "id", "row", "item", "item_row", "item_total", (F.size(_differing(_slots(F.col("steps")))) > 0).alias("changed"),
        (F.size("runs") > 0).alias("has_run"), F.explode(F.filter("steps", lambda x: x["telling"])["item_at"]).alias("place"),
    )
    held = places.groupBy("id", "row", "item", "item_row", "item_total").agg(
        (F.count_distinct("place") / F.col("item_total")).alias("share"), F.max("changed").alias("changed"), F.max("has_run").alias("has_run")
    )
    found = held.where((F.col("share") >= share) | F.col("has_run")).select("id", "item", "share", "changed", F.lit(False).alias("mentioned"))

    short = _phrases(sides[0], width)
    wanted = _bitmap(short, "phrase")
    if wanted.any():
        whole = _phrases(sides[1], width, wanted).join(short.select("phrase", F.col("id").alias("item")).distinct(), "phrase")
        found = found.unionByName(whole.select("id", "item", F.lit(1.0).alias("share"), F.lit(False).alias("changed"), F.lit(True).alias("mentioned")))
    best = found.groupBy("id", "item").agg(F.max("share").alias("share"), F.min("changed").alias("changed"), F.min("mentioned").alias("mentioned"))
    return best.select(F.col("id").alias(key), F.col("item").alias(item), "share", "changed", "mentioned")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item; options as for ``find_leaks``.

    Documents that only mention a short item stay, and so do rows without a key.
    """
    leaks = find_leaks(docs, benchmark, key, **options).where("not mentioned").select(key).distinct()
    return docs.join(leaks, key, "left_anti").select(*docs.columns)
