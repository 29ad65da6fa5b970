"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams, most
frequent first.  A document is compared with each profile by how far its own
most frequent n-grams are out of place there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from journeylens.llm.sampling import sample_each
from journeylens.llm.textarrays import extend, row_chunks, text_buffers

UNDETERMINED = "und"
BLANK = 1  # code point that stands for any break between words
_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """For each language the codes of its most frequent n-grams, most frequent first."""

    size: int
    grams: dict[str, list[int]]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, n-gram code and count of every 1-, 2- and 3-gram of each text, by row and code.

    N-grams lie within words, where a word is a run of letters with a blank on
    each side; case is ignored.  A code holds up to three code points.
    """
    lowered = [f" {t.lower()} " if t else "" for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    rows = np.repeat(np.arange(len(lowered)), np.fromiter(map(len, lowered), np.int64, len(lowered)))
    letter = _letters()[points]
    keep = letter.copy()
    keep[:-1] |= letter[1:]  # a blank before and after each word
    keep[1:] |= letter[:-1]
    letter, points, rows = letter[keep], points[keep], rows[keep]
    if not len(points):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    alphabet, places = np.unique(np.where(letter, points, BLANK), return_inverse=True)
    places = places.astype(np.int64) + 1
    bits = int(len(alphabet) + 1).bit_length()
    if 3 * bits + len(texts).bit_length() > 63:
        half = len(texts) // 2
        parts = [gram_counts(texts[:half]), gram_counts(texts[half:])]
        parts[1][0][:] += half
        return tuple(np.concatenate(p) for p in zip(*parts))
    first = (rows << 3 * bits) | (places << 2 * bits)
    two = letter[:-1] | letter[1:]
    two &= rows[:-1] == rows[1:]
    three = letter[1:-1] & (rows[:-2] == rows[2:])
    keys = np.sort(np.concatenate([
        first[letter],
        (first[:-1] | (places[1:] << bits))[two],
        (first[:-2] | (places[1:-1] << bits) | places[2:])[three],
    ]))
    leads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts, keys = np.diff(np.append(leads, len(keys))), keys[leads]
    known, mask = np.append(0, alphabet).astype(np.int64), (1 << bits) - 1
    code = known[(keys >> 2 * bits) & mask] << 2 * _POINT_BITS
    code |= (known[(keys >> bits) & mask] << _POINT_BITS) | known[keys & mask]
    return keys >> 3 * bits, code, counts


def learn_profiles(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    size: int = 400,
    sample_per_language: int = 3000,
) -> LanguageProfiles:
    """Profiles of ``size`` n-grams from labelled documents; rows without a label or text are left out.

    Each language is learned from about ``sample_per_language`` documents, picked
    by a hash of ``key``.  Beyond some thousand documents the order of the most
    frequent n-grams no longer moves.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(F.col(lang).alias("language"), F.col(text).alias("text"), F.col(key).alias("key"))
    sample = sample_each(rows, "language", F.col("key"), sample_per_language).select("language", "text")

    def count(batches):
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), dtype=object)
            for a, b in row_chunks(text_buffers(batch.column(1))[1]):
                names, which = np.unique(languages[a:b].astype(str), return_inverse=True)
                row, code, counts = gram_counts(batch.column(1).slice(a, b - a).to_pylist())
                order = np.lexsort((code, which[row]))
                language, code, counts = which[row][order], code[order], counts[order]
                if len(code):
                    leads = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (language[1:] != language[:-1])))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[language[leads]].tolist(), pa.string()), pa.array(code[leads]), pa.array(np.add.reduceat(counts, leads))],
                        names=["language", "gram", "count"],
                    )

    schema = StructType([StructField("language", StringType()), StructField("gram", LongType()), StructField("count", LongType())])
    counted = sample.mapInArrow(count, schema).groupBy("language", "gram").agg(F.sum("count").alias("count"))
    by_count = Window.partitionBy("language").orderBy(F.desc("count"), "gram")
    top = counted.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= size)
    grams: dict[str, list[int]] = {}
    for row in sorted(top.collect()):  # size rows for each language
        grams.setdefault(row.language, []).append((row["rank"], row.gram))
    return LanguageProfiles(size, {name: [gram for _, gram in sorted(pairs)] for name, pairs in grams.items()})


def identify_language(docs: DataFrame, profiles: LanguageProfiles, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with the nearest profile's language (``lang_pred``) and its nearness (``score``, 0 to 1).

    Every n-gram among a document's ``size`` most frequent ones adds the distance
    between its ranks in the document and in the profile, or ``size`` if it isn't
    there; the score is 1 less the mean distance as a share of ``size``.  Equal
    distances go to the first language by name.  A text without letters, an
    empty or null one, or any text when no profile was learned, is ``und`` with
    score 0.
    """
    names, size = sorted(profiles.grams), profiles.size
    all_grams = np.unique(np.array([g for name in names for g in profiles.grams[name]] + [0], np.int64))
    ranks = np.full((len(names), len(all_grams)), 2 * size)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(all_grams, profiles.grams[name])] = np.arange(len(profiles.grams[name]))

    def judge(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        row, code, counts = gram_counts(texts)
        order = np.argsort((row << 32) - counts, kind="stable")  # equal counts stay by code
        row, code = row[order], code[order]
        per_row = np.bincount(row, minlength=len(texts))
        rank = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
        top = rank < size
        row, code, rank = row[top], code[top], rank[top]
        at = np.minimum(np.searchsorted(all_grams, code), len(all_grams) - 1)
        found = all_grams[at] == code
        best, nearest = np.full(len(texts), float(size)), np.full(len(texts), -1)
        per_row = np.bincount(row, minlength=len(texts))
        for i in range(len(names)):
            places = ranks[i][at]
            apart = np.where(found & (places < size), np.abs(places - rank), size)
            mean = np.bincount(row, apart, minlength=len(texts)) / np.maximum(per_row, 1)
            closer = (per_row > 0) & ((mean < best) | (nearest < 0))
            best[closer], nearest[closer] = mean[closer], i
        return nearest, np.where(nearest < 0, 0.0, 1 - best / size)

    def compute(column: pa.Array) -> list[pa.Array]:
        parts = [judge(column.slice(a, b - a).to_pylist()) for a, b in row_chunks(text_buffers(column)[1])]
        nearest, score = (np.concatenate(p) for p in zip(*parts))
        labels = np.array([*names, UNDETERMINED], dtype=object)
        return [pa.array(labels[nearest].tolist(), pa.string()), pa.array(score)]

    return extend(docs, text, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], compute, carry)
