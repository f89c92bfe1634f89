"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of one to three bytes, most frequent
first.  A text gets the language whose profile has its own n-grams at the nearest ranks:
the out-of-place distance adds up how far each n-gram's ranks lie apart, and counts the
profile length for an n-gram that the language's profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.textio import pieces

UNDETERMINED = "und"
# Every ASCII byte that is no letter separates words.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageProfiles:
    """``grams[i]`` and ``ranks[i]``: the n-gram codes of ``names[i]``, ascending, and the rank of each."""

    names: list[str]
    grams: list[np.ndarray]
    ranks: list[np.ndarray]
    length: int


def _letters(text: str | None) -> bytes:
    """Lower-case letters with blanks between and around words; empty if the text has no letter."""
    lowered = (text or "").lower()
    if not lowered.isascii() and not any(map(str.isalpha, lowered)):
        return b""
    words = lowered.encode().translate(_LETTERS).split()
    return b" " + b" ".join(words) + b" " if words else b""


def _grams(data: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of one to three bytes, without those that have a blank inside."""
    wide = data.astype(np.uint32)
    two = wide[:-1] << 8 | wide[1:]
    three = two[:-1] << 8 | wide[2:]
    return np.concatenate([wide[wide != 32], two, three[wide[1:-1] != 32]])


def _counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """N-gram codes and their counts over all texts."""
    found = [np.unique(_grams(data), return_counts=True) for data, _, _ in pieces(texts)]
    if len(found) == 1:
        return found[0]
    codes, inverse = np.unique(np.concatenate([c for c, _ in found] or [np.zeros(0, np.uint32)]), return_inverse=True)
    return codes, np.bincount(inverse, np.concatenate([n for _, n in found] or [[]]), len(codes)).astype(np.int64)


def _most_frequent(codes: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The codes with the highest counts, highest first; ties go to the smaller code."""
    if len(codes) > length:
        least = np.partition(counts, len(counts) - length)[len(counts) - length]
        keep = counts >= least
        codes, counts = codes[keep], counts[keep]
    return codes[np.argsort(-counts, kind="stable")][:length]


def learn_profiles(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", length: int = 300) -> LanguageProfiles:
    """Profiles of every language named in ``lang_col``, from all rows where it is not null.

    N-grams are counted in the tasks and added up by Spark; only ``length`` n-grams of each
    language reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if letters := _letters(text):
                    texts.setdefault(lang, []).append(letters)
            for lang, own in texts.items():
                codes, n = _counts(own)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        documents.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .where("lang is not null")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(frequent) - 1)
        .where(F.col("rank") < length)
        .select("lang", "gram", "rank")
        .toPandas()
    )
    names, grams, ranks = [], [], []
    for name, own in rows.sort_values(["lang", "gram"]).groupby("lang"):
        names.append(name)
        grams.append(own["gram"].to_numpy(np.uint32))
        ranks.append(own["rank"].to_numpy(np.int64))
    return LanguageProfiles(names, grams, ranks, length)


def _nearest(letters: bytes, profiles: LanguageProfiles) -> tuple[str, float]:
    if not letters or not profiles.names:
        return UNDETERMINED, 0.0
    own = _most_frequent(*_counts([letters]), profiles.length)
    place = np.arange(len(own))
    distances = []
    for grams, ranks in zip(profiles.grams, profiles.ranks):
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        distances.append(np.where(grams[at] == own, np.abs(ranks[at] - place), profiles.length).sum())
    best = int(np.argmin(distances))
    return profiles.names[best], 1 - distances[best] / (profiles.length * len(own))


def identify_language(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct ``(lang, score)`` for each text.

    ``lang`` is a learned name, the first in name order on a tie, or ``und`` for a text that
    is null or has no letter.  ``score`` is 1 where all ranks agree and 0 where no n-gram is
    in the profile.
    """

    @F.arrow_udf("lang string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [_nearest(_letters(t), profiles) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([float(s) for _, s in found], pa.float64())], ["lang", "score"])

    return nearest(text)
