"""Benchmark decontamination by multi-pattern search for the test items' word windows.

Texts are reduced to their words, lower-cased and joined by one blank, so that an
occurrence of a window of words is an occurrence of a byte string.  The search looks at
the last block of bytes under a window as long as the shortest pattern.  A table says how
far the window may move on for that block; where it may not move at all, the bucket of
patterns that end their first part with the block is compared with the text directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.textio import as_bytes

# Digits, ASCII letters in lower case and all non-ASCII bytes form words; the rest separates them.
_WORD_BYTES = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class PatternSearch:
    """Finds every occurrence of any of ``patterns`` (byte strings of at least one byte)."""

    def __init__(self, patterns: list[bytes], block: int = 8) -> None:
        self.patterns = patterns
        self.shortest = min(map(len, patterns))
        self.block = min(block, self.shortest)
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[int]] = {}
        for number, pattern in enumerate(patterns):
            for end in range(self.block, self.shortest + 1):
                part = pattern[end - self.block : end]
                move = self.shortest - end
                if move < self.shift.get(part, self.shortest):
                    self.shift[part] = move
            self.buckets.setdefault(pattern[self.shortest - self.block : self.shortest], []).append(number)

    def find(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield ``(start, pattern number)`` of each occurrence."""
        block, shift, start_of = self.block, self.shift.get, self.shortest
        free = self.shortest - block + 1
        end, size = self.shortest, len(text)
        while end <= size:
            part = text[end - block : end]
            move = shift(part, free)
            if move:
                end += move
                continue
            start = end - start_of
            for number in self.buckets[part]:
                if text.startswith(self.patterns[number], start):
                    yield start, number
            end += 1


class BenchmarkIndex:
    """The word windows of test items, ready to search texts.

    Patterns begin and end with a blank, so they only match whole words.  Items shorter than
    a window are patterns of their own; they are searched apart, because one short pattern
    would shorten every step of the search for the long ones.
    """

    def __init__(self, items: list[tuple[object, bytes | None]], window: int = 13) -> None:
        owners: dict[bytes, set[str]] = {}
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(b" " + b" ".join(words[i : i + window]) + b" ", set()).add(str(item))
        self.owners = owners
        classes: dict[int, list[bytes]] = {}
        for pattern in sorted(owners):
            classes.setdefault(min(len(pattern).bit_length(), 6), []).append(pattern)
        self.searches = [PatternSearch(patterns) for patterns in classes.values()]

    def hits(self, text: bytes | None) -> tuple[int, int, list[str]]:
        """``(words, words inside an occurrence, items that occur)`` of one text."""
        words = words_of(text)
        joined = b" " + b" ".join(words) + b" "
        spans, items = [], set()
        for search in self.searches:
            for start, number in search.find(joined):
                pattern = search.patterns[number]
                spans.append((start, start + len(pattern) - 1))
                items |= self.owners[pattern]
        if not spans:
            return len(words), 0, []
        # Blank number i stands before word i.
        blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        marks = np.zeros(len(words) + 1, np.int64)
        first, last = np.searchsorted(blanks, np.array(spans)).T
        np.add.at(marks, first, 1)
        np.add.at(marks, last, -1)
        return len(words), int((np.cumsum(marks) > 0).sum()), sorted(items)


def benchmark_index(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 13) -> BenchmarkIndex:
    """Index all items of ``benchmark``, the stated set of test texts that every task searches for.

    A null text has no words and never occurs.  Items that share a text all count as found;
    a null id counts as the text ``None``.
    """
    rows = benchmark.select(F.col(id_col).alias("item"), F.col(text_col).cast("binary").alias("text")).toArrow()
    return BenchmarkIndex(list(zip(rows.column("item").to_pylist(), rows.column("text").to_pylist())), window)


def contamination(text: Column, index: BenchmarkIndex) -> Column:
    """A struct for each text: ``n_words``, ``n_hit`` (words inside an occurrence), ``items`` (ids as text, sorted).

    A null or wordless text has no words and no hits.
    """

    @F.arrow_udf("n_words long, n_hit long, items array<string>")
    def search(texts: pa.Array) -> pa.Array:
        found = [index.hits(t) for t in as_bytes(texts)]
        n_words, n_hit, items = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string()))], ["n_words", "n_hit", "items"])

    return search(text)


def is_contaminated(found: Column) -> Column:
    """Whether at least a twentieth of a text's words, and at least one, lie in an occurrence."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
