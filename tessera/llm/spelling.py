"""Grouping of spelling variants: frequent words one edit apart, found by blocked Gram matrices.

One inserted, deleted or replaced letter changes few letter counts: the squared distance
between two words' letter counts is then one or two.  Words are dealt over blocks by length and,
within a length, by how many letters fall in each of four classes.  A word is compared only
with its own block and the ten neighbouring blocks that one edit can lead to.  There a matrix
product of letter counts gives all squared distances at once, and the few close pairs are
verified letter by letter.

Every word goes to a fixed number of blocks, and a block with very many words is cut into
parts that each meet all of its visitors, so a task's memory stays the same at any size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

# A word is a maximal run of these letters.
LETTERS = "A-Za-zÀ-ÿ"
CLASSES = 4
HOME_WORDS = 4096
VISITORS = 2048
# Distinct words that a task counts before it hands them on.
COUNTED = 200_000
VISIT = "block string, home boolean, own boolean, word string, n long"
PAIR = "word string, near string, near_n long"


def count_words(documents: DataFrame, text_col: str = "text", least_letters: int = 6) -> DataFrame:
    """``(word, n)``: how often each word of ``least_letters`` letters or more occurs in all texts.

    Only A to Z are lower-cased.  Null and empty texts have no words.
    """
    find = re.compile(f"[{LETTERS}]{{{least_letters},}}").findall

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes leaves letters beyond ASCII as they are.
                counts.update(find((text.as_py() or "").encode().lower().decode()))
                if len(counts) >= COUNTED:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return documents.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _moves() -> list[tuple[int, ...]]:
    """Where a word visits: its own block, and half of the blocks one edit away, so each two blocks meet once."""
    unit = np.eye(CLASSES, dtype=int)
    shorter = [-unit[i] for i in range(CLASSES)]
    replaced = [unit[j] - unit[i] for i in range(CLASSES) for j in range(i + 1, CLASSES)]
    return [tuple(int(x) for x in move) for move in [0 * unit[0], *shorter, *replaced]]


def _visits(words: DataFrame, home_words: int) -> DataFrame:
    """One row per word and block part that it belongs to (``home``) or visits, by ``VISIT``."""
    of_class = lambda k: F.size(F.filter(F.split("word", ""), lambda c: (c != "") & (F.ascii(c) % CLASSES == k)))
    keyed = words.select("word", "n", *[of_class(k).alias(f"c{k}") for k in range(CLASSES)])
    name = lambda move: F.concat_ws(" ", *[(F.col(f"c{k}") + step).cast("string") for k, step in enumerate(move)])
    own, *others = _moves()
    sizes = keyed.groupBy(name(own).alias("at")).agg(F.ceil(F.count("*") / home_words).cast("int").alias("parts"))
    stops = F.array(F.struct(name(own).alias("at"), F.lit(True).alias("own")), *[F.struct(name(m).alias("at"), F.lit(False).alias("own")) for m in others])
    # A block without words of its own has no row here, so nobody visits it.
    visits = keyed.select("word", "n", F.explode(stops).alias("stop")).select("word", "n", "stop.*").join(sizes, "at")
    home = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), F.lit(False).alias("home")))
    parts = F.when(F.col("own"), F.concat(parts, F.array(F.struct(home.alias("part"), F.lit(True).alias("home"))))).otherwise(parts)
    return visits.select("at", "own", "word", "n", F.explode(parts).alias("p")).select(F.concat_ws("/", "at", "p.part").alias("block"), "p.home", "own", "word", "n")


class Block:
    """Words of nearly one length: letters padded with zeros, lengths and letter counts."""

    def __init__(self, words: list[str], counts: np.ndarray) -> None:
        raw = [w.encode("latin-1") for w in words]
        self.words, self.n = words, counts
        self.size = np.fromiter(map(len, raw), np.int64, len(raw))
        width = int(self.size.max())
        self.letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in raw), np.uint8).reshape(len(raw), width)
        self.counts = np.zeros((len(raw), 256), np.float32)
        for row in range(0, len(raw), VISITORS):
            part = self.letters[row : row + VISITORS]
            flat = (np.arange(len(part))[:, None] * 256 + part).ravel()
            self.counts[row : row + VISITORS] = np.bincount(flat, minlength=256 * len(part)).reshape(-1, 256)
        self.counts[:, 0] = 0
        self.half = (self.counts**2).sum(1) / 2


def close_pairs(home: Block, guests: Block) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the home words and guests whose letter counts have a squared distance of one or two."""
    used = np.flatnonzero(home.counts.any(0) | guests.counts.any(0))
    near = home.counts[:, used] @ guests.counts[:, used].T
    near -= home.half[:, None]
    near -= guests.half
    # Minus half the squared distance; anagrams, at zero, are never one edit apart.
    at = np.flatnonzero((near >= -1) & (near < 0))
    return at // len(guests.words), at % len(guests.words)


def one_edit_apart(a: Block, i: np.ndarray, b: Block, j: np.ndarray) -> np.ndarray:
    """Whether word ``i[k]`` of ``a`` and word ``j[k]`` of ``b`` differ by exactly one edit."""
    good = np.zeros(len(i), bool)
    same = np.flatnonzero(a.size[i] == b.size[j])
    width = min(a.letters.shape[1], b.letters.shape[1])
    good[same] = (a.letters[i[same], :width] != b.letters[j[same], :width]).sum(1) == 1
    for short, s, long, t in ((a, i, b, j), (b, j, a, i)):
        at = np.flatnonzero(short.size[s] + 1 == long.size[t])
        if not len(at):
            continue
        size = short.size[s[at]]
        width = int(size.max())
        left, right = short.letters[s[at], :width], long.letters[t[at], : width + 1]
        inside = np.arange(width) < size[:, None]
        # Letters equal from the start, and letters equal from the end, one place further on.
        front = np.where(inside, left == right[:, :width], False)
        back = np.where(inside, left == right[:, 1:], True)[:, ::-1]
        ahead = np.append(front, np.zeros((len(at), 1), bool), 1).argmin(1)
        behind = np.append(back, np.zeros((len(at), 1), bool), 1).argmin(1) - (width - size)
        good[at] = ahead + behind >= size
    return good


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Meet each block's words with its visitors; rows come sorted by block, home words first."""
    name, words, counts, home = None, [], [], None
    for batch in batches:
        block = batch.column("block")
        names, at_home, own = block.to_pylist(), batch.column("home").to_numpy(False), batch.column("own").to_numpy(False)
        texts, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
        ends = [k for k in range(1, len(names)) if names[k] != names[k - 1] or at_home[k] != at_home[k - 1]]
        for start, end in zip([0, *ends], [*ends, len(names)]):
            if names[start] != name:
                name, words, counts, home = names[start], [], [], None
            if at_home[start]:
                words += texts[start:end]
                counts.append(n[start:end])
                continue
            if home is None:
                home = Block(words, np.concatenate(counts))
            for first in range(start, end, VISITORS):
                last = min(first + VISITORS, end)
                guests = Block(texts[first:last], n[first:last])
                i, j = close_pairs(home, guests)
                sure = one_edit_apart(home, i, guests, j)
                i, j = i[sure].tolist(), j[sure].tolist()
                # Words of one block meet twice, once as visitors of each other.
                pairs = [(a, b) for a, b in zip(i, j) if not own[first + b] or home.words[a] < guests.words[b]]
                a, b = ([home.words[x] for x, _ in pairs], [guests.words[y] for _, y in pairs])
                na, nb = home.n[[x for x, _ in pairs]], guests.n[[y for _, y in pairs]]
                yield pa.RecordBatch.from_arrays([pa.array(a + b, pa.string()), pa.array(b + a, pa.string()), pa.array(np.append(nb, na), pa.int64())], ["word", "near", "near_n"])


def near_words(words: DataFrame, home_words: int = HOME_WORDS) -> DataFrame:
    """``(word, near, near_n)`` for all two words of ``words (word, n)`` that are one edit apart, both ways round."""
    visits = _visits(words, home_words).repartition("block").sortWithinPartitions("block", F.desc("home"))
    return visits.mapInArrow(_compare, PAIR)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``(word, form)`` links to their last word; each round doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while roots.where("moved").limit(1).count():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, least_count: int = 5, times: int = 5, home_words: int = HOME_WORDS) -> DataFrame:
    """Link each word of ``words (word, n)`` to the much more frequent word it probably misspells.

    Gives one row per word with ``n`` of ``least_count`` or more: ``word``, ``n``, ``n_near`` (words
    one edit away), ``form`` (the most frequent of these, the first in code-point order on a tie, if
    it occurs ``times`` times as often as the word, else null), ``form_n`` and ``root``, the last word
    that forms lead to, which is the word itself if it has none.  Words hold letters of ``LETTERS``
    and occur once in ``words``; null words take no part.
    """
    words = materialize(words.where((F.col("n") >= least_count) & F.col("word").isNotNull()).select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(words, home_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("sure", -F.col("best.minus_n") >= times * F.col("n"))
    form = lambda value: F.when(F.col("sure"), value)
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form(F.col("best.near")).alias("form"), form(-F.col("best.minus_n")).alias("form_n")), "spelling-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

