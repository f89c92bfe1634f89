"""Token files compressed by a grammar of frequent pairs, with access to single documents.

A shard's ids are one sequence.  Pairs of neighbouring symbols that occur often become
rules: every occurrence is replaced by a new symbol, and so on until no pair is frequent.
Pairs never reach over the end of a document, so each document is a range of symbols that
can be read alone, and the stored expansion lengths say how many ids a symbol stands for.

A token file is a row of a Parquet table, which any Spark storage can hold:

========== ==================================================================
part, block place of the shard; shards in this order hold the documents in order
n_ids       ids of the shard
doc_ids     ids of the shard's documents
n_symbols   symbols of each document
rules       pairs of symbols as little-endian unsigned 32-bit integers; rule r is symbol base + r
lengths     ids that each rule stands for, as little-endian unsigned 64-bit integers
symbols     the remaining sequence as little-endian unsigned 32-bit integers
base        first symbol that is a rule
========== ==================================================================
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.textio import worker_state

COUNT_BITS = 20
_CLOSED_WORD = regex.compile(r"(\p{L}+)([!-&(-/:-@\[-_{-~]+)")


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence: ``rules[r]`` is the pair that symbol ``base + r`` stands for."""

    base: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    n_symbols: np.ndarray

    def expand(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids of documents ``first`` to ``last`` (not included), without expanding others."""
        ends = np.append(0, np.cumsum(self.n_symbols))
        out = self.symbols[ends[first] : ends[len(self.n_symbols) if last is None else last]]
        while len(nested := np.flatnonzero(out >= self.base)):
            pair = self.rules[out[nested] - self.base]
            wide = np.ones(len(out), np.int64)
            wide[nested] = 2
            place = nested + np.arange(len(nested))
            out = np.repeat(out, wide)
            out[place], out[place + 1] = pair[:, 0], pair[:, 1]
        return out

    def n_ids(self) -> np.ndarray:
        """Ids of each document, from the stored lengths alone."""
        size = np.ones(len(self.symbols), np.int64)
        nested = self.symbols >= self.base
        size[nested] = self.lengths[self.symbols[nested] - self.base]
        ends = np.append(0, np.cumsum(size))
        at = np.append(0, np.cumsum(self.n_symbols))
        return ends[at[1:]] - ends[at[:-1]]


def _frequent_pairs(pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that occur at least ``least`` times, ascending; where they occur, and which pair stands there."""
    # Counting hashes first leaves few pairs to sort; a rare pair may slip in there, never drop out.
    slot = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - COUNT_BITS)).astype(np.int32)
    at = np.flatnonzero((np.bincount(slot, minlength=1 << COUNT_BITS) >= least)[slot])
    codes, counts = np.unique(pairs[at], return_counts=True)
    frequent = codes[counts >= least]
    if not len(frequent):
        return frequent, at[:0], at[:0]
    rule = np.minimum(np.searchsorted(frequent, pairs[at]), len(frequent) - 1)
    found = frequent[rule] == pairs[at]
    return frequent, at[found], rule[found]


def compress(ids: np.ndarray, n_ids: np.ndarray, base: int, least: int = 256) -> Grammar:
    """Build the grammar of documents with ``n_ids`` ids each, all below ``base``.

    Each round turns all pairs that occur ``least`` times or more into rules and replaces
    them from left to right where they overlap.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(n_ids)[n_ids > 0] - 1] = True
    rules, lengths = [np.zeros((0, 2), np.uint32)], np.zeros(0, np.int64)
    made, newest = 0, 0
    while len(symbols) > 1:
        # A round replaces or changes every frequent pair, so later ones count only pairs with a symbol of the last.
        fresh = symbols >= newest
        places = np.flatnonzero((fresh[:-1] | fresh[1:]) & ~last[:-1])
        pairs = symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1]
        frequent, at, rule = _frequent_pairs(pairs, least)
        if not len(frequent):
            break
        at = places[at]
        # In a run of overlapping pairs every other one is replaced.
        begins = np.append(True, np.diff(at) > 1)
        run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
        first = (np.arange(len(at)) - run) % 2 == 0
        at = at[first]
        used, number = np.unique(rule[first], return_inverse=True)
        new = np.stack([frequent[used] >> np.uint64(32), frequent[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        size = np.ones((len(new), 2), np.int64)
        nested = new >= base
        size[nested] = lengths[new[nested] - base]
        rules.append(new)
        lengths = np.append(lengths, size.sum(1))
        symbols[at] = (base + made + number).astype(np.uint32)
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        newest = base + made
        made += len(new)
    n_symbols = np.zeros(len(n_ids), np.int64)
    n_symbols[n_ids > 0] = np.diff(np.append(-1, np.flatnonzero(last)))
    return Grammar(base, np.concatenate(rules), lengths, symbols, n_symbols)


class WordCache:
    """Encodes with a tokenizer of the ``tokenizers`` library that drops white space and marks word ends.

    For such a tokenizer the parts between blanks are independent, so each is encoded once
    and remembered.  ``kept`` bounds how many are.
    """

    def __init__(self, spec: str, kept: int = 1_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        # Lower-case Latin-1 words of letters need no normalising and part only at blanks.
        parsed = json.loads(spec)
        parsed["normalizer"] = None
        parsed["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, parsed["pre_tokenizer"]["pretokenizers"][-1]]}
        self.plain = Tokenizer.from_str(json.dumps(parsed))
        self.base = self.tokenizer.get_vocab_size(with_added_tokens=True)
        suffix = parsed["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(self.base, bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        self.kept = kept
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: set[str]) -> None:
        """Encode parts of texts that may hold any character, each by itself."""
        new = list(parts)
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[part] = np.array(found.ids, "<u4").tobytes()

    def _learn_latin(self, parts: set[str]) -> None:
        """Encode parts of lower-case Latin-1 texts; words of letters as one text, told apart by their ends."""
        # A word and the marks after it are encoded apart; an apostrophe may belong to the word.
        closed = {p: m.groups() for p in parts if not p.isalpha() and (m := _CLOSED_WORD.fullmatch(p))}
        parts = ((parts - closed.keys()) | {p for pair in closed.values() for p in pair}).difference(self.known)
        words = [p for p in parts if p.isalpha()]
        if words:
            ids = np.array(self.plain.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            # A vocabulary without a symbol for some last letter leaves words without an end.
            if len(words) == len(ends):
                data = ids.tobytes()
                self.known.update(zip(words, [data[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]))
        self._learn(parts.difference(self.known))
        for part, (word, marks) in closed.items():
            self.known[part] = self.known[word] + self.known[marks]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; none for null."""
        split, latin, wide = [], set(), set()
        for text in texts:
            text = (text or "").replace("\n", " ")
            try:
                # Without characters beyond Latin-1, changing case early changes nothing else.
                text.encode("latin-1")
                split.append(text.lower().split(" "))
                latin.update(split[-1])
            except UnicodeEncodeError:
                split.append(text.split(" "))
                wide.update(split[-1])
        if len(self.known) > self.kept:
            self.known.clear()
        self._learn_latin(latin.difference(self.known))
        self._learn(wide.difference(self.known))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


FILE_SCHEMA = "part int, block int, n_ids long, doc_ids array<long>, n_symbols array<long>, base long, rules binary, lengths binary, symbols binary"


def write_token_files(documents: DataFrame, path: str, spec: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", block_ids: int = 1 << 20, parts: int | None = None) -> None:
    """Encode every text with the tokenizer file content ``spec`` and write token files in ``doc_id`` order.

    ``end_id`` follows each document; a null text has only that.  A file holds about
    ``block_ids`` ids, or one longer document.  Null ids come first; equal ids are ordered by
    their text.
    """
    spark = documents.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "words_" + hashlib.sha256(spec.encode()).hexdigest()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_state(name, lambda: WordCache(spec))
        base = max(cache.base, end_id + 1)
        block, ids, texts, held, part = 0, [], [], 0, 0
        for batch in batches:
            column = batch.column("text")
            part = batch.column("part")[0].as_py() if len(batch) else part
            for at in range(0, len(batch), 256):
                for doc, found in zip(batch.column("doc_id")[at : at + 256].to_pylist(), cache.encode(column[at : at + 256].to_pylist())):
                    ids.append(doc)
                    texts.append(found + end)
                    held += len(texts[-1]) // 4
                    if held >= block_ids:
                        yield _file(part, block, ids, texts, base)
                        block, ids, texts, held = block + 1, [], [], 0
        if ids:
            yield _file(part, block, ids, texts, base)

    ordered = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("tie")).repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def _file(part: int, block: int, ids: list[int | None], texts: list[bytes], base: int) -> pa.RecordBatch:
    grammar = compress(np.frombuffer(b"".join(texts), "<u4"), np.fromiter(map(len, texts), np.int64, len(texts)) // 4, base)
    row = {"part": part, "block": block, "n_ids": sum(map(len, texts)) // 4, "doc_ids": ids, "n_symbols": grammar.n_symbols, "base": base, "rules": grammar.rules.astype("<u4").tobytes(), "lengths": grammar.lengths.astype("<u8").tobytes(), "symbols": grammar.symbols.astype("<u4").tobytes()}
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def read_grammar(row: dict) -> Grammar:
    """The grammar of one token file, given as a dict of its columns."""
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    return Grammar(row["base"], rules, np.frombuffer(row["lengths"], "<u8").astype(np.int64), np.frombuffer(row["symbols"], "<u4"), np.array(row["n_symbols"], np.int64))


def read_token_files(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row per document of the token files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it.  ``with_ids`` adds ``ids``.
    """
    ids_column = ", ids binary" * with_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "block", "doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
        for batch in batches:
            for number in range(len(batch)):
                row = batch.slice(number, 1).to_pylist()[0]
                grammar = read_grammar(row)
                ids = memoryview(grammar.expand().astype("<u4").tobytes())
                n = grammar.n_ids()
                ends = np.append(0, np.cumsum(n))
                spans = [ids[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                place = [pa.array(np.full(len(n), row[c], np.int32)) for c in ("part", "block")]
                columns = place + [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1]), pa.array(n), pa.array([zlib.crc32(s) for s in spans], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + ([pa.array([bytes(s) for s in spans], pa.binary())] if with_ids else []), names)

    # One row per file, so the running total is over a short list.  Files are decoded where they
    # are read; only the rows of their documents meet the totals.
    before = F.sum("n_ids").over(Window.orderBy("part", "block")) - F.col("n_ids")
    places = files.select("part", "block", before.alias("before"))
    held = files.select("part", "block", "doc_ids", "n_symbols", "base", "rules", "lengths", "symbols")
    found = held.mapInArrow(decode, "part int, block int, doc_id long, start long, n_tokens long, ids_crc32 long" + ids_column)
    return found.join(places, ["part", "block"]).withColumn("start", F.col("start") + F.col("before")).drop("part", "block", "before")
