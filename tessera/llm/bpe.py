"""Byte-level byte-pair encoding and decoding from a tokenizer file.

A word's symbols form a doubly linked list, and a priority queue holds the merges that
neighbouring symbols allow, best rank first.  A merge joins two symbols and queues those
that its new neighbours allow; entries whose symbols have changed meanwhile are skipped
when they come up.  A word of n bytes so takes O(n log n) steps, however long it is.
Decoding concatenates the byte strings of the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.textio import worker_state

# How byte-level vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The regex module counts the separators \x1c to \x1f as white space, Unicode does not.
WORDS = WORDS.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(r"\s+", r"\p{White_Space}+")
ID_BYTES = 4
BLOCK_BYTES = 1 << 20


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class BytePairCodec:
    """Encodes and decodes with the vocabulary of ``spec``, the JSON text of a byte-level tokenizer file.

    Ids are handled as little-endian unsigned 32-bit integers in a byte string.
    ``kept_words`` bounds how many encoded words and word groups are remembered.  They have 32
    characters at most, so the default takes some 40 MB in each worker process.
    """

    def __init__(self, spec: str, kept_words: int = 200_000) -> None:
        parsed = json.loads(spec)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        letters = byte_letters()
        self.byte_ids = {letters[t]: i for t, i in vocab.items() if len(t) == 1 and t in letters}
        # The rank of each pair that merges, and by rank the pair's two ids and the joined id.
        self.ranks: dict[int, int] = {}
        self.pairs: list[tuple[int, int, int]] = []
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks.setdefault(vocab[left] << 32 | vocab[right], rank)
            self.pairs.append((vocab[left], vocab[right], vocab[left + right]))
        added = {t["content"]: t["id"] for t in parsed.get("added_tokens") or []}
        self.added = {t: i.to_bytes(ID_BYTES, "little") for t, i in added.items()}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.strings = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in added}
        self.strings |= {i: t.encode() for t, i in added.items()}
        self.words = regex.compile(WORDS)
        self.kept_words = kept_words
        self.known: dict[str, bytes] = {}

    def merge_word(self, word: bytes) -> list[int]:
        """The ids of one word."""
        ids = [self.byte_ids[b] for b in word]
        size, rank_of, pairs = len(ids), self.ranks.get, self.pairs
        # An entry is the merge's rank above the position of its left symbol.
        queue = [rank << 32 | i for i in range(size - 1) if (rank := rank_of(ids[i] << 32 | ids[i + 1])) is not None]
        heapify(queue)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        while queue:
            entry = heappop(queue)
            i = entry & 0xFFFFFFFF
            left, right, joined = pairs[entry >> 32]
            j = after[i]
            if ids[i] != left or j >= size or ids[j] != right:
                continue
            ids[i], ids[j] = joined, -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := rank_of(joined << 32 | ids[k])) is not None:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(ids[h] << 32 | joined)) is not None:
                heappush(queue, rank << 32 | h)
        return [i for i in ids if i >= 0]

    def _encode_words(self, text: str) -> bytes:
        known, parts = self.known, []
        for word in self.words.findall(text):
            parts.append(known.get(word) or self._keep(word, pack_ids(self.merge_word(word.encode()))))
        return b"".join(parts)

    def _keep(self, text: str, ids: bytes) -> bytes:
        if len(self.known) >= self.kept_words:
            self.known.clear()
        if len(text) <= 32:
            self.known[text] = ids
        return ids

    def _encode_plain(self, text: str) -> bytes:
        # A single blank between other characters always begins a word, so the text can be
        # taken apart there, and most of the parts have been seen before.
        first, *rest = text.split(" ")
        if first[-1:].isspace() or not first:
            return self._encode_words(text)
        known, parts = self.known, [self._encode_words(first)]
        for part in rest:
            chunk = " " + part
            ids = known.get(chunk)
            if ids is None or not part:
                if not part or part[0].isspace() or part[-1].isspace():
                    return self._encode_words(text)
                ids = self._keep(chunk, self._encode_words(chunk))
            parts.append(ids)
        return b"".join(parts)

    def encode(self, text: str | None) -> bytes:
        """All ids of a text; none for null.  Added tokens that stand in the text keep their id."""
        if not text:
            return b""
        if self.added_pattern is None or not any(t in text for t in self.added):
            return self._encode_plain(text)
        return b"".join(self.added.get(part) or self._encode_plain(part) for part in self.added_pattern.split(text) if part)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that form no character become the replacement character."""
        return b"".join(map(self.strings.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def encode_decode(text: Column, spec: str) -> Column:
    """Encode each text with the tokenizer file content ``spec``, then decode its ids.

    Gives a struct: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` (lower-case hex of the
    ids as little-endian 32-bit integers and of the decoded text).  A null text is encoded as
    an empty one.
    """
    name = _codec_name(spec)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def code(texts: pa.Array) -> pa.Array:
        codec = worker_state(name, lambda: BytePairCodec(spec))
        columns = list(zip(*(_digests(codec, codec.encode(text.as_py())) for text in texts))) or [()] * 3
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()))], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return code(text)


def encode_rows(documents: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)`` of every document; see :func:`encode_decode`.

    ``ids`` are little-endian 32-bit integers.  They leave a task in blocks of ``BLOCK_BYTES``,
    so it never holds more than those of one block or one text.
    """
    name = _codec_name(spec)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_state(name, lambda: BytePairCodec(spec))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = codec.encode(text.as_py())
                rows.append((doc_id, *_digests(codec, ids), ids))
                held += len(ids)
                if held >= BLOCK_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    rows = documents.select(F.col(id_col).cast("long"), text_col)
    return rows.mapInArrow(code, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary")


def _codec_name(spec: str) -> str:
    return "codec_" + hashlib.sha256(spec.encode()).hexdigest()


def _digests(codec: BytePairCodec, ids: bytes) -> tuple[int, str, str]:
    return len(ids) // ID_BYTES, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()
