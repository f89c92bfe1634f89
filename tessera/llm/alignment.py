"""Alignment of two tokenizers' tokens over the same bytes, by merge-path partitioning.

Both token sequences of a text are lists of byte offsets where tokens end.  Merging the two
lists shows which tokens overlap and where both sequences end a token at the same byte; these
places cut the text into groups of corresponding tokens.  Merging is split into pieces of equal
work, whatever the lengths of the texts: a binary search along each diagonal of the merge
finds where a piece begins in either list.  All pieces then advance together, one token at a
time, each numbering its groups from zero, and the groups that pieces have cut are stitched by
adding up how many were closed before.

Two tokens that end together are linked.  One's bytes then end with the other's, so there are
no more different links than the vocabularies' tokens have bytes, and the table of their
counts has a fixed size however large the corpus is.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import WORDS, byte_letters
from tessera.llm.textio import worker_state
from tessera.session import materialize

PIECE_TOKENS = 128
BLOCK_BYTES = 1 << 18
COUNTED_LINKS = 1 << 20
END = np.iinfo(np.int64).max
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


class ByteLevelTokens:
    """Encodes with the vocabulary of a byte-level tokenizer file; special tokens in texts are plain text."""

    def __init__(self, spec: str) -> None:
        model = json.loads(spec)["model"]
        letters = byte_letters()
        single = [t for t in model["vocab"] if len(t) == 1 and t in letters]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ranked = list(dict.fromkeys(single + ["".join(p) for p in pairs]))
        raw = [bytes(letters[c] for c in t) for t in ranked]
        self.ids = np.array([model["vocab"][t] for t in ranked])
        self.strings = [b""] * (int(self.ids.max()) + 1)
        for i, token in zip(self.ids.tolist(), raw):
            self.strings[i] = token
        self.coder = tiktoken.Encoding("tokens", pat_str=WORDS.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"), mergeable_ranks={t: r for r, t in enumerate(raw)}, special_tokens={})

    def encode(self, text: str, raw: bytes) -> np.ndarray | None:
        """Ids of ``text`` after a blank, or none if their bytes are not ``raw``."""
        ranks = self.coder.encode_ordinary(" " + text)
        return self.ids[np.array(ranks, np.int64)] if self.coder.decode_bytes(ranks) == raw else None


class PieceTokens:
    """Encodes with a sentence-piece model, which puts a blank before each text."""

    def __init__(self, model: bytes) -> None:
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.coder.id_to_piece(i) for i in range(self.coder.get_piece_size())]
        self.strings = [bytes([int(p[1:-1], 16)]) if self.coder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, text: str, raw: bytes) -> np.ndarray | None:
        ids = self.coder.encode(text, num_threads=1)
        return np.array(ids, np.int64) if b"".join(map(self.strings.__getitem__, ids)) == raw else None


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group numbers of the tokens that end at ``a`` and ``b``, and the numbers of the tokens that end together.

    Both lists rise and have the same last value.
    """
    starts = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(starts - len(b), 0), np.minimum(starts, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # Of equal ends, that of ``a`` comes first.
        ahead = a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(starts - middle - 1, 0)]
        low, high = np.where(open_ & ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    i, j = low.copy(), starts - low
    first_a, first_b = i.copy(), j.copy()
    after_a, after_b = np.append(a, np.full(piece + 1, END)), np.append(b, np.full(piece + 1, END))
    group_a, group_b = np.zeros(len(after_a), np.int64), np.zeros(len(after_b), np.int64)
    partner = np.full(len(after_b), -1)
    closed = np.zeros(len(starts), np.int64)
    for _ in range(piece):
        end = after_b[j]
        from_a = after_a[i] <= end
        from_b = ~from_a
        group_a[i[from_a]] = closed[from_a]
        group_b[j[from_b]] = closed[from_b]
        both = from_b & (after_a[i - 1] == end)
        partner[j[both]] = i[both] - 1
        closed += both
        i += from_a
        j += from_b
    before = np.cumsum(closed) - closed
    group_a = group_a[: len(a)] + np.repeat(before, np.diff(np.append(first_a, len(a))))
    group_b = group_b[: len(b)] + np.repeat(before, np.diff(np.append(first_b, len(b))))
    ends_b = np.flatnonzero(partner[: len(b)] >= 0)
    return group_a, group_b, partner[ends_b], ends_b


class Aligner:
    """Aligns texts in blocks; ``marks`` holds each token's id as written at and before the end of a group."""

    def __init__(self, spec: str, model: bytes) -> None:
        self.a, self.b = ByteLevelTokens(spec), PieceTokens(model)
        self.size_a, self.size_b = (np.fromiter(map(len, t.strings), np.int64, len(t.strings)) for t in (self.a, self.b))
        self.marks = [f"{i}{m}" for i in range(len(self.size_a)) for m in ",|"] + [f"{i}{m}" for i in range(len(self.size_b)) for m in ",;"]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Both sequences of ids, or none where either doesn't give back the text's bytes."""
        if not text:
            return None
        raw = b" " + text.encode()
        a, b = self.a.encode(text, raw), self.b.encode(text, raw)
        return None if a is None or b is None else (a, b)

    def align(self, coded: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """For each pair of sequences: tokens of either, groups, the groups as text, and the links as packed id pairs."""
        a, b = (np.concatenate(ids) for ids in zip(*coded))
        group_a, group_b, last_a, last_b = merge_ends(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]))
        # Written by group: first the tokens of ``a``, then those of ``b``.
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = 2 * a
        written[np.arange(len(b)) + (last_a + 1)[group_b]] = 2 * (len(self.size_a) + b)
        written[last_a + np.append(0, last_b[:-1] + 1)] += 1
        written[last_b + last_a + 1] += 1
        links = pack_pairs(a[last_a], b[last_b], len(self.size_b))
        at_a = at_b = at = 0
        for one, two in coded:
            n_a, n_b = len(one), len(two)
            groups = int(np.searchsorted(last_a, at_a + n_a)) - at
            text = "".join(map(self.marks.__getitem__, written[at_a + at_b : at_a + at_b + n_a + n_b].tolist()))[:-1]
            yield n_a, n_b, groups, text, links[at : at + groups].tobytes()
            at_a, at_b, at = at_a + n_a, at_b + n_b, at + groups


def pack_pairs(a: np.ndarray, b: np.ndarray, size_b: int) -> np.ndarray:
    return (a * size_b + b).astype("<i8")


def _aligned(documents: DataFrame, spec: str, model: bytes, with_groups: bool) -> DataFrame:
    name = "aligner_" + hashlib.sha256(spec.encode() + model).hexdigest()
    names = [f.split()[0] for f in ALIGNED.split(", ")] + ["groups"] * with_groups

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_state(name, lambda: Aligner(spec, model))

        def rows_of(ids: list, coded: list) -> pa.RecordBatch:
            whole = iter(aligner.align([c for c in coded if c]) if any(coded) else ())
            rows = []
            for doc_id, pair in zip(ids, coded):
                n_a, n_b, groups, text, links = next(whole) if pair else (0, 0, 0, "", b"")
                digest = hashlib.sha256(text.encode()).hexdigest() if pair else ""
                rows.append((doc_id, n_a, n_b, groups, digest, links, text)[: len(names)])
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            ids, coded, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                ids.append(doc_id)
                coded.append(aligner.encode(text))
                held += len(text or "")
                if held >= BLOCK_BYTES:
                    yield rows_of(ids, coded)
                    ids, coded, held = [], [], 0
            if ids:
                yield rows_of(ids, coded)

    return documents.mapInArrow(align, ALIGNED + ", groups string" * with_groups)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n)``: how often each packed id pair is linked in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, held = [], 0

        def counted() -> tuple[np.ndarray, np.ndarray]:
            # What is held on to are different pairs, whose number the vocabularies bound.
            new, times = np.unique(np.concatenate([*waiting, pairs[:0]]), return_counts=True)
            both, at = np.unique(np.append(pairs, new), return_inverse=True)
            return both, np.bincount(at, np.append(n, times), len(both)).astype(np.int64)

        for batch in batches:
            for links in batch.column(0):
                waiting.append(np.frombuffer(links.as_buffer(), "<i8"))
                held += len(waiting[-1])
                if held >= COUNTED_LINKS:
                    pairs, n = counted()
                    waiting, held = [], 0
        pairs, n = counted()
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(documents: DataFrame, byte_level_spec: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text", with_groups: bool = False) -> DataFrame:
    """Align each text's byte-level tokens (A) with its sentence-piece tokens (B), one row per document.

    ``byte_level_spec`` is the content of a byte-level tokenizer file, ``piece_model`` that of a
    sentence-piece model.  Gives ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links counted at least as often in the corpus as any other of their B id), ``count_sum`` (the
    corpus counts of all links added up) and ``groups_sha256``, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``; ``with_groups`` adds that text as ``groups``.  Null and empty texts, and
    those that either tokenizer changes, have no tokens: zeros, and empty strings.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    aligned = materialize(_aligned(rows, byte_level_spec, piece_model, with_groups), "aligned-tokens")
    # One row per different link; see above for why their number is bounded.
    counted = link_counts(aligned).orderBy("pair").toArrow()
    pairs, n = counted["pair"].to_numpy(), counted["n"].to_numpy()
    size_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    most = np.zeros(size_b, np.int64)
    np.maximum.at(most, pairs % size_b, n)
    best = n == most[pairs % size_b]

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def weigh(column: pa.Array) -> pa.Array:
        rows = []
        for links in column:
            at = np.searchsorted(pairs, np.frombuffer(links.as_buffer(), "<i8"))
            rows.append((len(at), int(best[at].sum()), int(n[at].sum())))
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3, ["n_links", "n_best", "count_sum"])

    weighed = aligned.withColumn("w", weigh("links"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "w.*", "groups_sha256", *["groups"] * with_groups)
