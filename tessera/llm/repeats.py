"""Removal of long passages that occur more than once, by suffix arrays over shards.

A passage is a string of ``length`` bytes that starts at two places or more; every byte
that such a string covers goes.  The work is cut so that no task sees the whole corpus:

1. Each window of ``length`` bytes is owned by its anchor, the stretch of 32 bytes with the
   smallest hash inside it.  Equal windows have equal anchors, so an anchor that occurs once
   owns no repeated window, and most text is done with.
2. Neighbouring windows with the same anchor form a span.  Spans that are equal as a whole
   are counted; all windows of those that occur twice are repeated.
3. The remaining different spans of one anchor go to one shard.  There a suffix array
   (Larsson and Sadakane's refinement) and common prefixes (Kasai's order) show which
   windows are equal.
4. An anchor with very many different spans is dealt over several shards.  Each hands one
   window of every kind to tasks that own a share of the window digests, sort them and
   compare neighbours, so equal windows of different shards meet.

Texts are named by two 64-bit hashes.  What is removed depends on a text's bytes and the
corpus alone, so equal texts can share a name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textio import as_bytes
from tessera.session import materialize

GRAM = 32
PIECE_BITS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)
SPAN = "anchor long, span long, k1 long, k2 long, first long, n_windows int"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    return (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def _anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor hash, first window, number of windows)`` of a text's spans, in order."""
    size = len(text)
    padded = np.frombuffer(text + bytes(8), np.uint8)
    grams = np.zeros(size, np.uint64)
    for i in range(8):
        grams |= padded[i : size + i].astype(np.uint64) << np.uint64(8 * i)
    # Hashes of 8, 16 and 32 bytes, each from two of the half length.
    for half in (8, 16):
        grams = _mixed(grams[:-half]) + grams[half:]
    grams = _mixed(grams)[: size - GRAM + 1]
    # The place in the low bits makes the leftmost of equal anchors the smallest.
    low = np.uint64((1 << PIECE_BITS) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width, reach = length - GRAM + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    place = (least & low).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return grams[place[first]], first, np.diff(np.append(first, len(place)))


def text_spans(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The spans of a text of any size, piece by piece; pieces overlap so that each window is in one."""
    step = (1 << PIECE_BITS) - length
    for start in range(0, len(text) - length + 1, step):
        anchor, first, n = _anchors(text[start : start + step + length - 1], length)
        yield anchor, first + start, n


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``data``, ordered by their first ``depth`` bytes or more.

    Starts from the order of the first eight bytes.  Each round doubles the compared length by
    sorting the groups that are still tied by the rank of the suffix that far on.  The end of the
    data comes before every byte, zero included.
    """
    size = len(data)
    padded = np.append(data, np.zeros(8, np.uint8))
    key = np.zeros(size, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i : size + i]
    # Of equal keys the shortest suffix comes first; one that ends inside its key equals no other.
    order = size - 1 - np.argsort(key[::-1], kind="stable")
    key = key[order]
    head = np.append(True, (key[1:] != key[:-1]) | (order[:-1] > size - 8))[:size]
    rank = np.zeros(size + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(size), 0)) + 1
    compared = 8
    while compared < depth:
        tied = np.flatnonzero(~head | ~np.append(head[1:], True))
        if not len(tied):
            break
        own = order[tied]
        key = rank[own] << 32 | rank[np.minimum(own + compared, size)]
        by_key = np.argsort(key, kind="stable")
        own, key = own[by_key], key[by_key]
        order[tied] = own
        new = np.append(True, key[1:] != key[:-1])
        head[tied] = new
        rank[own] = np.maximum.accumulate(np.where(new, tied, 0)) + 1
        compared *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, lanes: int = 8192) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, counted up to ``most``.

    ``order`` has to be complete: an order by the first ``most`` bytes alone is not enough.
    Suffixes are visited in text order, where the shared length drops by one at most from one
    to the next, so only new bytes are compared.  Many stretches of the text advance together.
    """
    size = len(data)
    shared = np.zeros(size, np.int64)
    if size < 2:
        return shared
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    padded = np.append(data.astype(np.int16), [-1])
    stretch = -(-size // min(lanes, size))
    at = np.arange(0, size, stretch)
    known = np.zeros(len(at), np.int64)
    for _ in range(stretch):
        other = before[at]
        known = np.where(other >= 0, np.maximum(known - 1, 0), 0)
        open_ = np.flatnonzero((other >= 0) & (known < most))
        while len(open_):
            one, two = at[open_] + known[open_], other[open_] + known[open_]
            # The end of the data differs from every byte, itself included.
            same = (padded[np.minimum(one, size)] == padded[np.minimum(two, size)]) & (np.maximum(one, two) < size)
            open_ = open_[same]
            known[open_] += 1
            open_ = open_[known[open_] < most]
        shared[at] = known
        at = at + 1
        inside = at < size
        at, known = at[inside], known[inside]
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    out = np.zeros(size, np.int64)
    out[place] = shared
    return out


def equal_windows(parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare all windows of ``length`` bytes inside ``parts``.

    Returns ``(place, kind, number of equal windows)`` of each window, where places count
    through the joined parts and equal windows have the same kind.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    order = suffix_array(data, len(data))
    kind = np.cumsum(common_prefixes(data, order, length) < length)
    whole = left[order] >= length
    place, kind = order[whole], kind[whole]
    _, kind, count = np.unique(kind, return_inverse=True, return_counts=True)
    return place, kind, count[kind]


def _runs(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each stretch of consecutive integers in ascending ``place``."""
    cut = np.flatnonzero(np.diff(place) != 1)
    return place[np.append(0, cut + 1)], place[np.append(cut, len(place) - 1)]


def _spans(texts: DataFrame, length: int, only_anchors: bool = False) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k1, k2, text in zip(batch.column("k1").to_pylist(), batch.column("k2").to_pylist(), as_bytes(batch.column("text"))):
                for anchor, first, n in text_spans(text or b"", length):
                    anchor = anchor.view(np.int64)
                    if only_anchors:
                        seen, times = np.unique(anchor, return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(times)], ["anchor", "n"])
                        continue
                    ends = first + n - 1 + length
                    digest = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), ends.tolist())], np.uint64).view(np.int64)
                    size = len(first)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(digest), pa.array(np.full(size, k1)), pa.array(np.full(size, k2)), pa.array(first), pa.array(n.astype(np.int32))], ["anchor", "span", "k1", "k2", "first", "n_windows"])

    return texts.select("k1", "k2", "text").mapInArrow(_joined(find), "anchor long, n long" if only_anchors else SPAN)


def _joined(function, rows: int = 50_000):
    """Join the many small batches that ``function`` yields into larger ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in function(batches):
            held.append(batch)
            size += len(batch)
            if size >= rows:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
        if size:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    return run


def repeated_ranges(texts: DataFrame, length: int = 200, shard_bytes: int = 1 << 20) -> DataFrame:
    """Byte ranges ``(k1, k2, start, end)`` of ``texts (k1, k2, text)`` that repeated strings cover.

    Ranges of a text may overlap.
    """
    counted = _spans(texts, length, only_anchors=True).groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    spans = materialize(_spans(texts, length).join(counted, "anchor"), "repeated-anchors")
    kinds = spans.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.min(F.struct("k1", "k2", "first", "n_windows")).alias("at"))
    kinds = materialize(kinds.select("anchor", "span", "n", "at.*"), "span-kinds")
    repeated = spans.join(kinds.where("n > 1").select("anchor", "span"), ["anchor", "span"])
    ranges = repeated.select("k1", "k2", F.col("first").alias("start"), (F.col("first") + F.col("n_windows") - 1 + length).alias("end"))

    # Only anchors with different spans need their bytes compared.
    variety = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    total = kinds.join(variety, "anchor").agg(F.sum(F.col("n_windows") + length)).first()[0] or 0
    shards, most = -(-total // shard_bytes) or 1, max(2, shard_bytes // (2 * length))
    deals = F.ceil(F.col("kinds") / most)
    compared = kinds.join(variety, "anchor").select(
        "k1",
        "k2",
        F.struct(
            F.when(deals == 1, F.pmod("anchor", F.lit(shards))).otherwise(F.xxhash64("anchor", F.pmod("span", deals))).alias("shard"),
            (deals > 1).alias("dealt"),
            "first",
            "n_windows",
        ).alias("part"),
    )
    wanted = compared.groupBy("k1", "k2").agg(F.collect_list("part").alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = None
        for batch in batches:
            for k1, k2, text, parts in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2")), as_bytes(batch.column("text")), batch.column("parts").to_pylist()):
                if (k1, k2) == done:
                    continue
                done = (k1, k2)
                rows = [(p["shard"], p["dealt"], k1, k2, p["first"], text[p["first"] : p["first"] + p["n_windows"] - 1 + length]) for p in parts]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["shard", "dealt", "k1", "k2", "first", "bytes"])

    def compare(shard: pa.Table) -> pa.Table:
        parts = shard.column("bytes").to_pylist()
        k1, k2, first, dealt = (shard.column(c).to_numpy() for c in ("k1", "k2", "first", "dealt"))
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        place, kind, count = equal_windows(parts, length)
        owner = np.searchsorted(ends, place, "right")
        start = first[owner] + place - (ends[owner] - np.fromiter(map(len, parts), np.int64, len(parts))[owner])
        local = np.sort(place[count > 1])
        out = []
        if len(local):
            # Windows of neighbouring parts are never consecutive: a part ends with a whole window.
            one, last = _runs(local)
            own = np.searchsorted(ends, one, "right")
            shift = first[own] - ends[own] + np.fromiter(map(len, parts), np.int64, len(parts))[own]
            out.append((k1[own], k2[own], one + shift, last + shift + length, np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)))
        # Of an anchor dealt over shards, one window of each kind looks for equals elsewhere.
        _, one = np.unique(kind, return_index=True)
        one = one[dealt[owner[one]]]
        if len(one):
            data = b"".join(parts)
            digests = np.array([xxhash.xxh3_128_digest(data[p : p + length]) for p in place[one].tolist()]).view(">i8").reshape(-1, 2).astype(np.int64)
            out.append((k1[owner[one]], k2[owner[one]], start[one], start[one] + length, digests[:, 0] | 1, digests[:, 1]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 6
        return pa.table(columns, ["k1", "k2", "start", "end", "d1", "d2"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([*([rest] if rest is not None else []), batch]).combine_chunks()
            d1, d2 = table.column("d1").to_numpy(), table.column("d2").to_numpy()
            open_from = int(np.searchsorted(d1, d1[-1])) if len(d1) and d1[-1] else len(d1)
            yield from _found(table.slice(0, open_from), d1[:open_from], d2[:open_from])
            rest = table.slice(open_from).combine_chunks().to_batches()[0] if open_from < len(d1) else None
        if rest is not None:
            yield from _found(pa.Table.from_batches([rest]), rest.column("d1").to_numpy(), rest.column("d2").to_numpy())

    columns = "k1 long, k2 long, start long, end long, d1 long, d2 long"
    pieces = texts.join(wanted, ["k1", "k2"]).select("k1", "k2", "text", "parts").mapInArrow(_joined(cut, 5000), "shard long, dealt boolean, k1 long, k2 long, first long, bytes binary")
    windows = pieces.groupBy("shard").applyInArrow(compare, columns)
    salted = F.when(F.col("d1") == 0, F.xxhash64("k1", "start")).otherwise(F.col("d1"))
    merged = windows.withColumn("to", salted).repartition("to").sortWithinPartitions("d1", "d2").drop("to").mapInArrow(merge, "k1 long, k2 long, start long, end long")
    return ranges.union(merged)


def _found(table: pa.Table, d1: np.ndarray, d2: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows already settled in a shard (digest 0), and windows whose digest another shard also sent."""
    if not len(d1):
        return
    order = np.rec.fromarrays([d1, d2])
    equal = np.append(order[1:] == order[:-1], False)
    twice = equal | np.append(False, equal[:-1])
    yield from table.select(["k1", "k2", "start", "end"]).filter(pa.array(twice | (d1 == 0))).to_batches()


def _kept(text: bytes, ranges: list[dict] | None) -> tuple[bytes, int, int]:
    """The text without ``ranges``, the number of bytes removed, and of stretches."""
    if not ranges:
        return text, 0, 0
    spans = sorted((r["start"], r["end"]) for r in ranges)
    parts, at, n = [], 0, 0
    end = -1
    for start, stop in spans:
        if start > end:
            parts.append(text[max(end, 0) : start])
            n += 1
        end = max(end, stop)
    parts.append(text[end:])
    kept = b"".join(parts)
    return kept, len(text) - len(kept), n


def _marked(documents: DataFrame, text_col: str, length: int, shard_bytes: int, as_text: bool = False) -> DataFrame:
    """``(row, repeats)``: each document whole, beside what :func:`remove_repeats` tells about it.

    With ``as_text`` the kept bytes come as text, without the characters that a cut has split.
    """
    raw = F.coalesce(F.col(text_col), F.lit(""))
    keyed = documents.select(F.struct("*").alias("row"), raw.alias("text"), F.xxhash64(raw).alias("k1"), F.xxhash64(F.lit(1), raw).alias("k2"))
    texts = keyed.select("k1", "k2", "text").where(F.octet_length("text") >= length)
    found = repeated_ranges(texts, length, shard_bytes).groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    @F.arrow_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def strip(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = [(*_kept(t, r), len(t)) for t, r in zip(as_bytes(texts), ranges.to_pylist())]
        kept, removed, spans, size = zip(*rows) if rows else ((), (), (), ())
        kept = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
        return pa.StructArray.from_arrays([kept, pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_bytes", "n_removed", "n_spans"])

    return keyed.join(found, ["k1", "k2"], "left").select("row", strip("text", "ranges").alias("repeats"))


def remove_repeats(documents: DataFrame, text_col: str = "text", length: int = 200, shard_bytes: int = 1 << 20) -> DataFrame:
    """Add a struct ``repeats`` to every row: ``kept`` (binary), ``n_bytes``, ``n_removed``, ``n_spans``.

    ``kept`` holds the bytes of the text that no string of ``length`` bytes covers that also
    starts elsewhere in the corpus, in the same text or in a copy of it.  ``n_spans`` counts the
    maximal removed stretches.  Null texts count as empty; texts shorter than ``length`` stay.
    A column that is named ``repeats`` already is replaced.
    """
    others = [F.col("row")[name].alias(name) for name in documents.columns if name != "repeats"]
    return _marked(documents, text_col, length, shard_bytes).select(*others, "repeats")


def cut_repeats(documents: DataFrame, text_col: str = "text", length: int = 200, shard_bytes: int = 1 << 20) -> DataFrame:
    """``documents`` with repeated strings of ``length`` bytes cut out of their texts.

    A document that this leaves without text is dropped; texts without repeats, null and empty
    ones among them, stay as they are.  All other columns are kept, whatever their names.
    """
    marked = _marked(documents, text_col, length, shard_bytes, as_text=True).where("repeats.n_removed = 0 or repeats.kept <> ''")
    cut = F.when(F.col("repeats.n_removed") > 0, F.col("repeats.kept")).otherwise(F.col("row")[text_col])
    return marked.select(*[(cut if name == text_col else F.col("row")[name]).alias(name) for name in documents.columns])
