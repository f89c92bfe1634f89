"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Equal fingerprints are one entry.  Entries sorted by Gray rank differ little from their
neighbours, so consecutive ones share many bits.  A node of the index keeps the bits that
all entries below it share; a search adds up a fingerprint's differences from those bits
and leaves out the whole group once there are too many.

The sorted entries are cut into runs, one per task.  The runs' shared bits form a small
directory, by which each entry is sent to the other runs that may hold a partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.graphs import connected_components
from tessera.llm.textio import as_bytes
from tessera.session import materialize

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
HASH_SEED = 42
FAN_OUT = 16
# The directory of runs is held by every task; this bounds it to one megabyte.
MAX_RUNS = 65_536
PAIRS_AT_ONCE = 2_000_000


def fingerprint_of(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text: a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    reach = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    count = len(words) - reach
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        spans = zip(starts[at : min(count, at + (1 << 16))].tolist(), ends[at + reach : at + reach + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed 64-bit integer; null and wordless texts get zero."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t, shingle) for t in as_bytes(texts)], np.uint64).view(np.int64))

    return compute(text)


def _gray_rank(code: Column) -> Column:
    """The place of a code in Gray order, as a signed integer that sorts the same way."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


class GrayIndex:
    """Hierarchy over entries in Gray order; ``shared`` marks the bits of an entry that count."""

    def __init__(self, codes: np.ndarray, shared: np.ndarray | None = None) -> None:
        every = np.full(len(codes), ~np.uint64(0)) if shared is None else shared
        self.levels = [(codes & every, every)]
        while len(self.levels[-1][0]) > FAN_OUT:
            codes, every = self.levels[-1]
            at = np.arange(0, len(codes), FAN_OUT)
            same = np.bitwise_and.reduceat(codes, at) | ~np.bitwise_or.reduceat(codes, at)
            every = np.bitwise_and.reduceat(every, at) & same
            self.levels.append((codes[at] & every, every))

    def near(self, codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs ``(number in codes, entry number)`` that differ in at most ``distance`` shared bits."""
        step = max(1, PAIRS_AT_ONCE // max(1, len(self.levels[0][0])))
        for start in range(0, len(codes), step):
            own = codes[start : start + step]
            top = len(self.levels[-1][0])
            query, node = np.repeat(np.arange(len(own)), top), np.tile(np.arange(top), len(own))
            for depth in range(len(self.levels) - 1, -1, -1):
                pattern, shared = self.levels[depth]
                close = np.bitwise_count((own[query] ^ pattern[node]) & shared[node]) <= distance
                query, node = query[close], node[close]
                if depth:
                    below = len(self.levels[depth - 1][0])
                    node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                    query = np.repeat(query, FAN_OUT)[node < below]
                    node = node[node < below]
            yield query + start, node


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give nodes that the pairs link the same, smallest label."""
    while True:
        one, two = labels[a], labels[b]
        differ = one != two
        if not differ.any():
            return
        a, b, one, two = a[differ], b[differ], one[differ], two[differ]
        np.minimum.at(labels, np.maximum(one, two), np.minimum(one, two))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _links(codes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    apart = labels != np.arange(len(labels))
    return pa.RecordBatch.from_arrays([pa.array(codes[apart].view(np.int64)), pa.array(codes[labels[apart]].view(np.int64))], ["a", "b"])


def fingerprint_links(codes: DataFrame, distance: int = 2, run_rows: int = 65_536) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``distance`` bits apart.

    ``codes`` has one distinct column ``code``.  Not every close pair is listed: within a run,
    each entry is linked to one other of its group, which connects the same entries.

    A run holds about ``run_rows`` entries.  Larger runs take longer to search but get fewer
    visits: an entry visits the runs whose shared bits it nearly has, a number that grows with
    the square of the logarithm of the number of runs.
    """
    ranked = materialize(codes.select("code", _gray_rank(F.col("code")).alias("rank")), "fingerprints")
    runs = min(MAX_RUNS, -(-ranked.count() // run_rows)) or 1
    shares = [i / runs for i in range(1, runs)]
    cuts = np.array(ranked.agg(F.percentile_approx("rank", shares, 10 * runs)).first()[0] if shares else [], np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = np.searchsorted(cuts, batch.column("rank").to_numpy()).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(run)], ["code", "rank", "run"])

    entries = materialize(ranked.mapInArrow(cut, "code long, rank long, run int"), "fingerprint-runs")
    directory = entries.groupBy("run").agg(F.bit_and("code").alias("all"), F.bit_or("code").alias("any")).orderBy("run").toPandas()
    names = directory["run"].to_numpy(np.int32)
    every, some = (directory[c].to_numpy(np.int64).view(np.uint64) for c in ("all", "any"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = GrayIndex(every, every | ~some)
        for batch in batches:
            own = batch.column("code").to_numpy().view(np.uint64)
            home = batch.column("run").to_numpy()
            for query, run in index.near(own, distance):
                # A pair of runs meets once: the earlier one's entries visit the later.
                later = names[run] > home[query]
                yield pa.RecordBatch.from_arrays([pa.array(own[query[later]].view(np.int64)), pa.array(names[run[later]]), pa.array(np.ones(later.sum(), np.int8))], ["code", "run", "guest"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, index, members = None, None, []
        for batch in batches:
            code, home, guest = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("code", "run", "guest"))
            cuts = [0, *(np.flatnonzero((np.diff(home) != 0) | (np.diff(guest) != 0)) + 1), len(code)]
            for i, j in zip(cuts, cuts[1:]):
                if i == j:
                    continue
                own = code[i:j].view(np.uint64)
                if not guest[i]:
                    if run != home[i]:
                        if members:
                            yield _inside(members, distance)
                        run, index, members = home[i], None, []
                    members.append(own)
                    continue
                if index is None:
                    held = np.concatenate(members)
                    index = GrayIndex(held)
                labels = np.arange(len(held) + len(own))
                for query, entry in index.near(own, distance):
                    _merge(labels, query + len(held), entry)
                yield _links(np.concatenate([held, own]), labels)
        if members:
            yield _inside(members, distance)

    guests = entries.select("code", "run").mapInArrow(visit, "code long, run int, guest byte")
    met = entries.select("code", "run", F.lit(0).cast("byte").alias("guest"), "rank").union(guests.select("*", F.lit(0).cast("long")))
    return met.repartition(runs, "run").sortWithinPartitions("run", "guest", "rank").select("code", "run", "guest").mapInArrow(link, "a long, b long")


def _inside(members: list[np.ndarray], distance: int) -> pa.RecordBatch:
    """Links among a run's own entries."""
    held = np.concatenate(members)
    labels = np.arange(len(held))
    for query, entry in GrayIndex(held).near(held, distance):
        _merge(labels, query, entry)
    return _links(held, labels)


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, code, component_id, root)`` for every row: its fingerprint, its group's smallest id and code.

    Documents are in one group if a chain of fingerprints, each at most ``distance`` bits from
    the next, joins them.  Copies share a fingerprint, so a group of any size costs one entry.
    Rows with a null id take part; a group without any id has a null ``component_id``.
    """
    coded = materialize(documents.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("code")), "document-fingerprints")
    first = coded.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(first.select("code"), distance))
    placed = first.join(roots, first["code"] == roots["node"], "left").select("code", "first_id", F.coalesce("root", "code").alias("root"))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return coded.join(placed.join(groups, "root"), "code").select("doc_id", "code", "component_id", "root")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id, with all its columns.

    Of repeated rows with that id one stays.  A group without any id keeps one of its rows.
    """
    groups = materialize(near_duplicate_groups(documents, id_col, text_col, shingle, distance), "near-duplicates")
    uses = groups.groupBy("doc_id").agg(F.count("*").alias("uses"))
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id", "root").agg(F.min("code").alias("code"))
    kept = kept.where("doc_id is not null").join(uses, "doc_id")
    single = kept.where("uses = 1").select(F.col("doc_id").alias(id_col))
    alone = documents.join(single, id_col, "left_semi").select(documents.columns)
    # Ids on several rows, and rows without an id, are told apart by their fingerprints.
    lone = groups.where("component_id is null").groupBy("doc_id", "root").agg(F.min("code").alias("code")).select("doc_id", "code")
    unclear = kept.where("uses > 1").select("doc_id", "code").union(lone)
    rows = documents.where(F.col(id_col).isNull()).unionByName(documents.join(unclear.where("doc_id is not null").select(F.col("doc_id").alias(id_col)), id_col, "left_semi").select(documents.columns))
    marked = rows.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("found"))
    picked = marked.join(unclear, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("found") == F.col("code")), "left_semi")
    return alone.unionByName(picked.dropDuplicates(["id", "found"]).select("row.*"))
