"""Exact de-duplication by a content sort.

Texts are range-partitioned by their content, between splitters that Spark samples, and sorted
within each partition on disk where memory does not suffice.  Equal texts then stand side by
side, and comparing each whole text with the one before it finds the groups in one pass.

The order is that of a text's first ``PREFIX`` characters, then of its digest, then of the
document id: splitters so stay small however long texts are, and a text that a large part of
all documents share is spread over many partitions.  Groups that reach the edge of a partition
are put together from one row per partition; all others are complete where they were found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

PREFIX = 64
RUN = "part int, at_edge boolean, last boolean, doc_id long, text_sha256 string, size long, keep long"


def _rows(part: int, at_edge: bool, last: np.ndarray, ids: pa.Array, digests: pa.Array, size: np.ndarray, keep: pa.Array) -> pa.RecordBatch:
    n = len(ids)
    columns = [pa.repeat(pa.scalar(part, pa.int32()), n), pa.repeat(at_edge, n), pa.array(last), ids, digests, pa.array(size, pa.int64()), keep]
    return pa.RecordBatch.from_arrays(columns, ["part", "at_edge", "last", "doc_id", "text_sha256", "size", "keep"])


class _OpenRun:
    """The group that a batch ends with, which may go on in the next.  Only ids are held of its rows."""

    def __init__(self, text: str, digest: str) -> None:
        self.text, self.digest, self.ids = text, digest, []

    def add(self, ids: pa.Array) -> None:
        # A copy, since a slice would hold the whole batch with its texts.
        self.ids.append(ids.take(pa.array(np.arange(len(ids)))))

    def rows(self, part: int, at_edge: bool) -> Iterator[pa.RecordBatch]:
        size, keep = sum(map(len, self.ids)), self.ids[-1][-1]
        for number, ids in enumerate(self.ids, 1):
            n = len(ids)
            last = (np.arange(1, n + 1) == n) & (number == len(self.ids))
            yield _rows(part, at_edge, last, ids, pa.repeat(self.digest, n), np.full(n, size), pa.repeat(keep, n))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal texts in one sorted partition; its first and last group may go on in others."""
    part, run, first = TaskContext.get().partitionId(), None, True
    for batch in batches:
        if not len(batch):
            continue
        texts, digests, ids = (batch.column(name) for name in ("text", "text_sha256", "doc_id"))
        new = np.append(run is None or run.text != texts[0].as_py(), pc.not_equal(texts[1:], texts[:-1]).to_numpy(False))
        starts = np.flatnonzero(new)
        if run is not None:
            head = int(starts[0]) if len(starts) else len(ids)
            if head:
                run.add(ids[:head])
        for start, end in zip(starts[:1].tolist(), starts[1:2].tolist()):
            # The first group that begins here ends here too.  It may be the partition's first.
            if run is not None:
                yield from run.rows(part, first)
                first = False
            run = _OpenRun(texts[start].as_py(), digests[start].as_py())
            run.add(ids[start:end])
        if len(starts) > 2:
            a, b = starts[1:-1], starts[2:]
            rows, size = slice(int(a[0]), int(b[-1])), b - a
            last = np.zeros(len(ids), bool)
            last[b - 1] = True
            yield _rows(part, False, last[rows], ids[rows], digests[rows], np.repeat(size, size), ids.take(pa.array(np.repeat(b - 1, size))))
        if len(starts):
            if run is not None:
                yield from run.rows(part, first)
                first = False
            start = int(starts[-1])
            run = _OpenRun(texts[start].as_py(), digests[start].as_py())
            run.add(ids[start:])
    if run is not None:
        yield from run.rows(part, True)


def exact_duplicates(documents: DataFrame, normalise: Callable[[Column], Column] = lambda text: text, keep_largest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Documents whose texts are equal after ``normalise`` form a group; a null text counts as an
    empty one.  The row with the smallest id stays, or with ``keep_largest`` that with the largest;
    of rows repeated with the same id, one stays.  A null id stays only where a group has no other.
    ``text_sha256`` is the lower-case hex digest of the normalised text in UTF-8.
    """
    text = F.coalesce(normalise(F.col(text_col)), F.lit(""))
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    by_id = F.asc_nulls_first("doc_id") if keep_largest else F.desc_nulls_first("doc_id")
    order = [F.substring("text", 1, PREFIX), F.col("text_sha256"), by_id]
    runs = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_runs, RUN), "equal-texts")
    edges = runs.where("at_edge and last").groupBy("text_sha256").agg(F.sum("size").alias("group_size"), F.max_by("keep", "part").alias("keep_id"), F.max("part").alias("end"))
    whole = runs.where("not at_edge").select("doc_id", F.col("keep").alias("keep_id"), F.col("size").alias("group_size"), F.col("last").alias("kept"), "text_sha256")
    split = runs.where("at_edge").join(edges, "text_sha256")
    return whole.unionByName(split.select("doc_id", "keep_id", "group_size", (F.col("last") & (F.col("part") == F.col("end"))).alias("kept"), "text_sha256"))


def drop_exact_duplicates(documents: DataFrame, normalise: Callable[[Column], Column] = lambda text: text, keep_largest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without the rows that :func:`exact_duplicates` drops; ids must be unique and not null."""
    gone = exact_duplicates(documents, normalise, keep_largest, id_col, text_col).where("not kept").select(F.col("doc_id").alias(id_col))
    return documents.join(gone, id_col, "left_anti")
