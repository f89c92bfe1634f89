"""CSV sources: file scans and parsing CSV objects held as bytes in a table.

File scans use Spark's reader with the options delivered business files need:
``escape='"'`` so doubled quotes and quoted trailing backslashes survive, explicit
null tokens, and multi-line records.  Archived objects that arrive as binary
cells are parsed per object in ``mapInArrow``: each object is decoded as a whole
(UTF-8 when every byte is valid, else Latin-1) and split into records, one row each.
A per-object error is recorded instead of failing the run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as missing, in addition to the empty cell.
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "#N/A", "#NA", "<NA>", "None"]

_NULLS = frozenset(NULL_TOKENS + [""])

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


def csv_scan_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Headed CSV (any extension) with inferred column types."""
    return spark.read.options(header=True, inferSchema=True, escape='"', **options).csv(path)


def csv_scan_strings(
    spark: SparkSession,
    path: str,
    null_tokens: list[str] | None = None,
    encoding: str = UTF8,
    multi_line: bool = True,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Headed CSV with every column as text and the given null tokens mapped to null.

    With an empty list of tokens, a quoted empty text is told apart from an absent one.
    """
    reader = spark.read.options(
        header=True, inferSchema=False, escape='"', multiLine=multi_line, encoding=encoding, mode="PERMISSIVE"
    )
    if null_tokens == []:
        # A mark that no cell holds: only cells with nothing between the commas are null.
        reader = reader.option("nullValue", "\0")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    if not tokens:
        return df
    return df.select(
        *[F.when(F.col(f"`{c}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns]
    )


def strip_thousands(col: str, sep: str = ",") -> F.Column:
    """Remove thousands separators from numeric-looking cells only (``"2,256"`` -> ``2256``)."""
    c = F.col(col)
    looks_numeric = c.rlike(r"^[+-]?[0-9]{1,3}(" + sep + r"[0-9]{3})+(\.[0-9]+)?$")
    return F.when(looks_numeric, F.replace(c, F.lit(sep), F.lit(""))).otherwise(c)


def csv_scan_fallback(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """Read CSV files as UTF-8 when a file is wholly valid UTF-8, else as Latin-1.

    The decision is per file: one pass over the raw bytes finds the invalid files,
    then each group is scanned with its own encoding and the two are unioned.
    """
    raw = spark.read.format("binaryFile").load(path)
    flagged = raw.select("path", F.is_valid_utf8(F.col("content").cast("string")).alias("ok")).collect()
    good = [r.path for r in flagged if r.ok]
    bad = [r.path for r in flagged if not r.ok]
    parts = []
    if good:
        parts.append(csv_scan_strings(spark, good, encoding=UTF8, **kwargs))
    if bad:
        parts.append(csv_scan_strings(spark, bad, encoding=LATIN1, **kwargs))
    if not parts:
        return spark.createDataFrame([], T.StructType([]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def detect_encoding(content: bytes) -> str:
    try:
        content.decode("utf-8")
        return UTF8
    except UnicodeDecodeError:
        return LATIN1


# One field: quoted text, where a doubled quote is one quote, with whatever follows it; or plain text.
_FIELD = re.compile(r'"([^"]*(?:""[^"]*)*)(?:"([^,\n]*)|\Z)|([^,\n]*)')


def csv_records(text: str) -> Iterator[list[str]]:
    """Split CSV text into records of fields.

    Records end at CRLF or LF outside quotes; any other character, a lone carriage return
    included, is part of its field.  Fields may have any length.
    """
    at, size, fields = 0, len(text), []
    while at < size or fields:
        match = _FIELD.match(text, at)
        quoted, rest, plain = match.groups()
        at = match.end()
        ends = at >= size or text[at] == "\n"
        tail = (rest or "") if quoted is not None else plain
        if at < size and ends and tail.endswith("\r"):
            tail = tail[:-1]
        fields.append(tail if quoted is None else quoted.replace('""', '"') + tail)
        at += 1
        if ends:
            yield fields
            fields = []


def parse_csv_bytes(content: bytes) -> tuple[str, list[str], list[list[str | None]], str | None]:
    """Decode and parse one headed CSV object.

    Returns ``(encoding, header, records, error)``.  Records of a single blank field are
    skipped; cells equal to a null token become None; short records are padded with None
    and extra fields beyond the header are dropped.  A header that names a column twice is
    an error, since its cells could not be told apart.
    """
    encoding = detect_encoding(content)
    text = content.decode("utf-8" if encoding == UTF8 else "latin-1")
    records = (r for r in csv_records(text.removeprefix("\ufeff")) if len(r) > 1 or r[0].strip())
    header = next(records, [])
    twice = sorted({c for c in header if header.count(c) > 1})
    if twice:
        return encoding, header, [], f"parse error: repeated column {', '.join(twice)}"
    width = len(header)
    rows = [[None if f in _NULLS else f for f in r[:width]] + [None] * (width - len(r)) for r in records]
    return encoding, header, rows, None


PARSED_SCHEMA = (
    "archive_path string, encoding string, header array<string>, rows bigint, error string, "
    "row_no bigint, record array<string>"
)
ROWS_PER_BATCH = 5_000


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = pa.list_(pa.string())
    kinds = [pa.string(), pa.string(), texts, pa.int64(), pa.string(), pa.int64(), texts]
    names = ["archive_path", "encoding", "header", "rows", "error", "row_no", "record"]
    for batch in batches:
        for path, content in zip(batch.column("archive_path").to_pylist(), batch.column("content")):
            encoding, header, records, error = parse_csv_bytes(content.as_py() or b"")
            about = (path, encoding, header, len(records), error)
            numbered = [(*about, n, record) for n, record in enumerate([None, *records])]
            for start in range(0, len(numbered), ROWS_PER_BATCH):
                rows = numbered[start : start + ROWS_PER_BATCH]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def parse_csv_objects(objects: DataFrame) -> DataFrame:
    """Parse ``(archive_path, content)`` rows into one row per record, numbered from 1.

    Row 0 stands for the object itself, so that one without records still has its header,
    number of records and error.
    """
    return objects.select("archive_path", "content").mapInArrow(_parse_batches, PARSED_SCHEMA)


def csv_files(parsed: DataFrame) -> DataFrame:
    """One row per parsed object: ``(archive_path, encoding, header, rows, error)``."""
    return parsed.where("row_no = 0").select("archive_path", "encoding", "header", "rows", "error")


def csv_cells(parsed: DataFrame) -> DataFrame:
    """One row per data record and header column: ``(archive_path, row_no, column_name, value)``."""
    cells = parsed.where("row_no > 0").select("archive_path", "row_no", "record", F.posexplode("header").alias("j", "column_name"))
    return cells.select("archive_path", "row_no", "column_name", F.get(F.col("record"), F.col("j")).alias("value"))
