"""Column helpers for paths, names and text.

All helpers build native Spark expressions, so they run inside whole-stage code
generation; none of them is a user-defined function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one literal backslash when used as a Java regular expression.
_BACKSLASH_RE = r"\\"

# A decimal number with optional sign, point and exponent, as instruments export it.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: str | Column, sep: str = "\\") -> Column:
    """Text after the last ``sep``; the whole text when there is none."""
    return F.substring_index(_col(path), sep, -1)


def folder_of(path: str | Column, sep: str = "\\", none_value: str | None = None) -> Column:
    """Text before the last ``sep``; ``none_value`` (default null) when there is none."""
    p = _col(path)
    head = F.substring(p, F.lit(1), F.length(p) - F.length(base_name(p, sep)) - 1)
    return F.when(F.instr(p, sep) > 0, head).otherwise(F.lit(none_value))


def path_segment(path: str | Column, index: int, sep_regex: str = _BACKSLASH_RE) -> Column:
    """Zero-based ``index``-th segment of a path split at every separator; null past the end."""
    return F.get(F.split(_col(path), sep_regex), index)


def machine_of(path: str | Column) -> Column:
    """The machine name: the third backslash-separated segment of an export path."""
    return path_segment(path, 2)


def split_pieces(text: str | Column, sep_regex: str, pieces: int) -> Column:
    """Split at the first ``pieces - 1`` separators; the last piece keeps the remainder."""
    return F.split(_col(text), sep_regex, pieces)


def extension_of(name: str | Column) -> Column:
    """Text after the last '.', case kept; null when the name has no '.'."""
    n = _col(name)
    return F.when(F.instr(n, ".") > 0, F.substring_index(n, ".", -1))


def feature_key(headers: list[str | Column], null_token: str = "None") -> Column:
    """Join header levels with '.', spelling a missing level as ``null_token``.

    ``concat_ws`` alone would skip nulls and let different settings collide.
    """
    return F.concat_ws(".", *[F.coalesce(_col(h), F.lit(null_token)) for h in headers])


def parse_decimal(text: str | Column) -> Column:
    """Read text as a double when it is a plain decimal number, else null.

    Surrounding spaces are removed first.  NaN, infinity, hex and dimension text
    are not numbers.  The regular expression guard keeps the cast from failing
    under ANSI mode and from accepting Java-only spellings such as ``1d``.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def holds_any(text: str | Column, needles: list[str]) -> Column:
    """True when the text contains any of the literal needles; null for null text."""
    t = _col(text)
    cond = None
    for needle in needles:
        c = t.contains(needle)
        cond = c if cond is None else (cond | c)
    return cond


def report_name(entity: str | Column) -> Column:
    """'prediction_' + entity without any '.alg', plus '.csv' unless 'csv' already occurs."""
    stem = F.replace(_col(entity), F.lit(".alg"), F.lit(""))
    return F.concat(
        F.lit("prediction_"),
        stem,
        F.when(stem.contains("csv"), F.lit("")).otherwise(F.lit(".csv")),
    )


def substring_slice(text: str | Column, start: int, stop: int) -> Column:
    """Zero-based, end-exclusive character slice, like ``s[start:stop]`` for non-negative bounds."""
    return F.substring(_col(text), start + 1, max(stop - start, 0))


def normalize_token(text: str | Column) -> Column:
    """Lower-case and strip surrounding white space (any kind, not only spaces)."""
    return F.lower(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))


def plus_to_space(text: str | Column) -> Column:
    """Trigger payloads encode a space as '+'."""
    return F.replace(_col(text), F.lit("+"), F.lit(" "))


def compact_timestamp(text: str | Column) -> Column:
    """Read a compact archive stamp such as ``20230102_030405_`` (trailing '_' ignored).

    The result has no time zone, so hours that a zone's clock skips stay as written.
    """
    trimmed = F.regexp_replace(_col(text), r"_+\z", "")
    stamp = r"^(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})\z"
    spelled = F.regexp_replace(trimmed, stamp, "$1-$2-$3 $4:$5:$6")
    return F.when(trimmed.rlike(stamp), spelled.try_cast("timestamp_ntz"))


def md5_hex(data: str | Column) -> Column:
    """Lower-case hexadecimal MD5 of UTF-8 text or of bytes."""
    return F.md5(_col(data))
