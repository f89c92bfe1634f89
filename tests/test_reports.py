"""Report files come back as they were written, whatever their names hold."""

from __future__ import annotations

import os

import pytest

from tessera.functions.text import report_name
from tessera.sources.csv import csv_scan_strings
from tessera.sources.files import csv_sink

NAMES = ["a", "a.alg", "A", "a/b", "50%", "50%25", "x=1,y", 'say "hi"', "two\nlines\r\n", " spaces ", "", ".hidden", "_hidden", "é+ü", "a+b:c", "..", "%", "csv_only"]


def _report(spark, entities, features=("f, 1", ' "g"\n')):
    rows = [(e, f, 1.5e-7 if i else None, "found" if i else "Not found", -1.0 if i else None, 2.0) for e in entities for i, f in enumerate(features)]
    frame = spark.createDataFrame(rows, "entity string, FeatureName_io string, prediction double, status string, lower_limit double, upper_limit double")
    return frame.withColumn("report_name", report_name("entity"))


def test_exported_text_keeps_spaces_and_empty_texts(spark, tmp_path):
    rows = [(" a ", ""), ("", None), (None, '"x"\n y'), ("\tz", " ")]
    csv_sink(spark.createDataFrame(rows, "p string, q string"), str(tmp_path / "csv"))
    assert sorted(map(tuple, csv_scan_strings(spark, str(tmp_path / "csv"), null_tokens=[]).collect()), key=repr) == sorted(rows, key=repr)
