"""Coordinate normalization on rows built here, odd spellings included."""

from __future__ import annotations

from pyspark.sql import functions as F

from pkgtrace.functions.keys import strip_text, with_key


def _keys(spark, rows):
    df = spark.createDataFrame(rows, "ecosystem string, name string, version string")
    return [tuple(r) for r in with_key(df, "ecosystem", "name", "version")
            .select("k_ecosystem", "k_name", "k_version").collect()]


def test_ecosystem_aliases_case_and_padding(spark):
    rows = [("﻿ PyPI\t", "x", "1"), ("python", "x", "1"), ("GEM", "x", "1"), ("ruby", "x", "1"),
            ("Crates", "x", "1"), ("cratesio", "x", "1"), ("npm", "x", "1"), ("Packagist", "x", "1")]
    assert [k[0] for k in _keys(spark, rows)] == [
        "pypi", "pypi", "rubygems", "rubygems", "crates.io", "crates.io", "npm", "packagist"]


def test_names_fold_and_pypi_separators(spark):
    rows = [("pypi", " Foo__Bar.baz ", "1.0"), ("pypi", "foo-bar-baz", "1.0"), ("npm", "a_b", "1"),
            ("npm", "a-b", "1"), ("npm", "Straße", "1"), ("npm", "STRASSE", "1"), ("npm", "Ünicode", "1")]
    keys = _keys(spark, rows)
    assert keys[0] == keys[1] == ("pypi", "foo-bar-baz", "1.0")
    assert keys[2][1] == "a_b" and keys[3][1] == "a-b"
    assert keys[4][1] == keys[5][1] == "strasse"
    assert keys[6][1] == "ünicode"


def test_versions_are_text_and_nulls_are_empty(spark):
    keys = _keys(spark, [("npm", "x", " 01.0 "), ("npm", "x", "1.10"), (None, None, None)])
    assert keys == [("npm", "x", "01.0"), ("npm", "x", "1.10"), ("", "", "")]


def test_normalization_is_idempotent(spark):
    rows = [("﻿PyPI ", "Zope.Interface__X", " 5.0"), ("Gem", "Straße", "1"), ("npm", "@Scope/Pkg", "2")]
    once = _keys(spark, rows)
    assert _keys(spark, once) == once


def test_strip_removes_unicode_space_and_bom(spark):
    df = spark.createDataFrame([("　﻿ a b  ",), (None,)], "v string")
    assert [r[0] for r in df.select(strip_text(F.col("v"))).collect()] == ["a b", ""]
