"""Coordinate normalization: one key for every spelling of a package.

A coordinate is ``(ecosystem, name, version)``.  Its key is:

* ecosystem: stripped, lower-cased, with the aliases below mapped to the
  registry name;
* name: stripped and fully case-folded (``ß`` becomes ``ss``); for PyPI each
  run of ``-``, ``_`` and ``.`` becomes one ``-``;
* version: stripped, otherwise kept as text (``01.0`` is not ``1.0``).

Null reads as ``''`` throughout.

Everything runs as JVM expressions.  The JVM has no full case folding, so names
that are not plain ASCII are folded by a table of the characters that change.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of ecosystems, names and versions: the
# characters Python's str.isspace() accepts (white space and the \x1c-\x1f
# separators), plus the byte-order mark.
STRIP_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace()) + "\ufeff"

# Ecosystem spellings and the registry each stands for.
ECOSYSTEM_ALIASES = {
    "python": "pypi",
    "ruby": "rubygems",
    "gem": "rubygems",
    "crates": "crates.io",
    "cratesio": "crates.io",
}

KEY_COLUMNS = ("k_ecosystem", "k_name", "k_version")


def strip_text(c: Column) -> Column:
    """Null as '' and strip white space, separators and a BOM from both ends."""
    return F.btrim(F.coalesce(c, F.lit("")), F.lit(STRIP_CHARS))


def normalize_ecosystem(c: Column) -> Column:
    """Stripped, lower-cased ecosystem with aliases mapped to the registry
    name.  A map lookup keeps the expression small: it is inlined wherever a
    key is compared, joined or filtered on."""
    eco = F.lower(strip_text(c))
    aliases = F.create_map(*[F.lit(x) for pair in ECOSYSTEM_ALIASES.items() for x in pair])
    return F.coalesce(F.try_element_at(aliases, eco), eco)


def _foldings() -> dict[str, str]:
    """Every character that case folding changes, with what it becomes."""
    characters = (chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    return {c: c.casefold() for c in characters if c.casefold() != c}


_FOLDS = _foldings()
_ONE_TO_ONE = {c: f for c, f in _FOLDS.items() if len(f) == 1}
_LONGER = {c: f for c, f in _FOLDS.items() if len(f) > 1}


def casefold(c: Column) -> Column:
    """Full Unicode case folding: ``lower`` for ASCII text, character by character for the rest."""
    text = F.coalesce(c, F.lit(""))
    folded = F.translate(text, "".join(_ONE_TO_ONE), "".join(_ONE_TO_ONE.values()))
    longer = F.from_json(F.lit(json.dumps(_LONGER)), "map<string,string>")
    spelled_out = F.array_join(F.transform(F.split(folded, ""), lambda x: F.coalesce(F.try_element_at(longer, x), x)), "")
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .when(text.rlike(f"[{''.join(_LONGER)}]"), spelled_out).otherwise(folded))


def normalize_name(ecosystem_key: Column, name: Column) -> Column:
    """Name key, given the already-normalized ecosystem."""
    folded = casefold(strip_text(name))
    return F.when(ecosystem_key == "pypi", F.regexp_replace(folded, "[-_.]+", "-")).otherwise(folded)


def normalize_version(c: Column) -> Column:
    return strip_text(c)


def key_columns(ecosystem: Column, name: Column, version: Column) -> dict[str, Column]:
    eco = normalize_ecosystem(ecosystem)
    return {
        "k_ecosystem": eco,
        "k_name": normalize_name(eco, name),
        "k_version": normalize_version(version),
    }


def with_key(df: DataFrame, ecosystem: str | Column, name: str | Column, version: str | Column) -> DataFrame:
    """Add ``k_ecosystem, k_name, k_version`` computed from three columns."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c
    eco = normalize_ecosystem(col(ecosystem))
    # The ecosystem key is materialized first so the name rule can refer to it
    # without recomputing the regex chain.
    df = df.withColumn("k_ecosystem", eco)
    return df.withColumns({
        "k_name": normalize_name(F.col("k_ecosystem"), col(name)),
        "k_version": normalize_version(col(version)),
    })
