"""Search old traces for the network addresses of new ones.

An item shows an address if its text holds it as a whole: with no letter,
digit or dot beside it, nor a colon if the address has one.  Such an address
is one of the words that these characters form in the text, so traces are
joined with the addresses word by word.  Addresses with other characters, such
as a zone after ``%``, are looked up by one of their words and then searched
for in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, strip_text
from pkgtrace.operators.events import phase_items
from pkgtrace.operators.reports import FEATURE_COLUMNS
from pkgtrace.session import stored

WORD = "[a-z0-9.:]+"


def socket_addresses(traces: DataFrame) -> DataFrame:
    """Distinct ``address`` of the socket items, lower-cased; items that are not JSON objects have none."""
    value = F.try_variant_get(F.try_parse_json("item"), "$.Address", "variant")
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    found = phase_items(traces, "Sockets", []).select(F.lower(strip_text(text)).alias("address"))
    return found.filter("address != ''").distinct()


def _words(text: Column) -> Column:
    """Words of a text, and the parts of those with colons."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    parts = F.flatten(F.transform(F.filter(words, lambda w: w.contains(":")), lambda w: F.split(w, ":")))
    return F.concat(words, parts)


def _look_up(address: Column) -> Column:
    """The word by which an address is found: one with a colon if it has any; without words, its first character."""
    words = F.filter(_words(address), lambda w: (w != "") & (w.contains(":") == address.contains(":")))
    return F.coalesce(F.get(words, F.lit(0)), F.substring(address, 1, 1))


def _holds(text: Column, address: Column) -> Column:
    beside = F.when(address.contains(":"), "[a-z0-9.:]").otherwise("[a-z0-9.]")
    literal = F.concat(F.lit(r"\Q"), F.replace(address, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_like(text, F.concat(F.lit("(?<!"), beside, F.lit(")"), literal, F.lit("(?!"), beside, F.lit(")")))


def find_addresses(addresses: DataFrame, traces: DataFrame) -> DataFrame:
    """Per ``address``, ``source`` and key: the number of ``items`` that show the address.

    ``traces`` has ``source``, ``trace_id``, the key columns and the event
    lists; traces with the same source and id are copies and count once.
    """
    # Stored first, so that the join knows their size and sends them to all tasks only if they are few.
    known = stored(addresses.select("address", _look_up(F.col("address")).alias("word")), "addresses")
    group = ["source", "trace_id", *KEY_COLUMNS]
    lists = F.concat(*[F.coalesce(F.col(c), F.array().cast("array<string>")) for c in FEATURE_COLUMNS])
    items = traces.select(*group, F.posexplode(lists).alias("item", "text")).withColumn("text", F.lower("text"))
    plain = F.col("address").rlike(f"^{WORD}$")
    words = items.select(*group, "item", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    others = F.split(F.regexp_replace("text", WORD, ""), "")
    with_text = items.select(*group, "item", "text", F.explode(F.array_distinct(F.concat(_words(F.col("text")), others))).alias("word"))
    found = words.join(known.filter(plain), "word").select("address", *group, "item").unionByName(
        with_text.join(known.filter(~plain), "word").filter(_holds(F.col("text"), F.col("address"))).select("address", *group, "item"))
    return found.groupBy("address", "source", *KEY_COLUMNS).agg(F.count_distinct("trace_id", "item").alias("items"))
