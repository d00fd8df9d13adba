"""The operators applied to a table folder.

Each job takes ``(spark, table_folder)``, reads whole tables and returns one
row per document, page or sequence.  Tokenizer files come from the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgtrace.llm import (common_lines, decontamination, periodic_runs, pieces, quality_model, quality_rules, repeated_text,
                          sequences, sharding, simhash, token_counts, warc, whitening)
from pkgtrace.session import shared_dir

CONTEXT_TOKENS = 512
SHARDS = 24
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to shards of near-equal bytes (text plus eight per document)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_evenly(documents, F.col("size"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    left = repeated_text.remove_repeated(_table(spark, folder, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                       (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def is_held_out(doc_id: str = "doc_id"):
    """A third of all documents, by a checksum of their id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document by a model fitted on the labelled ones outside the held-out third."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").filter(~is_held_out())
    model = quality_model.fit(documents.filter(~is_held_out()), labels)
    scored = quality_model.score(documents, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as fixed-length token sequences, written in shuffled order; one row per sequence."""
    return sequences.write_training_order(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                                          shared_dir(spark, "training-order"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document and the text they decode to, as digests."""
    return piece_digests(pieces.encode_documents(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")))


def piece_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside benchmark text, and the items they come from."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of each document and whether it is kept; trusted are clean documents of good quality."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    trusted = _table(spark, folder, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")
    return quality_rules.apply_rules(documents, quality_rules.log_ratios(documents, trusted))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, one row per record."""
    archives = warc.write_archives(_table(spark, folder, "pages"), shared_dir(spark, "web-archives"))
    return warc.read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that stand in at least ten of them, as counts and a digest."""
    documents = _table(spark, folder, "documents")
    left = common_lines.drop_common_lines(documents, common_lines.index_common_lines(documents))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def run_report(documents: DataFrame) -> DataFrame:
    """Runs of each document: their number, the one with most periods, and digests of all and of the text without them."""
    found = periodic_runs.collapse_runs(documents)

    def more_periods(a, b):
        """Exact order by length over period; ties by start, then period."""
        first, second = a["length"] * b["period"], b["length"] * a["period"]
        earlier = F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"])
        return F.when((first > second) | ((first == second) & earlier), -1).otherwise(1)

    best = F.get(F.array_sort("runs", more_periods), F.lit(0))
    listed = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def whitened_components(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """One row for each vector of whole numbers and component of its whitened form.

    ``deviation`` is the squared distance to the mean of the distinct vectors,
    times the square of their number ``n``, and so a whole number too.
    """
    distinct = whitening.distinct_vectors(embeddings)
    model = whitening.fit(distinct, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    error = whitening.identity_error(distinct, model)
    off_mean = F.zip_with("embedding", F.lit(model.totals), lambda x, total: model.n * x - total)
    deviation = F.aggregate(off_mean, F.lit(0).cast("long"), lambda total, d: total + d * d)
    explained = F.lit((model.eigenvalues / model.variance).tolist())
    return (whitening.whiten(embeddings.withColumn("deviation", deviation), model, carry=("vec_id", "deviation"))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
