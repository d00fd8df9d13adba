"""Trace classifiers trained with Spark ML.

Features are built from a trace's event lists: the size of each of the eight
lists, and hashed tokens from the events themselves (command words, contacted
hosts, top-level directories of touched paths).  Tokens are extracted with
JVM expressions and hashed with ``HashingTF``, so feature building stays
distributed and its width is fixed whatever the data size.

Rows are split into training and held-out sets by a hash of the key, so a
split is reproducible and a key never lands on both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, with_key
from pkgtrace.operators.reports import FEATURE_COLUMNS, PHASES
from pkgtrace.session import cut_lineage

HASH_FEATURES = 1 << 14
HOLDOUT_PERCENT = 20


def _keyed(dataset: DataFrame) -> DataFrame:
    if "k_ecosystem" in dataset.columns:
        return dataset
    return with_key(dataset, "Ecosystem", "Name", "Version")


def event_tokens(dataset: DataFrame) -> DataFrame:
    """Add ``tokens``: words describing a trace's events."""
    def items(feature):
        return F.concat(*[F.coalesce(F.col(f"{p}_{feature}"), F.array().cast("array<string>")) for p in PHASES])

    commands = F.flatten(F.transform(items("Commands"), lambda x: F.coalesce(
        F.from_json(x, "struct<Command: array<string>>")["Command"], F.array().cast("array<string>"))))
    command_words = F.transform(commands, lambda w: F.concat(F.lit("cmd:"), F.lower(F.element_at(F.split(w, " "), 1))))
    hosts = F.flatten(F.transform(items("DNS"), lambda x: F.coalesce(
        F.from_json(x, "struct<Queries: array<struct<Hostname: string>>>")["Queries"]["Hostname"],
        F.array().cast("array<string>"))))
    host_words = F.transform(hosts, lambda h: F.concat(F.lit("host:"), F.lower(h)))
    dirs = F.transform(items("Files"), lambda x: F.concat(
        F.lit("dir:"), F.regexp_extract(F.get_json_object(x, "$.Path"), r"^(/[^/]*/[^/]*)", 1)))
    return dataset.withColumn("tokens", F.array_distinct(F.concat(command_words, host_words, dirs)))


def _features(label_col: str):
    sizes = [F.coalesce(F.size(F.col(c)), F.lit(0)).cast("double").alias(f"n_{c}") for c in FEATURE_COLUMNS]
    stages = [
        HashingTF(inputCol="tokens", outputCol="_tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        VectorAssembler(inputCols=[f"n_{c}" for c in FEATURE_COLUMNS] + ["_tfidf"], outputCol="features"),
    ]
    return sizes, stages


def split(dataset: DataFrame) -> tuple[DataFrame, DataFrame]:
    key_hash = F.abs(F.xxhash64(*KEY_COLUMNS)) % 100
    keyed = dataset.withColumn("_bucket", key_hash)
    return (keyed.filter(F.col("_bucket") >= HOLDOUT_PERCENT).drop("_bucket"),
            keyed.filter(F.col("_bucket") < HOLDOUT_PERCENT).drop("_bucket"))


def malicious_trace_classifier(dataset: DataFrame) -> DataFrame:
    """Train on the training split; score the held-out split.

    Returns held-out rows with their key, true ``Label``, the malicious
    probability and the predicted label.
    """
    data = event_tokens(_keyed(dataset))
    sizes, stages = _features("Label")
    data = data.select(*KEY_COLUMNS, F.col("Label").cast("double").alias("label"), "tokens", *sizes)
    # IDF, the optimizer and scoring each pass over the data: store the narrow
    # feature table once instead of rebuilding the dataset for every pass.
    train, test = split(cut_lineage(data))
    model = Pipeline(stages=[*stages, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    scored = model.transform(test)
    prob = F.element_at(vector_to_array(F.col("probability")), 2)
    return scored.select(*KEY_COLUMNS, F.col("label").cast("int").alias("Label"), prob.alias("malicious_probability"),
                         F.col("prediction").cast("int").alias("predicted"))


def held_out_auc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="malicious_probability", labelCol="Label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("Label", F.col("Label").cast("double")))


def attack_type_classifier(dataset: DataFrame) -> DataFrame:
    """Predict ``Sub_Label`` of malicious rows that carry one; trained on the
    training split, returned for the held-out split with the true label."""
    mal = event_tokens(_keyed(dataset).filter((F.col("Label") == 1) & (F.col("Sub_Label") != "")))
    sizes, stages = _features("Sub_Label")
    data = mal.select(*KEY_COLUMNS, "Sub_Label", "tokens", *sizes)
    train, test = split(cut_lineage(data))
    indexer = StringIndexer(inputCol="Sub_Label", outputCol="label", handleInvalid="keep")
    model = Pipeline(stages=[indexer, *stages, LogisticRegression(maxIter=50, regParam=0.01, family="multinomial")]) \
        .fit(train)
    labels = model.stages[0].labels
    scored = model.transform(test)
    names = F.array(*[F.lit(x) for x in labels])
    predicted = F.element_at(names, F.col("prediction").cast("int") + 1)
    return scored.select(*KEY_COLUMNS, "Sub_Label", F.coalesce(predicted, F.lit("")).alias("predicted_Sub_Label"))


def held_out_accuracy(scored: DataFrame, truth: str, predicted: str) -> float:
    row = scored.agg(F.avg((F.col(truth) == F.col(predicted)).cast("double")).alias("a")).first()
    return float(row["a"]) if row and row["a"] is not None else float("nan")

