"""A quality classifier from few labels, by co-training.

Two logistic regressions see different sides of a document: one the words and word shapes of its text,
the other its metadata (source, language, size, layout). Each round, both score all unlabelled
documents, and each hands the ones it is surest of, a share of every source and verdict, with its
verdict as a pseudo-label to the other one's training rows. At the end both are calibrated on labelled documents that neither has learned from, and
their log odds are added. The features of all documents are made once and kept in a fresh shared folder.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import run_dir

#: Labelled documents used for learning, at most: the ones whose keys have the smallest hashes.
LABELLED = 10_000
#: Labels that are sent to all tasks, at some 50 bytes each; with more of them the features move to the labels.
FEW_LABELS = 500_000
#: Limits per source and verdict that are sent to all tasks; more are joined by a shuffle.
FEW_SOURCES = 10_000
#: Training rows a task. In every step of a fit each task passes on a sum for every feature, so few tasks move little.
TASK_ROWS = 10_000
ROUNDS, SHARE, SURE = 3, 0.1, 0.95
WORD_FEATURES = 2**14


def text_view(text: Column) -> Column:
    """Words in lower case, and the shapes of words (``Aa``, ``AA!``, ``a$``), each with a mark of its own."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    shapes = F.transform(
        F.slice(words, 1, 2**31 - 1),
        lambda w: F.concat(F.lit("shape "), F.translate(F.substring(F.regexp_replace(F.regexp_replace(w, r"\p{Lu}+", "A"), r"[^A\P{L}]+", "a"), 1, 8), "0123456789", "0000000000")),
    )
    return F.concat(F.transform(words, lambda w: F.lower(w)), shapes)


def views(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and what both classifiers see."""
    body = F.coalesce(F.col(text), F.lit(""))
    size = F.length(body)
    lines = F.regexp_count(body, F.lit("\n")) + 1
    return docs.select(
        key,
        text_view(body).alias("_words"),
        F.coalesce(F.col("source").cast("string"), F.lit("none")).alias("_source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("none")).alias("_lang"),
        F.concat(F.lit("size "), F.floor(F.log2(size + 1)).cast("string")).alias("_size"),
        F.concat(F.lit("line "), F.floor(2 * F.log2(size / lines + 1)).cast("string")).alias("_layout"),
    )


def _features() -> PipelineModel:
    """Both views' hashed features; nothing here is fitted."""
    text = HashingTF(inputCol="_words", outputCol="_text", numFeatures=WORD_FEATURES, binary=True)
    metadata = FeatureHasher(inputCols=["_source", "_lang", "_size", "_layout"], outputCol="_metadata", numFeatures=2**10)
    return PipelineModel([text, metadata])


def _fit(rows: DataFrame, features: str, **settings: object) -> LogisticRegressionModel:
    """A model read back from a file: fresh from training it holds on to the session, which tasks can't always be sent."""
    model = LogisticRegression(featuresCol=features, labelCol="_label", probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_guess", **settings).fit(rows)
    path = run_dir(rows.sparkSession, "quality-model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def _in_few_tasks(rows: DataFrame, n: int) -> DataFrame:
    """``rows``, about ``n``, in no more tasks than their number needs, however many partitions they come from."""
    return rows.coalesce(max(4, n // TASK_ROWS))


def _fit_view(rows: DataFrame, features: str) -> LogisticRegressionModel:
    return _fit(rows, features, weightCol="_weight", maxIter=30, regParam=0.01)


def _odds(model: LogisticRegressionModel, rows: DataFrame, name: str) -> DataFrame:
    return model.transform(rows).withColumn(name, vector_to_array("_raw")[1]).drop("_raw", "_p", "_guess")


def surest(scored: DataFrame, odds: str) -> DataFrame:
    """Of each ``_source`` and verdict the SHARE of rows with the clearest ``odds``, if SURE, with the verdict as ``_label``.

    Equal odds are told apart by ``_turn``. The limits come from an aggregate, so no source is gathered in one task.
    """
    random = F.shiftrightunsigned("_turn", 12) / F.lit(2.0**52)
    judged = scored.withColumn("_label", (F.col(odds) > 0).cast("double")).withColumn("_clear", F.abs(F.col(odds)) + random * 1e-9)
    limits = judged.groupBy("_source", "_label").agg(F.percentile_approx("_clear", 1 - SHARE, 1000).alias("_limit")).checkpoint()
    if limits.count() <= FEW_SOURCES:  # then the features needn't move
        limits = F.broadcast(limits)
    return judged.join(limits, ["_source", "_label"]).where((F.col("_clear") >= F.col("_limit")) & (F.abs(F.col(odds)) >= math.log(SURE / (1 - SURE))))


def score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """``key``, ``score`` (probability of good quality), both views' ``text_odds`` and ``metadata_odds``, and ``kept``.

    ``labels`` holds ``key`` and ``quality`` (1 good, 0 bad). NULL and contradictory labels don't count;
    if only one kind of label is there, every document gets that kind. With fewer than four of a kind, none
    is held out and the scores are calibrated on the documents learned from. NULL texts are empty, NULL metadata is
    a value of its own, and repeated rows are scored alike. A document is ``kept`` unless it is more
    likely bad than good.
    """
    spark = docs.sparkSession
    once = labels.where("quality IS NOT NULL").groupBy(key).agg(F.min("quality").alias("_label"), F.max("quality").alias("_most")).where("_label = _most")
    made = _features().transform(views(docs, key, text)).select(key, "_source", "_text", "_metadata", F.xxhash64(key).alias("_turn"))
    folder = run_dir(spark, "quality-features")
    given = once.select(key, F.col("_label").cast("double")).checkpoint()
    made.join(F.broadcast(given) if given.count() <= FEW_LABELS else given, key, "left").write.parquet(folder)
    every = spark.read.parquet(folder)
    known = every.where("_label IS NOT NULL").select("_turn", key).distinct().orderBy("_turn", key).limit(LABELLED)
    rows = every.join(F.broadcast(known.select(key)), key, "left_semi").select(key, "_text", "_metadata", "_turn", "_label").checkpoint()
    kinds = [r[0] for r in rows.select("_label").distinct().collect()]
    if len(kinds) < 2:
        good = F.lit(float(kinds[0]) if kinds else 1.0)
        return docs.select(key, good.alias("score"), F.lit(0.0).alias("text_odds"), F.lit(0.0).alias("metadata_odds"), (good >= 0.5).alias("kept"))

    # every fourth document of each kind is held out; the rows are at most LABELLED
    place = F.row_number().over(Window.partitionBy("_label").orderBy("_turn", key))
    rows = _in_few_tasks(rows.withColumn("_held_out", place % 4 == 0), LABELLED)
    train = rows.where("NOT _held_out").withColumn("_weight", F.lit(1.0)).drop("_held_out")
    test = rows.where("_held_out").drop("_held_out")
    if test.select("_label").distinct().count() < 2:
        test = train
    unlabelled = every.where("_label IS NULL").drop("_label")
    n_train = train.count()
    taught = {"_text": train, "_metadata": train}
    models = {v: _fit_view(train, v) for v in taught}
    for _ in range(rounds):
        for teacher, pupil in (("_text", "_metadata"), ("_metadata", "_text")):
            lessons = surest(_odds(models[teacher], unlabelled, "_odds"), "_odds").select(key, "_text", "_metadata", "_turn", "_label").checkpoint()
            # however many there are, they weigh half as much as the labelled rows at most
            n_lessons = lessons.count()
            weight = 0.5 * min(1.0, n_train / max(1, n_lessons))
            taught[pupil] = _in_few_tasks(train.unionByName(lessons.withColumn("_weight", F.lit(weight))), n_train + n_lessons)
        models = {v: _fit_view(rows, v) for v, rows in taught.items()}

    both = VectorAssembler(inputCols=["text_odds", "metadata_odds"], outputCol="_both")
    judge = lambda rows: both.transform(_odds(models["_metadata"], _odds(models["_text"], rows, "text_odds"), "metadata_odds"))
    combined = _fit(judge(test), "_both", regParam=0.001)
    good = vector_to_array("_p")[1]
    return combined.transform(judge(every)).select(key, good.alias("score"), "text_odds", "metadata_odds", (good >= 0.5).alias("kept"))
