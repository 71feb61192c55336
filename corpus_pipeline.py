"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents its predecessor kept and the
folder of tables, and returns the documents it keeps; the last returns where each piece of text goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import mixing, near, packing, repeats, rules
from kestrel.llm.queries import SOURCE_WEIGHTS
from kestrel.llm.tokens import tokenizer_file
from kestrel.session import FREE_SHUFFLES, run_dir, settings
from kestrel.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quality rules reject."""
    judged = rules.judge(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(judged.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of copies and near copies."""
    return near.without_near_duplicates(docs).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents of which nothing is left go."""
    cut = repeats.as_text(repeats.remove_repeats(docs)).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where("n_removed = 0 OR n_chars > 0").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source as often as its target asks."""
    size = mixing.word_count(F.col("text"))
    mixed = mixing.mix(docs, size=size, weights=SOURCE_WEIGHTS, preference=mixing.longer_first(size))
    return mixing.repeated(mixed).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table. Each stage's result is stored before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        with settings(spark, FREE_SHUFFLES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
