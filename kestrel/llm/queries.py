"""The corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import cotraining, extraction, mixing, near, packing, phrases, records, repeats, rules, sharding, urls
from kestrel.llm.tokens import tokenizer_file
from kestrel.session import run_dir, shared_dir
from kestrel.sources.tables import read_table

#: Sources in code-point order take these weights in turn.
SOURCE_WEIGHTS = [5, 2, 1]

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    shared_dir(spark)
    docs = read_table(spark, tables, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("words")).checkpoint()
    mixed = mixing.mix(docs, size=F.col("words"), weights=SOURCE_WEIGHTS, preference=mixing.longer_first(F.col("words")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return urls.judge_urls(read_table(spark, tables, "pages").select("page_id", "url"), URL_RULES)


def token_records(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's place, length and checksum in the token files, as read back from them."""
    folder = run_dir(spark, "token-records")
    manifest = records.write_records(read_table(spark, tables, "documents"), folder, tokenizer or tokenizer_file())
    found = records.read_records(manifest)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Which tokens of which document lie where in training sequences of 1,024 tokens."""
    return packing.pack(read_table(spark, tables, "documents"), tokenizer or tokenizer_file())


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's statistics and whether base rules and learned rules keep it."""
    shared_dir(spark)
    return rules.judge(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with the class of copies and near copies that it belongs to."""
    return near.near_duplicates(read_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats passages of 200 bytes or more, and a digest of what is left."""
    cut = repeats.remove_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    found = extraction.extract(read_table(spark, tables, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    return cotraining.score(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def document_shards(spark: SparkSession, tables: str, shards: int = 16) -> DataFrame:
    """Each document's place in one of 16 files of nearly equal size."""
    text = F.coalesce("text", F.lit("")).alias("text")
    docs = read_table(spark, tables, "documents").select("doc_id", text).select(
        "doc_id", "text", (F.octet_length("text") + 1).alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    )
    found = sharding.into_shards(docs, shards)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables, "documents"))
