"""Jobs of many steps give their disk back while they run."""

from __future__ import annotations

from kestrel.llm import near


def shuffle_blocks(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in blocks.mkString(" ").split() if "shuffle_" in name}


def test_near_duplicates_leave_no_shuffle_files(spark):
    # texts are made up for the test
    docs = spark.createDataFrame([(i, f"one two three four five six seven eight nine ten {i % 3}") for i in range(9)], "doc_id long, text string")
    before = shuffle_blocks(spark)
    found = near.near_duplicates(docs)
    assert not shuffle_blocks(spark) - before
    assert found.count() == found.count() == 9
