"""Merging changes into the item timeline keeps its laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.operators.timeline import merge_item_timeline
from kestrel.sources.tables import read_table


def test_merging_again_changes_nothing_and_versions_never_overlap(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        versions, changes = (read_table(spark, str(data_dir / folder), t) for t in ("item_details", "item_updates"))
        once = merge_item_timeline(versions, changes).cache()
        again = merge_item_timeline(once, changes)
        assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0
        later = once.select("item_code", F.col("valid_from_date").alias("_next"))
        overlap = (F.col("_next") > F.col("valid_from_date")) & (F.col("valid_to_date").isNull() | (F.col("_next") < F.col("valid_to_date")))
        assert once.join(later, "item_code").where(overlap).count() == 0
        assert once.groupBy("item_code", "valid_from_date").count().where("count > 1").count() == 0
