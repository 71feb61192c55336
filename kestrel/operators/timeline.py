"""Item changes merged into the item timeline, so that past prices stay known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES = ["cost", "weight", "item_name", "manufacturer_code", "weight_scale_code"]


def merge_item_timeline(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """The item timeline after the changes: one row per version, and never two of an item at one instant.

    An upsert starts a version at ``submitted_at``; a removal only ends the running one. Of an item's changes at one
    instant the one with the largest ``update_id`` counts, and it wins over a version that starts then. Of several
    such versions the one with the greatest values stays. A version ends at its own end or when the item's next
    version or removal begins, and never resumes. Versions without duration are left out. Merging the same
    changes again changes nothing.
    """
    image = F.struct(*VALUES, F.col("valid_to_date").alias("own_end"))
    started = versions.where("valid_to_date IS NULL OR valid_to_date > valid_from_date").select(
        "item_code", F.col("valid_from_date").alias("at"), F.struct(F.lit(-1).cast("bigint").alias("update_id"), F.lit(True).alias("starts"), image.alias("image")).alias("event")
    )
    ended = F.lit(None).cast("timestamp_ntz")
    changed = changes.select(
        "item_code", F.col("submitted_at").alias("at"),
        F.struct("update_id", (F.col("action") == "upsert").alias("starts"), F.struct(*VALUES, ended.alias("own_end")).alias("image")).alias("event"),
    )
    # the greatest event is the last change, or the greatest version where nothing changed
    events = started.unionByName(changed).groupBy("item_code", "at").agg(F.max("event").alias("event"))
    following = F.lead("at").over(Window.partitionBy("item_code").orderBy("at"))
    return events.withColumn("following", following).where("event.starts").select(
        "item_code", F.col("at").alias("valid_from_date"), F.least("event.image.own_end", "following").alias("valid_to_date"),
        *[f"event.image.{c}" for c in ("item_name", "manufacturer_code", "cost", "weight", "weight_scale_code")],
    )
