"""Identity clusters: applicants linked, transitively, by a shared email address or phone number.

Applicants are numbered in the order of their keys, so the smallest number in a cluster names its smallest
key, and only numbers move while clusters grow. Every applicant is linked to the first one with the same contact
point (``e:<email>``, ``p:<phone>``); applicants that share none take no part in the search. Connected
components are found by min-label propagation with pointer jumping (see :func:`connected_labels`).
The propagation steps are aggregations, combined map-side before the shuffle, so a contact shared by a third
of all applicants is one partial minimum per task rather than one huge group. Pointer jumping keeps the
number of rounds near the logarithm of the longest chain; each round's labels are checkpointed to the
shared folder, so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.membership import IDENTITY, normalized_applicants
from kestrel.session import shared_dir
from kestrel.sources.snapshots import new_snapshot

CONTACT_EMAIL = r"^[^@\s]+@[^@\s]+$"


def applicant_key(df: DataFrame) -> F.Column:
    """``name|email|yyyy-MM-dd|mobile`` with NULL parts empty: the text that orders applicants."""
    return F.concat_ws(
        "|",
        F.coalesce("name_norm", F.lit("")),
        F.coalesce("email_norm", F.lit("")),
        F.coalesce(F.date_format("dob", "yyyy-MM-dd"), F.lit("")),
        F.coalesce("mobile_norm", F.lit("")),
    )


def contact_phone(mobile_norm: F.Column) -> F.Column:
    """An eight-digit local number; a ten-digit number starting with 65 loses that prefix."""
    local = F.when((F.length(mobile_norm) == 10) & mobile_norm.startswith("65"), F.substring(mobile_norm, 3, 8)).otherwise(
        mobile_norm
    )
    return F.when(local.rlike(r"^[0-9]{8}$"), local)


def connected_labels(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """The smallest node of each linked node's component. ``links`` has pairs of numbers, ``node`` and ``other``.

    Each round:

    1. every node takes the smallest label among itself and its neighbours (propagation);
    2. every node takes the label of the node its label points to, if smaller (pointer jumping),
       which shortens long chains geometrically instead of one hop per round.

    Returns ``node, label``.
    """
    links = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct().checkpoint()
    labels = links.groupBy("node").agg(F.least("node", F.min("other")).alias("label")).checkpoint()
    for _ in range(max_rounds):
        offered = links.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("label").alias("offer"))
        spread = labels.join(offered, "node").select("node", F.col("label").alias("_old"), F.least("label", "offer").alias("label")).checkpoint()
        pointed = spread.select(F.col("node").alias("label"), F.col("label").alias("_via"))
        updated = spread.join(pointed, "label").select("node", F.col("_via").alias("label"), (F.col("_via") < F.col("_old")).alias("_moved")).checkpoint()
        moved = updated.where("_moved").limit(1).count()
        labels = updated.drop("_moved")
        if moved == 0:
            return labels
    raise RuntimeError(f"identity clusters did not converge in {max_rounds} rounds")


def applicant_identity_clusters(apps: DataFrame) -> DataFrame:
    """Each distinct normalised applicant with its cluster's smallest key and size."""
    spark = apps.sparkSession
    shared_dir(spark)
    applicants = normalized_applicants(apps).select(*IDENTITY).distinct()
    ordered = applicants.withColumn("key", applicant_key(applicants)).orderBy("key")
    # stored, because the numbers would differ if they were given again
    nodes = new_snapshot(spark, ordered.withColumn("node", F.monotonically_increasing_id()), "applicants")

    email = F.when(F.col("email_norm").rlike(CONTACT_EMAIL), F.concat(F.lit("e:"), "email_norm"))
    phone = F.concat(F.lit("p:"), contact_phone(F.col("mobile_norm")))
    contacts = nodes.select("node", F.explode(F.array_compact(F.array(email, phone))).alias("contact"))
    shared = contacts.groupBy("contact").agg(F.min("node").alias("other"), F.max("node").alias("_last")).where("other < _last")
    # once stored, it is a plain side of the next join, which Spark then splits at a contact that very many share
    links = contacts.join(shared.drop("_last").checkpoint(), "contact").where("node != other").select("node", "other")

    labels = connected_labels(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("_size")).checkpoint()
    named = sizes.join(nodes.select(F.col("node").alias("label"), F.col("key").alias("_key")), "label").checkpoint()
    members = labels.join(named, "label").select("node", "_key", "_size")
    return nodes.join(members, "node", "left").select(
        *IDENTITY, F.coalesce("_key", "key").alias("cluster_key"), F.coalesce("_size", F.lit(1)).cast("bigint").alias("cluster_size")
    )
