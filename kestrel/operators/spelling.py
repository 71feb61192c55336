"""Names that are a few typing errors apart."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.snapshots import new_snapshot

NAMES_PER_TASK = 50_000
CROWDED_GROUP = 20_000
PART = ["_m", "_i", "_part"]


def _part(length: Column, parts: int, number: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of one of a text's ``parts`` nearly equal pieces; the last ones are longer."""
    short, longer = F.floor(length / parts).cast("int"), F.pmod(length, F.lit(parts))
    extra = F.greatest(F.lit(0), number - (parts - longer))
    return number * short + extra, short + (number >= parts - longer).cast("int")


def similar_names(persons: DataFrame, group: str, name: str, edits: int = 2) -> DataFrame:
    """Pairs of distinct names in one ``group`` that are 1 to ``edits`` insertions, deletions or replacements apart.

    Each name is cut into ``edits + 1`` parts. Of two names that close, at least one part of the shorter one
    stands unchanged in the longer one, shifted by no more than the edits allow. So names are joined on the group and
    such parts instead of comparing a whole group, and no pair is missed. NULL names and groups
    have no partner. Returns ``group``, ``<name>_a`` (the smaller by code point), ``<name>_b`` and ``distance``.

    With two edits a name has twelve parts to look for, so the names are dealt out by group before they are cut and only they move.
    Groups of more than ``CROWDED_GROUP`` names don't belong in one task; their parts are dealt out instead.
    """
    spark = persons.sparkSession
    people = persons.select(group, name).where(F.col(group).isNotNull() & F.col(name).isNotNull()).distinct()
    people = new_snapshot(spark, people, "names")
    sizes = people.groupBy(group).agg(F.count("*").alias("_size"))
    total, largest = sizes.agg(F.sum("_size"), F.max("_size")).first()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil((total or 0) / NAMES_PER_TASK))
    if (largest or 0) <= CROWDED_GROUP:
        return _close(_meet_in_place(_cut(people.repartition(tasks, group), group, name, edits), group), group, name, edits)
    crowded = F.broadcast(sizes.where(F.col("_size") > CROWDED_GROUP).select(group))
    others = _cut(people.join(crowded, group, "left_anti").repartition(tasks, group), group, name, edits)
    parts = _cut(people.join(crowded, group, "left_semi"), group, name, edits)
    met = parts.drop("_short").join(parts.where("_short IS NOT NULL").drop("_long"), [group, *PART])
    return _close(_meet_in_place(others, group), group, name, edits).unionByName(_close(met, group, name, edits))


def _cut(people: DataFrame, group: str, name: str, edits: int) -> DataFrame:
    """The parts of shorter names that each name (``_long``) may hold. Its own parts are among them and also have it as ``_short``.

    Of two close names, take the first part ``_i`` of the shorter one up to which there are no more edits than parts before it.
    It is unchanged, with ``_i`` edits before it and at most ``edits - _i`` after it. The former shift it by ``_by``; the latter
    make up for the rest of the ``_more`` characters that the longer name has.
    """
    n = range(edits + 1)
    places = [(more, i, by) for more in n for i in n for by in range(-i, i + 1) if abs(more - by) <= edits - i]
    listed = F.array(*[F.struct(F.lit(more).alias("_more"), F.lit(i).alias("_i"), F.lit(by).alias("_by")) for more, i, by in places])
    parts = people.withColumn("_n", F.length(name)).select("*", F.inline(listed)).withColumn("_m", F.col("_n") - F.col("_more")).where("_m >= 0")
    start, length = _part(F.col("_m"), edits + 1, F.col("_i"))
    parts = parts.withColumn("_length", length).withColumn("_at", start + F.col("_by")).where("_at BETWEEN 0 AND _n - _length")
    own = F.when((F.col("_more") == 0) & (F.col("_by") == 0), F.col(name))
    return parts.select(group, F.col(name).alias("_long"), own.alias("_short"), "_m", "_i", F.substring(F.col(name), F.col("_at") + 1, F.col("_length")).alias("_part"))


def _meet_in_place(parts: DataFrame, group: str) -> DataFrame:
    """Names with a common part. A join would deal out all parts again; a window leaves them in the task that has their group."""
    shorts = F.collect_list("_short").over(Window.partitionBy(group, *PART))
    return parts.withColumn("_shorts", shorts).select(group, "_long", F.explode("_shorts").alias("_short"))


def _close(pairs: DataFrame, group: str, name: str, edits: int) -> DataFrame:
    distance = F.levenshtein("_short", "_long", edits)  # -1 beyond
    once = pairs.where("length(_short) < length(_long) OR _short < _long")  # names of equal length meet both ways
    close = once.select(group, F.least("_short", "_long").alias(f"{name}_a"), F.greatest("_short", "_long").alias(f"{name}_b"), distance.alias("distance"))
    return close.where("distance > 0").distinct()


def strict_persons(evaluated: DataFrame) -> DataFrame:
    """Distinct applicants (``name`` in lower case, ``dob``) of evaluated applications; rows without a part are left out."""
    name = F.lower(F.concat("first_name", F.lit(" "), "last_name"))
    return evaluated.select(name.alias("name"), F.col("_dob").alias("dob")).where("name IS NOT NULL AND dob IS NOT NULL").distinct()
