"""Sets of items that occur together in many groups, such as the baskets of a shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import run_folder


def frequent_sets(rows: DataFrame, group: str, item: str, min_groups: int) -> DataFrame:
    """Every set of two or more items that at least ``min_groups`` groups hold completely.

    Returns ``items`` in ascending order and ``groups``, how many hold them. NULL items, items
    repeated in a group and rows without a group count for nothing.

    Sets grow by one item at a time. A set can only be frequent if all that it contains are, so two
    frequent sets of a group that differ in their last item alone make the next candidate. Each
    size is written before the next one is built. The candidates of a group grow with the square of
    its items, or faster if many of its sets are frequent: groups are meant to be baskets, not
    whole customers.
    """
    if min_groups < 1:
        raise ValueError("min_groups must be at least 1")
    spark, folder, size = rows.sparkSession, run_folder(rows.sparkSession, "item-sets"), 1
    # A set is kept as its last item and the items before it.
    found = (rows.select(F.col(group).alias("group"), F.col(item).alias("last")).dropna().distinct()
             .withColumn("before", F.slice(F.array("last"), 1, 0)))
    while True:
        found.write.parquet(f"{folder}/found/{size}")
        found = spark.read.parquet(f"{folder}/found/{size}")
        (found.groupBy("before", "last").agg(F.count(F.lit(1)).alias("groups")).where(F.col("groups") >= min_groups)
         .write.parquet(f"{folder}/frequent/size={size}"))
        frequent = spark.read.parquet(f"{folder}/frequent/size={size}")
        if size > 1 and frequent.isEmpty():
            break
        kept = found.join(frequent, ["before", "last"], "left_semi")
        longer = kept.withColumnRenamed("last", "next")
        found = (kept.join(longer, ["group", "before"]).where("next > last")
                 .select("group", F.col("next").alias("last"), F.array_append("before", F.col("last")).alias("before")))
        size += 1
    return (spark.read.parquet(f"{folder}/frequent").where("size > 1")
            .select(F.array_append("before", F.col("last")).alias("items"), "groups"))
