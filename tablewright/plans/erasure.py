"""Erasing customers from every stored table that names them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import joins
from tablewright.session import run_folder, table_path

KEYED_TABLES = ("customer_dim", "daily_sales", "web_orders")
WORD = r"[\p{L}\p{Nd}]"
COMMON = 0.01  # share of all words of a feed from which one is looked at before the join


def without_mentions(feed: DataFrame, requested: DataFrame, text: str = "raw_json") -> DataFrame:
    """Rows whose ``text`` holds none of the ids in ``requested.customer_id`` as a word of its own.

    An id counts wherever it stands, also in a damaged document, unless a letter or digit touches
    it. Rows with a NULL text stay. Every id must hold a letter or digit.

    The last word of an id is a whole word of any text that holds the id. So texts and ids meet in
    a plain join by word, and only the ids that a text met are searched for in it. Texts go by a short
    hash there: two that share one are searched for the ids of both. Words that fill the feed, such
    as names of fields, stay out of the join unless they end an id.
    """
    ids = requested.select("customer_id", F.regexp_extract("customer_id", f"({WORD}+)[^\\p{{L}}\\p{{Nd}}]*$", 1).alias("word")).distinct()
    words = feed.select(F.xxhash64(text).alias("_text_key"),
                        F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(f"{WORD}+"), F.lit(0)))).alias("word"))
    common = joins.frequent_keys(words, "word", COMMON)
    wanted = {r.word for r in ids.where(F.col("word").isin(common)).select("word").distinct().collect()}
    met = (words.where(~F.col("word").isin([w for w in common if w not in wanted])).join(ids, "word")
           .groupBy("_text_key").agg(F.collect_set("customer_id").alias("_met")))

    def held(customer_id):
        quoted = F.concat(F.lit(r"\Q"), F.replace(customer_id, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        return F.regexp_like(text, F.concat(F.lit(f"(?<!{WORD})"), quoted, F.lit(f"(?!{WORD})")))

    return (feed.withColumn("_text_key", F.xxhash64(text)).join(met, "_text_key", "left")
            .where(~F.coalesce(F.exists("_met", held), F.lit(False))).select(feed.columns))


def erase_customers(spark: SparkSession, base_dir: str, requested: DataFrame, target: str | None = None) -> DataFrame:
    """Write the customer tables and the event feed without the customers in ``requested.customer_id``.

    Customer, sales and order rows go if they carry a requested id; feed documents go if they mention
    one anywhere. The tables are written as ``<target>/<table>.parquet``, by default in a new folder
    below the checkpoint folder, and the stored ones are left for their owner to replace. Returns
    ``table_name``, ``removed_rows`` and ``kept_rows``, counted in the written tables. Erasing the same
    customers from the result removes nothing.
    """
    target = target or run_folder(spark, "erased")
    requested = requested.select("customer_id").dropna()
    report = []
    for name in (*KEYED_TABLES, "json_feed"):
        stored = spark.read.parquet(table_path(base_dir, name))
        # Grouping the requested ids first would keep Spark from splitting the rows of a customer who has very many.
        kept = (without_mentions(stored, requested) if name == "json_feed"
                else stored.join(requested, "customer_id", "left_anti").select(stored.columns))
        kept.write.parquet(table_path(target, name))
        written = spark.read.parquet(table_path(target, name))
        report += [stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows", F.lit(0).alias("kept")),
                   written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name), -F.col("rows"), "rows")]
    return (reduce(DataFrame.unionAll, report).groupBy("table_name")
            .agg(F.sum("rows").alias("removed_rows"), F.sum("kept").alias("kept_rows")))
