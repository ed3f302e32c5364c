"""Proper spellings for the dirty country codes and regions that orders and customers carry."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablewright.functions import scalars
from tablewright.sources import tables

REGIONS = ("East", "West", "North", "South", "Central")


def bare_letters(text: str) -> Column:
    """The letters of a text column in lower case and without accents."""

    @pandas_udf("string")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if c.isalpha()).lower())

    return of_batches(text)


def nearest_spellings(counts: DataFrame, most_edits: int = 1) -> DataFrame:
    """Find for each spelling that is not proper the nearest proper one of the same field.

    ``counts`` has ``field``, ``spelling``, ``rows`` (how often it occurs) and ``is_proper``, one row a spelling.
    Only letters are compared, without case and accents, by the letters to insert, remove or
    replace. Returns ``field``, ``spelling``, ``rows`` and ``proper``, NULL if none is within ``most_edits``
    (0 or 1). Ties go to the more frequent spelling, then to the first by letters.

    Texts one edit apart become equal when at most one letter is left out of each. So spellings
    meet under such shortened texts in a plain join and only those that met are compared.
    """
    if most_edits not in (0, 1):
        raise ValueError("most_edits must be 0 or 1")
    shorter = F.expr("transform(sequence(1, length(bare)), i -> concat(substr(bare, 1, i - 1), substr(bare, i + 1)))")
    forms = F.when(F.length("bare") > 0, F.array_append(shorter, F.col("bare"))).otherwise(F.array("bare"))
    keyed = counts.withColumn("bare", bare_letters("spelling"))
    met = keyed.withColumn("form", F.explode(F.array_distinct(forms)))
    proper = met.where("is_proper").select("field", "form", F.col("spelling").alias("proper"), F.col("bare").alias("like"), F.col("rows").alias("weight"))
    near = (met.where("NOT is_proper").join(proper, ["field", "form"])
            .withColumn("edits", F.levenshtein("bare", "like")).where(F.col("edits") <= most_edits)
            .groupBy("field", "spelling").agg(F.min_by("proper", F.struct("edits", -F.col("weight"), "proper")).alias("proper")))
    return counts.where("NOT is_proper").join(near, ["field", "spelling"], "left").select("field", "spelling", "rows", "proper")


def repair_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The proper spelling of each dirty country of the web orders and region of the customers.

    Proper countries are the codes of two capital letters in use, proper regions the five of the shop.
    """
    def counted(df: DataFrame, field: str, proper: Column) -> DataFrame:
        return (df.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(field).alias("field"), "spelling", "rows", proper.alias("is_proper")))

    regions = counted(tables.customer_dim(spark, base_dir), "region", F.col("spelling").isin(*REGIONS))
    unused = spark.createDataFrame([("region", r, 0, True) for r in REGIONS], regions.schema)
    regions = regions.unionByName(unused).groupBy("field", "spelling", "is_proper").agg(F.sum("rows").alias("rows"))
    countries = counted(tables.web_orders(spark, base_dir), "country", scalars.is_country_code("spelling"))
    return nearest_spellings(countries.unionByName(regions))
