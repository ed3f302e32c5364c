"""Jobs over the raw JSON customer event feed.

Each document is parsed once under the declared event shape. A document that is NULL or
not one complete JSON object yields NULL fields; a present amount whose text is not a
decimal number (``''``, ``'n/a'``) makes the row unusable for money totals, so
normalisation sets it aside in a quarantine instead of counting it as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import json, nested, scalars
from tablewright.operators import aggregates, columns, windows
from tablewright.session import run_folder
from tablewright.sources import readers, schemas, tables, writers

NORMALIZED_COLUMNS = ["feed_id", "customer_id", "city", "age", "amount", "tags"]

NORMALIZED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

# The written feed: events and quarantined documents in one table with a folder for each.
STORED_SCHEMA = T.StructType([*NORMALIZED_SCHEMA.fields, T.StructField("raw_json", T.StringType()),
                              T.StructField("outcome", T.StringType())])
EVENT, QUARANTINED = "event", "quarantined"

_DOC = "_tw_doc"
_WELL_FORMED = "_tw_well_formed"


def parse_feed(feed: DataFrame) -> DataFrame:
    """The feed with its documents parsed: ``feed_id``, ``received_at``, ``raw_json``,
    ``customer_id``, ``city``, ``age``, ``tags``, ``amount_text``, ``event_time_text``,
    ``well_formed`` (NULL for a NULL document) and ``amount_ok``.

    Fields of a document that is not well formed are NULL, even where the parser could
    recover a prefix of it.
    """
    doc = json.parse_json("raw_json", schemas.EVENT_DOCUMENT)
    parsed = feed.withColumn(_DOC, doc).withColumn(
        _WELL_FORMED, json.is_json_object("raw_json", F.col(_DOC)))

    def field(path: str) -> Column:
        return F.when(F.col(_WELL_FORMED), F.col(f"{_DOC}.{path}"))

    amount_text = field("amount")
    return parsed.select(
        "feed_id", "received_at", "raw_json",
        field("customer_id").alias("customer_id"),
        field("profile.city").alias("city"),
        field("profile.age").alias("age"),
        field("tags").alias("tags"),
        amount_text.alias("amount_text"),
        field("event_time").alias("event_time_text"),
        F.col(_WELL_FORMED).alias("well_formed"),
        (amount_text.isNull() | json.is_decimal_text(amount_text)).alias("amount_ok"),
    )


def normalize_parsed(parsed: DataFrame, also: Column | None = None) -> DataFrame:
    """Rows of ``parse_feed`` whose amount is usable (and ``also`` holds), with
    ``amount`` as a double, NULL or missing amounts as 0.0."""
    amount = F.coalesce(F.col("amount_text").cast("double"), F.lit(0.0))
    keep = F.col("amount_ok") if also is None else F.col("amount_ok") & also
    return columns.derive(columns.keep_where(parsed, keep), amount=amount)


def normalize(feed: DataFrame) -> DataFrame:
    """Customer, city, age, numeric amount (NULL or missing as 0.0) and tags per event,
    leaving out the events whose amount is not a number."""
    return normalize_parsed(parse_feed(feed)).select(*NORMALIZED_COLUMNS)


def quarantined(feed: DataFrame) -> DataFrame:
    """The events ``normalize`` leaves out: ``feed_id`` and ``raw_json``."""
    return columns.keep_where(parse_feed(feed), ~F.col("amount_ok")).select("feed_id", "raw_json")


def sorted_out(feed: DataFrame) -> DataFrame:
    """Every row of the feed under ``STORED_SCHEMA``: an event with its normalised fields, or a
    quarantined document with its id and text."""
    ok = F.col("amount_ok")
    amount = F.coalesce(F.col("amount_text").cast("double"), F.lit(0.0))
    fields = {c: F.col(c) for c in ("customer_id", "city", "age")} | {"amount": amount, "tags": F.col("tags")}
    return parse_feed(feed).select(
        "feed_id", *(F.when(ok, value).alias(name) for name, value in fields.items()),
        F.when(~ok, F.col("raw_json")).alias("raw_json"),
        F.when(ok, F.lit(EVENT)).otherwise(F.lit(QUARANTINED)).alias("outcome"))


def write_sorted_out(feed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write normalised events to ``outcome=event`` and documents with a non-numeric amount to
    ``outcome=quarantined`` below ``path``, in one pass over the feed."""
    writers.write_parquet(sorted_out(feed), path, mode, partition_by="outcome")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The normalised events written below ``path``."""
    return readers.read_parquet(spark, path, STORED_SCHEMA).where(F.col("outcome") == EVENT).select(*NORMALIZED_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """``feed_id`` and ``raw_json`` of the documents quarantined below ``path``."""
    return readers.read_parquet(spark, path, STORED_SCHEMA).where(
        F.col("outcome") == QUARANTINED).select("feed_id", "raw_json")


def normalize_events(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Normalise the raw JSON customer events into a Parquet table, documents with a
    non-numeric amount going to a quarantine beside it, and return the table. Both lie in
    ``work_dir/events`` (see ``write_sorted_out``), by default in a new folder."""
    path = f"{work_dir or run_folder(spark, 'normalize-events')}/events"
    write_sorted_out(tables.json_feed(spark, base_dir), path)
    return read_events(spark, path)


# Expected-result SQL shared by the event jobs: the feed parsed the way ``parse_feed`` does.
PARSED_FEED_SQL = """
WITH d AS (
  SELECT feed_id, received_at, raw_json,
         CASE WHEN json_valid(raw_json) THEN raw_json END AS valid_json
  FROM json_feed),
o AS (
  SELECT feed_id, received_at, raw_json,
         CASE WHEN raw_json IS NOT NULL THEN COALESCE(json_type(valid_json) = 'OBJECT', false)
         END AS well_formed,
         CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS j
  FROM d),
p AS (
  SELECT feed_id, received_at, raw_json, well_formed,
    json_extract_string(j, '$.customer_id') AS customer_id,
    CASE WHEN json_type(j, '$.profile') = 'OBJECT'
         THEN json_extract_string(j, '$.profile.city') END AS city,
    CASE WHEN json_type(j, '$.profile.age') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(j, '$.profile.age') AS INTEGER) END AS age,
    CASE WHEN json_type(j, '$.tags') = 'ARRAY'
         THEN CAST(json_extract(j, '$.tags') AS VARCHAR[]) END AS tags,
    json_extract_string(j, '$.amount') AS amount_text,
    json_extract_string(j, '$.event_time') AS event_time_text
  FROM o)
SELECT *, amount_text IS NULL
          OR regexp_full_match(amount_text, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') AS amount_ok
FROM p
"""

NORMALIZE_EVENTS_SQL = f"""
WITH parsed AS ({PARSED_FEED_SQL})
SELECT feed_id, customer_id, city, age,
       COALESCE(CAST(amount_text AS DOUBLE), 0.0) AS amount, tags
FROM parsed WHERE amount_ok
"""

EVENT_TAGS_OUTER_SQL = f"""
WITH parsed AS ({PARSED_FEED_SQL})
SELECT feed_id, customer_id, UNNEST(CASE WHEN len(tags) > 0 THEN tags ELSE [NULL] END) AS tag
FROM parsed
"""


def tags_outer(feed: DataFrame) -> DataFrame:
    """One row per tag of each event in list order; an event without tags (or with a
    NULL or broken document) gives one row with a NULL tag. No event is left out."""
    return nested.explode_array(parse_feed(feed), "tags", "tag",
                                keep=("feed_id", "customer_id"), outer=True)


def event_tags_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's tags one per row, events without tags kept once with a NULL tag."""
    return tags_outer(tables.json_feed(spark, base_dir))


EVENT_PARSE_CHECK_SQL = f"""
WITH parsed AS ({PARSED_FEED_SQL})
SELECT feed_id, CASE WHEN raw_json IS NULL THEN 'null_document'
                     WHEN NOT well_formed THEN 'malformed'
                     WHEN NOT amount_ok THEN 'bad_amount'
                     ELSE 'ok' END AS status
FROM parsed
"""


def parse_status(feed: DataFrame) -> DataFrame:
    """``feed_id`` and ``status``: null_document, malformed, bad_amount or ok."""
    status = (F.when(F.col("raw_json").isNull(), F.lit("null_document"))
              .when(~F.col("well_formed"), F.lit("malformed"))
              .when(~F.col("amount_ok"), F.lit("bad_amount"))
              .otherwise(F.lit("ok")))
    return parse_feed(feed).select("feed_id", status.alias("status"))


def event_parse_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw event document classified as ok, null, malformed or bad amount."""
    return parse_status(tables.json_feed(spark, base_dir))


EVENT_AMOUNT_BY_CITY_SQL = f"""
WITH n AS ({NORMALIZE_EVENTS_SQL})
SELECT city, COUNT(*) AS events, SUM(amount) AS total_amount FROM n GROUP BY city
"""


def event_amount_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event count and amount total per customer city."""
    return (normalize(tables.json_feed(spark, base_dir)).groupBy("city")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("total_amount")))


EVENT_TAG_TOTALS_SQL = f"""
WITH n AS ({NORMALIZE_EVENTS_SQL}),
t AS (SELECT UNNEST(tags) AS tag, amount FROM n)
SELECT tag, COUNT(*) AS occurrences, SUM(amount) AS total_amount FROM t GROUP BY tag
"""


def event_tag_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each tag and the event amounts behind them."""
    tagged = nested.explode_array(normalize(tables.json_feed(spark, base_dir)), "tags", "tag",
                                  keep=("amount",))
    return tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"),
                                     F.sum("amount").alias("total_amount"))


EVENTS_BY_REGION_SQL = f"""
WITH n AS ({NORMALIZE_EVENTS_SQL})
SELECT d.region, COUNT(*) AS events, SUM(n.amount) AS total_amount
FROM n LEFT JOIN customer_dim d ON n.customer_id = d.customer_id GROUP BY d.region
"""


def events_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event count and amount total per customer region, reduced per customer first."""
    return aggregates.totals_through_lookup(
        normalize(tables.json_feed(spark, base_dir)), tables.customer_dim(spark, base_dir),
        "customer_id", "region", "events", F.col("amount"), "total_amount")


def first_arrivals(feed: DataFrame) -> DataFrame:
    """One row per distinct non-NULL document text: its earliest arrival (then smallest
    feed id). Texts compare exactly, spacing and escapes included."""
    return windows.dedup_keep_first(feed.filter(F.col("raw_json").isNotNull()), "raw_json",
                                    [F.col("received_at").asc(), F.col("feed_id").asc()])


DEDUP_FEED_DOCUMENTS_SQL = """
SELECT feed_id, received_at, raw_json FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY raw_json ORDER BY received_at, feed_id) AS rn
  FROM json_feed WHERE raw_json IS NOT NULL) WHERE rn = 1
"""


def dedup_feed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed without re-sent documents, keeping each text's first arrival."""
    return first_arrivals(tables.json_feed(spark, base_dir))


def event_times(parsed: DataFrame) -> DataFrame:
    """Parsed feed rows with ``event_time``, the document's UTC event time (or NULL)."""
    return parsed.withColumn("event_time", scalars.utc_timestamp("event_time_text"))
