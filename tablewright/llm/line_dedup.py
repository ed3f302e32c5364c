"""Delete later copies of repeated line runs, found by prefix doubling over line ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import table_path

MIN_CHARS = 25  # spares headings and single words

PLACE = ["doc_id", "print", "line"]
ROW = PLACE[:2]

# Names of all runs of 1, 2, 4, ... lines of `names`, an array of consecutive lines. A run of 2n
# lines is named after the two runs of n lines it consists of, which end the array made so far:
# those of n = 2^(k-1) lines are its last size(names) - n + 1 elements.
DOUBLED = """
aggregate(sequence(0, cast(floor(log2(size(names))) AS INT)), names, (runs, k) ->
  CASE WHEN k = 0 THEN runs ELSE concat(runs, zip_with(
    slice(runs, size(runs) - size(names) + shiftleft(1, k - 1), size(names) - shiftleft(1, k) + 1),
    slice(runs, size(runs) - size(names) + shiftleft(1, k), size(names) - shiftleft(1, k) + 1),
    (a, b) -> xxhash64(a, b))) END)
"""

# A run of any length is named after the two doubled runs, the longest that fit, which start and
# end with it. Those of 2^k lines begin in `doubled` after k (size(names) + 1) - 2^k + 1 others.
NAMED = """
transform(transform(spans, s -> struct(s.at AS at, s.lines AS lines, cast(floor(log2(s.lines)) AS INT) AS k)), s ->
  struct(cast(start + s.at AS INT) AS line, s.lines AS lines, xxhash64(
    doubled[s.k * (size(names) + 1) - shiftleft(1, s.k) + 1 + s.at],
    doubled[s.k * (size(names) + 1) - shiftleft(1, s.k) + 1 + s.at + s.lines - shiftleft(1, s.k)]) AS name))
"""


def later_copies(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Maximal runs of lines that repeat earlier ones.

    Reads ``doc_id`` and ``text`` and returns one row per run: ``doc_id``, ``print`` (hash
    of the text), ``line`` (its first line, from 0) and ``lines``. Earlier means a smaller
    ``doc_id`` (NULL first), or a line further up in the same text. Runs with under
    ``min_chars`` characters stay, so that short lines such as headings may recur.

    Lines that occur once cannot be part of a repeated run, so only the stretches between
    them are compared. A repeated run that is long enough is covered by the shortest runs of
    ``min_chars`` characters that start or end with one of its lines, and these repeat with it.
    So all such runs are named by prefix doubling, and those whose name occurs earlier are joined.
    """
    lines = (docs.select("doc_id", F.xxhash64("text").alias("print"), F.posexplode(F.split("text", "\n")))
             .select("doc_id", "print", F.col("pos").alias("line"),
                     F.xxhash64("col").alias("name"), F.length("col").cast("long").alias("chars")))
    recurring = lines.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    in_order = Window.partitionBy(*ROW).orderBy("line")
    stretch = Window.partitionBy(*ROW, "stretch")
    # The last line up to which, or the first from which, there are `min_chars` fewer characters.
    before = F.max("line").over(stretch.orderBy("through").rangeBetween(Window.unboundedPreceding, -min_chars))
    behind = F.min("line").over(stretch.orderBy("onward").rangeBetween(Window.unboundedPreceding, -min_chars))
    measured = (lines.join(recurring, "name").distinct()
                .withColumn("stretch", F.col("line") - F.row_number().over(in_order))
                .withColumn("through", F.sum("chars").over(stretch.orderBy("line")))
                .withColumn("onward", F.sum("chars").over(stretch.orderBy(F.desc("line"))))
                .withColumn("first", before + 1).withColumn("behind", behind))
    spans = F.expr("""array_distinct(flatten(transform(ids, x -> filter(array(
        struct(coalesce(x.first, start) - start AS at, x.line - coalesce(x.first, start) + 1 AS lines),
        struct(x.line - start AS at, coalesce(x.behind, start + size(ids)) - x.line AS lines)),
        (s, i) -> if(i = 0, x.through, x.onward) >= least_chars))))""")
    runs = (measured.groupBy(*ROW, "stretch")
            .agg(F.array_sort(F.collect_list(F.struct("line", "name", "first", "behind", "through", "onward"))).alias("ids"))
            .select(*ROW, "ids", F.col("ids.name").alias("names"), F.col("ids")[0]["line"].alias("start"),
                    F.lit(min_chars).alias("least_chars"))
            .select(*ROW, "names", "start", spans.alias("spans"), F.expr(DOUBLED).alias("doubled"))
            .select(*ROW, F.inline(F.expr(NAMED))).withColumn("place", F.struct(*PLACE)))
    first = runs.groupBy("lines", "name").agg(F.min("place").alias("first"), F.max("place").alias("last")).where(
        "first < last")
    later = runs.join(first, ["lines", "name"]).where("place > first")
    reach = later.groupBy(*PLACE).agg(F.max(F.col("line") + F.col("lines")).alias("end"))
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (reach.withColumn("starts", F.coalesce(F.col("line") > before, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("starts").over(in_order))
            .groupBy(*ROW, "run").agg(F.min("line").alias("line"), F.max("end").alias("end"))
            .select(*PLACE, (F.col("end") - F.col("line")).alias("lines")))


def delete_later_copies(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents without the line runs that ``later_copies`` finds in them.

    All rows and columns stay, whatever their names; only ``text`` changes. The first copy
    of every line is kept. A text of which nothing is left is empty, a NULL text stays NULL,
    and rows that repeat both ``doc_id`` and ``text`` count as one document and stay alike.
    """
    step = Window.partitionBy(*ROW).orderBy("line")
    gap = F.col("line") - F.coalesce(F.lag(F.col("line") + F.col("lines")).over(step), F.lit(0))
    runs = (later_copies(docs, min_chars).withColumn("gap", gap)
            .groupBy(F.col("doc_id").alias("id"), F.col("print").alias("of"))
            .agg(F.array_sort(F.collect_list(F.struct("line", "gap", "lines"))).alias("runs"))
            .withColumn("keeps", F.expr("""flatten(transform(runs, r ->
                concat(array_repeat(true, r.gap), array_repeat(false, r.lines))))""")).drop("runs"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("print"))
    kept = F.expr(r"""array_join(transform(filter(
        zip_with(split(row.text, '\n'), keeps, (line, keep) -> struct(line, keep)),
        x -> coalesce(x.keep, true)), x -> x.line), '\n')""")
    text = F.when(F.col("keeps").isNull(), F.col("row.text")).otherwise(kept)
    return (rows.join(runs, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("of")), "left")
            .select(F.col("row").withField("text", text).alias("row")).select("row.*"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole documents table, each text without its later copies of line runs."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return delete_later_copies(docs.select("doc_id", "text"))
