"""Parsing JSON documents held in a string column, and checking they are well formed.

Parsing uses ``from_json`` under a declared shape, never an inferred one, so a job's output
columns do not depend on which documents happened to arrive. Spark parses permissively:
a field of the wrong JSON type (an age sent as ``"28"``) becomes NULL on its own while the
rest of the document is kept, and a non-string value in a string field keeps its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number written as text: optional sign, digits, optional fraction and exponent.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Field that ``parse_json`` fills with the raw text of a document it could not fully read.
UNREAD = "_unread"

# Parse standard JSON only: no single-quoted names or strings, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(column: str | Column, schema: T.StructType) -> Column:
    """The document in ``column`` as a struct of ``schema`` plus ``_unread``; NULL for a
    NULL or empty document.

    ``_unread`` holds the text when any part of the document could not be read - broken
    JSON, or a field of the wrong type (which alone becomes NULL) - and is NULL otherwise.
    """
    col = F.col(column) if isinstance(column, str) else column
    shape = T.StructType(list(schema.fields) + [T.StructField(UNREAD, T.StringType())])
    return F.from_json(col, shape, {**STRICT_JSON, "columnNameOfCorruptRecord": UNREAD})


def is_json_object(column: str | Column, parsed: Column | None = None) -> Column:
    """True when the text is exactly one complete, well-formed JSON object; NULL for NULL.

    Three checks: the text is standard JSON (a strict parse reads all of it), it holds a
    single value (it can stand alone in brackets and as the only field of an object, so a
    second object or trailing text fails), and that value is an object. Given the document already
    ``parsed`` by ``parse_json``, the strict syntax check re-parses only documents that
    parse could not read in full, which are also the ones holding mistyped fields.
    """
    col = F.col(column) if isinstance(column, str) else column
    syntax_ok = F.from_json(col, T.MapType(T.StringType(), T.StringType()), STRICT_JSON).isNotNull()
    if parsed is not None:
        syntax_ok = parsed[UNREAD].isNull() | syntax_ok
    one_value = F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1
    only_field = F.json_object_keys(F.concat(F.lit('{"v":'), col, F.lit("}"))) == F.array(F.lit("v"))
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(col.rlike(r"^\s*\{") & one_value & only_field & syntax_ok, F.lit(False)))


def is_decimal_text(column: str | Column) -> Column:
    """True when the text is a decimal number (so ``''`` and ``'n/a'`` are not)."""
    col = F.col(column) if isinstance(column, str) else column
    return col.rlike(DECIMAL_TEXT)
