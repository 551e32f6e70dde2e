"""Decoding and encoding event payloads as DataFrame column jobs.

Most payloads are in the producer's canonical compact form
``{"id":"...","name":"..."}`` (or with an integer id). Those are recognised by
one regular expression and parsed by ``from_json`` inside the JVM. Only the
remaining rows are sent, through Arrow batches, to the lenient reader in
:mod:`eventflow.functions.lenient_json`; every other row reaches Python as a
null slot, so the Python side handles only the unusual payloads.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.lenient_json import read_event, read_types
from eventflow.functions.text import is_blank, utf8_text
from eventflow.session import ship_package

TOMBSTONE = "tombstone"
BLANK = "blank"

# A JSON string with only standard escapes (no raw control characters and no
# surrogate escapes), for which strict and lenient reading agree.
_JSON_STRING = (r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{4})'
                r'[^"\\\x00-\x1f]*+)*+"')
_JSON_INTEGER = r"(?:0|-?[1-9][0-9]*+)"
# The producer's compact form: id, then name (left out when null).
CANONICAL_EVENT = (rf'^\{{"id":(?:{_JSON_STRING}|{_JSON_INTEGER}|null)'
                   rf'(?:,"name":(?:{_JSON_STRING}|null))?\}}\z')

# A JSON object without nested values, for which Spark's own parser and lenient reading agree.
_SPACE = r"[ \t\n\r]*+"
_JSON_FIELD = (rf"{_JSON_STRING}{_SPACE}:{_SPACE}(?:{_JSON_STRING}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
               rf"|true|false|null){_SPACE}")
FLAT_OBJECT = rf"^{_SPACE}\{{{_SPACE}(?:{_JSON_FIELD}(?:,{_SPACE}{_JSON_FIELD})*+)?\}}{_SPACE}\z"

_DECODED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("defect", T.StringType()),
])


@F.pandas_udf(_DECODED)
def _read_events_lenient(texts: pd.Series) -> pd.DataFrame:
    ids, names, defects = [], [], []
    for text in texts:
        if text is None or (isinstance(text, float) and pd.isna(text)):
            ids.append(None)
            names.append(None)
            defects.append(None)
            continue
        i, n, d = read_event(text)
        ids.append(i)
        names.append(n)
        defects.append(d)
    return pd.DataFrame({"id": ids, "name": names, "defect": defects})


# Marked non-deterministic so that the optimizer evaluates it exactly once, in
# its own projection, instead of copying it into filters pushed below it.
_read_events_lenient = _read_events_lenient.asNondeterministic()


CANONICAL = "canonical"


def decode_events(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelopes decoded into ``id``, ``name``, ``good`` and ``defect``.

    ``defect`` is null for a good record, else one of ``tombstone``, ``blank``,
    ``unparseable`` or ``nested_value``; id and name are null then. ``keep``
    lists the envelope columns to carry along (default: topic, partition,
    offset, timestamp).

    The shape test and the strict parse each run once per row in their own
    projection; the lenient reader receives only the rows that are neither
    canonical, blank nor null.
    """
    keep = keep if keep is not None else ["topic", "partition", "offset", "timestamp"]
    ship_package(envelopes.sparkSession)
    text = F.col("_text")
    shape = (F.when(text.isNull(), F.lit(TOMBSTONE))
             .when(text.rlike(CANONICAL_EVENT), F.lit(CANONICAL))
             .when(is_blank(text), F.lit(BLANK)))
    pruned = envelopes.select(*dict.fromkeys([*keep, "value"]))
    staged = pruned.select(*keep, utf8_text("value").alias("_text")).select(*keep, "_text", shape.alias("_shape"))
    canonical = F.col("_shape") == CANONICAL
    parsed = staged.select(
        *keep, "_shape",
        F.when(canonical, F.from_json(text, "id string, name string")).alias("_strict"),
        _read_events_lenient(F.when(F.col("_shape").isNull(), text)).alias("_lenient"))
    defect = (F.when(canonical, F.lit(None).cast("string"))
              .when(F.col("_shape").isNotNull(), F.col("_shape"))
              .otherwise(F.col("_lenient.defect")))
    decoded = parsed.select(*keep, "_shape", "_strict", "_lenient", defect.alias("defect"))
    good = F.col("defect").isNull()
    fields = [F.when(good, F.when(canonical, F.col(f"_strict.{f}")).otherwise(F.col(f"_lenient.{f}"))).alias(f)
              for f in ("id", "name")]
    return decoded.select(*keep, *fields, "defect", good.alias("good"))


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("type", T.StringType())])))
def _read_types_lenient(texts: pd.Series) -> pd.Series:
    found = (None if text is None else read_types(text) for text in texts)
    return pd.Series([None if types is None else [{"field": f, "type": t} for f, t in types.items()] for types in found],
                     dtype=object)


_read_types_lenient = _read_types_lenient.asNondeterministic()


def field_types(envelopes: DataFrame, keep: list[str]) -> DataFrame:
    """The envelope columns ``keep`` and ``fields``: name and JSON type of each top-level field of the value.

    ``fields`` is null when the value is not one lenient object. Flat JSON is
    typed inside the JVM; only payloads with nested values, repeated fields or
    unusual notation go to the lenient reader.
    """
    ship_package(envelopes.sparkSession)
    text, values = F.col("_text"), F.col("_values")
    parsed = (envelopes.select(*keep, utf8_text("value").alias("_text"))
              .withColumn("_values", F.when(text.rlike(FLAT_OBJECT), F.from_json(text, "map<string, variant>"))))
    names = F.map_keys(values)
    plain = F.coalesce(F.size(F.array_distinct(names)) == F.size(names), F.lit(False))
    said = parsed.select(*keep, "_values", plain.alias("_plain"), _read_types_lenient(F.when(~plain, text)).alias("_lenient"))

    def entry(name: Column, value: Column) -> Column:
        kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
        kind = (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
                .otherwise("number"))
        return F.struct(name.alias("field"), kind.alias("type"))

    typed = F.transform(F.map_entries(values), lambda e: entry(e["key"], e["value"]))
    return said.select(*keep, F.when(F.col("_plain"), typed).otherwise(F.col("_lenient")).alias("fields"))


# A number: digits before the point, digits after it up to the last that is not 0, exponent.
NUMBER_TEXT = r"^-?([0-9]+)(?:\.([0-9]*?)0*)?(?:[eE]([+-]?[0-9]+))?\z"


def strict_int_id(id_text: Column) -> tuple[Column, Column]:
    """(id as int, id ok) for a decoded id: null, or a whole number in 32-bit range.

    Whether a number is whole is read off its digits, so no rounding makes it so.
    """
    before, after, exponent = (F.regexp_extract(id_text, NUMBER_TEXT, k) for k in (1, 2, 3))
    shift = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int"))
    trailing = F.length(before) - F.length(F.rtrim(before, F.lit("0")))
    whole = (F.when((after == "") & (trailing == F.length(before)), F.lit(True))
             .when(after == "", shift >= -trailing).otherwise(shift >= F.length(after)))
    number = F.when(id_text.rlike(NUMBER_TEXT) & F.coalesce(whole, F.lit(False)), id_text).try_cast("double")
    in_range = F.coalesce((number >= F.lit(-2147483648.0)) & (number <= F.lit(2147483647.0)), F.lit(False))
    return F.when(in_range, number).try_cast("int"), id_text.isNull() | in_range


def encode_event(event_id: Column, name: Column) -> Column:
    """Compact JSON ``{"id":...,"name":...}``; a null name is left out."""
    return F.to_json(F.struct(event_id.alias("id"), name.alias("name")))
