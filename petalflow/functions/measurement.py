"""Parsing and validation of measurement messages.

A message value is UTF-8 text holding one JSON object with four measures (in
centimetres) and a species label.  Producers sometimes wrap the object in one
pair of bare double quotes, so one leading and one trailing quote are removed
before parsing.  Everything here is a built-in Spark expression so it stays in
whole-stage code generation and works unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

# Inclusive valid range of each measure, in centimetres.
MEASURE_RANGES = {
    "sepal_length": (0.5, 30.0),
    "sepal_width": (0.3, 10.0),
    "petal_length": (0.5, 40.0),
    "petal_width": (0.1, 15.0),
}

# The only species labels accepted (compared exactly, case and spaces matter).
SPECIES = ["setosa", "versicolor", "virginica"]

MEASUREMENT_SCHEMA = T.StructType(
    [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("species", T.StringType())]
)

_ANY_JSON_OBJECT = T.MapType(T.StringType(), T.StringType())
_STRICT_JSON = {"allowSingleQuotes": "false"}
_END = "_end_of_text"

# Reasons a message is rejected, in the order they are tested.
REJECT_REASONS = ["empty", "not_object", "missing_measure", "nan_measure",
                  "out_of_range", "bad_species"]


def decode_utf8(col: Column | str) -> Column:
    """Binary to text (UTF-8); null stays null."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def strip_outer_quotes(text: Column) -> Column:
    """Remove one leading and one trailing double quote, each where present.

    Constant-time checks of the two ends; most messages have no such quote, and only
    the others have their (possibly very many) characters counted.
    """
    leads, trails = F.startswith(text, F.lit('"')), F.endswith(text, F.lit('"'))
    lead = leads.cast("int")
    trail = (trails & (F.length(text) > lead)).cast("int")
    return F.when(leads | trails, F.substring(text, lead + 1, F.length(text) - lead - trail)).otherwise(text)


def _quoted_value(text: Column, field: str) -> Column:
    # True when the field's value is a JSON string, e.g. "sepal_length": "NaN".
    return text.rlike('"' + field + r'"\s*:\s*"')


def correct_string_specials(parsed: str, text: str) -> list[Column]:
    """Measure columns from a parsed struct, with string-typed specials nulled.

    Spark's JSON reader turns the strings "NaN" and "Infinity" into doubles; a
    measure sent as a string is a different JSON type, so those become null.
    The text check only runs for the rare NaN or infinite values.
    """
    out = []
    for m in MEASURES:
        v = F.col(f"{parsed}.{m}")
        special = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
        out.append(F.when(special & _quoted_value(F.col(text), m), F.lit(None).cast("double"))
                   .otherwise(v).alias(m))
    return out


def json_elements(text: Column, fields: T.StructType) -> Column:
    """The text parsed as the first element of an array that a marker ends.

    Read with :func:`only_object`.  Spark's JSON reader stops after the first object, so
    only the marker shows whether anything followed it.
    """
    marked = T.StructType([*fields.fields, T.StructField(_END, T.IntegerType())])
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), T.ArrayType(marked), _STRICT_JSON)


def is_one_flat_object(text: Column) -> Column:
    """True when the first closing brace is the last character, so nothing follows the object.

    One pass over the text, far cheaper than a parse.  Objects with braces inside
    are not told apart from several objects; :func:`json_elements` decides on those.
    """
    return text.rlike(r"\A *\{[^}]*+\} *\z")


def parse_object(messages: DataFrame, text: Column, fields: T.StructType, name: str) -> DataFrame:
    """Add ``_text`` and, under ``name``, its fields: nulls when it is not exactly one object.

    The text and its shape are columns of their own, so each is derived once per message.
    The parse is materialised once, as a whole struct, through ``inline(array(struct))``;
    reading fields straight off ``from_json`` would let the optimizer split it into one
    parse per field.
    """
    shaped = messages.withColumn("_text", text).withColumn("_flat", is_one_flat_object(F.col("_text")))
    parsed = shaped.select("*", F.inline(F.array(F.struct(
        F.when(F.col("_flat"), F.from_json("_text", fields, _STRICT_JSON)).alias("_one"),
        F.when(~F.col("_flat"), json_elements(F.col("_text"), fields)).alias("_all")))))
    only = only_object(F.col("_all"))
    same = F.when(only.isNotNull(), F.struct(*(only[f].alias(f) for f in fields.names)))
    return parsed.withColumn(name, F.coalesce("_one", same)).drop("_flat", "_one", "_all")


def only_object(elements: Column) -> Column:
    """The parsed object, or null when the text was not exactly one object."""
    return F.when((F.size(elements) == 2) & (F.get(elements, F.lit(1))[_END] == 1), F.get(elements, F.lit(0)))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (any fields)."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), T.ArrayType(_ANY_JSON_OBJECT), _STRICT_JSON)
    whole = F.startswith(F.ltrim(text), F.lit("{")) & (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[_END] == "1")
    return F.coalesce(whole, F.lit(False))


def all_of(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def any_of(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def measures_present(prefix: str = "") -> Column:
    return all_of([F.col(prefix + m).isNotNull() for m in MEASURES])


def any_measure_nan(prefix: str = "") -> Column:
    return any_of([F.isnan(F.col(prefix + m)) for m in MEASURES])


def measures_in_range(prefix: str = "") -> Column:
    return all_of([(F.col(prefix + m) >= lo) & (F.col(prefix + m) <= hi)
                   for m, (lo, hi) in MEASURE_RANGES.items()])


def species_allowed(col: Column) -> Column:
    return col.isin(*SPECIES)


def is_valid_measurement(prefix: str = "") -> Column:
    """All four measures present, not NaN and in range; species allowed.

    Null-safe: returns false (never null) for incomplete rows.
    """
    present = F.coalesce(measures_present(prefix), F.lit(False))
    no_nan = F.coalesce(~any_measure_nan(prefix), F.lit(False))
    in_range = F.coalesce(measures_in_range(prefix), F.lit(False))
    allowed = F.coalesce(species_allowed(F.col(prefix + "species")), F.lit(False))
    return present & no_nan & in_range & allowed


def with_parsed_measurement(messages: DataFrame, value_col: str = "value",
                            keep_text: bool = False) -> DataFrame:
    """Add the parsed measure columns, ``species`` and a boolean ``valid``."""
    parsed = parse_object(messages, strip_outer_quotes(decode_utf8(value_col)), MEASUREMENT_SCHEMA, "_p")
    # Again as a struct: the checks read each value several times, and would else derive it each time.
    values = F.struct(*correct_string_specials("_p", "_text"), F.col("_p.species").alias("species"))
    kept = [*messages.columns, *(["_text"] if keep_text else [])]
    return parsed.select(*kept, F.inline(F.array(values))).withColumn("valid", is_valid_measurement())


def reject_reason(value_col: str = "value") -> Column:
    """First failing rule of a raw message, or null for a valid message.

    Works on a frame that already holds the columns added by
    :func:`with_parsed_measurement` (with ``keep_text=True``).
    """
    raw = F.col(value_col)
    all_null = all_of([F.col(c).isNull() for c in MEASURES + ["species"]])
    looks_like_object = F.when(~all_null, F.lit(True)).otherwise(is_json_object(F.col("_text")))
    return (
        F.when(raw.isNull() | (F.octet_length(raw) == 0), "empty")
        .when(~looks_like_object, "not_object")
        .when(~measures_present(), "missing_measure")
        .when(any_measure_nan(), "nan_measure")
        .when(~measures_in_range(), "out_of_range")
        .when(~F.coalesce(species_allowed(F.col("species")), F.lit(False)), "bad_species")
    )
