"""Parsing, validation and PIN hashing of signup form messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalflow.functions.measurement import all_of, decode_utf8, is_json_object, parse_object

SIGNUP_FIELDS = ["name", "user_id", "password", "product"]
SIGNUP_SCHEMA = T.StructType([T.StructField(f, T.VariantType()) for f in SIGNUP_FIELDS])

# Exactly four Unicode decimal digits (full-width digits pass, a trailing
# newline does not: \z is the absolute end of input).
PIN_PATTERN = r"\A\p{Nd}{4}\z"


def pin_ok(pin: Column) -> Column:
    return F.coalesce(pin.rlike(PIN_PATTERN), F.lit(False))


def hash_pin(pin: Column, salt: str | None = None) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes (optionally salted); null stays null."""
    data = pin if salt is None else F.concat(F.lit(salt), pin)
    return F.sha2(data, 256)


def _text_field(name: str) -> Column:
    """A field that was sent as JSON text; numbers, objects and lists give null."""
    sent = F.col(f"_s.{name}")
    return F.when(F.schema_of_variant(sent) == "STRING", F.try_variant_get(sent, "$", "string"))


def with_parsed_signup(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``name, user_id, password, product``, ``_text`` and ``valid``."""
    others = list(messages.columns)
    parsed = parse_object(messages, decode_utf8(value_col), SIGNUP_SCHEMA, "_s")
    complete = all_of([F.col(f).isNotNull() for f in SIGNUP_FIELDS])
    return (parsed.select(*others, *[_text_field(f).alias(f) for f in SIGNUP_FIELDS], "_text")
            .withColumn("valid", F.coalesce(complete, F.lit(False)) & pin_ok(F.col("password")))
            .withColumn("reason", signup_reject_reason()))


def signup_reject_reason() -> Column:
    """'not_object', 'missing_field' or 'bad_pin'; null for a valid signup."""
    all_null = all_of([F.col(f).isNull() for f in SIGNUP_FIELDS])
    is_object = F.when(~all_null, F.lit(True)).otherwise(
        F.coalesce(is_json_object(F.col("_text")), F.lit(False)))
    complete = all_of([F.col(f).isNotNull() for f in SIGNUP_FIELDS])
    return (F.when(~is_object, "not_object")
            .when(~complete, "missing_field")
            .when(~pin_ok(F.col("password")), "bad_pin"))
