"""Reprocessing of quarantined measurement messages.

Producers make a few mistakes that can be undone without guessing: text encoded twice, an
object in a list of one, field names in another case, numbers sent as text, untidy labels.
Repaired readings return to the lake, all other messages stay in quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.functions.measurement import MEASURES, is_json_object, is_valid_measurement, strip_outer_quotes
from petalflow.functions.timecols import time_partition_columns
from petalflow.plans.measurement_topic import measurement_rejects
from petalflow.session import list_child_names
from petalflow.sinks.batches import land_batch
from petalflow.sinks.lake import HOUR_PARTS

JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\z"
REPAIRED = f"partition int, offset bigint, {', '.join(f'{m} double' for m in MEASURES)}, species string"
_END = "end of text"


def _values(text: Column) -> Column:
    """The JSON values in a text, followed by a mark that is missing where the text is cut off."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')), "array<variant>")


def _only_value(values: Column) -> Column:
    """The JSON value of a text, from its ``_values``, or null where the text is not exactly one value."""
    whole = (F.size(values) == 2) & (F.try_variant_get(F.get(values, F.lit(1)), "$", "string") == _END)
    return F.when(whole, F.get(values, F.lit(0)))


def _is(value: Column, kind: str) -> Column:
    return F.startswith(F.schema_of_variant(value), F.lit(kind))


def _field(name: str) -> Column:
    """The value of a field in ``fields``: under its exact name, else under the only name
    that differs from it in ASCII case."""
    exact = F.filter("fields", lambda f: f["key"] == name)
    lowered = F.filter("fields", lambda f: F.translate(f["key"], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz") == name)
    return F.when(F.size(exact) > 0, F.element_at(exact, -1)["value"]).when(F.size(lowered) == 1, F.get(lowered, F.lit(0))["value"])


def repair_messages(rejects: DataFrame) -> DataFrame:
    """Readings of the messages (partition, offset, raw) that are valid once repaired.

    Each repair is tried once, in this order: text that is one JSON string gives way to its
    content, other text loses a pair of outer quotes; a list of exactly one object gives way to it;
    field names match in any ASCII case; a measure sent as the text of a JSON number is
    that number; a label loses outer spaces and capitals.
    """
    message = ["partition", "offset"]

    # What is read several times is a column of its own, derived once.  A filter would derive
    # plain columns once more for itself, so the columns it reads go through inline(array(struct)).
    def settled(df: DataFrame, *columns: Column) -> DataFrame:
        return df.select(*message, F.inline(F.array(F.struct(*columns))))

    sent = rejects.select(*message, "raw", _values(F.col("raw")).alias("values"))
    sent = sent.select(*message, "raw", _only_value(F.col("values")).alias("value"))
    unquoted = F.when(_is(F.col("value"), "STRING"), F.try_variant_get("value", "$", "string")).otherwise(strip_outer_quotes(F.col("raw")))
    text = sent.select(*message, unquoted.alias("text"))
    listed = F.when(F.startswith(F.ltrim("text"), F.lit("[")), _values(F.col("text")))
    value = text.select(*message, "text", listed.alias("values"))
    value = value.select(*message, "text", _only_value(F.col("values")).alias("value"))
    only = F.try_variant_get("value", "$[0]", "variant")
    single = _is(F.col("value"), "ARRAY") & _is(only, "OBJECT") & F.try_variant_get("value", "$[1]", "variant").isNull()
    text = settled(value, F.when(single, F.to_json(only)).otherwise(F.col("text")).alias("text"))
    fields = text.where(is_json_object(F.col("text"))).select(*message, F.map_entries(F.from_json("text", "map<string, variant>")).alias("fields"))
    found = fields.select(*message, *(_field(name).alias(name) for name in [*MEASURES, "species"]))

    def measure(name: str) -> Column:
        value, as_text = F.col(name), F.try_variant_get(name, "$", "string")
        number = _is(value, "BIGINT") | _is(value, "DECIMAL") | _is(value, "DOUBLE") | (_is(value, "STRING") & as_text.rlike(JSON_NUMBER))
        return F.when(number, as_text.try_cast("double")).alias(name)

    label = F.when(_is(F.col("species"), "STRING"), F.lower(F.trim(F.try_variant_get("species", "$", "string")))).alias("species")
    return settled(found, *(measure(m) for m in MEASURES), label).where(is_valid_measurement())


def reject_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings hidden in the topic's rejected messages."""
    return repair_messages(measurement_rejects(spark, base_dir))


def still_rejected(spark: SparkSession, rejects: DataFrame, repairs_root: str) -> DataFrame:
    """The quarantine without the messages whose readings have returned to the lake."""
    if not list_child_names(spark, repairs_root):
        return rejects
    done = spark.read.schema(REPAIRED).parquet(repairs_root).select("partition", "offset")
    return rejects.join(done, ["partition", "offset"], "left_anti")


def run_reject_repair(spark: SparkSession, rejects: DataFrame, repairs_root: str, lake_root: str) -> DataFrame:
    """Append the repaired readings to the lake, each once, and return what stays in quarantine.

    Readings are noted under ``repairs_root`` first and land in the lake from there.  A run
    that stopped in between is finished by the next one, and what is noted is not repaired again.
    """
    def land(run: str) -> None:
        noted = spark.read.schema(f"{REPAIRED}, {', '.join(f'{p} string' for p in HOUR_PARTS)}").parquet(f"{repairs_root}/{run}")
        land_batch(noted.drop("partition", "offset"), lake_root, f"repair-{run}", HOUR_PARTS)

    runs = sorted(n for n in list_child_names(spark, repairs_root) if "_SUCCESS" in list_child_names(spark, f"{repairs_root}/{n}"))
    if runs:
        land(runs[-1])
    run = f"run={len(runs):06d}"
    hour = time_partition_columns(spark, F.current_timestamp())
    fresh = repair_messages(still_rejected(spark, rejects, repairs_root) if runs else rejects)
    fresh.select("*", *(c.alias(n) for n, c in hour.items())).write.mode("overwrite").parquet(f"{repairs_root}/{run}")
    land(run)
    return still_rejected(spark, rejects, repairs_root)
