"""Repaired messages, reconciled loads, held-back rows and cross-validation.

Messages and rows that are not read from the tables are made up here.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from petalflow.functions.measurement import MEASURE_RANGES, MEASURES, SPECIES
from petalflow.plans import repairs, training_checks
from petalflow.plans.measurement_topic import measurement_rejects
from petalflow.sinks.lake import LAKE_SCHEMA

GOOD = {"sepal_length": 5.1, "sepal_width": 3.5, "petal_length": 1.4, "petal_width": 0.2, "species": "setosa"}


def strict(text: str):
    def refuse(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=refuse, strict=False)


def repaired(raw: str | None) -> tuple | None:
    """The repair rules, one message at a time."""
    try:
        value = strict(raw)
        text = value if isinstance(value, str) else raw
    except (ValueError, TypeError):
        text = raw
    if text is raw and text:
        text = text.removeprefix('"')
        text = text.removesuffix('"')
    try:
        value = strict(text)
    except (ValueError, TypeError):
        return None
    if isinstance(value, list) and len(value) == 1:
        value = value[0]
    if not isinstance(value, dict):
        return None
    found = []
    for name in [*MEASURES, "species"]:
        same = [k for k in value if re.sub("[A-Z]", lambda m: m[0].lower(), k) == name]
        sent = value[name] if name in value else value[same[0]] if len(same) == 1 else None
        if name == "species":
            sent = sent.strip(" ").lower() if isinstance(sent, str) else None
            if sent not in SPECIES:
                return None
        else:
            if isinstance(sent, str) and re.fullmatch(r"-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?", sent):
                sent = float(sent)
            low, high = MEASURE_RANGES[name]
            if isinstance(sent, bool) or not isinstance(sent, (int, float)) or not low <= sent <= high:
                return None
            sent = float(sent)
        found.append(sent)
    return tuple(found)


def test_repairs_equal_the_rules(spark, sf0001):
    odd = [json.dumps(json.dumps(GOOD)), json.dumps([GOOD]), json.dumps([GOOD, GOOD]), json.dumps([[GOOD]]), "[]", "[1]", None, "", '"', "{}",
           json.dumps(json.dumps([GOOD])), json.dumps(json.dumps(json.dumps(GOOD))), f'"{json.dumps([GOOD])}"', json.dumps(GOOD)[:-1],
           json.dumps(GOOD | {"Species": "x", "species": " Setosa "}), json.dumps({k.upper(): v for k, v in GOOD.items()}),
           json.dumps({"Sepal_length": 5, "SEPAL_length": 5, **{k: v for k, v in GOOD.items() if k != "sepal_length"}}),
           *(json.dumps(GOOD | {"sepal_length": v}) for v in ("5", "5.", " 5", "05", "5e0", "NaN", True, [5], {"a": 5}, None, "5\n", 1e400, "1e400")),
           json.dumps(GOOD | {"species": 5}), json.dumps(GOOD | {"species": "setosa\t"}), json.dumps(GOOD).upper(), json.dumps(GOOD) + " x", json.dumps([GOOD]) + "]",
           json.dumps([GOOD | {"species": "VIRGINICA", "note": 'é " \\ [ { \n'}], ensure_ascii=False)]
    rows = [(99, i, raw) for i, raw in enumerate(odd)]
    rows += [(r.partition, r.offset, r.raw) for r in measurement_rejects(spark, sf0001).collect()]
    found = repairs.repair_messages(spark.createDataFrame(rows, "partition int, offset long, raw string").repartition(4)).collect()
    want = {(p, o, *r) for p, o, raw in rows if (r := repaired(raw))}
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 50


def test_a_rejected_text_is_parsed_once(spark):
    """Made-up messages: texts and parses are not derived again for each use, and repeated messages stay apart."""
    rows = [(0, 1, json.dumps([GOOD])), (0, 1, json.dumps([GOOD])), (0, 2, ""), (0, 3, None)]
    found = repairs.repair_messages(spark.createDataFrame(rows, "partition int, offset long, raw string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType(VariantType") == 2  # the message, and its content where that is a list
    assert plan.count("from_json(MapType(StringType,VariantType") == 1
    assert [tuple(r) for r in found.collect()] == [(0, 1, *GOOD.values())] * 2


def test_repaired_readings_return_once(spark, scratch):
    good = json.dumps([GOOD])
    rejects = spark.createDataFrame([(0, i, good if i % 2 else "no flower") for i in range(10)], "partition int, offset long, raw string")
    noted, lake = f"{scratch}/repairs", f"{scratch}/lake"
    for n in (4, 10, 10):
        left = repairs.run_reject_repair(spark, rejects.where(F.col("offset") < n), noted, lake)
        assert left.count() == n // 2 and left.where(F.col("raw") == good).count() == 0
        assert spark.read.schema(LAKE_SCHEMA).parquet(lake).count() == n // 2


def test_reconciled_readings_equal_a_bag_difference(spark):
    nan, schema = float("nan"), "sepal_length double, sepal_width double, petal_length double, petal_width double, species string"
    kinds = [(1.0, 2.0, None, nan, "a"), (1.0, 2.0, nan, None, "a"), (1.0, 2.0, None, nan, "A"), (1.0, 2.0, 3.0, 4.0, None), (0.1, 2.0, 3.0, 4.0, "a")]
    lake, table = [kinds[0]] * 3 + [kinds[1]] * 2 + kinds[3:4], [kinds[0]] * 3 + [kinds[1]] + [kinds[2]] * 2 + kinds[3:]
    found = {str(tuple(r)[:5]): tuple(r)[5:] for r in training_checks.reconcile(spark.createDataFrame(lake, schema), spark.createDataFrame(table, schema)).collect()}
    a, b = Counter(map(str, lake)), Counter(map(str, table))
    assert found == {k: (a[k], b[k], b[k] - a[k]) for k in a | b if a[k] != b[k]} and len(found) == 3


def test_outliers_are_set_aside(spark, scratch):
    rows = [(i, 5.0 + i % 5 / 10, 3.0, None, float("nan"), "setosa") for i in range(40)]
    rows += [(40, 6.6, 3.0, 1.0, 1.0, "setosa"), (41, 6.7, 2.9, None, 1.0, "setosa"), (42, 99.0, 99.0, 99.0, 99.0, None), (43, 99.0, 1.0, 1.0, 1.0, "rose")]
    table = spark.createDataFrame(rows, "idx long, sepal_length double, sepal_width double, petal_length double, petal_width double, species string")
    kept, held = training_checks.split_outliers(table, f"{scratch}/rows")
    # Quartiles 5.1 and 5.3: 5.9 is the bound.  All widths are 3.0, so any other one is out.
    assert {r.idx: r.measures for r in held.collect()} == {40: ["sepal_length"], 41: ["sepal_length", "sepal_width"]}
    assert sorted(r.idx for r in kept.collect()) == [*range(40), 42, 43] and kept.columns == table.columns


def test_cross_validation_chooses_and_saves_a_model(spark, sf0001, scratch):
    from pyspark.ml import PipelineModel

    found = training_checks.logistic_cross_validate(spark, sf0001, f"{scratch}/model").collect()
    table = spark.read.parquet(f"{sf0001}/measurement_rows.parquet").toPandas().dropna()
    assert [r.c for r in found] == [0.01, 0.1, 0.5, 1.0, 10.0] and {r.n_rows for r in found} == {len(table)}
    best = max(found, key=lambda r: (r.n_correct, -r.c))
    assert [r.c for r in found if r.chosen] == [best.c] and all(math.isclose(r.accuracy, r.n_correct / r.n_rows) for r in found)
    assert found[2].accuracy > 0.75
    model = PipelineModel.load(f"{scratch}/model")
    raw = spark.createDataFrame([(5.0, 3.4, 1.4, 0.2), (6.6, 3.0, 5.6, 2.1)], ", ".join(f"{m} double" for m in MEASURES))
    assert [r.prediction for r in model.transform(raw).collect()] == [0.0, 2.0]  # setosa and virginica
    empty = f"{scratch}/empty"
    spark.read.parquet(f"{sf0001}/measurement_rows.parquet").limit(0).write.parquet(f"{empty}/measurement_rows.parquet")
    assert training_checks.logistic_cross_validate(spark, empty).collect() == []
