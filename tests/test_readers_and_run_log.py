"""File readers, and the run log written by retraining and read by the gates."""

from __future__ import annotations

import datetime as dt
import json
import os

from petalflow.functions.measurement import MEASURES
from petalflow.sources.files import read_csv, read_csv_raw, read_json_array


def _write_file(path, lines):
    with open(path, "w", newline="") as fh:
        fh.write("".join(l + "\n" for l in lines))


def test_csv_readers(spark, scratch):
    # Made-up landed file in the comma layout with a row-number column.
    path = os.path.join(scratch, "iris.csv")
    _write_file(path, ['"","Sepal.Length","Sepal.Width","Petal.Length","Petal.Width","Species"',
                       '"1",5.6,2.9,1.7,0.6,"setosa"', '"2",4.2,3,NA,0.7,"setosa"', '"3",8,2.1,5.9,1.9,"versicolor"'])
    df = read_csv(spark, path)
    assert df.columns == ["row_number", *MEASURES, "species"]
    rows = df.orderBy("row_number").collect()
    assert rows[1].sepal_width == 3.0 and rows[1].petal_length is None and rows[2].species == "versicolor"
    raw = read_csv_raw(spark, path).collect()
    assert len(raw) == 4 and raw[0]["_c0"] == "" and raw[0]["_c1"] == "Sepal.Length"


def test_json_array_reader(spark, scratch):
    # Made-up array file of training rows.
    path = os.path.join(scratch, "rows.json")
    rows = [{"sepal_length": 5.1, "sepal_width": 3.5, "petal_length": 1.4, "petal_width": 0.2, "species": "setosa"},
            {"sepal_length": None, "sepal_width": 3, "petal_length": 1, "petal_width": 1, "species": "x"}]
    with open(path, "w") as fh:
        json.dump(rows, fh, indent=2)
    from petalflow.functions.measurement import MEASUREMENT_SCHEMA
    got = read_json_array(spark, path, MEASUREMENT_SCHEMA).collect()
    assert len(got) == 2 and got[0].species == "setosa" and got[1].sepal_length is None
