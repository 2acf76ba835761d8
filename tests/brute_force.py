"""Plain-Python statements of the parsing rules, used as test oracles."""

from __future__ import annotations

import csv
import io
import json
import math
import unicodedata

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
RANGES = {"sepal_length": (0.5, 30), "sepal_width": (0.3, 10), "petal_length": (0.5, 40), "petal_width": (0.1, 15)}
SPECIES = ("setosa", "versicolor", "virginica")


def _only_nan(const):
    if const == "NaN":
        return float("nan")
    raise ValueError(const)


def measurement_reason(value: bytes | None):
    """(reason, parsed) for a raw message value; reason None means valid."""
    if value is None or len(value) == 0:
        return "empty", None
    text = value.decode("utf-8", "replace")
    if text.startswith('"'):
        text = text[1:]
    if text.endswith('"'):
        text = text[:-1]
    try:
        obj = json.loads(text, parse_constant=_only_nan)
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    vals = {}
    for m in MEASURES:
        v = obj.get(m)
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return "missing_measure", None
        vals[m] = float(v)
    if any(math.isnan(v) for v in vals.values()):
        return "nan_measure", None
    if not all(RANGES[m][0] <= vals[m] <= RANGES[m][1] for m in MEASURES):
        return "out_of_range", None
    sp = obj.get("species")
    if not isinstance(sp, str) or sp not in SPECIES:
        return "bad_species", None
    vals["species"] = sp
    return None, vals


def pin_ok(pin) -> bool:
    return isinstance(pin, str) and len(pin) == 4 and all(unicodedata.category(c) == "Nd" for c in pin)


def signup_reason(value: bytes | None):
    if value is None:
        return "not_object", None
    try:
        obj = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    fields = {f: obj.get(f) for f in ("name", "user_id", "password", "product")}
    if any(v is None for v in fields.values()):
        return "missing_field", fields
    if not pin_ok(fields["password"]):
        return "bad_pin", fields
    return None, fields


def csv_cells(text: str, sep: str) -> list[str]:
    if text == "":
        return []
    return next(csv.reader(io.StringIO(text), delimiter=sep, quotechar='"', doublequote=True))


def parse_csv_file(lines: list[tuple[int, str]]):
    """Rows and profile counters of one file given (line_no, line) pairs."""
    d = dict(lines)
    rows, prof = [], {"n_lines": len(lines), "n_rows": 0, "n_blank": 0, "n_header_repeats": 0,
                      "n_bad_width": 0, "n_null_cells": 0}
    if 1 not in d:
        return rows, prof, None
    header = d[1][:-1] if d[1].endswith("\r") else d[1]
    sep = ";" if ";" in header else ","
    hc = csv_cells(header, sep)
    names = ["row_number" if n == "" else n.replace(".", "_").lower() for n in hc]
    for no, line in sorted(lines):
        if no == 1:
            continue
        t = line[:-1] if line.endswith("\r") else line
        if t == "":
            prof["n_blank"] += 1
            continue
        if t == header:
            prof["n_header_repeats"] += 1
            continue
        cells = csv_cells(t, sep)
        if len(cells) != len(hc):
            prof["n_bad_width"] += 1
            continue
        prof["n_rows"] += 1
        row = {"line_no": no, "row_number": None}
        for name, cell in zip(names, cells):
            if name in MEASURES:
                if cell in ("NA", ""):
                    prof["n_null_cells"] += 1
                    row[name] = None
                else:
                    try:
                        row[name] = float(cell)
                    except ValueError:
                        row[name] = None
            elif name == "row_number":
                row[name] = int(cell) if cell.strip().lstrip("-").isdigit() else None
            elif name == "species":
                row[name] = cell
        rows.append(row)
    return rows, prof, sep
