"""How text filters overlap: what each removes, in every order they could run in.

A document is described by the set of filters that it fails, so however many documents
there are, a part of the corpus is a few dozen cells with counts.  A Gray code then
visits every subset of the filters by switching one filter on or off at a time.  Each
cell counts the active filters that it fails; only when that count leaves or reaches
zero do the survivors change.  The survivors of all subsets are kept, and whatever a
filter removes at any step of any order is the difference of two of them.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.scratch_tables import stored
from petalflow.sources.tables import read_table

#: What a document is counted as, besides itself.
LABELS = ["quality", "toxic"]
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on a text that is not null: A too short, B repetitive, C mostly
    capitals, D holds signs of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(documents: DataFrame) -> DataFrame:
    """(doc_id, part, fails) per row: fails has a bit for each filter of ``text_filters``,
    in their order, and one more (E) for a text that a smaller doc_id has too.

    Null texts count as empty and null languages as the part ''.  A row without an id has
    no smaller one and is none itself.
    """
    text = F.coalesce("text", F.lit(""))
    filters = text_filters(text)
    bits = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    rows = stored(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), bits.alias("fails"),
                                   F.unhex(F.sha2(text, 256)).alias("digest")))
    # Joined on the id as well, so that a text with a million copies is no hot key.
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("fails") + F.when(copy, 1 << len(filters)).otherwise(0)).alias("fails"))


def survivors(fails: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Counts left by every subset of the filters: row s is for the filters whose bits s has.

    ``fails`` holds the cells' failed filters as bits, ``counts`` a row of counts per cell.
    """
    left = np.zeros((1 << filters, counts.shape[1]), np.int64)
    left[0] = running = counts.sum(0)
    active, subset = np.zeros(len(fails), int), 0
    for step in range(1, 1 << filters):
        switched = step & -step  # the bit in which neighbours of a Gray code differ
        subset ^= switched
        hit = fails & switched > 0
        if subset & switched:
            running = running - counts[hit & (active == 0)].sum(0)
            active[hit] += 1
        else:
            active[hit] -= 1
            running = running + counts[hit & (active == 0)].sum(0)
        left[subset] = running
    return left


def steps_of_all_orders(cells: pd.DataFrame, letters: str) -> pd.DataFrame:
    """Every step of every order of the filters, for the cells of one part."""
    left = survivors(cells["fails"].to_numpy(), cells[["n", *LABELS]].to_numpy(np.int64), len(letters))
    everything, rows, shapley = len(left) - 1, [], dict.fromkeys(letters, 0)
    for order in permutations(letters):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << letters.index(letter)
            removed, good, toxic = left[before] - left[before | own]
            shapley[letter] += removed
            rows.append((cells["part"].iloc[0], "".join(order), step, left[before | own][0], removed, left[0][0] - left[own][0] - removed,
                         left[everything ^ own][0] - left[everything][0], good, toxic, letter))
            before |= own
    table = pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])
    return table.assign(shapley=table["shapley"].map(shapley))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """A row for each language, order of the filters A to E and step in that order.

    kept: documents left after the step; removed: those it removes; redundant: those that
    fail its filter but are gone already; unique_fails: those failing its filter only;
    good_lost and toxic_lost: removed ones labelled quality 1 and toxic 1; shapley: what its
    filter removes, summed over all orders.

    A document is labelled so if any row of ``labels`` (doc_id, quality, toxic) with its id is.
    Repeated rows of ``documents`` (doc_id, text, lang) count as often as they occur; other
    columns are ignored.  Without documents the result is empty.
    """
    known = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in LABELS))
    cells = (failed_filters(documents).join(known, "doc_id", "left").groupBy("part", "fails")
             .agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in LABELS)))
    return cells.groupBy("part").applyInPandas(lambda own: steps_of_all_orders(own, "ABCDE"), STEPS)


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which filters of the corpus are redundant or costly, per language and order."""
    return audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
