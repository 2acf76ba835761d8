"""Texts that are a known licence or licence notice as a whole.

Every text is brought to a canonical form in which case, punctuation, line breaks,
copyright lines and equivalent spellings make no difference, and the digests of
the canonical forms are joined.  Nothing else is compared, so a text that merely
mentions or quotes a licence never counts as one.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.sources.tables import read_table

#: One file per known text: licences by their SPDX name, notices as <name>.notice-<n>.
LICENCE_FOLDER = Path(__file__).with_name("licences")

#: Where a licence ends; advice on how to apply it may follow or be left out.
END = "END OF TERMS AND CONDITIONS"
#: Usual one-line notices, and what licences are called in them.
NOTICES = [f"{what}{how} under {the}{{}}" for what in ("", "This work is ", "This project is ", "This software is ", "This program is ", "This file is ")
           for how in ("licensed", "released", "distributed", "available") for the in ("", "the ", "the terms of the ")]
CALLED = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"], "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    **{f"{short}-{v}": [f"{name}{by}{n}" for name in (f"GNU {long}", f"GNU {short}") for by in (", version ", " v", " ") for n in {v, v.removesuffix(".0")}]
       for short, long, versions in (("GPL", "General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")))
       for v in versions},
    **{f"CC-{kind}-4.0": [f"CC {kind} 4.0"] for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
}

#: Spellings that licence texts use for the same word, each with the one kept.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "organisations": "organizations", "recognise": "recognize",
    "authorised": "authorized", "favour": "favor",
    "noninfringement": "non infringement", "per cent": "percent", "copyright owner": "copyright holder",
    "acknowledgement": "acknowledgment", "fulfil": "fulfill", "whilst": "while",
}

#: Every known text has one of these, so lines without them need no digest.
SIGNS = r"(?i)licen[cs]e|redistribution|(?:released|distributed|available)\P{L}+under"


def canonical_text(text: Column) -> Column:
    """Lower-case words of a text with single spaces, without copyright lines."""
    kept = F.regexp_replace(
        F.lower(text), r"(?m)^[ \t*#/;-]*+(?:copyright(?: \(c\)| ©)?+ [^\n]*(?:[0-9]{4}|<year>|\[yyyy\]|\[year\])[^\n]*|\(c\) [^\n]*|© ?[^\n]*|all rights reserved\.?[ \t]*)$", "")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(kept, r"[^\p{L}\p{N}]++", " ")), F.lit(" "))
    for other, one in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other} "), F.lit(f" {one} "))
    return F.trim(words)


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the canonical text; null when no word is left."""
    once = F.array(canonical_text(text))  # as an element it is computed once, though used twice
    return F.transform(once, lambda words: F.when(words != "", F.sha2(words, 256)))[0]


def known_texts(folder: Path = LICENCE_FOLDER) -> list[tuple[str, str]]:
    """(licence, text) of the files in ``folder``, with and without what follows their terms, and of usual notices."""
    texts = [(path.name.removesuffix(".txt").split(".notice")[0], path.read_text(encoding="utf-8"))
             for path in sorted(folder.glob("*.txt"))]
    texts += [(name, text[: text.index(END) + len(end)]) for name, text in texts if END in text for end in ("", END)]
    return texts + [(name, notice.format(called)) for name, names in CALLED.items() for called in names for notice in NOTICES]


def known_licences(spark: SparkSession, folder: Path = LICENCE_FOLDER) -> DataFrame:
    """(licence, digest) of all known texts."""
    texts = known_texts(folder)
    known = spark.createDataFrame(texts, "licence string, text string")
    return known.select("licence", canonical_digest(F.col("text")).alias("digest")).groupBy("digest").agg(F.min("licence").alias("licence"))


def match_licences(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``texts`` (any columns, one of them ``text``) with digest and licence in its place.

    licence is null where the whole text is no known one; so are null, empty and
    wordless texts.  ``known`` (licence, digest) has a row per digest.  Every row stays, repeated ones too.
    """
    return texts.withColumn("digest", canonical_digest(F.col("text"))).drop("text").join(known, "digest", "left")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that are a licence as a whole, and the licence notices standing on a line
    of their own in others, to keep licence boilerplate out of a corpus and to honour terms."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    known = F.broadcast(known_licences(spark))  # a row for each file of this package at most
    whole = match_licences(documents, known)
    lines = documents.select("doc_id", F.explode(F.split("text", "\n")).alias("text")).where(F.col("text").rlike(SIGNS))
    notices = (match_licences(lines, known).where("licence is not null")
               .groupBy("doc_id").agg(F.sort_array(F.collect_set("licence")).alias("notices")))
    return whole.join(notices, "doc_id", "left").select(
        "doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
