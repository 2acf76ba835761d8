"""Near duplicates by SimHash, with candidates from chains of segments.

A fingerprint's 64 bits form a ring of eight segments.  When two fingerprints differ in
three bits at most, some segment starts a chain round the ring whose differences stay
within the chain's share of the three, however long the chain is: none in the first two
segments, one in the first five, two in the first seven.  So linked fingerprints agree
in the first two segments of that chain and in two of the next three.  That part is the
key under which they meet; the rest of the chain is checked before all 64 bits are.

Keys that very many fingerprints share are made longer by a quarter of the bits not yet
in them, as three differences leave one quarter alone.  A key of 52 bits has at most
4,096 fingerprints, so every group ends up small and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.components import connected_components
from petalflow.llm.scratch_tables import stored
from petalflow.llm.word_arrays import chunks
from petalflow.sources.tables import read_table

WORDS, SEED = 3, 42
#: Bits in which linked fingerprints differ at most, and segments of the ring.
DIFFER, SEGMENTS = 3, 8
#: Fingerprints that are compared with each other under one key.
GROUP = 4_096
#: Shingles whose bits are counted at a time.
PIECE = 1 << 16


def fingerprint(text: bytes | None, words: int = WORDS, seed: int = SEED) -> int:
    """The bits set in over half of the hashes of a text's word shingles (0 without words)."""
    own = (text or b"").lower().split()  # of bytes, both know ASCII only
    if not own:
        return 0
    joined = b" ".join(own)
    ends = list(accumulate(len(w) + 1 for w in own))
    size = min(words, len(own))
    spans = zip([0, *ends], ends[size - 1:])
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a: b - 1], seed) for a, b in spans), "<u8", len(own) - size + 1)
    ones = sum(np.unpackbits(hashes[at: at + PIECE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for at in range(0, len(hashes), PIECE))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, print) per row of ``documents`` (doc_id, text)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                prints = [fingerprint(text, words) for text in part.column("text").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, print long")


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def chain(start: int, length: int) -> int:
    """The bits of ``length`` segments round the ring from ``start`` on."""
    width = 64 // SEGMENTS
    return sum(((1 << width) - 1) << width * ((start + k) % SEGMENTS) for k in range(length))


def longest(differences: int) -> int:
    """Segments of the longest chain whose share of ``DIFFER`` is below ``differences`` + 1."""
    return max(k for k in range(1, SEGMENTS + 1) if DIFFER * k // SEGMENTS <= differences)


def first_keys() -> list[tuple[int, int]]:
    """(start, mask): the segments in which a chain from there agrees, one of those with a
    difference left out."""
    same, near = longest(0), longest(1)
    return [(start, signed(chain(start, near) & ~chain((start + out) % SEGMENTS, 1)))
            for start in range(SEGMENTS) for out in range(same, near)]


def longer_keys(mask: int) -> list[int]:
    """``mask`` with each quarter of its unused bits."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [signed((mask | sum(1 << b for b in quarter)) & (1 << 64) - 1) for quarter in np.array_split(free, DIFFER + 1)]


def join_groups(group: np.ndarray, start: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """For fingerprints sorted by group: the place of the first one of the group that each is
    linked to, directly or through others."""
    root = np.arange(len(prints))
    checks = [(np.array([chain(s, longest(d)) for s in range(SEGMENTS)], np.uint64)[start], d) for d in range(1, DIFFER)]
    at, apart = np.arange(len(prints) - 1), 1
    while len(at := at[at + apart < len(prints)]) and len(at := at[group[at] == group[at + apart]]):
        one = at
        for bits, most in checks:
            one = one[np.bitwise_count((prints[one] ^ prints[one + apart]) & bits[one]) <= most]
        one = one[np.bitwise_count(prints[one] ^ prints[one + apart]) <= DIFFER]
        while len(one := one[root[one] != root[one + apart]]):
            a, b = root[one], root[one + apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
        apart += 1
    return root


def close_prints(prints: DataFrame) -> DataFrame:
    """(a, b): links that join exactly the fingerprints (distinct ``print``) that chains of
    links of ``DIFFER`` bits or fewer join."""
    spark = prints.sparkSession
    keys = F.explode(F.array(*(F.struct(F.lit(s).alias("start"), F.lit(m).alias("mask")) for s, m in first_keys())))
    entries = prints.select("print", keys.alias("key")).select("print", "key.*")
    masks, links = {m for _, m in first_keys()}, []
    key = ["start", "mask", "value"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prints")
            sizes = np.diff(lists.offsets.to_numpy())
            own = lists.flatten().to_numpy().view(np.uint64)
            start = np.repeat(batch.column("start").to_numpy(), sizes)
            root = join_groups(np.repeat(np.arange(len(sizes)), sizes), start, own)
            joined = np.flatnonzero(root != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(own[joined].view(np.int64)), pa.array(own[root[joined]].view(np.int64))], ["a", "b"])

    while True:
        entries = entries.withColumn("value", F.col("print").bitwiseAND(F.col("mask")))
        shared = entries.groupBy(key).count().where("count > 1")
        entries = stored(entries.join(shared, key))
        small = entries.where(F.col("count") <= GROUP).groupBy(key).agg(F.collect_list("print").alias("prints"))
        links.append(stored(small.select("start", "prints").mapInArrow(link, "a long, b long").distinct()))
        large = entries.where(F.col("count") > GROUP)
        if large.isEmpty():
            break
        finer = [(m, f) for m in masks for f in longer_keys(m)]
        masks = {f for _, f in finer}
        table = spark.createDataFrame(finer, "mask long, finer long")  # a few thousand rows at most
        entries = large.join(F.broadcast(table), "mask").select("print", "start", F.col("finer").alias("mask")).distinct()
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def group_by_fingerprint(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over fingerprints that differ in at most
    three bits.

    Words are runs of non-space characters, A-Z lower-cased; a text shorter than a shingle
    is one shingle, and null, empty and blank texts have the fingerprint zero, which links
    like any other.  Every repeated row has a row in the result; a row without an id is
    grouped by its text like others.  Other columns are ignored.
    """
    rows = stored(fingerprints(documents, words))
    first = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_prints(first.select("print"))).withColumnRenamed("node", "print")
    named = first.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = stored(named.join(smallest, "component").select("print", "component_id"))
    return rows.join(known, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and the groups of those that nearly agree."""
    return group_by_fingerprint(read_table(spark, base_dir, "documents"))
