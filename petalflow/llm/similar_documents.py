"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two sets are candidates when they share a key, and the kind of key depends on
size.  A small set lists every subset that a partner would have to share.  For a
large set that is hopeless, so its shingles are dealt into parts by hash, one
part more than two linked sets can differ in, and each part is an entry of an
inverted list: linked sets agree in one whole part at least.  (Lists of single
shingles would tie together all documents that quote the same passage, so parts of
one shingle are not listed either.)  The size at which the second way gets cheaper is worked out from both costs.

Linked sets agree not in one part only but in all that their differences leave
untouched, so a set that shares fewer keys than that with others is out.  A key ties
those left to the smallest of them: a group of a million copies gives a million
candidates and not their square.  Groups of candidates are then tested exactly, in
blocks, by counting common shingles as a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.components import connected_components
from petalflow.llm.scratch_tables import stored
from petalflow.llm.word_arrays import SPACED_WORDS, chunks, mix, text_bytes, word_hashes
from petalflow.sources.tables import read_table

WORDS = 4
#: Least intersection in hundredths of the union.
SHARE = 85
#: Reading a list entry and testing what it finds weighs as much as writing this many keys.
LIST_COST = 8
#: Sets in a block of the exact test; a group is tested block against block.
BLOCK = 512
#: Bytes of keys that one task gathers.
BUCKET_BYTES = 32 << 20

_K = np.uint64(0xD6E8FEB86659FD93)
_NEED = np.uint64(0xFF)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and their n + 1 offsets."""
    hashes, bounds = word_hashes(*text_bytes(texts), SPACED_WORDS)
    lengths = np.diff(bounds)
    if not len(hashes):
        return hashes, np.zeros(len(bounds), np.int64)
    sizes = np.where(lengths >= words, lengths - words + 1, np.minimum(lengths, 1))
    offsets = np.r_[0, np.cumsum(sizes)]
    starts = np.repeat(bounds[:-1] - offsets[:-1], sizes) + np.arange(offsets[-1])
    spans = np.repeat(np.minimum(lengths, words), sizes)
    rolled = np.zeros(len(starts), np.uint64)
    for k in range(words):
        there = k < spans
        rolled[there] = (rolled[there] + hashes[starts[there] + k]) * _K
    found = mix(rolled + spans.astype(np.uint64))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        found[a:b].sort()
    new = np.r_[True, found[1:] != found[:-1]]
    new[offsets[:-1][sizes > 0]] = True
    return found[new], np.r_[0, np.cumsum(new)][offsets]


def set_ids(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per set, equal for equal sets."""
    total = np.r_[np.uint64(0), np.cumsum(mix(found), dtype=np.uint64)]
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def least_common(a: int, b: int, share: int) -> int:
    """Shingles that linked sets of these sizes have in common at least."""
    return -(-share * (a + b) // (100 + share))


def subset_sizes(n: int, share: int) -> list[int]:
    """Sizes of the subsets that a set of ``n`` can share with a partner of any size."""
    return sorted({c for b in range(-(-share * n // 100), 100 * n // share + 1)
                   if (c := least_common(n, b, share)) <= min(n, b)})


@cache
def level_parts(level: int, share: int) -> tuple[int, int]:
    """Largest size of a level and the parts of its sets: a few more than linked sets can
    differ in, for those parts that get fewer than two shingles."""
    largest = int(8 * 1.5 ** level)
    return largest, 4 + 5 * (2 * largest - 2 * least_common(largest, largest, share)) // 4


@cache
def heavy_from(share: int) -> int:
    """The size from which inverted lists cost less than listing subsets."""
    n = 2
    while sum(comb(n, c) for c in subset_sizes(n, share)) <= LIST_COST * level_parts(level_of(n, share), share)[1]:
        n += 1
    return n


def level_of(n: int, share: int) -> int:
    level = 0
    while level_parts(level, share)[0] < n:
        level += 1
    return level


def candidate_keys(found: np.ndarray, bounds: np.ndarray, share: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and the position of the set that each belongs to.  The last byte of a key is no
    part of it: it holds how many of the set's keys a linked set has at least."""
    sizes, spread = np.diff(bounds), mix(found)
    boundary = heavy_from(share)
    keys, owners = [], []
    for i in np.flatnonzero((sizes > 0) & (sizes < boundary)).tolist():
        own = spread[bounds[i]: bounds[i + 1]].tolist()
        for c in subset_sizes(len(own), share):
            sums = [(sum(own) - sum(out) + (c << 40)) & (2**64 - 1) for out in combinations(own, len(own) - c)]
            keys.append(mix(np.array(sums, np.uint64)) & ~_NEED | np.uint64(1))
            owners.append(np.full(len(sums), i))
    # Sets that reach a size at which partners are large take part in the lists too.
    large = np.flatnonzero(sizes >= -(-share * boundary // 100))
    if not len(large):
        return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    tops = np.array([level_parts(k, share)[0] for k in range(level_of(int(sizes.max()), share) + 2)])
    own_level = np.searchsorted(tops, sizes[large])
    upward = np.ceil(share * (tops[own_level] + 1) / 100) <= sizes[large]  # a partner may be one level up
    members, levels = np.r_[large, large[upward]], np.r_[own_level, own_level[upward] + 1]
    largest, parts = np.array([level_parts(k, share) for k in range(len(tops) + 1)])[levels].T
    both = sizes[members] + np.minimum(largest, 100 * sizes[members] // share)  # with the largest partner of the level
    differ = both - 2 * (-(-share * both // (100 + share))) + 1
    first = np.r_[0, np.cumsum(parts)]
    counts = sizes[members]
    place = np.repeat(bounds[members] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
    part = np.repeat(first[:-1], counts) + ((found[place] >> np.uint64(33)).astype(np.int64) % np.repeat(parts, counts))
    sums = np.zeros(first[-1], np.uint64)
    np.add.at(sums, part, spread[place])
    filled = np.bincount(part, minlength=first[-1]) > 1
    number = np.arange(first[-1]) - np.repeat(first[:-1], parts)
    digests = mix(sums + (number * 64 + np.repeat(levels, parts) + 1).astype(np.uint64) * _K)
    spare = np.add.reduceat(filled.astype(np.int64), first[:-1]) - differ
    need = np.clip(np.repeat(spare, parts), 1, 255).astype(np.uint64)
    keys.append((digests & ~_NEED | need)[filled])
    owners.append(np.repeat(members, parts)[filled])
    # Too many near-empty parts for the rule above: these few sets list single shingles instead.
    for i in np.unique(members[spare <= 0]).tolist():
        n = int(sizes[i])
        keys.append(found[bounds[i]: bounds[i] + n + share * n // -100 + 1] & ~_NEED | np.uint64(1))
        owners.append(np.full(len(keys[-1]), i))
    return np.concatenate(keys), np.concatenate(owners)


def shared_entries(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the entries whose key several nodes have, and of one entry per key."""
    order = np.lexsort((nodes, keys & ~_NEED))
    names, owners = keys[order] & ~_NEED, nodes[order]
    new = np.r_[True, names[1:] != names[:-1]][: len(names)]
    fresh = new | np.r_[True, owners[1:] != owners[:-1]][: len(names)]  # copies of a set count once
    several = np.bincount(np.cumsum(new) - 1, weights=fresh)[np.cumsum(new) - 1] > 1 if len(names) else new
    return order[several & fresh], order[new]


def shared_keys(documents: DataFrame, buckets: int, words: int, share: int) -> DataFrame:
    """(key, node, need): sets and the keys that they share with other sets.

    A chunk of documents sends one entry per key to the task that gathers the key, and
    what is already shared within the chunk to any task, so that no key is hot.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found, bounds = shingle_sets(part.column("text"), words)
                keys, owners = candidate_keys(found, bounds, share)
                nodes = set_ids(found, bounds)[owners]
                shared, one = shared_entries(keys, nodes)
                for known, at in ((True, shared), (False, one)):
                    spread = nodes[at].view(np.uint64) if known else keys[at] >> np.uint64(8)
                    bucket = (spread % np.uint64(buckets)).astype(np.int64)
                    at = at[np.argsort(bucket, kind="stable")]
                    some, starts = np.unique(np.sort(bucket), return_index=True)
                    packed = [np.stack([keys[x].view(np.int64), nodes[x]]).tobytes() for x in np.split(at, starts[1:])] if len(at) else []
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some, pa.int64()), pa.array([known] * len(some), pa.bool_()), pa.array(packed, pa.binary())],
                        ["bucket", "known", "data"])

    def gather(table: pa.Table) -> pa.Table:
        split = {False: [np.zeros((2, 0), np.int64)], True: [np.zeros((2, 0), np.int64)]}
        for known, data in zip(table["known"].to_pylist(), table["data"]):
            split[known].append(np.frombuffer(data.as_buffer(), np.int64).reshape(2, -1))
        entries = np.concatenate(split[False], 1)
        entries = entries[:, shared_entries(entries[0].view(np.uint64), entries[1])[0]]
        keys, nodes = np.concatenate([*split[True], entries], 1)
        return pa.table({"key": keys >> 8, "node": nodes, "need": keys & 255})

    packed = documents.select("text").mapInArrow(write, "bucket long, known boolean, data binary")
    return packed.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(gather, "key long, node long, need long")


def candidate_pairs(documents: DataFrame, buckets: int, words: int, share: int) -> DataFrame:
    """(a, b): sets that share enough keys with others, each with the smallest such set that has a key of its."""
    entries = stored(shared_keys(documents, buckets, words, share))
    enough = entries.groupBy("node").agg(F.count("*").alias("n"), F.min("need").alias("least")).where("n >= least").select("node")
    entries = stored(entries.select("key", "node").join(enough, "node"))
    hubs = entries.groupBy("key").agg(F.min("node").alias("b"))
    return entries.join(hubs, "key").where("node <> b").select(F.col("node").alias("a"), "b").distinct()


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Common elements of every pair of sets, as a matrix product over slices of the elements."""
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    column = np.cumsum(np.r_[True, flat[1:] != flat[:-1]]) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        x, y = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        has[owner[x:y], column[x:y] - start] = 1
        total += has @ has.T
    return total.astype(np.int64)


def test_block(rows: pd.DataFrame, words: int, share: int) -> pd.DataFrame:
    """Links of the sets of one block pair: for each set the smallest set it is joined
    to within the block, and the documents it links with."""
    found, bounds = shingle_sets(pa.array(rows["text"], pa.string()), words)
    rows = rows[set_ids(found, bounds) == rows["node"].to_numpy()]  # another text under the same id
    at = rows.drop_duplicates("node").sort_values("node").index
    rows = rows.loc[at]
    sets = [found[bounds[i]: bounds[i + 1]] for i in at]
    sizes = np.array([len(s) for s in sets])
    common = common_counts(sets)
    links = 100 * common >= share * (sizes[:, None] + sizes[None, :] - common)
    block = rows["block"].to_numpy()
    if (block != block[0]).any():  # pairs within a block are tested where it meets itself
        links &= block[:, None] != block[None, :]
    np.fill_diagonal(links, False)
    degree = links @ rows["copies"].to_numpy()
    np.fill_diagonal(links, True)
    label = np.arange(len(rows))
    while True:
        nearest = np.where(links, label[None, :], len(label)).min(1)
        if (nearest == label).all():
            break
        label = nearest
    node = rows["node"].to_numpy()
    return pd.DataFrame({"node": node, "joined": node[label], "links": degree})


def similar_documents(documents: DataFrame, words: int = WORDS, share: int = SHARE) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_shingles, component_id, n_links.

    A document's set holds its distinct shingles of ``words`` words (runs of
    non-space characters, A-Z lower-cased); a shorter text is one shingle.  Two
    documents are linked when their common shingles are at least ``share`` hundredths
    of all theirs.  component_id is the smallest doc_id reachable over links, and
    n_links the number of other rows linked directly.  Null and empty texts have no
    shingles, no links and their own id.  Every repeated row counts as a document;
    other columns are ignored.
    """
    documents = documents.select("doc_id", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found, bounds = shingle_sets(part.column("text"), words)
                sizes = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(set_ids(found, bounds), pa.int64(), mask=sizes == 0)],
                    ["doc_id", "n_shingles", "node"])

    rows = stored(documents.mapInArrow(describe, "doc_id long, n_shingles long, node long"))
    classes = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    key_bytes = (rows.agg(F.sum("n_shingles")).first()[0] or 0) * 16 * 0.35
    groups = connected_components(candidate_pairs(documents, 12 + int(key_bytes / BUCKET_BYTES), words, share))

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (groups.join(blocks, "component").join(classes, "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))
    with_text = members.join(documents.withColumnRenamed("doc_id", "first_id"), "first_id")
    paired = with_text.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tested = stored(
        paired.groupBy("component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
        .applyInPandas(lambda pdf: test_block(pdf.reset_index(drop=True), words, share), "node long, joined long, links long"))

    joined = connected_components(tested.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    links = tested.groupBy("node").agg(F.sum("links").alias("links"))
    classes = classes.join(joined, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = classes.join(first, "component").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.join(known, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(documents: DataFrame, words: int = 5, share: int = 80) -> DataFrame:
    """``documents`` with only the smallest doc_id of each group of near duplicates.

    Documents are near duplicates when their shingles of ``words`` words agree in ``share``
    hundredths: a copy with up to a quarter of new text added still goes.
    Of a repeated row one copy stays; two different texts under one id both stay.  Null
    and empty texts are nobody's duplicates, but repeat as rows.
    """
    groups = stored(similar_documents(documents, words, share))
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct())
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = documents.join(copies, "doc_id", "left_anti")
    same_id = documents["doc_id"].eqNullSafe(repeated["doc_id"])
    return kept.join(repeated, same_id, "left_anti").unionByName(
        kept.join(repeated, same_id, "left_semi").dropDuplicates(["doc_id", "text"])).select(*documents.columns)


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, to keep one of each before training."""
    return similar_documents(read_table(spark, base_dir, "documents"))
