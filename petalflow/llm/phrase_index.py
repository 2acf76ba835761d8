"""Benchmark decontamination with a distributed positional inverted index.

The documents are cut into segments of a few MB.  For each segment the index
stores, per word of the test suite, the sorted positions at which it occurs (its
postings).  A ten-word window of a test item is looked up from its rarest word:
that word's postings, moved by its place in the window, are intersected with
those of the next rarest word, and so on.  Allowing a few words of difference in
place turns the same intersection into a proximity search.

Segments are independent, so neither a frequent word nor a large group of copies
ever meets in one task, and nothing is shuffled but word counts.  A large test suite
is searched in parts, whose hits are merged per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.scratch_tables import stored
from petalflow.llm.word_arrays import ALNUM_WORDS, chunks, text_bytes, word_hashes
from petalflow.sources.tables import read_table

WINDOW = 10
ALNUM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # words, once A-Z are lower-cased
#: Words of difference in place that a proximity match allows.
SLOP = 2
#: Words of the test suite that a task holds at a time (some 200 MB with their windows).
PART_WORDS = 500_000
#: Shorter test items are everyday phrases, for which no document is dropped.
LEAST_LEAK_WORDS = 5


class TestSuite:
    """The windows of all test items over a vocabulary of word hashes."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int = WINDOW):
        self.items = [item for item, _ in items]
        hashes = [words for _, words in items]
        lengths = [len(words) for words in hashes]
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.vocabulary, terms = np.unique(flat, return_inverse=True)
        found: dict[bytes, tuple[np.ndarray, list[int]]] = {}
        at = 0
        for item, n in enumerate(lengths):
            own = terms[at: at + n].astype(np.int32)
            at += n
            for start in range(max(1, n - window + 1)):
                piece = own[start: start + window]
                found.setdefault(piece.tobytes(), (piece, []))[1].append(item)
        self.windows = [w for w, _ in found.values()]
        self.window_items = [sorted(set(i)) for _, i in found.values()]

    def order_by_rarity(self, counts: np.ndarray) -> None:
        """Fix, for each window, the order in which its words' postings are intersected."""
        self.rarest_first = [np.argsort(counts[w], kind="stable") for w in self.windows]
        self.rarest = np.array([w[o[0]] for w, o in zip(self.windows, self.rarest_first)], np.int64)


def test_suites(items: DataFrame, part_words: int = PART_WORDS) -> Iterator[TestSuite]:
    """The test items (item_id, text) in suites of ``part_words`` words, or of one longer item; at least one suite."""
    part, total = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words, _ = word_hashes(*text_bytes(pa.array([row.text], pa.string())), ALNUM_WORDS)
        if part and total + len(words) > part_words:
            yield TestSuite(part)
            part, total = [], 0
        if len(words):
            part.append((row.item_id, words))
            total += len(words)
    yield TestSuite(part)


INDEX_SCHEMA = "doc_ids array<long>, bounds binary, list_ends binary, postings binary"


def build_index(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One row per segment of documents: ids, word offsets, and the postings of ``vocabulary``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in chunks(batch, "text"):
                words, bounds = word_hashes(*text_bytes(part.column("text")), ALNUM_WORDS)
                at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                positions = np.flatnonzero(known[at] == words) if len(known) else np.zeros(0, np.int64)
                terms = at[positions]
                postings = positions[np.argsort(terms, kind="stable")].astype(np.int32)
                ends = np.cumsum(np.bincount(terms, minlength=len(known)))
                ids = pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array([x.tobytes()], pa.binary()) for x in (bounds, ends.astype(np.int32), postings))],
                    ["doc_ids", "bounds", "list_ends", "postings"])

    return documents.select("doc_id", "text").mapInArrow(run, INDEX_SCHEMA)


def word_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """Occurrences of each word of the vocabulary in all documents (each task sends its sums)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for ends in batch.column("list_ends").to_pylist():
                total += np.diff(np.frombuffer(ends, np.int32), prepend=0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some], pa.int64())], ["term", "n"])

    counts = np.zeros(n_terms, np.int64)
    for row in index.select("list_ends").mapInArrow(run, "term long, n long").groupBy("term").sum("n").toLocalIterator():
        counts[row[0]] = row[1]
    return counts


class Segment:
    """The postings of some documents, ready to be searched."""

    def __init__(self, bounds: bytes, list_ends: bytes, postings: bytes):
        self.bounds = np.frombuffer(bounds, np.int64)
        self.ends = np.frombuffer(list_ends, np.int32)
        self.postings = np.frombuffer(postings, np.int32)

    def of(self, term: int) -> np.ndarray:
        return self.postings[self.ends[term - 1] if term else 0: self.ends[term]]

    def find(self, window: np.ndarray, order: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the window's occurrences and the documents they are in.  With
        ``slop``, each word may stand that many places off, seen from the rarest word."""
        starts = self.of(window[order[0]]).astype(np.int64) - order[0]
        documents = np.searchsorted(self.bounds, starts + order[0], side="right") - 1
        low, high = self.bounds[documents], self.bounds[documents + 1]
        if not slop:
            inside = (starts >= low) & (starts + len(window) <= high)
            starts, documents, low, high = starts[inside], documents[inside], low[inside], high[inside]
        for place in order[1:]:
            if not len(starts):
                break
            postings = self.of(window[place])
            if not len(postings):
                return starts[:0], documents[:0]
            first = np.maximum(starts + place - slop, low)
            at = np.searchsorted(postings, first)
            there = postings[np.minimum(at, len(postings) - 1)]
            keep = (at < len(postings)) & (there <= starts + place + slop) & (there < high)
            starts, documents, low, high = starts[keep], documents[keep], low[keep], high[keep]
        return starts, documents


RUNS = "array<struct<start:int,end:int>>"


def covered_runs(covered: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Per document, the runs of covered words as (start, end) from its first word."""
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(covered))]
    cuts = cuts[covered[cuts - 1] & covered[cuts]]  # runs that meet where documents do
    turns = np.diff(np.r_[0, covered.astype(np.int8), 0])
    starts, ends = (np.union1d(np.flatnonzero(turns == way), cuts) for way in (1, -1))
    documents = np.searchsorted(bounds, starts, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array((x - bounds[documents]).astype(np.int32)) for x in (starts, ends)], ["start", "end"])
    return pa.ListArray.from_arrays(np.searchsorted(documents, np.arange(len(bounds))).astype(np.int32), runs)


def search_index(index: DataFrame, suite: TestSuite, slop: int = SLOP) -> DataFrame:
    """Per indexed document: its words, the runs of words inside exact matches and their
    length, and the items that it holds exactly or nearly."""
    shared = index.sparkSession.sparkContext.broadcast(suite)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suite = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                segment, n = Segment(row["bounds"], row["list_ends"], row["postings"]), len(row["doc_ids"])
                change = np.zeros(segment.bounds[-1] + 1, np.int64)
                exact, near = [set() for _ in range(n)], [set() for _ in range(n)]
                present = np.diff(segment.ends, prepend=0) > 0
                for w in np.flatnonzero(present[suite.rarest]) if len(suite.rarest) else ():
                    window, order = suite.windows[w], suite.rarest_first[w]
                    if not present[window].all():
                        continue
                    items = [suite.items[i] for i in suite.window_items[w] if suite.items[i] is not None]
                    _, documents = segment.find(window, order, slop)
                    for d in np.unique(documents).tolist():
                        near[d].update(items)
                    if not len(documents):
                        continue
                    starts, documents = segment.find(window, order)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + len(window), -1)
                    for d in np.unique(documents).tolist():
                        exact[d].update(items)
                covered = np.cumsum(change[:-1]) > 0
                hit = np.r_[0, np.cumsum(covered)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(segment.bounds), pa.int64()),
                     pa.array(np.diff(hit[segment.bounds]), pa.int64()),
                     pa.array([sorted(x) for x in exact], pa.list_(pa.string())),
                     pa.array([sorted(x) for x in near], pa.list_(pa.string())), covered_runs(covered, segment.bounds)],
                    ["doc_id", "n_words", "n_hit", "items", "near_items", "runs"])

    return index.mapInArrow(run, f"doc_id long, n_words long, n_hit long, items array<string>, near_items array<string>, runs {RUNS}")


def search(documents: DataFrame, suite: TestSuite) -> DataFrame:
    index = stored(build_index(documents, suite.vocabulary))
    suite.order_by_rarity(word_counts(index, len(suite.vocabulary)))
    return search_index(index, suite)


def search_in_parts(documents: DataFrame, suites: Iterable[TestSuite]) -> DataFrame:
    """What ``search`` finds for all suites together, one after the other."""
    rows = stored(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")))
    keyed, found = rows.select(F.col("row").alias("doc_id"), "text"), None
    for suite in suites:
        part = search(keyed, suite)
        part = stored(part if found is None else part.where("size(near_items) > 0 or n_hit > 0"))
        found = part if found is None else found.union(part)

    def add(state: Column, run: Column) -> Column:
        new = run["end"] - F.greatest(run["start"], state["reached"])
        return F.struct((state["n"] + F.greatest(new, F.lit(0))).alias("n"), F.greatest(state["reached"], run["end"]).alias("reached"))

    def together(name: str) -> Column:
        return F.array_sort(F.flatten(F.collect_list(name)))

    merged = found.groupBy(F.col("doc_id").alias("row")).agg(
        F.max("n_words").alias("n_words"), together("runs").alias("runs"),
        *(F.array_distinct(together(c)).alias(c) for c in ("items", "near_items")))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reached"))
    n_hit = F.aggregate("runs", start, add, lambda state: state["n"].cast("long"))
    return rows.select("row", "doc_id").join(merged, "row").select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "near_items")


def find_test_items(documents: DataFrame, items: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Which test items (item_id, text) each row of ``documents`` (doc_id, text) holds.

    A match is ten consecutive words of an item, or all words of a shorter one;
    words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Returns doc_id, n_words, n_hit (words inside a match), items and near_items
    (sorted ids as text).  Null and empty texts have no words; an empty test suite
    matches nothing; an item without an id marks words but is not listed.  Each
    repeated row gets its own result, and other columns are ignored.
    """
    suites = test_suites(items, part_words)
    first, second = next(suites), next(suites, None)
    if second is None:
        return search(documents, first).drop("runs")
    return search_in_parts(documents, chain([first, second], suites))


def drop_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without the rows whose text holds a passage of a test item.

    Items of under five words are left out.  Each row is judged by its own text, also
    where ids are missing or shared.
    """
    long_enough = items.where(F.size(F.regexp_extract_all(F.lower("text"), F.lit(ALNUM_PATTERN), F.lit(0))) >= LEAST_LEAK_WORDS)
    found = find_test_items(documents.select(F.xxhash64("text").alias("doc_id"), "text"), long_enough)
    leaks = stored(found.where("n_hit > 0").select(F.col("doc_id").alias("leaking_text")).distinct())
    return documents.join(leaks, F.xxhash64(documents["text"]) == leaks["leaking_text"], "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages inside training documents, for removal before training."""
    found = find_test_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "items", "near_items")
