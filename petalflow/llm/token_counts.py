"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens, and the distinct pre-tokens of a batch are held
as one ragged symbol array.  Every step merges, in all of them at once, each
sequence's lowest-ranked adjacent pair; the symbols left when nothing merges any
more are the tokens.  Counts already made are remembered within a task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.word_arrays import chunks
from petalflow.sources.tables import read_table

PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def pre_token_pattern() -> Callable[[str], list[str]]:
    """Cuts text as byte-level BPE vocabularies of this family do before merging."""
    return regex.compile(PRE_TOKENS).findall


#: Pieces of text whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000
NO_RANK = np.iinfo(np.int64).max


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks as sorted arrays, small enough to broadcast (a few MB)."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = max(ids.values()) + 1
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in printable_bytes().items():
            self.byte_ids[byte] = ids[char]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        self.keys, first = np.unique(keys, return_index=True)
        self.ranks = first.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def symbols_left(self, words: list[bytes]) -> np.ndarray:
        """Symbols that remain of each non-empty word after all merges."""
        counts = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        active, lengths = np.arange(len(words)), counts.copy()
        ranks = np.full(len(symbols), NO_RANK)  # of the pair that starts at each symbol
        changed = np.arange(len(symbols) - 1)
        while len(active):
            starts = np.cumsum(lengths) - lengths
            ranks[changed] = self.pair_ranks(symbols[changed], symbols[changed + 1])
            ranks[starts + lengths - 1] = NO_RANK  # a pair does not cross words
            best = np.minimum.reduceat(ranks, starts)
            chosen = (ranks == np.repeat(best, lengths)) & (ranks != NO_RANK)
            # Neighbouring choices are runs of one symbol: every second pair of a run merges.
            if (chosen[1:] & chosen[:-1]).any():
                place = np.arange(len(chosen))
                run_start = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], place, 0))
                chosen &= (place - run_start) % 2 == 0
            symbols[chosen] = self.merged[ranks[chosen]]
            stays = ~np.r_[False, chosen[:-1]]
            counts[active] = np.add.reduceat(stays.astype(np.int64), starts)
            going = best != NO_RANK
            stays &= np.repeat(going, lengths)
            symbols, ranks, chosen, active = symbols[stays], ranks[stays], chosen[stays], active[going]
            lengths = counts[active]
            changed = np.flatnonzero(chosen[:-1] | chosen[1:])
        return counts


class Counter:
    """Counts tokens of texts, remembering what it has counted.

    A single space between two other characters always starts a pre-token, so a
    text is first cut there and each piece counted once.  Where a piece meets more
    white space, the cut could change the result, and the text is counted whole.
    """

    WHOLE = -(1 << 40)

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)) or "(?!)")
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}  # each with the space before it

    def _count_whole(self, texts: list[str]) -> list[int]:
        cut = [pre_token_pattern()(text) for text in texts]
        if new := list({w for words in cut for w in words if w not in self.words}):
            self.words.update(zip(new, self.vocabulary.symbols_left([w.encode() for w in new]).tolist()))
        return [sum(map(self.words.__getitem__, words)) for words in cut]

    def _count_plain(self, texts: list[str]) -> list[int]:
        cut = [text.split(" ") for text in texts]
        if new := list({p for pieces in cut for p in pieces[1:] if p not in self.pieces}):
            self.pieces.update(zip(new, self._count_whole([f" {p}" for p in new])))
            self.pieces.update((p, self.WHOLE) for p in new if not p or p[0].isspace() or p[-1].isspace())
        counts = [n + sum(map(self.pieces.__getitem__, pieces[1:]))
                  for n, pieces in zip(self._count_whole([pieces[0] for pieces in cut]), cut)]
        again = [i for i, (n, pieces) in enumerate(zip(counts, cut)) if n < 0 or pieces[0][-1:].isspace()]
        for i, n in zip(again, self._count_whole([texts[i] for i in again])):
            counts[i] = n
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.words) + len(self.pieces) > REMEMBERED:
            self.words.clear()
            self.pieces.clear()
        parts = [self.special.split(text or "") for text in texts]
        counts = iter(self._count_plain([part for own in parts for part in own]))
        return [len(own) - 1 + sum(next(counts) for _ in own) for own in parts]


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): UTF-8 bytes, tokens, and whether tokens exceed ``limit``.

    Counts equal those of the vocabulary's own library without begin and end
    tokens; a special token spelled out in a text counts as that one token.  A null
    or empty text has 0 bytes and 0 tokens.  Repeated rows are counted each; other
    columns are ignored.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(Vocabulary(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"),
                     pa.array(counter.count(part.column("text").to_pylist()), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, to size training runs and find texts over a context of 1,024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
