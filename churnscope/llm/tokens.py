"""Token counts of texts under a byte-level BPE vocabulary, merged on arrays.

A text is cut into pieces that merges never cross. All new pieces of a batch are held together as one ragged
array of symbols. In every step each piece merges its own lowest-rank pair, at all places at once, so a step works
on all pieces together and the number of steps is that of the slowest piece. What is left of a piece is counted.
Pieces repeat a lot, so a task remembers their counts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from churnscope.llm.shared import c, read_corpus

TOKEN_LIMIT = 512
# A run of white space belongs to the word that follows it; merges never cross from a word into white space.
CHUNK = r"\s*\S+|\s+"
# Chunks and characters a task works on or remembers at a time.
REMEMBERED = 1 << 19
AT_A_TIME = 1 << 22
NEVER = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """Merges of a byte-level BPE: sorted keys of symbol pairs, their ranks, and the symbols they become."""

    symbols: np.ndarray  # by code point of the byte's printable character
    size: int
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: list[str]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file (JSON) with a byte-level BPE model; other kinds are refused."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    model, splitter = found["model"], found["pre_tokenizer"] or {}
    plain = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
    odd = ("continuing_subword_prefix", "end_of_word_suffix", "dropout", "ignore_merges", "byte_fallback")
    added = found["added_tokens"]
    flagged = any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
    if model["type"] != "BPE" or not plain or found["normalizer"] or flagged or any(model.get(name) for name in odd):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = model["vocab"]
    symbols = np.full(0x200, -1, np.int64)
    for text, number in ids.items():
        if len(text) == 1:
            symbols[ord(text)] = number
    size = max(ids.values()) + 1
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    merged = np.array([ids[a + b] for a, b in merges], np.int64)
    return Vocabulary(symbols, size, pairs[order], order.astype(np.int32), merged[order], [t["content"] for t in added])


def merged_lengths(pieces: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """The number of symbols that are left of each piece when no pair can be merged any more."""
    v = vocabulary
    counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
    symbols = v.symbols[np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)]
    piece = np.repeat(np.arange(len(pieces)), counts)

    def look_up(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and place in the table of the pair that begins at each position."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] * v.size + symbols[after]
        place = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
        there = (v.pairs[place] == key) & (piece[after] == piece[at]) & (after > at)
        return np.where(there, v.ranks[place], NEVER), place

    rank, place = look_up(np.arange(len(symbols)))
    while len(symbols):
        starts = np.nonzero(np.diff(piece, prepend=-1))[0]
        lowest = np.minimum.reduceat(rank, starts)
        lowest = np.repeat(lowest, np.diff(starts, append=len(piece)))
        active = lowest < NEVER
        if not active.all():  # finished pieces leave
            symbols, piece, rank, place, lowest = symbols[active], piece[active], rank[active], place[active], lowest[active]
            if not len(symbols):
                break
        chosen = rank == lowest
        # Of overlapping pairs, as in a run of one symbol, every other one merges, from the left.
        at = np.nonzero(chosen)[0]
        first = np.diff(at, prepend=-2) > 1
        at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))) % 2 == 0]
        symbols[at] = v.merged[place[at]]
        np.subtract.at(counts, piece[at], 1)
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, piece, rank, place = symbols[left], piece[left], rank[left], place[left]
        at -= np.arange(len(at))
        changed = np.unique(np.concatenate([at, at[at > 0] - 1]))
        rank[changed], place[changed] = look_up(changed)
    return counts


class TokenCounter:
    """Counts the tokens of texts and remembers the counts of chunks it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.chunks = regex.compile(CHUNK)
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special))) if vocabulary.special else None
        self.known: dict[str, int] = {}

    def learn(self, chunks: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [x for x in chunks if x not in self.known]
        pieces = [[piece for piece, _ in self.splitter.pre_tokenize_str(x)] for x in new]
        distinct = list(set().union(*pieces))
        lengths = dict(zip(distinct, merged_lengths(distinct, self.vocabulary).tolist()))
        self.known.update((x, sum(map(lengths.__getitem__, own))) for x, own in zip(new, pieces))

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of a few texts; a special string counts as one token."""
        counts, chunks = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            counts.append(len(parts) - 1)
            chunks.append([x for part in parts for x in self.chunks.findall(part)])
        self.learn(set().union(*chunks))
        return [n + sum(map(self.known.__getitem__, own)) for n, own in zip(counts, chunks)]


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", result_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text.

    No tokens are added at the ends. A null or empty text has none. Texts of any length are counted whole.
    Repeated rows are counted each; a column named like ``result_col`` is replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(shared.value)
        for texts in series:
            found, group, size = [], [], 0
            for text in texts:
                group.append(text or "")
                size += len(group[-1])
                if size > AT_A_TIME:
                    found += counter.count(group)
                    group, size = [], 0
            yield pd.Series(found + counter.count(group), dtype="int64")

    return docs.withColumn(result_col, F.pandas_udf(count, "long")(c(text_col)))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training context.

    ``tokenizer`` is the tokenizer file, by default the 50,000-merge one in the folder TOKENIZER_DIR.
    """
    vocabulary = read_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = with_token_counts(read_corpus(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (c("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
