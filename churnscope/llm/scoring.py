"""Language-model scores of texts from a probabilistic suffix tree.

The model predicts a text byte by byte from a context of variable length. A longer context is kept only if
the next bytes after it diverge enough from those after the context without its first byte, weighted by how
often it occurs. Each kept context's distribution is smoothed with that of its longest kept suffix. To score
a text, the longest kept context that ends at each place is followed with an automaton, over many pieces of
text at once.

Beside the model's score, each text gets the score of single-word frequencies, as a baseline. Counts cover
all training texts. The most frequent words are looked up in a table of bounded size; the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.shared import c, key_remainder, read_corpus, stored

DEPTH = 5
START, END = b"\t", b"\n"  # white space, so no word holds them
WORDS_AT_ONCE = 400_000
BYTES_AT_ONCE = 1 << 22
PIECE = 512


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, separated by ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def stream(words: list[bytes]) -> bytes:
    """What the model reads: each word and a space, then the end mark, which no word holds."""
    return b" ".join([*words, END])


def _grams(streams: Iterable[bytes]) -> np.ndarray:
    """For every byte: the ``DEPTH`` bytes before it and itself, packed in one number."""
    read = np.frombuffer(b"".join(START * DEPTH + s for s in streams), np.uint8).astype(np.int64)
    packed = np.zeros(max(0, len(read) - DEPTH), np.int64)
    for k in range(DEPTH + 1):
        packed = packed << 8 | read[k : len(read) - DEPTH + k]
    return packed[packed & 255 != START[0]]


def gram_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``gram, n``: all runs of ``DEPTH + 1`` bytes in the training texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, times = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for group in _groups(words_of(t) for t in batch[text_col]):
                grams, n = np.unique(_grams(stream(words) for words in group), return_counts=True)
                found, at = np.unique(np.concatenate([found, grams]), return_inverse=True)
                times = np.bincount(at, np.concatenate([times, n]), len(found)).astype(np.int64)
                if len(found) > 4 * WORDS_AT_ONCE:
                    yield pd.DataFrame({"gram": found, "n": times})
                    found, times = np.empty(0, np.int64), np.empty(0, np.int64)
        yield pd.DataFrame({"gram": found, "n": times})

    rows = docs.select(text_col).mapInPandas(count, "gram long, n long")
    return rows.groupBy("gram").agg(F.sum("n").alias("n"))


def _groups(texts: Iterable[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """Texts in groups of about ``BYTES_AT_ONCE``, so that memory does not depend on batch sizes."""
    group, size = [], 0
    for words in texts:
        group.append(words)
        size += sum(map(len, words)) + len(words) + DEPTH + 1
        if size >= BYTES_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def kept_contexts(grams: DataFrame, min_divergence: float) -> DataFrame:
    """``depth, context, symbols, counts`` of the contexts worth keeping.

    The divergence of a context is the information, in nats over all its occurrences, that is lost when the
    next byte is predicted from the context without its first byte.
    """
    depths = F.explode(F.sequence(F.lit(0), F.lit(DEPTH)))
    nexts = (
        grams.select(c("gram"), c("n"), depths.alias("depth"))
        .withColumn("gram", c("gram").bitwiseAND(F.expr("shiftleft(1L, 8 * (depth + 1)) - 1")))
        .groupBy("depth", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("context", F.shiftright("gram", 8))
    )
    totals = nexts.groupBy("depth", "context").agg(F.sum("n").alias("total"))
    shares = stored(nexts.join(totals, ["depth", "context"]).withColumn("share", c("n") / c("total")), "context-shares")
    shorter = shares.select((c("depth") + 1).alias("depth"), c("gram").alias("suffix"), c("share").alias("expected"))
    gains = (
        shares.where("depth > 0")
        .withColumn("suffix", c("gram").bitwiseAND(F.expr("shiftleft(1L, 8 * depth) - 1")))
        .join(shorter, ["depth", "suffix"])
        .groupBy("depth", "context")
        .agg(F.sum(c("n") * F.log(c("share") / c("expected"))).alias("gain"))
        .where(c("gain") >= min_divergence)
    )
    chosen = gains.select("depth", "context").union(shares.where("depth = 0").select("depth", "context").distinct())
    symbol = c("gram").bitwiseAND(F.lit(255)).cast("int")
    return shares.join(chosen, ["depth", "context"]).groupBy("depth", "context").agg(
        F.collect_list(symbol).alias("symbols"), F.collect_list("n").alias("counts")
    )


@dataclass(frozen=True)
class SuffixTree:
    """The contexts as an automaton: for each state and byte class, the next state and the log10 probability."""

    classes: np.ndarray
    following: np.ndarray
    log_share: np.ndarray

    def text_scores(self, texts: list[list[bytes]]) -> np.ndarray:
        """log10 probability of each text, given as its words."""
        scores = [self._scores([stream(words) for words in group]) for group in _groups(texts)]
        return np.concatenate(scores) if scores else np.empty(0)

    def _scores(self, streams: list[bytes]) -> np.ndarray:
        lengths = np.array([len(s) for s in streams])
        read = self.classes[np.frombuffer(b"".join(START * DEPTH + s for s in streams), np.uint8)]
        pieces = -(-len(read) // PIECE)
        padded = np.zeros(DEPTH + pieces * PIECE, np.int32)
        padded[DEPTH : DEPTH + len(read)] = read
        # each piece begins DEPTH bytes early, after which its state no longer depends on what came before
        columns = np.lib.stride_tricks.as_strided(padded, (DEPTH + PIECE, pieces), (padded.strides[0], PIECE * padded.strides[0]))
        state, found = np.zeros(pieces, np.int32), np.empty((PIECE, pieces), np.float32)
        for k, column in enumerate(columns):
            at = state + column
            if k >= DEPTH:
                np.take(self.log_share, at, out=found[k - DEPTH], mode="clip")
            state = np.take(self.following, at, mode="clip")
        sums = np.concatenate([[0.0], np.cumsum(found.T.reshape(-1), dtype=np.float64)])
        ends = np.cumsum(lengths + DEPTH)
        return sums[ends] - sums[ends - lengths]


def build_tree(contexts: list[tuple[bytes, list[int], list[int]]]) -> SuffixTree:
    """Automaton of contexts, each with the bytes seen after it and their counts.

    A state is a context or the beginning of one. Each distribution leaves as much room to its longest kept
    suffix as the number of different bytes seen, and the empty context to all 256 bytes alike.
    """
    seen = sorted({s for _, symbols, _ in contexts for s in symbols} | {b for context, _, _ in contexts for b in context})
    classes = np.zeros(256, np.int32)
    classes[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    children: list[dict[int, int]] = [{}]
    nexts: dict[int, tuple[list[int], list[int]]] = {}
    for context, symbols, counts in contexts:
        node = 0
        for symbol in classes[list(context)].tolist():
            if symbol not in children[node]:
                children.append({})
                children[node][symbol] = len(children) - 1
            node = children[node][symbol]
        nexts[node] = (symbols, counts)
    following = np.zeros((len(children), width), np.int32)
    share = np.zeros((len(children), width), np.float32)
    suffix, queue = [0] * len(children), [0]
    for node in queue:
        below = share[suffix[node]] if node else np.full(width, 1 / 256, np.float32)
        if node in nexts:
            symbols, counts = nexts[node]
            own = np.zeros(width)
            own[classes[symbols]] = counts
            share[node] = (own + len(symbols) * below) / (own.sum() + len(symbols))
        else:
            share[node] = below
        if node:
            following[node] = following[suffix[node]]
        for symbol, child in children[node].items():
            suffix[child] = int(following[node, symbol]) if node else 0
            following[node, symbol] = child
            queue.append(child)
    return SuffixTree(classes, (following * width).reshape(-1), np.log10(share).reshape(-1))


def fit(docs: DataFrame, text_col: str = "text", min_divergence: float = 10.0) -> SuffixTree:
    """Fit on all texts of ``docs``; every context whose divergence reaches ``min_divergence`` is kept."""
    rows = kept_contexts(gram_counts(docs, text_col), min_divergence).collect()
    return build_tree([(r.context.to_bytes(DEPTH, "big")[DEPTH - r.depth :], r.symbols, r.counts) for r in sorted(rows)])


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``word, n`` over all texts of ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch[text_col]:
                found.update(words_of(text))
                if len(found) > WORDS_AT_ONCE:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return docs.select(text_col).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent_words: int = 1_000_000, **options) -> DataFrame:
    """``id_col, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    The model and the word frequencies are learned from ``training``. Tokens are a text's words and one end
    token; a null or empty text has the end token alone. ``base_score`` is the log10 probability from smoothed
    frequencies of single tokens, ``n_known`` the tokens that occur in training. Repeated rows are scored each
    on its own. Without training texts every byte is equally likely.
    """
    sc = docs.sparkSession.sparkContext
    tree = sc.broadcast(fit(training, text_col, **options))
    counts = stored(word_counts(training, text_col), "word-counts")
    texts = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = total + texts, distinct + (texts > 0)
    # no more than ``frequent_words`` words can each have this share of all tokens
    top = counts.where(c("n") * frequent_words >= total)
    frequent = sc.broadcast({bytes(r.word): r.n for r in top.toLocalIterator()})
    room = 0.1 * (distinct + 1)

    base_of = F.log10((F.coalesce(c("n"), F.lit(0)) + 0.1) / (total + room))

    @F.pandas_udf("n_tokens long, n_frequent long, base double, score double, rare array<binary>, times array<long>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        logs = {word: log10((n + 0.1) / (total + room)) for word, n in frequent.value.items()}
        end = log10((texts + 0.1) / (total + room))
        for batch in batches:
            rows, scores = [], [np.empty(0)]
            for group in _groups(words_of(t) for t in batch):
                scores.append(tree.value.text_scores(group))
                for own in group:
                    known = [logs[w] for w in own if w in logs]
                    rare = Counter(w for w in own if w not in logs)
                    rows.append((len(own) + 1, len(known) + (texts > 0), sum(known) + end, 0.0, list(rare), list(rare.values())))
            parts = pd.DataFrame(rows, columns=["n_tokens", "n_frequent", "base", "score", "rare", "times"])
            yield parts.assign(score=np.concatenate(scores))

    parts = stored(docs.select(c(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), read(c(text_col)).alias("part")).select("id", "row", "part.*"), "text-parts")
    rare = parts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("of")).select("row", c("of.rare").alias("word"), "of.times")
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(c("n") > 0, c("times")).otherwise(0)).alias("n_rare"), F.sum(c("times") * base_of).alias("rare_base")
    )
    return parts.join(rare, "row", "left").select(
        c("id").alias(id_col),
        "n_tokens",
        (c("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (c("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score",
    )


def held_out(key: str) -> Column:
    return key_remainder(key, 10) == 0


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score; the model has not seen the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return score(docs, docs.where(~held_out("doc_id"))).withColumn("held_out", held_out("doc_id"))
