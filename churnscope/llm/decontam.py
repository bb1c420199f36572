"""Documents that contain passages of benchmark items.

An item is cut into windows of consecutive words, and a document is searched for every window. The
search is a prefix-filtered join: the words of a window are ordered by how rare they are over all
documents, and only the rarest one, which any document holding the window must contain, is looked up.
Where it occurs, the window's place in the document is known; places that would start before the text
or end after it are dropped, and the rest is compared word by word.

Windows are sent to the tasks in blocks of bounded size. More items than fit one block are searched in
further passes over the documents, so memory does not grow with the benchmark.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.shared import c, read_corpus, stored

WINDOW_WORDS = 13
ITEM_CHARS_PER_BLOCK = 20_000_000
#: A-Z to lower case; ASCII characters other than letters and digits separate words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
HITS = "struct<n_words:bigint,spans:array<array<int>>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def item_windows(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """Runs of ``size`` words; an item of fewer words is one window, one without words has none."""
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def word_counts(docs: DataFrame, text_col: str, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of a bounded vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        known = shared.value.__contains__
        for batch in batches:
            for text in batch[text_col]:
                found.update(filter(known, words_of(text)))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    rows = docs.select(text_col).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in rows.collect()}


def build_index(items: list[tuple[str, str]], counts: dict[bytes, int], size: int) -> dict:
    """For each window's rarest word: the windows it stands for, as (place in window, words, items)."""
    owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item, text in items:
        for window in item_windows(words_of(text), size):
            owners[window].add(item)
    index: dict[bytes, list] = defaultdict(list)
    for window, of in owners.items():
        rarest = min(window, key=lambda w: (counts.get(w, 0), w))
        index[rarest].append((window.index(rarest), list(window), sorted(of)))
    return dict(index)


def search(words: list[bytes], index: dict) -> tuple[list[list[int]], list[str]]:
    """Merged word ranges ``[start, end)`` covered by occurring windows, and the items they come from."""
    starts, found = [], set()
    for at in [i for i, word in enumerate(words) if word in index]:
        for place, window, items in index[words[at]]:
            start = at - place
            if start >= 0 and start + len(window) <= len(words) and words[start : start + len(window)] == window:
                starts.append((start, start + len(window)))
                found.update(items)
    spans: list[list[int]] = []
    for start, end in sorted(starts):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans, sorted(found)


def _searching(index: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf(HITS)
    def hits(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            rows.append((len(words), *search(words, index.value)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return hits


def _blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The items in lists whose texts have about ``block_chars`` characters together."""
    usable = items.where(c(id_col).isNotNull() & c(text_col).isNotNull()).select(c(id_col).cast("string").alias("item"), c(text_col).alias("text"))
    blocks = 1 + (usable.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    for k in range(blocks):
        yield [tuple(row) for row in usable.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()]


def with_overlaps(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    block_chars: int = ITEM_CHARS_PER_BLOCK,
    result_col: str = "overlap",
) -> DataFrame:
    """``docs`` with a struct column: ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` are the word ranges ``[start, end)`` covered by windows of any item, ``n_hit`` the words in
    them, ``items`` the ids of those items as sorted text. Every row is judged on its own, so repeated
    rows and ids are kept. A null or empty text has no words and no hits; items with a null id or text
    are ignored, and items that share an id count as one. ``result_col`` replaces a column of that name.
    """
    sc = docs.sparkSession.sparkContext
    parts = []
    for k, block in enumerate(_blocks(items, item_id_col, item_text_col, block_chars)):
        if k:
            docs = stored(docs, "overlap")
        vocabulary = frozenset(w for _, text in block for w in words_of(text))
        index = sc.broadcast(build_index(block, word_counts(docs, text_col, vocabulary), window_words))
        parts.append(f"_overlap_{k}")
        docs = docs.withColumn(parts[-1], _searching(index)(c(text_col)))
    if len(parts) > 1:
        docs = stored(docs, "overlap")
    spans = F.array_sort(F.flatten(F.array(*[c(p).spans for p in parts])))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a.n + F.greatest(s[1] - F.greatest(s[0], a.end), F.lit(0))).alias("n"), F.greatest(a.end, s[1]).alias("end")),
        lambda a: a.n.cast("long"),
    )
    overlap = F.struct(
        c(parts[0]).n_words.alias("n_words"),
        covered.alias("n_hit"),
        spans.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[c(p)["items"] for p in parts])))).alias("items"),
    )
    return docs.withColumn(result_col, overlap).drop(*parts)


def is_contaminated(overlap: str, share: int = 20) -> Column:
    """True when at least one word in ``share`` comes from benchmark items."""
    return (c(overlap).n_hit > 0) & (share * c(overlap).n_hit >= c(overlap).n_words)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words found in benchmark items, those items' count and digest, and the verdict."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = with_overlaps(docs, read_corpus(spark, data_dir, "benchmark")).drop("text")
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated("overlap").alias("contaminated"),
    )
