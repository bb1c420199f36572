"""Token counts, compared with the tokenizer library on the same texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from churnscope.llm import tokens

PIECES = ["a", "The", " ", "  ", "\n", "\t", "　", "\x1c", "\x00", "'s", "'S", " don't", "<|endoftext|>", "<|endo", "é", "́",
          "日本", "\U0001d4b3", "՘", "1", "²", "!!", "aaaa", "ing", "​", "\U0003fc3b", "ก็"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_counts(path, texts):
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(path):
    rng = random.Random(11)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    texts += [x * n for x in ("a", " ", "ab", "\n") for n in range(60)]
    texts.append("".join(rng.choice("abcdefghij") for _ in range(20_000)))
    assert tokens.TokenCounter(tokens.read_vocabulary(path)).count(texts) == library_counts(path, texts)


def test_counts_do_not_depend_on_what_is_remembered(path, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    counter = tokens.TokenCounter(tokens.read_vocabulary(path))
    texts = ["one two three", "two three four", "", "one one five"]
    assert [counter.count([t])[0] for t in texts] == library_counts(path, texts)


def test_whole_table(spark, documents, prose, path, monkeypatch):
    docs = documents(prose(1, 300), prose(2, 5000), "two <|endoftext|> parts")
    counted = tokens.with_token_counts(docs.withColumn("n_tokens", docs.n), tokens.read_vocabulary(path))
    rows = counted.collect()
    assert [r.n_tokens for r in rows] == library_counts(path, [r.text for r in rows])
    assert set(counted.columns) == {*docs.columns, "n_tokens"}
    assert tokens.with_token_counts(docs.where("false"), tokens.read_vocabulary(path)).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
