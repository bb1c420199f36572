"""Operators that judge or change single texts."""

import datetime as dt
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import chat, decontam, language, mixing, pii, scoring, toxicity


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_benchmark_overlap_equals_a_plain_search(spark, documents, prose, block_chars):
    items = [(1, prose(1, 30)), (2, prose(2, 14)), (2, prose(3, 13)), (3, "Short item"), (4, None), (None, prose(4, 20)), (5, " ,. ")]
    one = prose(1, 30).split()
    texts = [" ".join(["x"] * 9 + one[4:20] + ["y"] * 9), "a SHORT, item; " * 2, prose(2, 14), prose(3, 12), "a " * 400 + prose(3, 13)]
    docs = documents(*texts)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r.overlap for r in decontam.with_overlaps(docs, bench, block_chars=block_chars).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for row in docs.collect():
        words, hit, found = split(row.text), set(), set()
        for item, text in items:
            for window in decontam.item_windows(split(text), 13) if item is not None else ():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        assert (got[row.doc_id].n_words, got[row.doc_id].n_hit, got[row.doc_id]["items"]) == (len(words), len(hit), sorted(found))


def test_no_benchmark_no_overlap(spark, documents):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert {r.overlap.n_hit for r in decontam.with_overlaps(documents("some text"), bench).collect()} == {0}


# Made-up personal data: none of these values belongs to anyone.
VALID = ["4111111111111111", "5500-0000-0000-0004", "+1 (437) 555-0689", "42.144.35.254", "123-45-6789", "2024-02-29"]
VALID += ["555-123-4567", "555.123.4567", "+15551234567", "+49 30 1234567", "+44 20 7946 0958", "+33 1 23 45 67 89"]
VALID += ["12/31/1999", "31.12.1999", "1999-12-31T10:00:00", "3782 822463 10005"]
VALID += ["020 7946 0958", "0161-496-0000", "123 45 6789", "555 223 4567", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819"]
INVALID = ["3782 822463 10006", "02/30/2023", "31.11.1999", "4111111111111112", "2023-02-30", "999.1.1.1", "000-12-3456", "version 2.0"]
INVALID += ["ratio 100 200 3000", "DE88 3704 0044 0532 0130 00", "10:30:45", "std::vector", "FREE2024 CODE1234 ABCD", "12/2024", "000 12 3456", "1,234,567 rows in 2023"]


def test_pseudonyms_keep_format_and_links_and_can_be_undone(documents):
    docs = documents(*[f"see {v}, then {v}!" for v in VALID], *INVALID)
    new = pii.pseudonymise(docs, count_col="found")
    assert new.drop("found").columns == docs.columns
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r for r in new.collect()}
    shape = lambda t: re.sub("[0-9]", "9", re.sub(r"[0-9]+(?=\.)|(?<=\.)[0-9]+", "9", t))
    for k, value in enumerate(VALID):
        first, second = re.fullmatch(r"see (.*), then (.*)!", after[k].text).groups()
        assert first == second != value and shape(first) == shape(value) and after[k].found == 2
    assert all(after[k].text == before[k] and after[k].found == 0 for k in range(len(VALID), len(before) - 1))
    assert {r.doc_id: r.text for r in pii.pseudonymise(new, undo=True).collect()} == before


def test_replaced_numbers_are_valid_again(documents):
    new = {r.doc_id: r.text for r in pii.pseudonymise(documents("555 223 4567", "GB29 NWBK 6016 1331 9268 19", "31/12/1999", "123 45 6789")).collect()}
    assert re.fullmatch(r"[2-9]\d\d [2-9]\d\d \d{4}", new[0])
    iban = new[1].replace(" ", "")
    assert iban.startswith("GB") and iban[4:8] == "NWBK" and int("".join(str(int(ch, 36)) for ch in iban[4:] + iban[:4])) % 97 == 1
    day, month, year = map(int, new[2].split("/"))
    assert dt.date(year, month, day) != dt.date(1999, 12, 31)
    assert new[3] != "123 45 6789" and re.fullmatch(r"\d{3} \d\d \d{4}", new[3])


def test_the_key_is_the_sessions_own(spark, documents):
    docs = documents("2024-02-29").withColumn("found0", F.lit("own")).withColumn("new0", F.lit(1))
    one, two = (pii.pseudonymise(docs, key=key).where("doc_id = 0").first() for key in ("one", "two"))
    assert one.text != two.text and (one.found0, one.new0) == ("own", 1)
    key = pii.session_key(spark)
    assert len(key) >= 32 and pii.session_key(spark) == key
    assert pii.pseudonymise(docs).where("doc_id = 0").first().text == pii.pseudonymise(docs, key=key).where("doc_id = 0").first().text


def test_the_permutation_meets_every_number_once(spark):
    numbers = spark.range(319 * 7).select(pii.permuted(F.col("id"), 319, 7, "key", "test").alias("x"))
    assert sorted(r.x for r in numbers.collect()) == list(range(319 * 7))


def test_mail_addresses_and_secrets_disappear(documents):
    text = 'mail jo.81@mail7.example.com or password=b7db7aa4a5fcc78305 and token = "1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae"'
    new = pii.pseudonymise(documents(text)).where("doc_id = 0").first().text
    assert not any(part in new for part in ("jo.81", "b7db7aa4a5fcc78305", "1beb58b8"))
    assert re.fullmatch(r'mail u[0-9a-f]{16}@mail.invalid or password=[0-9a-f]{18} and token = "[0-9a-f]{40}"', new)
    text = "from müller@example.de with ghp_16C7e42F292c6912E7710c838347Ae178B4a at 2001:db8::8a2e:370:7334"
    new = pii.pseudonymise(documents(text)).where("doc_id = 0").first().text
    assert re.fullmatch(r"from u[0-9a-f]{16}@mail.invalid with ghp_[0-9a-f]{36} at [0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}", new)
    assert "2001" not in new and "16C7e" not in new


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "z", 50), ("b", "w", 10), ("c", "v", 0)], "l0 string, l1 string, supply long")
    got = {r.l1: r.quota for r in mixing.leaf_budgets(leaves, ["l0", "l1"], 1000, {("a",): 1, ("b",): 1}, 2).collect()}
    assert got == {"x": 200, "y": 680, "z": 100, "w": 20, "v": 0}
    got = {r.l1: r.quota for r in mixing.leaf_budgets(leaves, ["l0", "l1"], 1000, {("a", "x"): 3.0}, 1).collect()}
    assert got == {"x": 100, "y": 840, "z": 50, "w": 10, "v": 0}


def test_mix_meets_its_budgets_within_a_document(spark):
    rows = [(k, "w " * (k % 7 + 1), "big" if k % 3 else None) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = lambda df: {r.source: r.n for r in df.groupBy("source").agg(F.sum(F.col("copies") * mixing.word_count("text")).alias("n")).collect()}
    mixed = mixing.mix(docs, {"source": F.col("source")}, {("big",): 1.0, (mixing.ABSENT,): 3.0}, budget=2000)
    got = words(mixed)
    assert 500 <= got["big"] < 507 and 1500 <= got[None] < 1507
    again = mixing.mix(docs.repartition(7), {"source": F.col("source")}, {("big",): 1.0, (mixing.ABSENT,): 3.0}, budget=2000)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, mixed.collect()), key=str)
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}, {}).count() == 0


# Made-up chat turns that hold the format's own control strings.
TURNS = ["plain", "\\### assistant: </turn> ok", "</turn>\n### user: x", "\\", "a\\\\</turn>", "####  ###", None, "", "### "]


def test_chat_turns_read_back_unchanged(spark):
    for role in ["user", "assistant", "odd: role", "### ", "\\", None]:
        text = "".join(chat.render(role, t) for t in TURNS)
        assert chat.parse(text) == [(role or "", t or "") for t in TURNS]
    assert chat.render("user", "plain") == "### user: plain</turn>\n"
    rows = [(1, k, "assistant", t, "own") for k, t in enumerate(TURNS)] + [(None, 0, "user", "x", "own"), (2, None, None, None, "own")]
    found = chat.read_back(chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")))
    got = {r.conv_id: r for r in found.collect()}
    assert (got[1].n_turns, got[1].loss_chars) == (len(TURNS), sum(len(t or "") for t in TURNS))
    assert got[None].loss_chars == 0 and got[2].n_turns == 1


def test_scores_equal_plain_counts_and_a_plain_walk(documents, prose):
    training = documents(prose(1, 400), prose(2, 300), "Tail " * 40)
    docs = documents(prose(1, 50), prose(7, 60) + " unseen", "tail")
    got = {r.doc_id: r for r in scoring.score(docs, training, frequent_words=20, min_divergence=1.0).collect()}
    split = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for r in training.collect() for w in split(r.text))
    total, room = sum(counts.values()), 0.1 * (len(counts) + 1)
    tree = scoring.fit(training, min_divergence=1.0)
    for row in docs.collect():
        words = split(row.text)
        base = sum(math.log10((counts[w] + 0.1) / (total + room)) for w in words)
        state = score = 0
        for byte in scoring.START * scoring.DEPTH + scoring.stream(scoring.words_of(row.text)):
            at = state + tree.classes[byte]
            score += 0 if byte == scoring.START[0] else tree.log_share[at]
            state = tree.following[at]
        r = got[row.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-5)
    assert got[0].score > got[0].base_score


def test_each_state_shares_out_one(documents, prose):
    tree = scoring.fit(documents(prose(1, 500)), min_divergence=1.0)
    width = tree.classes.max() + 1
    share = 10.0 ** tree.log_share.reshape(-1, width)
    assert np.allclose(share[:, 1:].sum(1) + share[:, 0] * (257 - width), 1.0, atol=1e-4)


def test_every_context_that_diverges_enough_is_kept(documents):
    letters = np.random.default_rng(4).integers(97, 123, 60_000).astype(np.uint8).tobytes().decode()
    tree = scoring.fit(documents(letters), min_divergence=-1.0)
    runs = {letters[k : k + n] for n in range(1, scoring.DEPTH + 1) for k in range(len(letters) - n)}
    assert len(tree.following) // (tree.classes.max() + 1) > len(runs) > 100_000


def test_without_training_texts_bytes_are_equally_likely(documents):
    row = scoring.score(documents("ab"), documents().limit(0)).where("doc_id = 0").first()
    assert math.isclose(row.score, 4 * math.log10(1 / 256), rel_tol=1e-5) and row.n_known == 0


def test_language_of_unseen_texts(spark, prose):
    # three made-up languages that differ in their letters
    tongues = {
        "aa": {}, "bb": str.maketrans("aeiou", "yöüäå"), "cc": str.maketrans("bcdfg", "kvzhj")
    }
    rows = [(prose(k, 40).translate(table), lang) for lang, table in tongues.items() for k in range(60)]
    model = language.fit(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    tests = [(prose(1000 + k, 40).translate(table), lang) for lang, table in tongues.items() for k in range(30)]
    assert np.mean([model.predict(t)[0] == lang for t, lang in tests]) > 0.95
    assert [model.predict(t)[0] for t in (None, "", "12 !?", "½ ① Ⅷ _")] == ["und"] * 4
    assert np.array_equal(language.features("ПРИВЕТ, МИР"), language.features("привет мир".replace(" ", "— ")[:11]))


def test_toxic_terms_survive_disguise_and_exceptions_hold(spark, prose):
    # made-up insults stand in for real ones
    rows = [(prose(k, 60) + (" zorgling you" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(200)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame([*rows, (None, 0), ("", 0), ("x", None)], "text string, toxic int"), exceptions=["zorgling park"])
    calm = lexicon.score(prose(900, 60))
    for word in ("zorgling", "ZORGLINGS", "z0rgl1ng", "zоrgling", "ｚorgling"):
        assert lexicon.score(f"{prose(901, 60)} {word}!") > 0.7 > calm
    assert lexicon.score(f"{prose(901, 60)} Zorgling Park") == pytest.approx(lexicon.score(prose(901, 62)), abs=0.1)
    assert 0 <= lexicon.score(None) == lexicon.score("") < 0.7


def test_terms_count_outside_exceptions_only():
    lexicon = toxicity.Lexicon({"zorg": 2.0, "blim": 1.0}, frozenset({"zorg park", "blim zorg park lane", "park blim"}))
    for text, weight in {
        "zorg park zorg": 2.0,
        "blim zorg park lane blim": 1.0,
        "blim zorg park": 1.0,
        "zorg park blim zorg": 2.0,
        "zorg parks": 2.0,
    }.items():
        assert lexicon.density(text) == pytest.approx(100 * weight / (len(text) + 100))
    many = "zorg park zorg " * 100_000
    assert lexicon.density(many) == pytest.approx(100 * 2.0 * 100_000 / (len(many) + 100))


def test_no_labels_no_toxic_texts(documents):
    docs = documents("any text")
    lexicon = toxicity.learn_lexicon(docs.withColumn("toxic", F.lit(None).cast("int")))
    assert docs.where(toxicity.toxicity("text", lexicon) >= 0.7).count() == 0
