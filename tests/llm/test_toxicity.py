"""Toxicity scores on made-up sentences; the insults are invented words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from msglake.llm import toxicity as T

INSULTS = ["grobnik", "snarvulk", "plimwort"]
WORDS = "the boat left harbour early with seven barrels of salt and one old map for her brother".split()


def sentence(rng, extra=()):
    words = [*rng.choice(WORDS, 9), *extra]
    rng.shuffle(words)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(240):
        text = [sentence(rng) for _ in range(6)]
        if i % 3 == 0:
            text[2:4] = [sentence(rng, [str(rng.choice(INSULTS))]) for _ in range(2)]
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    odd = [(900, None, 1), (901, "", 0), (902, "the boat", None), (None, "the old map.", 0), (5, rows[5][1], 0)]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int").withColumn("score", F.lit("x"))
    return T.train(frame)


def scores(spark, model, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    return [r["score"] for r in frame.select("id", T.toxicity(model, F.col("text")).alias("score")).orderBy("id").collect()]


def test_insults_are_found_in_disguise(spark, model):
    rng = np.random.default_rng(6)
    plain = " ".join(sentence(rng) for _ in range(6))
    forms = ["snarvulk", "SNARVULK!!", "snar.vulk", "snarxvulk", "s n a r v u l k", '"snarvulk%%%']
    texts = [plain.replace("boat", f"boat {form}", 1) + f" {form} {form}." for form in forms]
    assert min(scores(spark, model, texts)) >= 0.3
    assert max(scores(spark, model, [" ".join(sentence(rng) for _ in range(n)) for n in (1, 5, 50)])) < 0.3


def test_odd_texts_have_a_score(spark, model):
    found = scores(spark, model, [None, "", " \n\t", "?!.", "x" * 100_000, "grobnik " * 50_000, "日本語 ½ \U0001f600"])
    assert all(0 <= s <= 1 for s in found) and found[5] >= 0.3 and max(found[:5]) < 0.3


def test_labels_stay_with_their_texts_when_these_are_long(spark):
    rng, rows = np.random.default_rng(7), []
    for i in range(240):  # spaces make the texts long
        text = [sentence(rng, [INSULTS[0]] if i % 3 == 0 and k == 2 else ()) for k in range(4)]
        rows.append((i, (" " * 60_000).join(text), int(i % 3 == 0)))
    model = T.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    insult, plain = T.WordValues(model.keys, model.weights[:, None])([INSULTS[0], "harbour"])[:, 0]
    assert insult > 1 and abs(plain) < 0.2


def test_a_single_sentence_is_enough(spark, model):
    rng = np.random.default_rng(8)
    assert min(scores(spark, model, [sentence(rng, [insult]) for insult in INSULTS])) >= 0.3
    assert max(scores(spark, model, [sentence(rng) for _ in range(5)])) < 0.3


def test_a_single_label_or_none_teaches_nothing(spark):
    rows = spark.createDataFrame([(1, "one text", 1), (2, "another", 1)], "doc_id long, text string, toxic int")
    assert scores(spark, T.train(rows), ["anything"])[0] > 0.9
    assert scores(spark, T.train(rows.limit(0)), ["anything"]) == [0.5]


def test_subsequences_equal_a_plain_count():
    word = "abacadab"
    _, keys, weights = T.subsequences([word, "zzz"])
    framed, expected = "^" + word, []
    for shift in T._SHIFTS:
        expected += [("".join(framed[i + s] for s in shift), 0.5 ** (shift[-1] - 4)) for i in range(len(framed) - shift[-1])]
    assert len(keys) == len(expected) and len(set(keys.tolist())) == len({e[0] for e in expected})
    norm = sum(w * w for _, w in expected) ** 0.5
    assert np.allclose(sorted(weights), sorted(w / norm for _, w in expected))
