"""Language and toxicity models on held-out texts made up from word lists."""

import random

import pyarrow as pa

from blotter.llm import language, toxicity
from tests.llm.texts import ODD, prose, table


def test_languages_of_held_out_texts(spark):
    lists = {"en": "the and thing with other this", "de": "der und schlicht nicht über eine", "fr": "le était où façon être une"}
    rng = random.Random(4)
    write = lambda words: " ".join(rng.choice(words.split()) for _ in range(40))
    pairs = [(write(words), name) for name, words in lists.items() for _ in range(60)]
    model = language.train([t for t, _ in pairs], [name for _, name in pairs], steps=120)
    held_out = [(write(words), name) for name, words in lists.items() for _ in range(5)]
    rows = language.identify_languages(table(spark, [t for t, _ in held_out] + [*ODD, "123 ..."]), model).collect()
    assert [r.lang_pred for r in rows[: len(held_out)]] == [name for _, name in held_out]
    assert all(0 <= r.score <= 1 for r in rows)
    assert [rows[len(held_out) + k].lang_pred for k in (0, 1, 2, -1 + len(ODD) + 1)] == ["und"] * 4


def test_languages_are_learned_from_whole_texts(spark):
    words = {"en": "the and thing with other this", "de": "der und schlicht nicht über eine"}
    rng = random.Random(6)
    write = lambda name, n: " ".join(rng.choice(words[name].split()) for _ in range(n))
    # All texts begin with the same line; only what follows tells the languages apart.
    rows = [("0123456789 " * 100 + write(name, 1500), name) for name in words for _ in range(40)]
    model = language.train_on(spark.createDataFrame(rows, "text string, lang string"))
    found = language.identify_languages(table(spark, [write(name, 40) for name in words]), model).collect()
    assert [r.lang_pred for r in found] == list(words)


def test_insults_are_recognised_with_inserted_characters(spark):
    # The insults are made up for this test.
    insults = ["blorgface", "snarkwit", "grumblehead"]
    rng = random.Random(5)
    clean = [prose(k, 30) + ". " + prose(k + 999, 20) for k in range(200)]
    toxic = [prose(k, 25) + " " + rng.choice(insults) + ". " + prose(k + 7, 9) for k in range(200, 300)]
    model = toxicity.train(clean + toxic, [0] * 200 + [1] * 100)
    held_out = [prose(k, 40) for k in range(400, 420)]
    assert (model.scores(pa.array(held_out)) < 0.3).all()
    marked = [t + ". You grumblehead" for t in held_out] + ["what a grumb-lehead", "such a blorgfface"]
    marked += ["you g--r--u--m--b--l--e--h--e--a--d", "you s n a r k w i t", "you b . l . o . r . g . f . a . c . e", "sna~~~~rk****wit"]
    assert (model.scores(pa.array(marked)) >= 0.3).all()
    rows = toxicity.score_toxicity(table(spark, ODD), model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score < 0.3 for r in rows)


def test_models_without_examples_still_answer(spark):
    nothing = table(spark, []).selectExpr("text", "name AS lang", "1 AS toxic")
    rows = language.identify_languages(table(spark, ["some text"]), language.train_on(nothing)).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [("und", 0.0)]
    assert toxicity.score_toxicity(table(spark, ["some text"]), toxicity.train_on(nothing)).first().score < 0.3
