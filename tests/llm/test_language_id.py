"""Language identification: held-out accuracy on made-up languages, and odd rows."""

import random
import tracemalloc

import numpy as np

from rakecast.llm import language_id
from rakecast.llm.language_id import BITS, Model, identify, letter_table, predict


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    speech = {"aa": ["the", "thing", "was", "er"], "bb": ["der", "ung", "keit", "Über"], "cc": ["que", "ción", "ñ", "las"]}
    text = lambda lang: " ".join(rng.choice(speech[lang]) + rng.choice(speech[lang]) for _ in range(rng.choice([3, 20, 300])))
    rows = [(i, text(lang), lang, 0.5) for i, lang in enumerate(rng.choices(list(speech), k=700))]
    schema = "doc_id long, text string, lang string, score double"
    learned = spark.createDataFrame(rows[:400] + [(1, None, "aa", 0.0), (2, "x", None, 0.0)], schema)
    odd = [(900, None, None, 0.0), (901, "", None, 0.0), (902, "12 !? \n", None, 0.0), (None, "the thing", None, 0.0)]
    asked = spark.createDataFrame(rows[400:] + odd, schema).select("doc_id", "text").repartition(3)
    got = {r.doc_id: r for r in identify(asked, learned).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in rows[400:]) >= 0.98 * 300
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (900, 901, 902))
    assert got[None].lang_pred == "aa" and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify(asked, learned.limit(0)).collect()} == {"und"}
    assert identify(asked.limit(0), learned).count() == 0


def test_rare_languages_and_long_texts_are_learned(spark):
    # made-up languages: bb has 6 of 6,012 texts, and cc has long texts only
    rng = random.Random(2)
    speech = {"aa": ["the", "thing", "was", "er"], "bb": ["der", "ung", "keit", "Über"], "cc": ["que", "ción", "ñ", "las"]}
    text = lambda lang, n: " ".join(rng.choice(speech[lang]) for _ in range(n))
    rows = [text("aa", 20) for _ in range(6000)], [text("bb", 20) for _ in range(6)], [text("cc", 4000) for _ in range(6)]
    learned = [(t, lang) for lang, texts in zip(speech, rows, strict=True) for t in texts]
    training = spark.createDataFrame([(i, *r) for i, r in enumerate(learned)], "doc_id long, text string, lang string")
    asked = [(i, text(lang, 30), lang) for i, lang in enumerate([*speech] * 10)]
    got = identify(spark.createDataFrame(asked, training.schema), training, rows=200).collect()
    assert [r.lang_pred for r in sorted(got, key=lambda r: r.doc_id)] == [lang for _, _, lang in asked]


def test_pieces_and_slices_change_nothing(monkeypatch):
    rng = random.Random(3)
    model = Model([*"abcde"], np.random.default_rng(1).normal(size=(1 << BITS, 5)).astype(np.float32), np.zeros(5), 1.0)
    texts = ["".join(rng.choice("aéß z日") for _ in range(rng.choice([0, 1, 2, 3, 50, 700]))).encode() for _ in range(60)]
    whole = predict(model, texts, letter_table())
    monkeypatch.setattr(language_id, "LONG", 20)
    monkeypatch.setattr(language_id, "CELLS", 35)
    pieces = predict(model, texts, letter_table())
    assert np.array_equal(whole[0], pieces[0]) and np.allclose(whole[1], pieces[1])


def test_long_texts_and_many_languages_need_little_memory():
    model = Model([str(k) for k in range(200)], np.zeros((1 << BITS, 200), np.float32), np.zeros(200), 1.0)
    text, letters = b"some words " * 900_000, letter_table()
    tracemalloc.start()
    predict(model, [text[:900_000], text], letters)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
