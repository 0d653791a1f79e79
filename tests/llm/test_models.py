"""The quality model, small languages, sentence marks and the pipeline's stages.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campaignlens.llm import language, line_rules, quality_model

_draw = random.Random(21)
WORDS = ["".join(_draw.choices("abcdefghij", k=_draw.randint(2, 8))) for _ in range(400)]


def good() -> str:
    return " ".join(" ".join(_draw.choices(WORDS, k=9)).capitalize() + "." for _ in range(_draw.randint(2, 9)))


def bad() -> str:
    return " ".join(_draw.choice([w.upper() + "!!", f"{_draw.getrandbits(30)}", "$$$", w]) for w in _draw.choices(WORDS, k=_draw.randint(9, 90)))


@pytest.fixture(scope="module")
def rated(spark):
    rows = [(i, good() if i % 2 else bad(), i % 2, "x") for i in range(600)]
    return spark.createDataFrame([*rows, (None, None, 0, "x"), (601, "", None, "x"), (7, "twice", 1, "x"), (7, "twice", 1, "x")], "doc_id long, text string, quality int, words string")


def test_quality_of_held_out_texts(spark, rated):
    model = quality_model.learn(rated.where("doc_id < 400 or doc_id is null or doc_id > 600"))
    odd = spark.createDataFrame([(-1, None, 0, ""), (-2, "", 0, ""), (-3, "  \n", 0, ""), (-4, good() * 3000, 1, "")], rated.schema)
    rows = rated.where("doc_id >= 400").union(odd).withColumn("score", quality_model.quality(F.col("text"), model, spark.sparkContext)).collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    score = {r["doc_id"]: r["score"] for r in rows}
    assert np.mean([(score[i] >= 0.5) == i % 2 for i in range(400, 600)]) > 0.95
    assert score[-1] == score[-2] == score[-3] and score[-4] > 0.5


def test_pooled_vectors_equal_a_plain_mean():
    words = quality_model.WordVectors([b"one", b"two"])
    for text in (b"one two two x3 two", b"", b"one " * 40_000 + b"Zz two"):
        ids = words.ids(text)
        vectors = [words.vectors[i] for i in ids] + [words.vectors[-1] for a, b in zip(ids, ids[1:]) if a == b]
        plain = np.sum(vectors, 0) / len(ids) if len(ids) else np.zeros(quality_model.SIZE)
        assert np.allclose(words.pooled(text), plain, atol=1e-3)


def test_without_labels_every_text_scores_one_half(spark, rated):
    for labelled in (rated.limit(0), rated.where("quality is null")):
        model = quality_model.learn(labelled)
        scores = rated.select(quality_model.quality(F.col("text"), model, spark.sparkContext).alias("s")).distinct().collect()
        assert [r["s"] for r in scores] == [0.5]


def test_a_small_language_keeps_its_contexts():
    def grams(letters, words):
        text = "    " + " ".join("".join(_draw.choices(letters, k=5)) for _ in range(words))
        return np.unique([int.from_bytes(text[i : i + 5].encode()) for i in range(len(text) - 4)], return_counts=True)

    parts = [grams("abcdefgh", 4000) for _ in range(5)] + [grams("uvw", 40)]
    owner = np.repeat(np.arange(6), [len(values) for values, _ in parts])
    every, counts = (np.concatenate(c) for c in zip(*parts))
    names = list("abcdef")
    build = lambda limit: language.build_trees(names, owner, every, counts, limit)
    whole, bounded = build(1 << 28), build(1 << 16)
    assert len(bounded.cost) < len(whole.cost) / 4
    text = b"uvw wvu uuv"
    assert bounded.bits(text)[5] == pytest.approx(whole.bits(text)[5])


def test_sentence_marks_of_other_scripts(spark):
    lines = ["Սա մի երկար նախադասություն է։", "ይህ ረጅም ዓረፍተ ነገር ነው።", "นี่ คือ ประโยค ที่ ยาว", "ဤသည် ရှည်လျား သော စာကြောင်း ဖြစ်သည်။", "no mark at all here", "Սա մի երկար նախադասություն է"]
    df = spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1)
    assert [r[0] for r in df.select(line_rules.line_fails(F.col("line"))).collect()] == [False] * 4 + [True] * 2


@pytest.mark.parametrize("more", [{}, {"n_chars": 3, "row": "r", "verdict": "v", "doc": 1}])
def test_stages_keep_columns(spark, more):
    texts = [good() + " " + good(), None, "", "short"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string").withColumns({c: F.lit(v) for c, v in more.items()})
    clean = corpus_pipeline.clean_lines(spark, docs, "")
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [0, 4]
    assert all(r["text"] == texts[0] and ("n_chars" not in more or r["n_chars"] == len(texts[0])) for r in clean.collect())
    single = corpus_pipeline.drop_copies(spark, clean, "")
    assert single.columns == docs.columns and [r["doc_id"] for r in single.collect()] == [0]
    for stage in (corpus_pipeline.clean_lines, corpus_pipeline.drop_copies):
        assert stage(spark, docs.limit(0), "").count() == 0
