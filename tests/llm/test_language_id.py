from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.language_id import (LanguageModel, identify, keep_known_languages,
                                      learn_languages, suffix_automaton)


def test_automaton_reads_exactly_the_substrings():
    text = [random.Random(1).randrange(3) for _ in range(60)]
    moves = suffix_automaton(text)
    parts = {tuple(text[i:j]) for i in range(60) for j in range(i, 61)}
    for part in [*parts, (0, 0, 0, 0, 0, 0), (7,), *[(*p, 1) for p in list(parts)[:200]]]:
        state = 0
        for symbol in part:
            state = moves[state].get(symbol) if state is not None else None
        assert (state is not None) == (part in parts)


def test_phrases_are_the_longest_known_ones():
    model = LanguageModel({"a": ["the ship sails home"], "b": ["zug um zug"]})
    text = "the home ship zips"

    def count(known, text):
        phrases = at = 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at:end + 1] in known:
                end += 1
            phrases, at = phrases + 1, end
        return phrases

    total, letters = model.phrases([text, "", "42!"])
    assert total[0].tolist() == [count("the ship sails home ", text + " "),
                                 count("zug um zug ", text + " ")]
    assert letters.tolist() == [len(text) + 1, 0, 0]


def test_every_letter_of_large_scripts_counts():
    rng = random.Random(2)
    scripts = {"a": range(0x4E00, 0x4E80), "b": range(0x4E60, 0x4F00), "c": range(97, 123)}
    labelled = {name: "".join(chr(rng.choice(letters)) for _ in range(3000))
                for name, letters in scripts.items()}
    model = LanguageModel({name: [text] for name, text in labelled.items()})
    texts = [text[i:i + 7] + text[2 * i:2 * i + 50] + "\u05d0x" for text in labelled.values()
             for i in (100, 900)]

    def count(known, text):
        phrases = at = 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at:end + 1] in known:
                end += 1
            phrases, at = phrases + 1, end
        return phrases

    total, _ = model.phrases(texts)
    assert total.tolist() == [[count(known + " ", text + " ") for known in labelled.values()]
                              for text in texts]
    assert total.argmin(axis=1).tolist() == [0, 0, 1, 1, 2, 2]


def test_held_out_accuracy(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet").where("lang IS NOT NULL")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(documents.where(~held_out))
    found = identify(documents.where(held_out), model).where("lang_pred != 'und'")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")),
                             F.count(F.lit(1))).first()
    assert total > 100 and right / total > 0.95


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_documents_in_a_language_without_labels_go(spark, sf01, left_out):
    documents = spark.read.parquet(f"{sf01}/documents.parquet").where("length(text) >= 40")
    unlabelled = documents.withColumn("true", F.col("lang")).withColumn(
        "lang", F.when(F.col("lang") != left_out, F.col("lang")))

    def count(frame):
        return frame.agg(F.count_if(F.col("true") == left_out),
                         F.count_if(F.col("true") != left_out)).first()

    foreign, known = count(unlabelled)
    foreign_kept, known_kept = count(keep_known_languages(unlabelled))
    # Some documents labelled with another language hold English passages, which teach English.
    assert foreign_kept <= 0.1 * foreign and known_kept >= 0.99 * known


def test_documents_that_mix_labelled_languages_stay(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet").where("length(text) >= 1000")
    halves = [r.text for lang in ("es", "en") for r in documents.where(F.col("lang") == lang)
              .select(F.substring("text", 1, 1000).alias("text")).orderBy("doc_id").limit(20).collect()]
    mixed = spark.createDataFrame([(-i - 1, a + "\n" + b, None) for i, (a, b) in enumerate(
        zip(halves[:20], halves[20:]))], "doc_id bigint, text string, lang string")
    kept = keep_known_languages(documents.select("doc_id", "text", "lang").union(mixed))
    assert kept.where("doc_id < 0").count() == 20


@pytest.fixture
def labelled(spark):
    words = {"en": "the ship sails over the calm sea", "de": "über das ruhige meer fährt ein schiff"}
    rows = [(i, words[lang], lang, "s") for i, lang in enumerate(["en", "de"] * 5)]
    return rows, "doc_id bigint, text string, lang string, bits string"


def test_odd_texts(spark, labelled):
    rows, schema = labelled
    odd = [(20, None, "en", "s"), (21, "", "en", "s"), (22, "12 + 30!", None, "s"),
           (23, "the sea " * 40_000, None, "s"), (23, "the sea", None, "s"),
           (24, "qxzj wvkq " * 20, None, "s")]
    frame = spark.createDataFrame(rows + odd, schema)
    found = identify(frame, learn_languages(frame)).collect()
    names = {r.doc_id: r.lang_pred for r in found}
    assert len(found) == 16 and all(0 <= r.score <= 1 for r in found)
    assert [names[i] for i in (0, 1, 20, 21, 22, 23)] == ["en", "de", "und", "und", "und", "en"]
    kept = keep_known_languages(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(10), 23, 23]
    assert keep_known_languages(frame.limit(0)).collect() == []
    unlabelled = frame.withColumn("lang", F.lit(None).cast("string"))
    assert keep_known_languages(unlabelled).count() == 16


def test_marks_count_only_on_letters():
    from quayside.llm.language_id import _letters

    counts = np.diff(_letters(["❤️", "1️⃣", "e\u0301a", "\u0301", "क्षि", "- \u0308x"])[1])
    assert counts.tolist() == [0, 0, 4, 0, 5, 2]  # a blank follows each word
