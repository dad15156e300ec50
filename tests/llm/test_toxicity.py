"""Toxicity scores on small invented texts; the insults are mild and made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from riskspark.llm import toxicity

DOCS = "doc_id long, text string, toxic string"
LABELS = "doc_id long, toxic int, text string"


def _texts(n, seed=5):
    """Made-up texts: a third of them toxic, by words that clean texts use only in the phrase 'silly season'."""
    pick = random.Random(seed)
    calm = ["river", "stone", "evening", "garden", "paper", "window", "market", "season", "little", "music"]
    rows = []
    for i in range(n):
        words = pick.choices(calm, k=pick.randint(20, 60))
        toxic = int(i % 3 == 0)
        if toxic:
            for word in pick.choices(["numbskull", "dimwit", "silly"], k=3) + ["numbskull"]:
                words.insert(pick.randrange(len(words)), word)
        elif i % 3 == 1:
            words[5:5] = ["silly", "season"]
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = _texts(240)
    docs = spark.createDataFrame([(i, t, "clashing name") for i, t, _ in rows], DOCS)
    labels = spark.createDataFrame([(i, x, "clashing name") for i, _, x in rows] + [(1, None, None), (None, 1, None)], LABELS)
    return toxicity.learn_toxicity(docs, labels, F.col("doc_id") % 4 != 2)


def test_unseen_texts_are_told_apart(model):
    rows = _texts(90, seed=8)
    right = [(s >= 0.3) == bool(x) for s, (_, _, x) in zip(model.score([t for _, t, _ in rows]), rows)]
    assert sum(right) >= 0.97 * len(rows)


def test_lexicon_words_are_found_when_disguised(model):
    calm = " river stone evening garden paper window market"
    plain, disguised, other = model.score([f"numbskull dimwit{calm}", f"NUMB5KULL dіmw1t{calm}", f"number dimension{calm}"])
    assert plain == disguised > 0.3 > other


def test_accented_words_are_also_read_without_accents():
    assert toxicity.fold("DÍmwït, olé!") == " dímwït olé | dimwit ole "
    assert toxicity.fold(None) == toxicity.fold("...") == "  "


def test_a_phrase_of_clean_texts_excuses_its_words():
    found = toxicity.ToxicityModel((("silly", 3.0), ("dimwit", 2.0)), ("silly season",))
    assert found.matches(toxicity.fold("the silly season")) == {}
    assert list(found.matches(toxicity.fold("a silly silly season, dimwits")).values()) == [3.0, 2.0]


def test_the_same_words_weigh_less_in_a_longer_text(model):
    short, long = model.score(["dimwit river", "dimwit" + " river stone evening" * 5000])
    assert short > long


def test_odd_texts_keep_a_row_each(spark, model):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "numbskull " * 100_000, "x")], DOCS)
    scores = {(r.doc_id, round(r.score, 3)) for r in toxicity.toxicity_scores(docs, model).collect()}
    assert len(scores) == 2 and all(0 <= s <= 1 for _, s in scores)
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(("labels", "usual"), [([], 0), ([(1, 0, "")], 0), ([(1, 1, "")], 1)])
def test_without_both_labels_the_usual_share_is_the_score(spark, labels, usual):
    docs = spark.createDataFrame([(1, "river", "x"), (2, "stone", "x")], DOCS)
    found = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, LABELS), F.lit(True))
    assert found.score(["river", None]) == pytest.approx([usual, usual], abs=1e-6)
