"""Toxicity: learned lexicon, disguised words, exceptions and odd rows.

The "insults" are invented words, made up for the test.
"""

import random

from shelfline.llm import toxicity
from shelfline.llm.toxicity import Lexicon, folded

INSULTS = ["blorgard", "snivelump", "grotwick"]


def texts(n, toxic, seed):
    rng = random.Random(seed)
    for _ in range(n):
        words = [f"w{rng.choice('abcdefgh')}{rng.choice('klmnop')}x" for _ in range(rng.randint(20, 200))]
        for _ in range(5 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield " ".join(words), toxic


def test_held_out_texts_and_disguises(spark):
    rows = [*texts(300, 0, 1), *texts(60, 1, 2), (None, 0), ("", 0), ("unlabelled", None)]
    lexicon = toxicity.learned(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(INSULTS) <= set(lexicon.weights)
    new = [*texts(50, 0, 3), *texts(50, 1, 4)]
    plain = "wakx wblx wcmx " * 5
    odd = [None, "", f"{plain} BL0RG4RD sn1velump grоtwick", f"{plain} blorgardian's"]  # a Cyrillic letter
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate([t for t, _ in new] + odd)], "doc_id long, text string, score_of string")
    score = {r.doc_id: r.score for r in toxicity.scored(docs, lexicon).collect()}
    assert all((score[i] >= 0.7) == bool(toxic) for i, (_, toxic) in enumerate(new))
    assert score[100] < 0.1 and score[101] < 0.1 and score[102] >= 0.7
    assert all(0 <= s <= 1 for s in score.values())


def test_terms_of_a_small_language_stay_beside_many_of_a_large_one(spark):
    rng = random.Random(6)
    many = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(7000)]
    rows = [(" ".join(rng.sample(many, 700)), 1, "large") for _ in range(200)]
    rows += [(t, 0, "large") for t, _ in texts(1500, 0, 7)]
    rows += [(f"blorgard {t}", 1, "small") for t, _ in texts(12, 0, 8)] + [("blorgard", 0, "small")]
    lexicon = toxicity.learned(spark.createDataFrame(rows, "text string, toxic int, lang string"))
    assert "blorgard" in lexicon.weights and len(set(many) & set(lexicon.weights)) > 6000


def test_exceptions_and_word_edges():
    density = Lexicon({"trash": 2.0, "grot*": 1.0}, ("trash can",)).matcher()
    assert density("a trash can") == 0 and density("Trash! can") > 0
    assert density("untrash trashy") == 0 and density("grotto") > 0 and density("agrotto") == 0
    assert folded("Ｉ$5 @ 1d10t") == "is5".replace("5", "s") + "   idiot"


def test_a_word_and_the_beginning_of_the_same_letters_both_count():
    for weights in ({"grot*": 1.0, "grot": 2.0}, {"grot": 2.0, "grot*": 1.0}):
        density = Lexicon(weights).matcher()
        assert density("grot x") == 2 * density("grotto x") > 0


def test_nothing_to_learn(spark):
    for rows in ([], [("a", 0)], [("a", 1)]):
        lexicon = toxicity.learned(spark.createDataFrame(rows, "text string, toxic int"))
        docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
        assert toxicity.scored(docs, lexicon).first().score == 0


def test_numbers_are_no_words():
    assert folded("455 a 2015, 4ss") == "  a  , ass"


def test_scoring_beside_labels_equals_learning_first(spark):
    rows = [(i, t, toxic, "x") for i, (t, toxic) in enumerate([*texts(200, 0, 1), *texts(40, 1, 2), (None, 0), ("", None)])]
    rows += [(3, rows[3][1], 0, "x"), (900, "unlabelled blorgard", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, density int, lang string")
    labels = docs.selectExpr("doc_id", "density as toxic", "lang as text").distinct()
    lexicon = toxicity.learned(docs.selectExpr("text", "density as toxic", "lang"))
    want = toxicity.scored(docs.select("doc_id", "text"), lexicon).collect()
    found = toxicity.learned_and_scored(docs, labels)
    assert found.columns == ["doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want))
    assert toxicity.learned_and_scored(docs.limit(0), labels).count() == 0
