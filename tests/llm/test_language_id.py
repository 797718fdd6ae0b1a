"""Language identification on sentences put together for the test."""

import random

from gamepulse.llm.language_id import fit_languages

WORDS = {"en": "the and with that which their would there people think house water",
         "de": "der und mit dass welche ihre würde dort menschen denken haus wasser",
         "fr": "le et avec que lequel leurs serait là gens pensent maison eau"}


def sentences(count, seed):
    pick = random.Random(seed)
    return [(lang, " ".join(pick.choices(words.split(), k=pick.randint(4, 30)))) for lang, words in WORDS.items() for _ in range(count)]


def test_held_out_sentences(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(sentences(60, 1))]
    odd = [(500, None, "en"), (501, "", "de"), (502, "12 % !?", "fr"), (503, "water", None), (None, "the house", "en")]
    model = fit_languages(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en", "fr"]
    tests = [(i, text, lang, 1) for i, (lang, text) in enumerate(sentences(40, 2))]
    more = [(900, None, "x", 1), (901, "", "x", 1), (902, "7 + 8", "x", 1), (903, "WASSER würde DORT " * 50_000, "de", 1), (904, "a", "x", 1)]
    docs = spark.createDataFrame(tests + more, "doc_id long, text string, row string, score int")
    found = {r.doc_id: r for r in model.predict(docs).collect()}
    assert len(found) == len(tests) + len(more)
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in tests) >= 0.97 * len(tests)
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "de"]
    assert found[904].lang_pred in model.languages and found[903].row == "de"
    assert all(0 <= r.score <= 1 for r in found.values()) and found[900].score == 0


def test_no_or_one_language(spark):
    docs = spark.createDataFrame([(1, "the house", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in fit_languages(docs).predict(docs).collect()} == {"und"}
    docs = spark.createDataFrame([(i, "the house", "en") for i in range(9)] + [(9, "4", "de")], "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in fit_languages(docs).predict(docs).collect()}
    assert found[1] == ("en", 1.0) and found[9] == ("und", 0.0)


def test_same_result_beside_other_texts(spark):
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(sentences(30, 4))], "doc_id long, text string, lang string")
    model = fit_languages(docs)
    together = {r.doc_id: r.score for r in model.predict(docs.coalesce(1)).collect()}
    for i in (0, 31, 89):
        assert model.predict(docs.where(f"doc_id = {i}")).first().score == together[i]
