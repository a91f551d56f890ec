"""Languages of short texts, signs that are no letters, and texts that are left out."""

from marginbook.llm import language_id

ENGLISH = "the people of the town went to see what the other children had made with their hands this morning"
GERMAN = "die leute aus der stadt gingen heute morgen zu sehen was die anderen kinder mit ihren händen gemacht hatten"


def labelled(spark):
    rows = []
    for lang, words in (("en", ENGLISH.split()), ("de", GERMAN.split())):
        rows += [(lang, " ".join(words[(i + k * (1 + i % 4)) % len(words)] for k in range(12))) for i in range(60)]
    return spark.createDataFrame(rows, "lang string, text string")


def test_languages_and_rejection_on_a_small_table(spark):
    models = language_id.fit(labelled(spark))
    # Invented texts; the last three resemble no language.
    texts = ["the other children of this town", "die anderen kinder der stadt", "²", "½ + ¼", "12 _ 7", None, "",
             "zqxj wvkq xxzq jjqx qzzk vvwq xkcd qqjz wxzv kqjx zzxq vkqz", "ÞþÞþ øøðð þþøð ðøþø ÞøÞø øððþ þøþð"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    found = {r["doc_id"]: (r["lang_pred"], r["rejected"]) for r in language_id.identify(docs, models).collect()}
    assert found[0] == ("en", False) and found[1] == ("de", False)
    assert all(found[i] == ("und", True) for i in range(2, 7))
    assert found[7][1] and found[8][1]
    kept = language_id.accepted(docs, models)
    assert kept.schema == docs.schema
    assert sorted(kept.collect()) == [(0, texts[0], "x"), (1, texts[1], "x")]


def test_runs_of_letters():
    assert language_id.letter_runs("M² x½y É漢 a_b 3d") == ["m", "x", "y", "é漢", "a", "b", "d"]
