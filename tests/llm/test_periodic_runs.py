"""Runs of repeated words against a search over all periods."""

import random

from marginbook.llm import periodic_runs


def plain_runs(words, least_length, least_repeats):
    """Every maximal stretch of each period that no smaller period also covers."""
    found, n = {}, len(words)
    for p in range(1, n // least_repeats + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least_length, least_repeats * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((s, p, size) for (s, size), p in found.items())


def test_runs_equal_a_search_over_all_periods():
    dice = random.Random(5)
    for trial in range(1500):
        letters, n = dice.randint(1, 3), dice.randint(0, 40)
        words = [dice.randint(1, letters) for _ in range(n)]
        if trial % 3 == 0 and n:
            root = words[:dice.randint(1, n)]
            words = words + root * dice.randint(1, 4) + root[:dice.randint(0, len(root))] + words[:5]
        least, repeats = dice.choice([(2, 2), (6, 2), (6, 3), (24, 3)])
        got = [(s, p, size) for s, size, p in periodic_runs.runs_of(words, least, repeats)]
        assert got == plain_runs(words, least, repeats), words


def test_runs_of_texts(spark):
    dice = random.Random(6)
    texts = [None, "", " \n", "a" * 5, "ab " * 30_000, "No no NO no " * 9, "ä ö " * 30]
    for _ in range(120):
        words = [dice.choice("to be or not that is the question".split()) for _ in range(dice.randint(0, 90))]
        for _ in range(dice.randint(0, 3)):
            at, size = dice.randint(0, len(words)), dice.randint(1, 14)
            words[at:at] = words[at:at + size] * dice.randint(1, 5)
        texts.append(dice.choice([" ", "\n", "\t "]).join(words))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, None, None), (3, texts[3], None)],
                                 "doc_id long, text string, runs string").repartition(3)
    rows = periodic_runs.find_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    n_found = 0
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split() if row["doc_id"] is not None else []
        wanted = plain_runs(words, 24, 3) if len(words) < 1000 else [(0, 1, 30_000)]
        assert [(r["start"], r["period"], r["length"]) for r in row["runs"]] == wanted
        gone = {i for s, p, size in wanted for i in range(s + p, s + size)}
        assert row["collapsed"] == " ".join(w.decode() for i, w in enumerate(words) if i not in gone)
        n_found += len(wanted)
    assert n_found > 50
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
