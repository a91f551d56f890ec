"""Corpus operators on small invented documents, against brute force where there is one."""

import random

import pytest

from marginbook.llm import (
    decontamination,
    hash_ring,
    language_id,
    line_dedup,
    near_dedup,
    quality_rules,
    secret_scan,
    suffix_tree,
    toxicity,
)

SCHEMA = "doc_id long, text string, source string, kept string, line string"


def frame(spark, texts, source=lambda i: f"s{i % 7}"):
    """Documents with ids from 0 and extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, source(i), "x", "y") for i, t in enumerate(texts)], SCHEMA)


def prose(dice, n, words="time year people way day man thing woman life child world school".split()):
    return " ".join(dice.choice(words) + dice.choice(["", "s", "ly", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(
        [(None, None, None, None, None), (1, "", "a", None, None), (1, "", "a", None, None),
         (2, " \n\t", None, None, None), (3, "word " * 30_000, "b", None, None), (4, "é 漢字", "b", None, None)], SCHEMA)


def test_near_duplicates_equal_brute_force(spark, odd):
    dice = random.Random(2)
    texts = [prose(dice, dice.randint(3, 80)) for _ in range(40)]
    for _ in range(120):
        words = dice.choice(texts).split()
        for _ in range(dice.randint(0, 3)):
            words[dice.randrange(len(words))] = prose(dice, 1)
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or {tuple(w)})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_dedup.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    rows = near_dedup.near_duplicates(odd).collect()
    assert len(rows) == 6 and sum(r["kept"] for r in rows) == 6
    assert near_dedup.near_duplicates(odd.limit(0)).count() == 0


def test_shards_are_even_and_rows_mostly_stay(spark, odd):
    rows = hash_ring.assign(frame(spark, ["a"] * 803), shards=4).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [200, 201, 201, 201]
    assert all(v == list(range(len(v))) for v in slots.values())
    more = {r["doc_id"]: r["shard"] for r in hash_ring.assign(frame(spark, ["a"] * 843), shards=4).collect()}
    assert sum(more[r["doc_id"]] != r["shard"] for r in rows) < 0.15 * len(rows)
    assert hash_ring.assign(odd).count() == 6
    assert hash_ring.assign(odd.limit(0)).count() == 0


def test_lines_on_many_sites_stay_once(spark, odd):
    texts = [f"own line {i}\nAll rights reserved.\nall rights  reserved." for i in range(6)] + ["two\nsites", "two\nother"]
    rows = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(frame(spark, texts)).collect()}
    assert rows[0]["text"] == "own line 0\nAll rights reserved."
    assert [rows[i]["text"] for i in range(1, 6)] == [f"own line {i}" for i in range(1, 6)]
    assert [rows[i]["n_removed_lines"] for i in range(8)] == [1, 2, 2, 2, 2, 2, 0, 0]
    assert rows[6]["text"] == "two\nsites" and rows[6]["line"] == "y"
    assert sorted(str(r["text"]) for r in line_dedup.remove_boilerplate(odd).collect()) == sorted(
        str(r["text"]) for r in odd.collect())


def test_texts_of_many_shared_lines(spark):
    lines = [f"shared line {i}" for i in range(60_000)]
    texts = ["\n".join([f"own {i}", *lines[i:], "", lines[9]]) for i in range(3)]
    rows = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(frame(spark, texts)).collect()}
    assert rows[0]["text"] == "\n".join(["own 0", *lines, ""]) and rows[0]["n_removed_lines"] == 1
    assert rows[1]["text"] == "own 1\nshared line 1\n" and rows[2]["text"] == "own 2\n"


def test_repeated_passages_stay_once(spark):
    dice = random.Random(7)
    passage, other, short = prose(dice, 50), prose(dice, 60), prose(dice, 49)
    texts = [f"{passage}\n{short}\na", f"{passage}\n{short}\nb", f"{other}\nc", f"{other}\nd"]
    docs = frame(spark, texts, lambda i: "ab"[i % 2] if i < 2 else "one")
    rows = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(docs).collect()}
    assert rows == {0: texts[0], 1: f"{short}\nb", 2: texts[2], 3: "d"}


def test_pipeline_drops_edited_copies_whole_and_repeated_passages(spark, tmp_folder):
    import corpus_pipeline

    dice = random.Random(12)
    lines = [prose(dice, 60) for _ in range(6)]
    edited = [*lines[:5], lines[5] + " end"]
    own = prose(dice, 60)
    docs = frame(spark, ["\n".join(lines), "\n".join(edited), f"{own}\n{lines[0]}"])
    spark.createDataFrame([(1, prose(dice, 30))], "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, tmp_folder).checkpoint()
    assert {r["doc_id"]: r["text"] for r in docs.collect()} == {0: "\n".join(lines), 2: own}


def test_quality_figures_equal_brute_force(spark, odd):
    dice = random.Random(5)
    texts = [prose(dice, n, "the a of # b".split()) + "\n" + "x y\n" * (n % 3) for n in (1, 2, 3, 10, 60, 90)]
    for i, row in enumerate(quality_rules.judge(frame(spark, texts)).orderBy("doc_id").collect()):
        words, lines = texts[i].split(), [x for x in texts[i].split("\n") if x.strip()]
        spans = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, s in enumerate(spans) if spans.count(s) > 1 for j in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), texts[i].count("#"), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality_rules.judge(odd).where("kept").count() == 0


def test_templates_find_questions_with_other_values(spark, odd):
    item = "A train leaves the old town at 9 and covers 120 km in the first 2 hours, says Anna to the driver."
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    docs = frame(spark, [f"Some words before. {item} And after.",
                         item.replace("9", "7").replace("120", "95").replace("Anna", "Boris"),
                         "A train leaves the new station soon and nobody knows where it will go after that.", None])
    rows = {r["doc_id"]: r for r in decontamination.contaminated(docs, benchmark).collect()}
    assert set(rows) == {0, 1} and rows[0]["exact_share"] > 0.9 > 0.5 > rows[1]["exact_share"]
    assert decontamination.contaminated(odd, benchmark).count() == 0


def test_benchmark_items_are_found_in_any_letter_case(spark):
    item = "Mañana el señor Núñez irá con Élodie y Pedro a la estación vieja, dice Carmen García al niño de Sofía."
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    docs = frame(spark, [item.upper(), item.lower(), item.title(), item, "Otra frase que no tiene nada que ver con la de antes."])
    rows = {r["doc_id"]: r["share"] for r in decontamination.contaminated(docs, benchmark).collect()}
    assert rows == {0: 1, 1: 1, 2: 1, 3: 1}


def test_one_occurrence_among_many_variants_is_enough(spark):
    item = "If 3 pumps fill 40 tanks in 5 hours then how many tanks do 7 pumps fill in 90 minutes at 6 bars?"
    dice = random.Random(4)
    # Invented drill pages: the same question over and over with other numbers.
    drill = lambda: "".join(str(dice.randint(100, 999)) if c.isdigit() else c for c in item.replace("40", "4").replace("90", "9"))
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    docs = frame(spark, [" ".join([*(drill() for _ in range(n)), item, drill()]) for n in range(12)]
                 + [" ".join(drill() for _ in range(n)) for n in range(2, 14)])
    rows = {r["doc_id"]: r for r in decontamination.contaminated(docs, benchmark).collect()}
    assert set(rows) == set(range(24)) and all(r["share"] == 1 for r in rows.values())
    assert all((rows[i]["exact_share"] == 1) == (i < 12) for i in rows)


def test_lists_of_numbers_match_by_value(spark):
    numbers = "12 7 19 4 33 8 21 5 16 40 2 11 9 27"
    benchmark = spark.createDataFrame([(7, f"What is the sum of {numbers}?")], "item_id long, text string")
    other = " ".join(str(int(n) * 3 + 1) for n in numbers.split())
    docs = frame(spark, [f"Scores of the day: {other} and so on.", f"So what is the sum of {numbers}?"])
    assert [r["doc_id"] for r in decontamination.contaminated(docs, benchmark).collect()] == [1]


def test_long_quotes_count_whatever_the_items_length(spark):
    words = prose(random.Random(9), 200).split()
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    docs = frame(spark, [" ".join(["Before", *words[50:50 + n], "after"]) for n in (90, 13, 12)])
    rows = {r["doc_id"]: round(r["exact_share"] * 193) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert rows == {0: 83, 1: 6}


def test_languages_are_told_apart(spark, odd):
    dice = random.Random(3)
    sets = {"en": "the house of their mother with which they think".split(),
            "de": "das haus ihrer mutter und nicht schon zwischen".split()}
    rows = [(prose(dice, 40, words), lang) for lang, words in sets.items() for _ in range(30)]
    models = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(
        frame(spark, ["they think of the mother", "zwischen mutter und haus", "12 34", None]), models).collect()}
    assert found == {0: "en", 1: "de", 2: "und", 3: "und"}
    assert language_id.identify(odd, models).count() == 6
    assert language_id.fit(spark.createDataFrame([], "text string, lang string")) is None


def test_severity_follows_the_graded_words(spark, odd):
    dice = random.Random(6)
    # Made-up insults stand for toxic language.
    texts = [prose(dice, 30) + (" you zorgface" if i % 12 == 0 else "") for i in range(400)]
    grades = spark.createDataFrame([(i, int(i % 12 == 0)) for i in range(400)], "doc_id long, grade int")
    model = toxicity.fit(frame(spark, texts), grades)
    rows = toxicity.grade_texts(frame(spark, ["such a zorgface", "such a nice day", None]), model).orderBy("doc_id").collect()
    assert [r["is_toxic"] for r in rows] == [True, False, False] and rows[0]["severity"] > rows[1]["severity"]
    assert toxicity.grade_texts(odd, model).count() == 6


@pytest.mark.parametrize("marks", [{0: "", 1: "you zorgface", 2: "die zorgface grumbleword"}, {0: "", 2: "you zorgface"}])
def test_grades_keep_their_values(spark, marks):
    dice = random.Random(6)
    # Made-up insults stand for toxic language; every third or second text has one.
    graded = [(i, list(marks)[i % len(marks)]) for i in range(400)]
    model = toxicity.fit(frame(spark, [f"{prose(dice, 30)} {marks[g]}" for _, g in graded]),
                         spark.createDataFrame(graded, "doc_id long, grade int"))
    texts = [f"{prose(dice, 30)} {mark}" for mark in marks.values()] + ["nice day"]
    rows = toxicity.grade_texts(frame(spark, texts), model).orderBy("doc_id").collect()
    assert [r["grade"] for r in rows] == [*marks, 0]
    assert [r["is_toxic"] for r in rows] == [g > 0 for g in marks] + [False]


def test_secrets_of_the_patterns_stay_and_the_network_adds_others(spark, odd):
    dice = random.Random(8)
    # Invented credentials and addresses.
    key = lambda n: "".join(dice.choices("0123456789abcdefghijkLMNOPQRSTUVWXYZ", k=n))
    kinds = (lambda i: f"password={key(20)} x", lambda i: f"jo{i}.smith@mail{i}.example.com x",
             lambda i: f"sent with the header Bearer {key(30)} x",
             lambda i: f"https://hooks.example.org/a-rather-long-path/of-plain-words/{key(36)} x")
    texts = [f"{prose(dice, 5)} {kinds[i % 4](i)}" for i in range(400)]
    docs = frame(spark, [*texts, "Token: short", "AKIA" + "Z9" * 8, None])
    rows = {r["doc_id"]: r for r in secret_scan.scan(docs, secret_scan.fit(docs.where("doc_id % 4 < 2"))).collect()}
    assert rows[0]["n_assign"] == 1 and rows[400]["spans"] == "" and rows[401]["spans"] == "access:0:20"
    added = [sum(rows[i]["n_learned"] for i in range(kind, 400, 4)) for kind in range(4)]
    assert added[0] == 0 and added[1] < 5 and added[2] > 85 and added[3] > 85, added
    start = texts[2].index("Bearer ") + 7
    assert f"learned:{start}:{start + 30}" == rows[2]["spans"] or not rows[2]["n_learned"]
    assert secret_scan.scan(odd, None).where("spans <> ''").count() == 0


@pytest.mark.parametrize("length", [12, 40, 41, 60, 61, 500])
def test_every_character_of_a_candidate_is_read(length):
    text = "see " + "".join(chr(48 + i % 10) for i in range(length)) + " x"
    read = secret_scan.pieces(text, 4, 4 + length)
    covered = {20 * k + i for k, piece in enumerate(read) for i in range(min(40, length - 20 * k))}
    assert covered == set(range(length)) and all(len(piece) == secret_scan.WIDTH for piece in read)


def test_patterns_equal_a_plain_search(spark):
    dice = random.Random(3)
    # Invented fragments around the borders of the three patterns.
    parts = ["password", "Token", "api_key", "apikey", "AKIA", "=", ": ", '"', "'", " ", "-", "Z" * 12, "a1" * 4, "f0" * 16, "f" * 31, "é"]
    texts = ["".join(dice.choices(parts, k=12)) for _ in range(300)]
    rows = secret_scan.scan(frame(spark, texts), None).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        runs = lambda allowed, i: next((j for j in range(i, len(text)) if text[j] not in allowed), len(text))
        digits, capitals = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        want, i = [], 0
        while i < len(text):  # maximal runs of hexadecimal digits
            end = runs(digits + "abcdef", i)
            want += [(i, 2, end)] if end - i >= 32 else []
            i = max(end, i + 1)
        i = 0
        while i < len(text):
            end = runs(capitals + digits, i + 4) if text.startswith("AKIA", i) else i
            want += [(i, 1, end)] if end - i >= 16 else []
            i = end if end > i + 4 else i + 1
        i = 0
        while i < len(text):
            name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey")
                         if text[i:i + len(n)].lower() == n), None)
            end = i
            if name:
                at = i + len(name)
                at += text[at:at + 1] in ("'", '"') and at < len(text)
                at = runs(" ", at)
                if text[at:at + 1] in ("=", ":") and at < len(text):
                    at = runs(" ", at + 1)
                    at += text[at:at + 1] in ("'", '"') and at < len(text)
                    end = runs(capitals + capitals.lower() + digits + "+/_.=-", at)
                    want += [(i, 0, end)] if end - at >= 8 else []
                    end = end if end > at else i
            i = max(end, i + 1)
        assert row["spans"] == secret_scan.listed(want), text


def test_scores_use_what_comes_before(spark, odd):
    from pyspark.sql import functions as F

    # Words in a fixed order: their frequencies say little, the bytes before them much.
    cycle = "time year people way day man thing woman life child world school".split() * 6
    texts = [" ".join(cycle[i % 12:i % 12 + 50]) for i in range(60)] + ["zq xv jk qqq"]
    rows = suffix_tree.score_texts(frame(spark, texts), F.col("doc_id") >= 50).orderBy("doc_id").collect()
    assert all(r["n_tokens"] == 51 for r in rows[50:60])
    assert sum(r["score"] - r["base_score"] for r in rows[50:60]) > 0
    assert rows[60]["n_known"] == 1 and rows[0]["train_tokens"] == 50 * 51
    assert suffix_tree.score_texts(odd, F.lit(False)).count() == 6


def test_tree_chances_add_up_to_one(spark):
    from pyspark.sql import functions as F

    seen = suffix_tree.count_grams(frame(spark, ["banana bandana cabana"] * 50))
    context = F.shiftright("gram", 8)
    all_bytes = seen.select(context.alias("c")).distinct().crossJoin(spark.range(256)).selectExpr("c * 256 + id", "0L")
    sums = suffix_tree.tree_chances(seen.union(all_bytes).groupBy("gram").agg(F.sum("n").alias("n"))).groupBy(context).agg(F.sum("chance").alias("sum")).collect()
    assert len(sums) > 15 and all(abs(r["sum"] - 1) < 1e-9 for r in sums)


def test_scores_equal_a_plain_suffix_tree_with_rare_contexts(spark):
    import math
    from collections import Counter, defaultdict
    from functools import cache

    from pyspark.sql import functions as F

    # The long text makes every context of the others rarer than one byte in 50,000.
    dice = random.Random(5)
    texts = [prose(dice, 30) for _ in range(12)] + ["na " * 200_000, "quartz quartet"] + [prose(dice, 20), "quartz quarter Times", "", None]
    learnt, depth = 14, suffix_tree.DEPTH
    laid = [b"\n" * depth + b" ".join([*(t or "").lower().encode().split(), b"\n"]) for t in texts]
    after = defaultdict(Counter)
    for text in laid[:learnt]:
        for i in range(depth, len(text)):
            for k in range(depth + 1):
                after[text[i - k:i]][text[i]] += 1
    total = sum(after[b""].values())

    def smoothed(context, byte):
        seen, parent = after[context], chance(context[1:], byte) if context else 1 / 256
        return (seen[byte] + len(seen) * parent) / (seen.total() + len(seen)), parent

    @cache
    def stays(context):
        gain = sum(n * math.log(a / b) for byte, n in list(after[context].items()) for a, b in [smoothed(context, byte)])
        return not context or gain > 0.5 * len(after[context]) * math.log(total)

    @cache
    def chance(context, byte):
        if context not in after or not stays(context):
            return chance(context[1:], byte)
        return smoothed(context, byte)[0]

    after = {context: Counter(dict(seen)) for context, seen in after.items()}
    words = Counter(w for text in laid[:learnt] for w in [*text.split(), b"\n"])
    got = suffix_tree.score_texts(frame(spark, texts), F.col("doc_id") >= learnt).orderBy("doc_id").collect()
    for row, text in zip(got[learnt:], laid[learnt:]):
        want, at = 0.0, depth
        for word in [*text.split(), b"\n"]:
            end = at + len(word) + (word != b"\n")
            tree = math.prod(chance(text[i - depth:i], text[i]) for i in range(at, end))
            want += math.log10(suffix_tree.TREE_SHARE * tree + (1 - suffix_tree.TREE_SHARE) * words[word] / words.total())
            at = end
        assert abs(row["score"] - want) < 1e-4, text
    assert any(stays(context) and seen.total() < 2e-5 * total for context, seen in after.items() if context)
