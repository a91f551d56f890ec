"""Vector codes against a plain search over all codebook entries."""

import random

import numpy as np

from marginbook.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def plain_codes(vectors, entries, rounds):
    """Codes and errors of integer vectors (by ascending id) and the final codebooks, by exhaustive search."""
    size = len(vectors[0]) // 4
    parts = [[v[k * size:(k + 1) * size] for v in vectors] for k in range(4)]
    books = [[list(p) for p in column[:entries]] for column in parts]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(p, e)), i) for i, e in enumerate(book)) for p in column]
                for column, book in zip(parts, books)]

    for _ in range(rounds):
        for column, book, found in zip(parts, books, assign()):
            for i in range(len(book)):
                mine = [p for p, (_, at) in zip(column, found) if at == i]
                if mine:
                    book[i] = [sum(c) // len(mine) for c in zip(*mine)]
    found = assign()
    return [("".join(f"{found[k][j][1]:02x}" for k in range(4)), sum(found[k][j][0] for k in range(4)))
            for j in range(len(vectors))], books


def test_codes_equal_exhaustive_search(spark):
    dice = random.Random(3)
    vectors = [[float(np.float32(dice.gauss(0, 0.2))) for _ in range(12)] for _ in range(300)]
    vectors += [[dice.choice([0.0, 0.001, -0.5]) for _ in range(12)] for _ in range(60)]  # many ties
    vectors += vectors[:20]
    rows = [(i, v, i % 3 or None, "x", "y") for i, v in enumerate(vectors)]
    rows += [(900, None, 1, None, None), (901, [], 1, None, None), (902, [None] * 12, 1, None, None), (903, [1.0] * 8, 1, None, None),
             (-5, [float("nan")] * 12, 1, None, None), (-6, [float("inf")] * 12, None, None, None)]
    dice.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    whole = [[int(np.floor(np.float32(x) * 1024)) for x in v] for v in vectors]
    for entries, rounds in ((40, 3), (256, 1)):
        coded, books = vector_codes.compress(frame, entries, rounds)
        wanted, plain = plain_codes(whole, entries, rounds)
        assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == dict(enumerate(wanted))
        assert books.entries.tolist() == plain


def test_few_huge_and_no_vectors(spark):
    rows = [(7, [1e30, -1e30, 0.0, 2.0], 1, None, None), (7, [1e30, -1e30, 0.0, 2.0], 1, None, None)]
    coded, _ = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert [(r["code"], r["error"]) for r in coded.collect()] == [("00000000", 0)] * 2
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None, None, None, None)], SCHEMA))
    assert coded.count() == 0 and books is None
