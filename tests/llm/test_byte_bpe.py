"""The byte-level coder against the tiktoken library, with appends and edits."""

import hashlib
import os
import random

import pytest
import tiktoken

from marginbook.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, PrefixTable, read_ranks, token_digests

BITS = [" ", "  ", "\n", "\t", "a", "tion", "é", "'s", "'", "r", "e", "12", ".", "!", " \n", "\x1c",
        " ", "x", "漢字", "🙂", "the "]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_library_also_after_edits(ranks, library):
    coder, dice = ByteBpe(ranks), random.Random(4)
    for _ in range(4000):
        text = "".join(dice.choices(BITS, k=dice.randint(0, 14)))
        expected = library.encode_ordinary(text)
        assert coder.encode(text) == expected
        assert coder.decode(expected) == text.encode()
        start = dice.randint(0, len(text))
        stop, new = dice.randint(start, len(text)), "".join(dice.choices(BITS, k=dice.randint(0, 3)))
        edited = coder.replace(coder.encode_text(text), start, stop, new)
        assert edited.flat() == library.encode_ordinary(text[:start] + new + text[stop:])


def test_appended_bytes_give_the_encoding_of_the_whole(ranks, library):
    coder = ByteBpe(ranks)
    table = PrefixTable(coder)
    word = "internationalisation" * 3
    for i, letter in enumerate(word):
        table.append(letter.encode())
        assert table.ids() == library.encode_ordinary(word[:i + 1])


def test_digests_of_odd_rows(spark, ranks, library):
    long = "ab " * 60_000 + "q" * 5_000
    rows = [(1, None), (2, ""), (3, "a  b\n"), (3, "a  b\n"), (None, "x<|endoftext|>"), (5, long)]
    docs = spark.createDataFrame([(i, t, t) for i, t in rows], "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, token_digests(docs, ranks).collect()), key=str)
    want = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        want.append((doc_id, len(ids), hashlib.sha256(packed).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want, key=str)
    assert token_digests(docs.limit(0), ranks).count() == 0
