"""Byte-level BPE encoding and decoding with a table of last tokens.

For every prefix of a piece of text exactly one token can end the prefix's
encoding. Storing that token per prefix gives the encoding by walking back
from the end, lets bytes be appended without redoing earlier work, and lets an
edited text be encoded anew around the edit only.
"""

from __future__ import annotations

import base64
import hashlib
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from marginbook.llm.frames import map_slices
from marginbook.llm.word_tables import kept_for

# The public split pattern of the byte-level rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

# A space beside other white space or at either end. Without one, every space
# starts a new piece, so that the words between spaces can be split one by one.
LOOSE_SPACE = re.compile(r" \s|\s |^ | $")

# Entries kept by each of a worker's caches before they start afresh.
CACHE_ENTRIES = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file with their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixTable:
    """The unique last token of every prefix of one piece; grows by :meth:`append`."""

    def __init__(self, coder: "ByteBpe", piece: bytes = b"") -> None:
        self.coder, self.piece, self.last = coder, b"", []
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; entries of earlier prefixes stay as they are."""
        coder, last = self.coder, self.last
        self.piece = piece = self.piece + more
        find, longest, fits, sizes = coder.ranks.get, coder.longest, coder.fits, coder.sizes
        begin = len(last) - sizes[last[-1]] if last else 0
        for end in range(len(last) + 1, len(piece) + 1):
            # Only one token fits, so the order of trial is free: mostly it is
            # the previous last token with one more byte.
            for start in (begin, *range(end - 1, max(-1, end - 1 - longest), -1)):
                token = find(piece[start:end])
                if token is not None and fits(last[start - 1] if start else -1, token):
                    last.append(token)
                    begin = start
                    break

    def ids(self) -> list[int]:
        """The encoding of the whole piece."""
        whole = self.coder.ranks.get(self.piece)
        if whole is not None:
            return [whole]
        out, end = [], len(self.piece)
        while end:
            out.append(self.last[end - 1])
            end -= self.coder.sizes[out[-1]]
        return out[::-1]


@dataclass
class EncodedText:
    """A text with the pieces it splits into and the ids of each."""

    text: str
    starts: list[int] = field(default_factory=list)
    ids: list[list[int]] = field(default_factory=list)

    def flat(self) -> list[int]:
        return [token for piece in self.ids for token in piece]


class ByteBpe:
    """Encoder and decoder for one table of ranks; must hold all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = dict(zip(ranks.values(), ranks.keys()))
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pattern = regex.compile(pattern)
        self._fits: dict[int, bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def merged(self, piece: bytes) -> list[int]:
        """Encode by merging the lowest-ranked neighbours; for the few bytes of two tokens."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` (-1: nothing) in an encoding."""
        key = (left << 32) + right
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) >= CACHE_ENTRIES:
                self._fits.clear()
            before, pair = (b"", [right]) if left < 0 else (self.tokens[left], [left, right])
            known = self._fits[key] = self.merged(before + self.tokens[right]) == pair
        return known

    def _piece(self, piece: str) -> bytes:
        if len(self._pieces) >= CACHE_ENTRIES:
            self._pieces.clear()
        packed = np.array(PrefixTable(self, piece.encode()).ids(), "<u4").tobytes()
        if len(piece) <= 64:
            self._pieces[piece] = packed
        return packed

    def encode_packed(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if LOOSE_SPACE.search(text):
            return self._run(text)
        first, *words = text.split(" ")
        known, encode = self._words.get, self._word
        return self._run(first) + b"".join([known(word) or encode(word) for word in words])

    def _run(self, text: str) -> bytes:
        known, encode = self._pieces.get, self._piece
        return b"".join([known(piece) or encode(piece) for piece in self.pattern.findall(text)])

    def _word(self, word: str) -> bytes:
        if len(self._words) >= CACHE_ENTRIES:
            self._words.clear()
        packed = self._run(" " + word)
        if len(word) <= 64:
            self._words[word] = packed
        return packed

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode_text(self, text: str) -> EncodedText:
        """An encoding that :meth:`replace` can update."""
        return self._split(EncodedText(text), 0, None, 0)

    def replace(self, old: EncodedText, start: int, stop: int, new: str) -> EncodedText:
        """Encode ``old`` with ``text[start:stop]`` replaced, redoing pieces near the edit only.

        Splitting restarts two pieces before the edit, as a piece's end may
        depend on what follows it, and stops once a new piece begins where an
        old one began beyond the edit.
        """
        text = old.text[:start] + new + old.text[stop:]
        first = max(0, int(np.searchsorted(old.starts, start, "right")) - 3)
        kept = EncodedText(text, old.starts[:first], old.ids[:first])
        begin = old.starts[first] if first < len(old.starts) else 0
        return self._split(kept, begin, old, len(new) - (stop - start), start + len(new))

    def _split(self, out: EncodedText, begin: int, old: EncodedText | None, moved: int,
               edited_to: int = 0) -> EncodedText:
        later = {s + moved: k for k, s in enumerate(old.starts)} if old else {}
        for match in self.pattern.finditer(out.text, begin):
            if match.start() >= edited_to and match.start() in later:
                rest = later[match.start()]
                out.starts += [s + moved for s in old.starts[rest:]]
                out.ids += old.ids[rest:]
                break
            out.starts.append(match.start())
            out.ids.append(np.frombuffer(self._pieces.get(match[0]) or self._piece(match[0]), "<u4").tolist())
        return out


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every text; one row per document.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the bytes the ids decode to). A
    null text counts as empty: no tokens and the digest of no bytes. The
    table of ranks goes to every worker; its size is that of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(part: pa.RecordBatch) -> pa.RecordBatch:
        coder = kept_for(shared.value, lambda: ByteBpe(shared.value))
        counts, ids_sha, text_sha = [], [], []
        for text in part.column("text").to_pylist():
            packed = coder.encode_packed(text or "")
            decoded = coder.decode(np.frombuffer(packed, "<u4").tolist())
            counts.append(len(packed) // 4)
            ids_sha.append(hashlib.sha256(packed).hexdigest())
            text_sha.append(hashlib.sha256(decoded).hexdigest())
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
             pa.array(text_sha, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_slices(docs.selectExpr("cast(doc_id as bigint) doc_id", "text"), digest,
                      "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
