"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece of text, exactly one token can end its encoding. Storing
that token per prefix encodes in one pass, makes appending exact, and lets an edit
re-encode only until the stored tokens agree with the old ones again.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from os.path import commonprefix

import numpy as np
import regex
from pyspark.sql import DataFrame

from courtline.llm.common import map_batches

#: How the byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters of Unicode's White_Space property.
SPACE = "\t-\r \x85\xa0  -     　"
#: White space and the word after it: no match of SPLIT crosses the end of one.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Entries that one worker remembers per cache; beyond it the cache starts anew.
MEMORY = 600_000

#: Above every rank.
NEVER = 1 << 60

_coders: dict[int, ByteCoder] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: each line holds a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteCoder:
    """Encodes and decodes by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT) -> None:
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.split = regex.compile(pattern).findall
        self.reach: dict[bytes, int] = {}  # last three bytes -> length of the longest token that ends so
        for token in ranks:
            if len(token) > 2:
                self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 2))
        self.made_of: dict[int, tuple[int, int] | None] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.chunks: dict[str, bytes] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None if merging its bytes never gives it."""
        if token not in self.made_of:
            parts = [self.token[token][i : i + 1] for i in range(len(self.token[token]))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.made_of[token] = (self.ranks[parts[0]], self.ranks[parts[-1]]) if len(parts) <= 2 else None
        return self.made_of[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether encoding both tokens' bytes together gives the two back. -1 is the start of the text.

        It goes back through the merges that made the two sides. At each moment the
        tokens that then met at the border must not have merged before either was used.
        """
        if self.halves(right) is None:
            return False
        until_left = until_right = NEVER
        while left >= 0:
            crossing = self.ranks.get(self.token[left] + self.token[right], NEVER)
            if crossing < until_left and crossing <= until_right and crossing != NEVER:
                return False
            age_left = left if len(self.token[left]) > 1 else -1
            age_right = right if len(self.token[right]) > 1 else -1
            if age_left == age_right == -1:
                break
            if age_left > age_right:
                until_left, left = left, self.halves(left)[1]
            else:
                until_right, right = right, self.halves(right)[0]
        return True

    def extend(self, data: bytes, last: list[int], stop: int | None = None) -> None:
        """Append the last token of each further prefix of ``data`` up to ``stop`` bytes.

        ``last[i]`` ends the encoding of the first ``i`` bytes; ``last[0]`` is -1.
        """
        ranks, fitting, reach = self.ranks, self.fitting, self.reach
        for end in range(len(last), (len(data) if stop is None else stop) + 1):
            for start in range(max(0, end - reach.get(data[end - 3 : end], 2)) if end > 2 else 0, end):
                token = ranks.get(data[start:end])
                if token is not None:
                    pair = last[start], token
                    valid = fitting.get(pair)
                    if valid is None:
                        valid = fitting[pair] = self.fits(*pair)
                    if valid:
                        last.append(token)
                        break

    def walk_back(self, last: list[int]) -> list[int]:
        """The encoding that the stored last tokens stand for."""
        ids, at = [], len(last) - 1
        while at:
            ids.append(last[at])
            at -= len(self.token[last[at]])
        return ids[::-1]

    def edit(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:stop]`` and its prefixes' tokens, re-encoding only near the edit.

        Once as many prefixes in a row as the longest token has bytes end as before,
        all later ones do.
        """
        edited = data[:start] + new + data[stop:]
        tokens, shift = last[: start + 1], len(new) - (stop - start)
        same = 0
        while len(tokens) <= len(edited):
            at = len(tokens)
            self.extend(edited, tokens, at)
            behind = at >= start + len(new) + self.longest
            same = same + 1 if behind and tokens[at] == last[at - shift] else 0
            if same >= self.longest:
                return edited, tokens + last[at - shift + 1 :]
        return edited, tokens

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Encodings of distinct matches of the split pattern.

        In sorted order, each piece appends to the prefix that it shares with the one
        before. A piece that is a token as a whole stays whole.
        """
        found, before, last = {}, b"", [-1]
        for piece in sorted(pieces):
            if piece in self.ranks:
                found[piece] = [self.ranks[piece]]
                continue
            del last[len(commonprefix((before, piece))) + 1 :]
            self.extend(piece, last)
            found[piece], before = self.walk_back(last), piece
        return found

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        chunks, found = self.chunks, [CHUNK.findall(text) for text in texts]
        missing = set().union(*found).difference(chunks)
        if len(self.fitting) > 2 * MEMORY:
            self.fitting.clear()
        if len(chunks) + len(missing) > MEMORY:
            chunks.clear()
            missing = set().union(*found)
        split = {chunk: [piece.encode() for piece in self.split(chunk)] for chunk in missing}
        ids = self.encode_pieces({piece for pieces in split.values() for piece in pieces})
        for chunk, pieces in split.items():
            chunks[chunk] = b"".join(array("I", ids[piece]).tobytes() for piece in pieces)
        return [b"".join(map(chunks.__getitem__, parts)) for parts in found]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def byte_coder(ranks: dict[bytes, int]) -> ByteCoder:
    """This worker's coder for a table of ranks, kept between tasks."""
    key = zlib.crc32(b"".join(sorted(ranks)))
    if key not in _coders:
        _coders[key] = ByteCoder(ranks)
    return _coders[key]


def encode_and_decode(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each text's ``ids`` (packed little-endian unsigned 32-bit) and the bytes ``decoded`` from them.

    A null text counts as empty; rows stay as many as they are, repeated ones too.
    Special tokens have no meaning in a text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def coded(rows: Iterator[tuple]) -> Iterator[tuple]:
        coder = byte_coder(shared.value)
        for some in batched(rows, 256):
            for (doc_id, _), ids in zip(some, coder.encode([text or "" for _, text in some]), strict=True):
                yield doc_id, ids, coder.decode(ids)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), coded, f"`{id_col}` {kind}, ids binary, decoded binary")
