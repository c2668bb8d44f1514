"""Token counts under a unigram vocabulary, with scores shared along a trie of pre-tokens."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from os.path import commonprefix

from pyspark.sql import DataFrame

from courtline.llm.common import map_batches

#: Distinct pre-tokens whose counts one worker keeps; beyond it the store starts anew.
MEMORY = 1_000_000
#: Marks the start of a pre-token, in place of the white space before it.
WORD_START = "▁"

_tries: dict[int, UnigramTrie] = {}


def read_pieces(path: str) -> dict[str, float]:
    """A SentencePiece vocabulary with log probabilities.

    The file orders its pieces by frequency, so the piece at rank r gets Zipf's share,
    1 / (r + 1) before normalising. Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = [
        i for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(usable))))
    return {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(usable)}


class UnigramTrie:
    """Best scores and token counts of pre-tokens, worked out along a trie.

    Distinct pre-tokens in sorted order walk the trie depth first. Each node holds the
    best score and token count of its prefix and is scored once, from the nodes above
    it; only the branch down to the current pre-token is kept, and the count at its
    terminal node is stored. A character outside the vocabulary costs one token per
    UTF-8 byte, each scored below the rarest piece. Equal scores take fewer tokens.
    """

    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.terminal: dict[str, int] = {}

    def insert(self, words: Iterable[str]) -> None:
        """Store the token counts of distinct pre-tokens."""
        before, branch = "", [(0.0, 0)]
        for word in sorted(words):
            text = WORD_START + word
            del branch[len(commonprefix((before, text))) + 1 :]
            for end in range(len(branch), len(text) + 1):
                branch.append(self.forward(text, end, branch))
            self.terminal[word], before = branch[-1][1], text

    def forward(self, text: str, end: int, branch: list[tuple[float, int]]) -> tuple[float, int]:
        """Best score and count of the first ``end`` characters, given those of all shorter prefixes."""
        pieces, best = self.pieces, None
        for start in range(max(0, end - self.longest), end):
            piece = pieces.get(text[start:end])
            if piece is not None:
                score, count = branch[start]
                if best is None or score + piece > best[0] or score + piece == best[0] and count < best[1] - 1:
                    best = score + piece, count + 1
        if text[end - 1] not in pieces:
            n_bytes = len(text[end - 1].encode())
            score, count = branch[end - 1]
            if best is None or score + n_bytes * self.unknown > best[0]:
                best = score + n_bytes * self.unknown, count + n_bytes
        return best

    def count(self, texts: Sequence[str]) -> list[tuple[int, int]]:
        """Pre-tokens and tokens of whole texts; white space separates pre-tokens."""
        words, terminal = [text.split() for text in texts], self.terminal
        missing = set().union(*words).difference(terminal)
        if len(terminal) + len(missing) > MEMORY:
            terminal.clear()
            missing = set().union(*words)
        self.insert(missing)
        return [(len(parts), sum(map(terminal.__getitem__, parts))) for parts in words]


def unigram_trie(pieces: dict[str, float]) -> UnigramTrie:
    """This worker's trie for a vocabulary, kept between tasks."""
    key = zlib.crc32("\n".join(pieces).encode())
    if key not in _tries:
        _tries[key] = UnigramTrie(pieces)
    return _tries[key]


def count_tokens(
    docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each text's ``n_words`` (pre-tokens) and ``n_tokens`` under the best segmentation.

    Null and empty texts have none. Repeated rows are counted each on their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def counted(rows: Iterator[tuple]) -> Iterator[tuple]:
        trie = unigram_trie(shared.value)
        for some in batched(rows, 256):
            for (doc_id, _), counts in zip(some, trie.count([text or "" for _, text in some]), strict=True):
                yield doc_id, *counts

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), counted, f"`{id_col}` {kind}, n_words long, n_tokens long")
