"""SentencePiece encoding and decoding through a lattice of pieces.

Each task encodes a distinct word once.  Substrings of a word, up to the longest
piece, are looked up in the piece table: those found are the edges of the word's
lattice.  A walk from left to right then chooses the path.

The models in use merge pairs by rank (byte-pair encoding).  For them the path
with the best total score is not what the model's own encoder returns, so the
walk follows another rule: an edge may only follow a path if the model would
leave the two pieces side by side when it encodes them together.  Exactly one
path to each position meets it, the model's own encoding.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.llm.tables import map_batches
from wardstone.llm.words import slices

_SPACE = "▁"
# Encoded words and compared pairs of pieces that a task remembers, at most some 80 and 40 MB.
WORDS_KEPT = 250_000
PAIRS_KEPT = 250_000


class Recent(dict):
    """Remembers the latest entries: when half of them are new, those not used since the last time go."""

    def __init__(self, most: int) -> None:
        super().__init__()
        self.most, self.older = most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is not None:
            self[key] = value
        return value

    def keep(self, key, value) -> None:
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value


@dataclass
class PieceTable:
    """The pieces of a model, with what walks have learned about them so far."""

    ids: dict[str, int]  # ordinary pieces
    scores: list[float]
    texts: list[str]
    bytes_at: int  # id of the piece for byte 0
    raw: list[bytes]  # what each piece stands for
    reach: dict[str, int]  # length of the longest piece that begins with these three characters
    inside: set[str]  # neighbouring characters within pieces
    words: Recent = field(default_factory=lambda: Recent(WORDS_KEPT))  # the ids of encoded words
    pairs: Recent = field(default_factory=lambda: Recent(PAIRS_KEPT))  # whether two pieces stay apart
    halves: dict[int, tuple[int, int] | None] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """Reads a model file with byte pieces (``<0x00>`` to ``<0xFF>``)."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(f"{path} has no byte pieces, which characters without a piece need")
        texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        ordinary = {t: i for i, t in enumerate(texts)
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        raw = [bytes((int(t[1:-1], 16),)) if model.is_byte(i) else t.encode() for i, t in enumerate(texts)]
        reach: dict[str, int] = {}
        for text in ordinary:
            reach[text[:3]] = max(reach.get(text[:3], 2), len(text))
        return cls(ordinary, [model.get_score(i) for i in range(len(texts))], texts, model.piece_to_id("<0x00>"),
                   raw, reach, {text[k:k + 2] for text in ordinary for k in range(len(text) - 1)})

    def merged_from(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose merging forms ``piece``; None for single characters."""
        if piece not in self.halves:
            text = self.texts[piece]
            self.halves[piece] = self._last_merge(text) if len(text) > 1 else None
        return self.halves[piece]

    def _last_merge(self, text: str) -> tuple[int, int] | None:
        parts = list(text)
        while len(parts) > 2:
            found = [(self.scores[self.ids[a + b]], -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                     if a + b in self.ids]
            if not found:
                return None
            at = -max(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(self.ids[p] for p in parts) if all(p in self.ids for p in parts) else None

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the model leaves two neighbouring pieces as they are.

        They would not both come about if, at some moment of building them,
        the pair at their border were merged before the next merge inside.
        """
        known = self.pairs[left, right]
        if known is not None:
            return known
        a, b, apart = left, right, True
        # Undoes the latest merge inside first; before each the border pair must not have been better.
        until = -np.inf  # score of the merge that uses up one of the two at the border
        from_right = False
        while True:
            joined = self.ids.get(self.texts[a] + self.texts[b])
            if joined is not None:
                score = self.scores[joined]
                # At equal scores the merge further left comes first.
                if score > until or (score == until and from_right):
                    apart = False
                    break
            inner_a, inner_b = self.merged_from(a), self.merged_from(b)
            if inner_a is None and inner_b is None:
                break
            if inner_b is None or (inner_a is not None and self.scores[a] < self.scores[b]):
                until, from_right, a = self.scores[a], False, inner_a[1]
            else:
                until, from_right, b = self.scores[b], True, inner_b[0]
        self.pairs.keep((left, right), apart)
        return apart

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Walks the lattice of one word, longest edges first; characters without a piece become bytes.

        A path on which all neighbours stay apart is the only one to its end.
        A position from which no edge leads on is therefore never tried again.
        """
        known = self.words[word]
        if known is not None:
            return known
        inside = self.inside
        for at in range(1, len(word)):
            if word[at - 1:at + 1] not in inside:  # no piece reaches over this place
                found = self.encode_word(word[:at]) + self._encode_rest(word[at:])
                break
        else:
            found = self._walk(word)
        if len(word) <= 64:
            self.words.keep(word, found)
        return found

    def _encode_rest(self, rest: str) -> tuple[int, ...]:
        """Encodes what follows a place that no piece reaches over."""
        out: list[int] = []
        start = 0
        for at in range(1, len(rest)):
            if rest[at - 1:at + 1] not in self.inside:
                out += self.encode_word(rest[start:at])
                start = at
        out += self.encode_word(rest[start:])
        return tuple(out)

    def _walk(self, word: str) -> tuple[int, ...]:
        ids, pairs, reach, size = self.ids, self.pairs, self.reach, len(word)
        path, places, tried, dead = [-1], [0], [0], set()
        while places[-1] < size:
            at, last = places[-1], path[-1]
            length = tried[-1] - 1 if tried[-1] else min(reach.get(word[at:at + 3], 2), size - at)
            while length:
                piece = ids.get(word[at:at + length])
                if piece is not None and at + length not in dead:
                    apart = last < 0 or pairs[last, piece]
                    if apart is None:
                        apart = self.stay_apart(last, piece)
                    if apart:
                        break
                length -= 1
            if length:
                tried[-1] = length
                path.append(piece)
            elif not tried[-1] and word[at] not in ids:
                tried[-1] = length = 1
                path.append(-1)
            else:
                dead.add(at)
                path.pop(), places.pop(), tried.pop()
                continue
            places.append(at + length)
            tried.append(0)
        out: list[int] = []
        for at, piece in zip(places, path[1:], strict=False):
            if piece >= 0:
                out.append(piece)
            else:
                out += [self.bytes_at + b for b in word[at].encode()]
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Ids of a text; no piece reaches over the beginning of a word's spaces."""
        out: list[int] = []
        for word in re.findall(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+", _SPACE + text.replace(" ", _SPACE)) if text else ():
            out += self.encode_word(word)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids."""
        raw = b"".join(map(self.raw.__getitem__, ids))
        return raw.decode("utf-8", "replace").replace(_SPACE, " ")[1:]


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Encodes every whole text and decodes it again.

    Returns ``doc_id``, ``ids``, ``n_pieces`` and ``round_trip`` (the decoded
    ids give back the text).  NULL and empty texts have no pieces.  A text that
    contains the character U+2581, which stands for a space in pieces, comes
    back with a space instead; nothing else changes a text.
    """
    table = PieceTable.load(model_path)

    def encode(batches):
        for batch in slices(batches):
            ids, same = [], []
            for text in batch.column("text").to_pylist():
                ids.append(np.array(table.encode(text or ""), np.int32))
                same.append(table.decode(ids[-1].tolist()) == (text or ""))
            lengths = np.array(list(map(len, ids)))
            offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            yield {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                   "n_pieces": lengths, "round_trip": same}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), encode,
                       "doc_id long, ids array<int>, n_pieces long, round_trip boolean")
