"""Log-probabilities of texts under a weighted backoff automaton.

The automaton has a state for every word and one without history.  From a
word's state an arc leads to each word that followed it in the training texts.
Where no such arc exists, a failure arc leads to the state without history,
from which every word can be read.  The rarer a state's word, the more weight
its failure arc has: few occurrences say little about what follows.  A text is
scored in one traversal from left to right that adds up the logarithms of the
weights.

The automaton of a large corpus fits nowhere whole.  Texts are therefore coded
in blocks, and each block asks for the counts of just those words and word
pairs that it contains: requests and answers are sorted arrays, dealt out by
hash, so that a frequent word costs each block one entry.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.llm.tables import map_batches
from wardstone.llm.words import mix, slices, text_buffer, word_hashes
from wardstone.session import write_and_read

# Tokens coded in one block.
BLOCK_TOKENS = 700_000
# Words and pairs, as often as blocks ask for them, whose counts one task adds up at a time.
RANGE_KEYS = 2_000_000
# A word's state reads on as if the state without history had been seen in it so many times.
FAILURE_COUNT = 64.0
# Added to every word's count, also to that of a word never seen.
ADDED = 0.1

_END = np.uint64(0x5DEECE66D)
_BLOCK = "block long, doc_ids binary, no_id binary, held_out binary, lengths binary, words binary, tokens binary"


def pack(values: np.ndarray) -> bytes:
    """Compresses an array: first bytes of all values, then their second bytes, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True) if planes else b""


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """The array that :func:`pack` compressed."""
    if not packed:
        return np.zeros(0, kind)
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compresses ascending keys as the steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def _rows(batch: pa.RecordBatch):
    """One row at a time: a block is large enough by itself."""
    return (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch)))


def coded_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of texts: their distinct words (as sorted hashes) and each text's tokens as places among them.

    ``texts`` has ``doc_id``, ``text`` and ``held_out``.  Every text ends with an end token.
    """
    def code(batches):
        number, held, size = 0, [], 0
        for batch in slices(batches):
            hashes, at = word_hashes(*text_buffer(batch.column("text")))
            tokens = np.insert(hashes, at[1:], _END)
            ids = batch.column("doc_id")
            held.append((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False),
                         batch.column("held_out").fill_null(False).to_numpy(zero_copy_only=False),
                         np.diff(at) + 1, tokens))
            size += len(tokens)
            if size >= BLOCK_TOKENS:
                yield block(number, held)
                number, held, size = number + 1, [], 0
        if held:
            yield block(number, held)

    def block(number, held):
        *texts, tokens = map(np.concatenate, zip(*held, strict=True))
        words, places = np.unique(tokens, return_inverse=True)
        name = (TaskContext.get().partitionId() << 32) + number
        return {"block": [name], "words": [pack_sorted(words)], "tokens": [pack(places.astype(np.uint32))]} | {
            column: [pack(values)] for column, values in zip(("doc_ids", "no_id", "held_out", "lengths"), texts, strict=True)}

    return map_batches(texts, code, _BLOCK)


class _Block:
    """A block's tokens, with the distinct words and word pairs among them in ascending order."""

    def __init__(self, row: dict) -> None:
        self.words = unpack_sorted(row["words"])
        self.tokens = unpack(row["tokens"], np.uint32).astype(np.int64)
        self.lengths = unpack(row["lengths"], np.int64)
        self.held_out = unpack(row["held_out"], bool)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.before = np.concatenate(([0], self.tokens[:-1]))
        self.before[self.starts] = np.searchsorted(self.words, _END)  # a text begins where another ended
        both = self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.tokens]
        self.pairs, self.pair = np.unique(mix(both), return_inverse=True)


def _dealt(keys: np.ndarray, counts: np.ndarray, ranges: int) -> tuple[list[bytes], list[bytes]]:
    """Ascending keys and their counts, cut into ``ranges`` equal parts of the hash values."""
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    cuts = np.searchsorted(keys, edges)
    return [pack_sorted(x) for x in np.split(keys, cuts)], [pack(x) for x in np.split(counts, cuts)]


def requests(blocks: DataFrame, ranges: int) -> DataFrame:
    """What each block asks each range of hashes for, with its own counts."""
    def ask(batches):
        for batch in batches:
            for row in _rows(batch):
                block = _Block(row)
                training = np.repeat(~block.held_out, block.lengths)
                out = {"range": np.arange(ranges), "block": np.full(ranges, row["block"])}
                out["words"], out["word_counts"] = _dealt(block.words, np.bincount(
                    block.tokens[training], minlength=len(block.words)), ranges)
                out["pairs"], out["pair_counts"] = _dealt(block.pairs, np.bincount(
                    block.pair[training], minlength=len(block.pairs)), ranges)
                yield out

    return map_batches(blocks, ask, "range int, block long, words binary, word_counts binary, pairs binary, "
                                    "pair_counts binary")


def _totals(keys: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[list[bytes], np.ndarray]:
    """For every asker the total counts of its keys, and the totals of all distinct keys."""
    asked = [unpack_sorted(x.as_py()) for x in keys]
    distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, np.concatenate([unpack(x.as_py(), np.int64) for x in counts]))
    return [pack(x) for x in np.split(total[place], np.cumsum([len(k) for k in asked])[:-1])], total


def answers(asked: DataFrame) -> DataFrame:
    """Adds up the counts of all blocks and tells each block those it asked for."""
    def answer(table: pa.Table) -> pa.Table:
        words, totals = _totals(table["words"], table["word_counts"])
        pairs, _ = _totals(table["pairs"], table["pair_counts"])
        first = np.arange(len(table)) == 0  # the range's own totals go with one of its answers
        return pa.table({"range": table["range"], "block": table["block"], "words": pa.array(words, pa.binary()),
                         "pairs": pa.array(pairs, pa.binary()), "tokens": pa.array(first * int(totals.sum())),
                         "distinct": pa.array(first * int((totals > 0).sum()))})

    return asked.groupBy("range").applyInArrow(
        answer, "range int, block long, words binary, pairs binary, tokens long, distinct long")


def score_texts(texts: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts, learned from those that are not held out.

    ``texts`` has ``doc_id``, ``text`` and ``held_out``.  Tokens are words (A-Z
    lowered, cut at ASCII white space) and one end token.  Returns one row per
    input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (words without history) and
    ``score`` (the automaton's).  NULL counts as the empty text, which consists
    of its end.  A row without ``doc_id`` is scored like any other; without
    ``held_out`` it counts as a training text.  Repeated rows count each time.
    Without training texts all words are equally unknown.
    """
    blocks = write_and_read(coded_blocks(texts), "blocks")
    ranges = max(1, math.ceil(blocks.count() * BLOCK_TOKENS / RANGE_KEYS))
    told = write_and_read(answers(requests(blocks, ranges)), "answers")
    known = told.agg(F.sum("tokens"), F.sum("distinct")).first()
    all_tokens, distinct = (int(x or 0) for x in known)
    whole = all_tokens + ADDED * (distinct + 1)

    def score(rows: pa.Table, told: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        block = _Block(row)
        in_order = told.take(np.argsort(told["range"].to_numpy()))
        words, pairs = (np.concatenate([unpack(x.as_py(), np.int64) for x in in_order[c]]) for c in ("words", "pairs"))
        seen, history = words[block.tokens], words[block.before]
        alone = (seen + ADDED) / whole
        weight = (pairs[block.pair] + FAILURE_COUNT * alone) / (history + FAILURE_COUNT)
        return pa.table({
            "doc_id": pa.array(unpack(row["doc_ids"], np.int64), mask=unpack(row["no_id"], bool)),
            "held_out": pa.array(block.held_out), "n_tokens": block.lengths,
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), block.starts),
            "train_tokens": np.full(len(block.lengths), all_tokens, np.int64),
            "base_score": np.add.reduceat(np.log10(alone), block.starts),
            "score": np.add.reduceat(np.log10(weight), block.starts)})

    told = told.select("block", "range", "words", "pairs")
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
