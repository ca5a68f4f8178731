"""Packing of tokenized documents into training sequences.

Harmonic packing: lengths fall into classes by the reciprocals of the capacity
(over a half of it, over a third, ...), and a bin of class k takes k whole
documents.  The space left in a full bin is topped up with short documents, of
which only the last is cut, so a sequence needs no padding and most documents
stay whole.  Each worker fills bins of its own input without a shuffle.
What is left at its end is cut into full sequences and a few shorter ones
whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import os
import string
from collections import ChainMap, deque
from collections.abc import Iterator
from operator import add
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Runs of letters whose ids a task remembers, and texts encoded together:
# both bound a worker's memory.
KNOWN_RUNS, TEXTS_TOGETHER = 200_000, 2000

# Documents of at most a CLASSES-th of the capacity top up other bins.  Beyond
# MOST_WAITING full bins with space left, the next document does so at any length.
CLASSES, MOST_WAITING = 16, 8

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit binary.

    For tokenizers that lower the case, drop white space and mark word ends:
    a text's ids are those of its space-separated words in a row, and a word's
    are those of its letters and of the marks behind them.  Each distinct
    run of letters is therefore encoded once, up to KNOWN_RUNS of them; further
    ones are encoded once for every TEXTS_TOGETHER texts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        vocabulary = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        for start in range(0, len(texts), TEXTS_TOGETHER):
            together, distinct = texts[start : start + TEXTS_TOGETHER], set()
            for words in self._words(together):
                distinct.update(words)
            ids = self._encode_words(distinct)
            # Splitting again is cheap; all words of so many texts at once would take far more memory than the texts.
            for words in self._words(together):
                yield b"".join(map(ids.__getitem__, words))

    @staticmethod
    def _words(texts: pa.Array) -> Iterator[list[str]]:
        for text in texts:
            yield (text.as_py() or "").replace("\n", " ").split(" ")

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        simple, runs, marks, whole = [], [], [], []
        for word in words:
            run = word.rstrip(string.punctuation)
            if run.isalpha() and (run.isascii() or run.lower().isalpha() and is_normalized("NFC", run)):
                simple.append(word)
                runs.append(run.lower() if run.isascii() else run)
                marks.append(word[len(run) :])
            else:
                whole.append(word)
        known, new = self.known, self._encode_runs(list(set(runs).difference(self.known)))
        if len(known) + len(new) <= KNOWN_RUNS:
            known.update(new)
        else:
            known = ChainMap(new, known)
        plain = [*whole, *set(marks)]
        ids = dict(zip(plain, map(self._binary, self.tokenizer.encode_batch_fast(plain, add_special_tokens=False))))
        ids.update(zip(simple, map(add, map(known.__getitem__, runs), map(ids.__getitem__, marks))))
        return ids

    def _encode_runs(self, runs: list[str]) -> dict[str, bytes]:
        """Ids of runs of letters, many at a time: each ends with a word-end token."""
        lines = [" ".join(runs[i : i + 500]) for i in range(0, len(runs), 500)]
        # Line by line: an encoding holds far more than its ids.
        encodings = (self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0] for line in lines)
        ids = [np.array(e.ids, "<u4") for e in encodings]
        joined = np.concatenate([np.zeros(0, "<u4"), *ids])
        ends = (4 * (np.flatnonzero(self.word_end[joined]) + 1)).tolist()
        data = joined.tobytes()
        return {run: data[a:b] for run, a, b in zip(runs, [0, *ends][: len(ends)], ends, strict=True)}

    @staticmethod
    def _binary(encoded) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in encoded.ids])


class HarmonicBins:
    """Open bins of one worker, one per class, and what tops up full ones."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.waiting: list[list[tuple]] = []  # full bins with space left
        self.fillers: deque[tuple] = deque()
        self.filler_tokens = 0

    def add(self, doc: int, ids: bytes) -> Iterator[tuple]:
        """Place one document; yield the pieces of every sequence that this completes."""
        total = len(ids) // 4
        start = 0
        while total - start > self.capacity:
            yield from self._close([(doc, start, self.capacity, ids[4 * start : 4 * (start + self.capacity)], total)])
            start += self.capacity
        piece = (doc, start, total - start, ids[4 * start :], total)
        count = self.capacity // piece[2]
        if count >= CLASSES or len(self.waiting) >= MOST_WAITING:
            self.fillers.append(piece)
            self.filler_tokens += piece[2]
        else:
            pieces = self.open.setdefault(count, [])
            pieces.append(piece)
            if len(pieces) == count:
                self.waiting.append(self.open.pop(count))
        yield from self._top_up()

    def rest(self) -> Iterator[tuple]:
        """Close everything that is still open, in sequences cut from one row of pieces."""
        for pieces in [*self.waiting, *self.open.values()]:
            self.fillers.extend(pieces)
        self.waiting, self.open = [], {}
        self.filler_tokens = sum(piece[2] for piece in self.fillers)
        yield from self._top_up()
        while self.filler_tokens:
            yield from self._close(self._take(1 << self.filler_tokens.bit_length() - 1))

    def _top_up(self) -> Iterator[tuple]:
        """Complete waiting bins, and sequences of short documents alone."""
        while True:
            pieces = self.waiting[0] if self.waiting else []
            space = self.capacity - sum(piece[2] for piece in pieces)
            if self.filler_tokens < space:
                return
            yield from self._close(pieces + self._take(space))
            self.waiting = self.waiting[1:]

    def _take(self, tokens: int) -> list[tuple]:
        """The next fillers, the last one cut to end after ``tokens``."""
        taken = []
        self.filler_tokens -= tokens
        while tokens:
            doc, start, length, ids, total = self.fillers.popleft()
            if length > tokens:
                self.fillers.appendleft((doc, start + tokens, length - tokens, ids[4 * tokens :], total))
                length, ids = tokens, ids[: 4 * tokens]
            taken.append((doc, start, length, ids, total))
            tokens -= length
        return taken

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self.next_sequence, offset
            offset += piece[2]
        self.next_sequence += 1


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every worker can read
    and that drops white space.  A document is its ids followed by ``end_id``; a null or empty text is that id alone.
    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Repeated doc_ids are packed as documents of their own."""
    if capacity < 1:
        raise ValueError("capacity must be positive")
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in (f.split()[0] for f in PIECES.split(", "))])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Spark reuses the process: give back what earlier work left unused, and keep the encoder for this task only.
        pa.default_memory_pool().release_unused()
        encoder, end = WordEncoder(tokenizer), end_id.to_bytes(4, "little")
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                rows.extend(bins.add(doc, ids + end))
                if len(rows) >= 1000:
                    yield table(rows)
                    rows = []
        yield table([*rows, *bins.rest()])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(packed, PIECES)
