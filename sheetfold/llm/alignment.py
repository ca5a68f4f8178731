"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences spell the same bytes, so each is a list of byte offsets
where tokens end.  The shorter list is looked up in the longer one by
galloping: steps that double from the last place, then a binary search inside
the last step.  Ends found in both lists cut the text into groups that hold whole
tokens of either side, and the difference between two neighbouring ranks is
the range of tokens that one token overlaps.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_folder

SPACE = "▁"

# How byte-level tokenizers cut a text before they merge bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A space behind a word and before more text: no token of either kind runs across it.
WORD_END = re.compile(r" (?<=\S )(?!\Z)")

# Words whose tokens a worker remembers, and texts encoded together: both
# bound a worker's memory.
KNOWN_WORDS, TEXTS_TOGETHER = 200_000, 500

# Words that go through a tokenizer in one call.
WORDS_TOGETHER = 200

# Pairs of ids with at least this share of all links are looked up in a
# broadcast table, which therefore has at most as many rows as the divisor.
FREQUENT_SHARE = 1 / 50_000

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<a:int,b:int,times:int>>"


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable Latin
    characters stand for themselves, the others follow from U+0100 in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenPair:
    """A byte-level BPE file (A) and a SentencePiece model file (B)."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        with open(byte_file, encoding="utf-8") as file:
            saved = json.load(file)
        special, letters = {t["content"] for t in saved["added_tokens"]}, byte_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in saved["model"]["vocab"].items() if t not in special}
        self.encode_a = tiktoken.Encoding("a", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.model_b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.bytes_a = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.bytes_a[i] = token
        b = self.model_b
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))
        ]
        self.sizes_a, self.sizes_b = (np.array([*map(len, t)], np.int64) for t in (self.bytes_a, self.bytes_b))
        # Ids as text with the mark behind them: A inside and at the end of a group's half, then B.
        self.names = [f"{i}{mark}" for size, marks in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")) for mark in marks for i in range(size)]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers for a space and the text behind it; none
        where either side does not spell exactly these bytes."""
        nothing = np.zeros(0, np.int32)
        together = [WORD_END.split(t) if t else [] for t in texts]
        distinct = set().union(*together)
        new = distinct.difference(self.known)
        final = {w for w in new if w[-1:].isspace()}
        plain, pairs = list(new - final), {w: self.known[w] for w in distinct - new}
        for batch in [*(plain[i : i + WORDS_TOGETHER] for i in range(0, len(plain), WORDS_TOGETHER)), *([w] for w in final)]:
            pairs.update(zip(batch, self._encode_words(batch)))
        if len(self.known) + len(new) <= KNOWN_WORDS:
            self.known.update(pairs)
        for words in together:
            ids = list(map(pairs.__getitem__, words))
            if not ids or None in ids:
                yield nothing, nothing
            else:
                yield tuple(np.frombuffer(b"".join(side), np.int32) for side in zip(*ids))

    def _encode_words(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids of each word and the space before it, from one call for all."""
        text = " ".join(words)
        spelled = f" {text}".encode("utf-8", "replace")
        ends = np.cumsum([1 + len(w.encode("utf-8", "replace")) for w in words])
        sides = []
        for ids, spelling, sizes in (
            (self.encode_a(" " + text), self.bytes_a, self.sizes_a),
            (self.model_b.encode(text), self.bytes_b, self.sizes_b),
        ):
            if b"".join(map(spelling.__getitem__, ids)) != spelled:
                return [None] if len(words) == 1 else [self._encode_words([w])[0] for w in words]
            data = np.array(ids, np.int32)
            cuts = (4 * (np.searchsorted(sizes[data].cumsum(), ends) + 1)).tolist()
            data = data.tobytes()
            sides.append([data[a:b] for a, b in zip([0, *cuts], cuts)])
        return list(zip(*sides))

    def written(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> str:
        """Groups as text: ids of A, a bar, ids of B, with semicolons between groups."""
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cut_a], last_b[cut_b] = 1, 1
        names = np.empty(len(a) + len(b), np.int64)
        before = np.concatenate([[0], cut_b + 1])
        names[np.arange(len(a)) + before[last_a.cumsum() - last_a]] = a + last_a * len(self.bytes_a)
        names[np.arange(len(b)) + cut_a[last_b.cumsum() - last_b] + 1] = b + last_b * len(self.bytes_b) + 2 * len(self.bytes_a)
        return "".join(map(self.names.__getitem__, names.tolist()))[:-1]


@cache
def token_pair(byte_file: str, piece_file: str) -> TokenPair:
    """One pair of tokenizers for all tasks of a worker process."""
    return TokenPair(byte_file, piece_file)


def gallop(short: list[int], long: list[int]) -> list[int]:
    """For each number of an increasing list, the place of the first number in
    the other increasing list that is not smaller.  Both end with the same number."""
    at, ranks = 0, []
    for end in short:
        found = long[at]
        if found < end:
            low, step = at, 1
            while at + step < len(long) and long[at + step] < end:
                low, step = at + step, 2 * step
            at = bisect_left(long, end, low + 1, min(at + step, len(long)))
            found = long[at]
        ranks.append(at)
        if found == end:
            at += 1
    return ranks


def overlaps(short_ends: np.ndarray, long_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two token sequences over the same bytes.

    Returns the places of the common ends in either list, and the places of
    the tokens of either list that overlap, one entry per overlapping pair."""
    ranks = np.array(gallop(short_ends.tolist(), long_ends.tolist()))
    shared = long_ends[ranks] == short_ends
    first = np.concatenate([[0], (ranks + shared)[:-1]])
    counts = ranks - first + 1
    places = np.repeat(np.arange(len(ranks)), counts)
    within = np.arange(len(places)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.flatnonzero(shared), ranks[shared], places, first[places] + within


def aligned(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple:
    """Group ends and linked places of two id sequences, A's first."""
    ends_a, ends_b = sizes_a[a].cumsum(), sizes_b[b].cumsum()
    if len(a) <= len(b):
        return overlaps(ends_a, ends_b)
    cut_b, cut_a, linked_b, linked_a = overlaps(ends_b, ends_a)
    return cut_a, cut_b, linked_a, linked_b


def align(docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of every whole text.

    ``byte_file`` is a byte-level BPE file whose ids follow the order of its
    merges, ``piece_file`` a SentencePiece model that puts a space before a text;
    every worker must be able to read both.  Returns per row ``doc_id``, the
    number of tokens (``n_a``, ``n_b``), of groups and of links (overlapping
    tokens), the ``groups`` as text, and ``pairs``: each linked pair of
    ids with its number of links.  A text that is null, empty or not spelled
    exactly by both tokenizers has no tokens: zeros, an empty text, no pairs."""
    pair_type = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_pair(byte_file, piece_file)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_TOGETHER):
                part = batch.slice(start, TEXTS_TOGETHER)
                numbers, groups, offsets, pairs, times = [], [], [0], [], []
                for a, b in tokens.encode(part.column(1).to_pylist()):
                    if not len(a):
                        numbers.append((0, 0, 0, 0))
                        groups.append("")
                        offsets.append(offsets[-1])
                        continue
                    cut_a, cut_b, linked_a, linked_b = aligned(a, b, tokens.sizes_a, tokens.sizes_b)
                    distinct, counts = np.unique(a[linked_a].astype(np.int64) << 32 | b[linked_b], return_counts=True)
                    numbers.append((len(a), len(b), len(cut_a), len(linked_a)))
                    groups.append(tokens.written(a, b, cut_a, cut_b))
                    offsets.append(offsets[-1] + len(distinct))
                    pairs.append(distinct)
                    times.append(counts)
                ids, held = np.concatenate([np.zeros(0, np.int64), *pairs]), np.concatenate([np.zeros(0, np.int64), *times])
                linked = pa.StructArray.from_arrays(
                    [pa.array(c.astype(np.int32)) for c in (ids >> 32, ids & 0xFFFFFFFF, held)], fields=list(pair_type)
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, pa.int64()) for c in zip(*numbers)), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), linked)],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"],
                )

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(align_batches, ALIGNED)


def with_link_counts(alignments: DataFrame) -> DataFrame:
    """Weigh each row's links by how often their ids are linked in all rows.

    ``alignments`` has ``pairs`` as ``align`` returns them; its other columns
    are kept, ``pairs`` is replaced by ``count_sum`` (the counts of all the row's links
    added up) and ``n_best`` (links to the A id that the B id is linked to most,
    ties included).  The alignments are written to the shared folder once,
    because they are read for the counts and again for the rows.

    The pairs that make up most links are looked up in a broadcast table of
    bounded size; only the rare ones are shuffled, so no pair's rows meet in one task."""
    spark, folder = alignments.sparkSession, f"{shared_folder(alignments.sparkSession)}/alignments-{uuid.uuid4().hex}"
    alignments.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    links = rows.select("row", F.inline("pairs"))
    counted = links.groupBy("a", "b").agg(F.sum("times").alias("total"))
    best = F.col("total") == F.max("total").over(Window.partitionBy("b"))
    counted.withColumn("best", best.cast("int")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    least = (counts.agg(F.sum("total")).first()[0] or 0) * FREQUENT_SHARE
    frequent, rare = F.broadcast(counts.where(F.col("total") >= least)), counts.where(F.col("total") < least)
    weighed = [links.join(frequent, ["a", "b"]), links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"])]
    sums = [
        w.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("total")).alias("count_sum"))
        for w in weighed
    ]
    totals = sums[0].union(sums[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    joined = rows.drop("pairs").join(totals, "row", "left").drop("row")
    return joined.fillna(0, ["n_best", "count_sum"])
