"""Removing text that repeats across documents.

A text is read as a sequence of words, without case and punctuation.  Of its
runs of ``min_words - SLACK`` words, those with the smallest hash among
their neighbours are its anchors.  Two texts that share ``min_words`` words in
a row share an anchor there, wherever their marks and line ends stand.
Whole lines and paragraphs of at least ``min_line_words`` have a hash too: shorter ones
are headings and stock phrases, which a text of its own may share.  All hashes are grouped over all documents, and the document with the smallest id keeps
its copy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUT = pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])

# Words by which an anchor is shorter than the passages to find.  A larger
# number makes fewer anchors, and leaves up to as many words at the ends of a passage.
SLACK = 4

# What a character is.  Scripts without spaces have a word for each character.
BREAK, PLAIN, IDEOGRAPH, LETTER = range(4)
KINDS = np.full(0x110000, PLAIN, np.uint8)
KINDS[[i for i in range(0x3001) if chr(i).isspace()] + [ord(c) for c in ".,;:!?、。！，：；？"]] = BREAK
for _kind, _first, _last in (
    (IDEOGRAPH, 0x3040, 0x30FF), (IDEOGRAPH, 0x3400, 0x9FFF), (IDEOGRAPH, 0xF900, 0xFAFF), (IDEOGRAPH, 0x20000, 0x3FFFF),
    (LETTER, 0x0E00, 0x0EFF), (LETTER, 0x1000, 0x109F), (LETTER, 0x1780, 0x17FF),
):
    KINDS[_first : _last + 1] = _kind

# Odd, so that it has an inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in (FACTOR, INVERSE))


POWERS = _powers(1 << 15)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values from each start to before its end, wherever they stand."""
    up, down = POWERS if len(values) <= len(POWERS[0]) else _powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(up[: len(values)] * values, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(FACTOR)
    return hashes ^ (hashes >> np.uint64(29))


class Words(NamedTuple):
    """The words of a text: first character, character after the last, hash
    without regard to case, how much of a word each counts, and its line."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    lines: np.ndarray


def words_of(text: str) -> Words:
    lowered = text.lower().replace("ς", "σ")
    if len(lowered) != len(text):
        lowered = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lowered.encode("utf-32-le"), np.uint32)
    kinds = KINDS[codes]
    plain, own = np.zeros(len(kinds) + 2, bool), kinds > PLAIN
    plain[1:-1] = kinds == PLAIN
    starts = np.flatnonzero(own | (plain[1:-1] > plain[:-2]))
    ends = np.flatnonzero(own | (plain[1:-1] > plain[2:])) + 1
    # Letters spell words out, about four to a word.
    return Words(starts, ends, span_hashes(codes, starts, ends), np.where(kinds[starts] == LETTER, 0.25, 1.0), np.searchsorted(np.flatnonzero(codes == 10), starts))


def anchors(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the anchors of a text."""
    size = max(1, min_words - SLACK)
    runs, windows = len(words.hashes) - size + 1, len(words.hashes) - min_words + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.arange(runs)
    rolled = span_hashes(words.hashes, first, first + size)
    parts = [slice(i, i + windows) for i in range(min_words - size + 1)]
    smallest = np.minimum.reduce([rolled[p] for p in parts])
    chosen = np.zeros(runs, bool)
    for p in parts:
        chosen[p] |= rolled[p] == smallest
    places = np.flatnonzero(chosen)
    return places, rolled[places].view(np.int64)


def blocks(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, words after the last, and hashes of the lines and of the
    paragraphs, which empty lines part, with at least so many words.  Where a paragraph's lines end makes no difference."""
    steps = np.diff(words.lines, prepend=-2)
    firsts = [np.flatnonzero(steps >= least) for least in (1, 2)]
    starts = np.concatenate(firsts)
    stops = np.concatenate([np.append(f[1:], len(steps)) for f in firsts]) if len(steps) else starts
    sizes = np.append(0.0, np.cumsum(words.counts))
    long_enough = sizes[stops] - sizes[starts] >= least_words
    starts, stops = starts[long_enough], stops[long_enough]
    # Inverted, so that a line is never taken for an anchor.
    return starts, stops, (~span_hashes(words.hashes, starts, stops)).view(np.int64)


def text_digests(text: str | None, min_words: int, min_line_words: int) -> np.ndarray:
    """Hashes of the distinct anchors, lines and paragraphs of a text."""
    words = words_of(text or "")
    return np.unique(np.concatenate([anchors(words, min_words)[1], blocks(words, min_line_words)[2]]))


def repeated_spans(text: str, repeated: set[int], min_words: int, min_line_words: int) -> list[tuple[int, int]]:
    """Start and length of each passage whose anchors, lines or paragraphs are
    in ``repeated`` or stood earlier in the same text."""
    words, size = words_of(text), max(1, min_words - SLACK)
    gone, last = np.zeros(len(words.starts), bool), {}
    for place, digest in zip(*(a.tolist() for a in anchors(words, min_words))):
        # A word said over and over is one stretch, not a passage with copies.
        if digest in repeated or place - last.get(digest, place) >= size:
            gone[place : place + size] = True
        else:
            last[digest] = place
    for start, stop in _runs(gone):
        gone[start:stop] = words.counts[start:stop].sum() >= size
    for start, stop, digest in zip(*(a.tolist() for a in blocks(words, min_line_words))):
        # A paragraph of one line is the same copy as that line.
        if digest in repeated or last.setdefault(digest, start) != start:
            gone[start:stop] = True
    return [_span(text, words, *run) for run in _runs(gone)]


def _runs(gone: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
    return list(zip(edges[::2], edges[1::2]))


def _span(text: str, words: Words, first: int, stop: int) -> tuple[int, int]:
    """Characters of the words from ``first`` to before ``stop``, with the marks
    and white space after them.  The end of a line goes only with its start."""
    before = int(words.ends[first - 1]) if first else 0
    start, last = int(words.starts[first]), int(words.ends[stop - 1])
    end = int(words.starts[stop]) if stop < len(words.starts) else len(text)
    line = text.rfind("\n", before, start) + 1
    whole = line > 0 or not first
    start = (line or before) if whole else start
    newline = text.find("\n", last, end)
    if newline >= 0:
        end = end - len(text[newline:end].lstrip()) if whole else newline
    return start, end - start


def without_repeats(text: str | None, repeated: list[int] | None, min_words: int, min_line_words: int) -> tuple:
    """What is kept of a text, and the spans taken out."""
    spans = repeated_spans(text, set(repeated or ()), min_words, min_line_words) if text else []
    kept, at = [], 0
    for start, length in spans:
        kept.append(text[at:start])
        at = start + length
    return "".join([*kept, text[at:]]) if spans else text, [{"start": start, "length": length} for start, length in spans]


def remove_repeats(
    docs: DataFrame, min_words: int = 25, min_line_words: int = 15,
    id_column: str = "doc_id", text_column: str = "text", carried: tuple[str, ...] = (),
) -> DataFrame:
    """Documents without the passages that a document of smaller id has too:
    lines and paragraphs of at least ``min_line_words`` words, and ``min_words`` words in a row within them.

    Returns ``doc_id``, ``text`` (what is kept) and ``removed``, the spans taken
    out as ``start`` and ``length`` in characters of the original text, then the
    ``carried`` columns of the row.  One
    row per input row; a null text stays null, with no spans.  A passage that
    stands twice in one text is kept once.  Rows that share an id count as one document, so
    they never remove each other's text.  Rows without id never lose text to others.

    An anchor common to any number of documents is one group of an aggregation,
    and the join back to its documents can be split by adaptive execution."""

    @F.arrow_udf("array<long>")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array((text_digests(t.as_py(), min_words, min_line_words) for t in texts), pa.list_(pa.int64()), size=len(texts))

    @F.arrow_udf("text string, removed array<struct<start:long,length:long>>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        return pa.array((without_repeats(t.as_py(), r.as_py(), min_words, min_line_words) for t, r in zip(texts, repeated)), CUT, size=len(texts))

    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.struct(F.lit(0).alias("_"), *carried).alias("others"))
    marked = docs.select("doc_id", F.explode(digests("text")).alias("digest"))
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
    later = marked.join(first.drop("last"), "digest").where("doc_id > first")
    repeated = later.groupBy("doc_id").agg(F.collect_set("digest").alias("repeated"))
    return docs.join(repeated, "doc_id", "left").select("doc_id", cut("text", "repeated").alias("cut"), "others").select(
        "doc_id", "cut.*", *(F.col("others")[c].alias(c) for c in carried)
    )
