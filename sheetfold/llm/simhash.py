"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is the majority of that bit over the hashes of all word
shingles.  Two fingerprints that differ in at most three of 64 bits differ
in at most three of their eight bytes, so they share at least five.  An
inverted index over positional bytes finds every such pair: five shared
bytes always include three within one half of the fingerprint, so the
index is keyed by three positional bytes at a time.  A list then holds
a 16-millionth of unrelated fingerprints rather than a 256th.  Each pair that
meets in a list has its shared positional bytes tallied, goes on only with
the guaranteed minimum, and is then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import checkpointed, connected_components

# Positional bytes (0 is the lowest) that form each index key.
HALF_TRIPLES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]

# Shingle hashes whose bits are counted at once: bounds memory on long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """64-bit SimHash of a text, as a signed integer; 0 without any word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest, counts = xxhash.xxh64_digest, np.zeros(64, np.int64)
    spans = list(zip(starts, ends[size - 1 :].tolist()))
    for at in range(0, len(spans), BLOCK):
        hashes = b"".join([digest(joined[a:b], seed) for a, b in spans[at : at + BLOCK]])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(spans)).tobytes(), "big", signed=True)


def fingerprints(
    docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text", carried: tuple[str, ...] = ()
) -> DataFrame:
    """``doc_id``, ``bits`` (the fingerprint as a long) and ``others`` (the carried columns) of every document."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64(), size=len(texts))

    return docs.select(F.col(id_column).alias("doc_id"), simhash(F.col(text_column)).alias("bits"), F.struct(F.lit(0).alias("_"), *carried).alias("others"))


def _byte(bits: Column, position: int) -> Column:
    return F.shiftrightunsigned(bits, 8 * position).bitwiseAND(F.lit(255))


def links(nodes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``node``, ``other`` of distinct fingerprints at most
    ``max_distance`` bits apart, each found once.

    ``nodes`` holds ``node`` and ``bits``, one row per distinct fingerprint.
    The index promises every pair up to a distance of three."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the byte index finds all pairs up to three differing bits only")
    masks = [sum(255 << 8 * p for p in key) for key in HALF_TRIPLES]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = nodes.select(
        "node",
        "bits",
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(i).alias("place"), F.col("bits").bitwiseAND(F.lit(m)).alias("value"))
                    for i, m in enumerate(masks)
                )
            )
        ).alias("key"),
    )
    left = postings.select("key.place", "key.value", "node", "bits")
    right = postings.select("key.place", "key.value", F.col("node").alias("other"), F.col("bits").alias("other_bits"))
    differing = F.col("bits").bitwiseXOR(F.col("other_bits"))
    shared = sum(((_byte(differing, p) == 0).cast("int") for p in range(8)), F.lit(0))
    met_before = F.lit(False)
    for i, m in enumerate(masks):
        met_before = met_before | ((F.col("place") > i) & (differing.bitwiseAND(F.lit(m)) == 0))
    return (
        left.join(right, ["place", "value"])
        .where(F.col("bits") < F.col("other_bits"))
        .where(shared >= 8 - max_distance)
        .where(F.bit_count(differing) <= max_distance)
        .where(~met_before)
        .select("node", "other")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, id_column: str = "doc_id", text_column: str = "text",
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 lowercase
    hex digits), the ``carried`` columns of the row last, and ``component_id``, the smallest doc_id of its group (its
    own when nothing is linked).  A text that is null, empty or only white
    space has fingerprint zero and links like any other.  Documents with
    equal fingerprints are joined by one aggregation, so a group of copies
    of any size makes no pairs."""
    marked = checkpointed(fingerprints(docs, shingle, id_column, text_column, carried))
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    found = connected_components(links(nodes, max_distance))
    groups = nodes.join(found, nodes.node == found.id, "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id",
        *(F.col("others")[c].alias(c) for c in carried),
    )
