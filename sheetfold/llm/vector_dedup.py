"""Near-duplicate embeddings by collision counting.

Vectors are projected on many random lines.  Two near-equal vectors fall close
together on almost every line, others on few.  Along each sorted line a window is
centred on every vector; the pairs that share enough windows are verified.  The
windows are counted within cells of vectors on the same side of eight lines, in
eight such tables, so a vector is never held against the whole table.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import checkpointed, connected_components
from .vectors import unit_rows, usable

# Eight tables of eight lines each fill one 64-bit code.
TABLES, LINES = 8, 32

# Vectors of a cell that one task compares at once.
BLOCK_ROWS = 2048

# Most cells hold a few vectors: a task takes one in so many cells at a time.
CELLS_TOGETHER = 16


@cache
def lines(dimensions: int, count: int = 64) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, count))


def needed_collisions(recall: float = 0.9999) -> tuple[float, int]:
    """Half-width of the windows, as a share of the largest distance of a
    duplicate, and the number of shared windows that this share of the pairs at
    that distance reaches."""
    width = 2.0
    chance = math.erf(width / math.sqrt(2))
    tail = 0.0
    for count in range(LINES, -1, -1):
        tail += math.comb(LINES, count) * chance**count * (1 - chance) ** (LINES - count)
        if tail >= recall:
            return width, count
    return width, 0


def colliding_pairs(rows: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (first below second) that share enough windows."""
    width, needed = needed_collisions()
    half = width * math.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-9
    counts = np.zeros((len(rows), len(rows)), np.uint8)
    for values in (rows @ lines(rows.shape[1])[:, :LINES]).T:
        order = np.argsort(values)
        low, high = (np.searchsorted(values[order], values + side * half) for side in (-1, 1))
        for i, (a, b) in enumerate(zip(low.tolist(), high.tolist())):
            counts[i, order[a:b]] += 1
    return np.nonzero(np.triu(counts >= needed, 1))


def _block_links(block: pd.DataFrame, rows: np.ndarray, min_cosine: float) -> pd.DataFrame:
    """Links of one block: for each vector the number of linked ones, copies
    included, and the smallest id it reaches within the block."""
    a, b = colliding_pairs(rows, min_cosine)
    codes, parts, table = block.code.to_numpy().view(np.uint64), block.part.to_numpy(), int(block.tab.iloc[0])
    differing = codes[a] ^ codes[b]
    first = np.ones(len(a), bool)
    for earlier in range(table):  # a pair counts in the first table where it shares a cell
        first &= (differing >> np.uint64(8 * earlier)) & np.uint64(255) != 0
    if block.low.iloc[0] != block.high.iloc[0]:  # pairs within a part belong to that part's own block
        first &= parts[a] != parts[b]
    a, b = a[first], b[first]
    near = np.einsum("ij,ij->i", rows[a], rows[b]) >= min_cosine
    a, b = a[near], b[near]
    copies, links, root = block.copies.to_numpy(), np.zeros(len(block), np.int64), np.arange(len(block))
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            break
    ids, hit = block.node.to_numpy(), links > 0
    return pd.DataFrame({"twin": block.twin.to_numpy()[hit], "node": ids[hit], "links": links[hit], "root": ids[root[hit]]})


def _linked(blocks: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links of several cells that came to a task together."""
    blocks = blocks.sort_values(["cell", "node"], ignore_index=True)
    found = [pd.DataFrame({"twin": [], "node": [], "links": [], "root": []}).astype({"node": "int64", "links": "int64", "root": "int64"})]
    starts = np.flatnonzero(np.diff(blocks.cell.to_numpy(), prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(blocks)]):
        block = blocks[start:stop]
        for _, same in [(0, block)] if block.embedding.map(len).nunique() == 1 else block.groupby(block.embedding.map(len)):
            found.append(_block_links(same, unit_rows(same.embedding), min_cosine))
    return pd.concat(found, ignore_index=True)


def near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.98,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable) and ``kept`` (true for
    that one).  Vectors that are null, empty or zero or hold null or non-finite
    components, and those without a label or an id, link with nothing.  A repeated
    row is a vector of its own, so it counts as a link of its copies; different vectors that share
    an id have links of their own but belong to one component.

    Equal vectors are joined first, by one aggregation.  A cell with more than BLOCK_ROWS
    vectors is cut into parts, and every pair of parts is a block of its own,
    so no pair is lost and no task holds a whole cell.  Above a cosine of 0.98, at least
    99.9 % of links are found."""

    @F.pandas_udf("twin binary, code long")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vector in batch:
                if usable(vector):
                    values = np.asarray(vector, np.float64) + 0.0
                    side = np.packbits(values @ lines(len(values)) > 0).tobytes()
                    rows.append((hashlib.blake2b(values.tobytes(), digest_size=16).digest(), int.from_bytes(side, "little", signed=True)))
                else:
                    rows.append((None, None))
            yield pd.DataFrame({"twin": [r[0] for r in rows], "code": pd.array([r[1] for r in rows], "Int64")})

    vectors = vectors.select(F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), F.col(vector_column).alias("embedding"))
    # A twin is told by its label and vector together.
    twin = F.unhex(F.md5(F.concat(F.col("label").cast("string").cast("binary"), F.col("sketch.twin"))))
    marked = checkpointed(
        vectors.select("*", sketched("embedding").alias("sketch"))
        .select("vec_id", "label", "embedding", F.when(F.col("vec_id").isNotNull(), twin).alias("twin"), "sketch.code")
    )
    twins = checkpointed(
        marked.where("twin is not null").groupBy("twin")
        .agg(F.first("label").alias("label"), F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("code").alias("code"), F.first("embedding").alias("embedding"))
    )
    tables = F.explode(F.array(*(F.struct(F.lit(t).alias("tab"), F.shiftrightunsigned("code", 8 * t).bitwiseAND(F.lit(255)).alias("cell")) for t in range(TABLES))))
    cell = ["label", "tab", "cell"]
    placed = twins.select("label", "twin", "node", "copies", "code", tables.alias("place")).select("label", "twin", "node", "copies", "code", "place.*")
    sizes = placed.groupBy(cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"), F.count("*").alias("rows")).where("rows > 1")
    part = F.pmod(F.xxhash64("twin"), F.col("parts")).cast("int")
    blocks = F.explode(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    )
    spread = placed.join(sizes.drop("rows"), cell).withColumn("part", part).withColumn("block", blocks).select("*", "block.*").drop("block", "parts")
    found = checkpointed(
        spread.join(twins.select("twin", "embedding"), "twin")
        .groupBy("label", "tab", F.col("cell") % CELLS_TOGETHER, "low", "high")
        .applyInPandas(lambda rows: _linked(rows, min_cosine), "twin binary, node long, links long, root long")
    )
    groups = connected_components(found.select("node", "root"))
    links = found.groupBy("twin").agg(F.sum("links").alias("links"))
    known = (
        twins.join(links, "twin", "left")
        .join(groups, F.col("node") == F.col("id"), "left")
        .select("twin", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return marked.join(known, "twin", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
