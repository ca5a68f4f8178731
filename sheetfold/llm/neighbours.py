"""Approximate nearest neighbours with an adaptive dimension scan.

Vectors are kept in lists around learned centres.  A query probes the lists
nearest to it.  Within a list, rotated vectors are read in blocks of
columns: after each block a candidate's partial distance is tested against the
distance to beat, and a candidate that is very unlikely to come below it is
abandoned before its other columns are read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vectors import cosines, unit_rows, usable

# Columns read at once, and how many standard errors a partial distance must
# lie above the distance to beat.
COLUMN_BLOCK, CONFIDENCE = 16, 2.1

# Vectors of a list that one task scans at once.
PART_ROWS = 4096

# Queries that one task scans them for at once.
BLOCK_QUERIES = 16384


@dataclass(frozen=True)
class Index:
    """Learned on a sample: list centres, a rotation, the number of lists to
    probe, and the sample itself, which gives every query a first bound."""

    centres: np.ndarray
    rotation: np.ndarray
    probes: int
    sample_ids: np.ndarray
    sample: np.ndarray

    def fits(self, vector) -> bool:
        return usable(vector) and len(vector) == self.sample.shape[1]


def fit(vectors: DataFrame, k: int, sample_rows: int = 4000, max_lists: int = 1024, recall: float = 0.97,
        id_column: str = "vec_id", vector_column: str = "embedding") -> Index | None:
    """Learn an index on at most ``sample_rows`` vectors, chosen by a hash of the id.

    The number of lists is the square root of the number of vectors, at most
    ``max_lists``.  Each sampled query's true neighbours in the sample tell how many lists
    must be probed to find the share ``recall`` of them.  None without any usable
    vector.  The length that most vectors have is that of the index."""
    vectors = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where("vector is not null and id is not null")
    chosen = vectors.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    # One row per id, however often it is repeated.
    one = F.min_by("vector", F.xxhash64("vector")).alias("vector")
    rows = vectors.join(F.broadcast(chosen), "id").groupBy("id").agg(one).orderBy(F.xxhash64("id"), "id").collect()
    rows = [r for r in rows if usable([math.nan if x is None else x for x in r.vector])]
    if not rows:
        return None
    length = Counter(len(r.vector) for r in rows).most_common(1)[0][0]
    rows = [r for r in rows if len(r.vector) == length]
    sample, ids = unit_rows([r.vector for r in rows]), np.array([r.id for r in rows])
    random = np.random.default_rng(11)
    lists = max(1, min(max_lists, len(sample) // 4, math.isqrt(vectors.count())))
    # Different ones, so that copies of a vector all come to the same list.
    centres = np.unique(sample[random.choice(len(sample), lists, replace=False)], axis=0)
    for _ in range(8):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    nearest = (sample @ centres.T).argmax(axis=1)
    asked = np.arange(min(400, len(sample)))
    near = sample[asked] @ sample.T
    near[asked, asked] = -np.inf
    true = np.argsort(-near, axis=1)[:, : max(1, min(k, len(sample) - 1))]
    places = np.argsort(np.argsort(-(sample[asked] @ centres.T), axis=1), axis=1)
    needed = np.sort(places[asked[:, None], nearest[true]].ravel())
    probes = int(needed[min(len(needed) - 1, math.ceil(recall * len(needed)))]) + 1
    rotation = np.linalg.qr(random.standard_normal((length, length)))[0]
    return Index(centres, rotation, probes, ids, sample)


def scan(query: np.ndarray, columns: list[np.ndarray], bound: float) -> np.ndarray:
    """Rows whose squared distance from the query may lie within ``bound``."""
    alive, partial, seen, total = np.arange(len(columns[0])), np.zeros(len(columns[0])), 0, len(query)
    for block in columns:
        partial = partial + np.square(block[alive] - query[seen : seen + block.shape[1]]).sum(axis=1)
        seen += block.shape[1]
        slack = (1 + CONFIDENCE / math.sqrt(seen)) ** 2 if seen < total else 1 + 1e-9
        near = partial <= bound * slack * seen / total + 1e-12
        alive, partial = alive[near], partial[near]
        if not len(alive):
            break
    return alive


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, index: Index | None = None,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors found nearest to each query by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the cosine
    of the original vectors in double precision), ties to the smaller vec_id.
    A query's own id is no candidate.  Null, empty and zero vectors, those with
    null or non-finite components, those of another length and those without id take no
    part.  Rows that share an id count as one, with the best score of them."""
    index = index or fit(vectors, k, id_column=id_column, vector_column=vector_column)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[index.fits(v) for v in batch.vector]]
            if len(batch):
                yield batch.assign(list=(unit_rows(batch.vector) @ index.centres.T).argmax(axis=1))

    def probing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for each list it probes, with the bound that its
        k-th neighbour in the sample sets."""
        for batch in batches:
            batch = batch[[index.fits(v) for v in batch.vector]]
            if len(batch):
                rows = unit_rows(batch.vector)
                near = rows @ index.sample.T
                near[batch.id.to_numpy()[:, None] == index.sample_ids] = -2
                bound = 2 - 2 * (np.sort(near, axis=1)[:, -k] if near.shape[1] >= k else np.full(len(rows), -2.0))
                probed = np.argsort(-(rows @ index.centres.T), axis=1)[:, : index.probes]
                yield batch.assign(bound=bound, list=list(probed)).explode("list").astype({"list": "int32"})

    def found(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        hits: list[pd.DataFrame] = []
        if len(rows) and len(asked):
            ids, units, targets = rows.id.to_numpy(), unit_rows(rows.vector), unit_rows(asked.vector)
            rotated = units @ index.rotation
            columns = [np.ascontiguousarray(rotated[:, i : i + COLUMN_BLOCK]) for i in range(0, rotated.shape[1], COLUMN_BLOCK)]
            for query, target, turned, bound in zip(asked.id, targets, targets @ index.rotation, asked.bound):
                near = scan(turned, columns, bound)
                near = near[ids[near] != query]
                scores = cosines(units[near], target)
                best = np.lexsort((ids[near], -scores))
                best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])[:k]]
                hits.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(hits) if hits else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The nearest rows of the sample, so that no query stays short of k."""
        for batch in batches:
            batch = batch[[index.fits(v) for v in batch.vector]]
            if len(batch):
                rows = unit_rows(batch.vector)
                near = rows @ index.sample.T
                near[batch.id.to_numpy()[:, None] == index.sample_ids] = -2
                best = np.argsort(-near, axis=1, kind="stable")[:, :k]
                scores = np.where(np.take_along_axis(near, best, axis=1) > -2, cosines(index.sample[best], rows[:, None]), -2)
                hits = pd.DataFrame({"query_id": np.repeat(batch.id.to_numpy(), best.shape[1]), "vec_id": index.sample_ids[best].ravel(), "score": scores.ravel()})
                yield hits[hits.score > -2]

    columns = [F.col(id_column).alias("id"), F.col(vector_column).alias("vector")]
    kinds = {"id": "long", "vector": vectors.schema[vector_column].dataType.simpleString()}
    schema = ", ".join(f"{n} {t}" for n, t in kinds.items())
    rows = vectors.select(columns).where("vector is not null and id is not null").mapInPandas(listed, schema + ", list int")
    # One row per list, at most ``max_lists``.
    sizes = F.broadcast(rows.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")))
    rows = rows.join(sizes, "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    asked = queries.select(columns).where("vector is not null and id is not null")
    probes = asked.mapInPandas(probing, schema + ", bound double, list int").join(sizes, "list")
    probes = probes.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    # Most queries may probe the same list, so they are dealt into blocks, and every part meets each block.
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    probes = probes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    hits = "query_id long, vec_id long, score double"
    group = ["list", "part", "block"]
    scanned = rows.groupBy(*group).cogroup(probes.groupBy(*group)).applyInPandas(found, hits)
    all_hits = scanned.union(asked.mapInPandas(sampled, hits)).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return all_hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
