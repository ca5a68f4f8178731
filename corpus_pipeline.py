"""From raw documents to packed training sequences.

Five stages, each over all documents that the one before kept: language,
quality, near duplicates, repeated passages, packing.  ``run`` writes every
stage's result to the cluster's shared folder and reads it back, so a lost
executor never reaches back further than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm import language, packing, quality, queries, repeats, simhash
from sheetfold.session import shared_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or between
    languages go."""
    queries.small_batches(spark)
    dictionaries = language.learn_dictionaries(docs.where(~queries.held_out()))
    return docs.where(language.predicted(F.col("text"), dictionaries).accepted)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model scores at least one half."""
    queries.small_batches(spark)
    labels = queries.table(spark, sf_dir, "labels").where(~queries.held_out())
    model = quality.fit(docs, labels.select("doc_id", "quality"), ["n_chars"])
    return docs.where(quality.scored(F.col("text"), model, ["n_chars"]) >= 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once
    where its row is repeated.  Texts that share an id are judged one by one."""
    queries.small_batches(spark)
    others = tuple(c for c in docs.columns if c != "doc_id")
    marked = simhash.near_duplicates(docs, shingle=3, max_distance=3, carried=others)
    return marked.where("doc_id <=> component_id").dropDuplicates(["doc_id", "fingerprint"]).select(docs.columns)


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has; one
    that consists of such passages goes."""
    queries.small_batches(spark)
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = repeats.remove_repeats(docs, carried=others)
    return cut.where(F.col("text").isNull() | F.col("text").rlike(r"\S") | (F.size("removed") == 0)).select(
        *(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns)
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, with their places in training sequences."""
    queries.small_batches(spark)
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", unrepeated_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
