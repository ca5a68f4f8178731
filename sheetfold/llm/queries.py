"""The operators of this package applied to the tables of one folder.

Each function takes a session and a folder with ``documents.parquet`` and its
companion tables, and reads them whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, language, licenses, neighbours, packing, pieces, quality, repeats, simhash, toxicity, vector_dedup


# Rows that go to a Python worker at once.  Texts can be long, so Spark's
# default of 10,000 rows may take gigabytes.
BATCH_ROWS = 2000


def small_batches(spark: SparkSession) -> None:
    """Set BATCH_ROWS for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, in a session with small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents not held out."""
    docs = table(spark, folder, "documents")
    found = language.identify(docs, language.learn_dictionaries(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit(docs, labels.where(~held_out()).select("doc_id", "quality"), ["n_chars"])
    scored = quality.score(docs, model, ["n_chars"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_distance=3)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of 4096 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan(table(spark, folder, "documents"))


def piece_ids_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = pieces.encode_documents(table(spark, folder, "documents"), model)
    return coded.withColumn("decoded", pieces.decoded(F.col("ids"), model))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings of the same label."""
    return vector_dedup.near_duplicates(table(spark, folder, "embeddings"), min_cosine=0.98)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    tested = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~tested).select("doc_id", "toxic")))
    return scored.select("doc_id", tested.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def aligned_tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups and links between two tokenizers in every document, the
    groups as a digest."""
    aligned = alignment.align(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
