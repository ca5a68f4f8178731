"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
gets a raw-content zstandard dictionary of sample text; a text is encoded
with every dictionary, and the smallest total wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Texts are encoded in blocks of this many bytes, each against the fresh
# dictionary, so the end of a long text counts as much as its beginning.
BLOCK_BYTES = 4096

# Zstandard's level for dictionaries and texts: lower ones miss matches.
LEVEL = 5

PREDICTION = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])


def learn_dictionaries(
    examples: DataFrame, texts_per_language: int = 60, longest_example: int = 6000,
    text_column: str = "text", language_column: str = "lang",
) -> dict[str, bytes]:
    """Sample text of every language, as dictionary content.

    Takes at most ``texts_per_language`` different texts of each language, chosen by
    a hash of the text, so the sample (about 100 KB a language by default) is the
    same on every run and does not grow with the table.  Texts of more than
    ``longest_example`` characters come last, and only so much of them is taken.  Rows
    without text or language are left out.  The language with the most examples comes first."""
    by_hash = Window.partitionBy("lang").orderBy("long", "rank")
    examples = examples.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null")
    counts = {row.lang: row["count"] for row in examples.groupBy("lang").count().collect()}
    examples = examples.where("text is not null").withColumn("rank", F.xxhash64("text"))
    chosen = (
        examples.select("lang", (F.length("text") > longest_example).alias("long"), "rank").distinct()
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= texts_per_language)
        .select("lang", "rank", "place")
    )
    chosen = examples.join(F.broadcast(chosen), ["lang", "rank"]).groupBy("lang", "place").agg(F.min(F.substring("text", 1, longest_example)).alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sorted(chosen.collect()):
        texts.setdefault(row.lang, []).append(row.text.lower())
    return {lang: "\n".join(texts[lang]).encode() for lang in sorted(texts, key=lambda lang: (-counts[lang], lang))}


def predicted(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.002) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``accepted`` for a text column.

    The score is 0.5 when the two smallest encodings are equally long and
    nears 1 as the second grows.  A text is rejected when the second is longer
    by less than ``min_margin`` of the first, as a few words may fit several languages
    equally well.  A text that is
    null or has no letter gets ``und``, score 0, and is rejected; so does every
    text when there is no dictionary.  Equal sizes go to the dictionary
    listed first."""

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coders = []
        for lang, sample in dictionaries.items():
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            coders.append((lang, zstandard.ZstdCompressor(dict_data=content, write_content_size=False).compress))

        def language(text: str | None) -> tuple[str, float, bool]:
            if not coders or not text or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, False
            data = text.lower().encode()
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = [(sum(len(encode(b)) for b in blocks), place) for place, (_, encode) in enumerate(coders)]
            (best, place), (second, _) = sorted([*sizes, (2 * max(sizes)[0], len(sizes))])[:2]
            margin = (second - best) / best
            return coders[place][0], 1 - 0.5 / (1 + 10 * margin), margin >= min_margin

        for texts in batches:
            yield pa.array([language(t.as_py()) for t in texts], PREDICTION)

    return predict(text)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the columns of ``predicted`` for every whole text."""
    found = predicted(F.col(text_column), dictionaries)
    return docs.select(F.col(id_column).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
