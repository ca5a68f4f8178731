"""SentencePiece encoding and decoding.

Encoding takes the best-scoring split of a text into pieces.  An
Aho-Corasick automaton over the pieces reports every piece that ends at a
position, its output links included; each report relaxes the best score of that position,
so one pass over the text gives the best split.  No piece runs across the
start of a word, so words are split one by one and remembered.
"""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# Words whose pieces a worker remembers, and texts encoded together: both
# bound a worker's memory.
KNOWN_WORDS, TEXTS_TOGETHER = 200_000, 1000

# What a character without a piece costs beyond the lowest score.
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """Pieces and scores of a SentencePiece model file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.normalize = sentencepiece.SentencePieceNormalizer(model_file=path, add_dummy_prefix=True, escape_whitespaces=True).normalize
        self.unknown, ids = model.unk_id(), range(model.get_piece_size())
        self.bytes_of = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.byte_ids = {}
        self.automaton, self.single, scores = ahocorasick.Automaton(), set(), []
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
                self.byte_ids[self.bytes_of[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.automaton.add_word(piece, (len(piece), model.get_score(i), i))
                scores.append(model.get_score(i))
                if len(piece) == 1:
                    self.single.add(piece)
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError("a piece runs across the start of a word")
        self.automaton.make_automaton()
        self.unknown_score = min(scores) - UNKNOWN_PENALTY
        self.known: dict[str, bytes] = {}

    def split(self, word: str) -> list[int]:
        """Best-scoring pieces of a word; of equal splits the one whose last
        pieces are longest.  A character without a piece becomes its bytes."""
        best, back = [0.0, *[-np.inf] * len(word)], [(0, 0)] * (len(word) + 1)
        found = self.automaton.iter(word)
        if not self.single.issuperset(word):
            missing = ((i, (1, self.unknown_score, -1)) for i, c in enumerate(word) if c not in self.single)
            found = sorted([*found, *missing], key=lambda x: x[0])
        for last, (length, score, piece) in found:
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1], back[last + 1] = score, (length, piece)
        ids: list[int] = []
        at = len(word)
        while at:
            length, piece = back[at]
            at -= length
            ids.extend([piece] if piece >= 0 else [self.byte_ids.get(b, self.unknown) for b in reversed(word[at].encode())])
        return ids[::-1]

    def words(self, text: pa.Scalar) -> list[str]:
        return WORD.findall(self.normalize(text.as_py())) if text.is_valid else []

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as 32-bit integers."""
        for start in range(0, len(texts), TEXTS_TOGETHER):
            together = texts[start : start + TEXTS_TOGETHER]
            words = set().union(*map(self.words, together))
            new = {w: np.array(self.split(w), np.int32).tobytes() for w in words.difference(self.known)}
            known = ChainMap(self.known, new)
            if len(self.known) + len(new) <= KNOWN_WORDS:
                self.known.update(new)
                known = self.known
            for text in together:
                yield b"".join(map(known.__getitem__, self.words(text)))

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


@cache
def piece_model(path: str) -> PieceModel:
    """One model for all tasks of a worker process."""
    return PieceModel(path)


def encoded(text: Column, model: str) -> Column:
    """Piece ids of a text column, as array<int>.

    ``model`` is the path of a SentencePiece model file that every worker can read.
    A null text gives null, an empty one an empty array."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_model(model)
        for texts in batches:
            data = list(pieces.encode(texts))
            offsets = np.cumsum([0, *(len(d) // 4 for d in data)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(data), np.int32)), mask=texts.is_null())

    return encode(text)


def decoded(ids: Column, model: str) -> Column:
    """Text of a column of piece ids: the inverse of ``encoded``, but that a
    literal U+2581 reads as the space it stands for.  Null gives null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_model(model)
        for rows in batches:
            yield pa.array([pieces.decode(row.values.to_numpy()) if row.is_valid else None for row in rows], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``n_ids`` of every whole text."""
    coded = docs.select(F.col(id_column).alias("doc_id"), encoded(F.col(text_column), model).alias("ids"))
    return coded.withColumn("n_ids", F.when(F.col("ids").isNotNull(), F.size("ids")))
