"""Token alignment against a byte-by-byte version.  All texts are made up."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sheetfold.llm import alignment

ODD = [None, "", " ", " \n\t ", "a  b", "  lead", "x\n  y\n", "don't é ß 한글 🎉", "a ▁ b", "<s> <0x41> </s> <|endoftext|>", "\0 \x1c a", "lantern " * 3000]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(text, files):
    """Tokens of both sides, the groups as text, and all overlapping pairs."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    letters = alignment.byte_letters()
    a = [(i, len(bytes(letters[c] for c in a_model.id_to_token(i)))) for i in a_model.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, 1 if b_model.is_byte(i) else len(b_model.id_to_piece(i).replace("▁", " ").encode())) for i in b_model.encode(text or "")]
    size = len(f" {text}".encode())
    if not text or sum(n for _, n in a) != size or sum(n for _, n in b) != size:
        return [], [], "", Counter()
    owner_a, owner_b = ([place for place, (_, n) in enumerate(side) for _ in range(n)] for side in (a, b))
    links = Counter((a[i][0], b[j][0]) for i, j in set(zip(owner_a, owner_b)))
    groups, left, right = [], [], []
    for at in range(size):
        ends = at + 1 == size or owner_a[at] != owner_a[at + 1], at + 1 == size or owner_b[at] != owner_b[at + 1]
        left += [str(a[owner_a[at]][0])] * ends[0]
        right += [str(b[owner_b[at]][0])] * ends[1]
        if all(ends):
            groups.append(f"{','.join(left)}|{','.join(right)}")
            left, right = [], []
    return a, b, ";".join(groups), links


def test_alignment_matches_a_byte_by_byte_version(spark, files):
    rng = random.Random(2)
    noise = ["".join(rng.choices("aeinrst  .,'\né9<▁", weights=[9] * 13 + [1] * 3 + [0.02], k=300)) for _ in range(20)]
    texts = [*ODD, *noise, noise[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    got = alignment.with_link_counts(alignment.align(docs, *files).withColumn("copy", F.col("pairs"))).collect()
    plain = [plain_alignment(t, files) for t in texts]
    counts = sum((p[3] for p in plain), Counter())
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    assert len(got) == len(texts) and sum(not p[0] for p in plain) >= 3
    for row in got:
        a, b, groups, links = plain[row.doc_id]
        assert row.groups == groups and Counter({(p.a, p.b): p.times for p in row["copy"]}) == links
        assert (row.n_a, row.n_b, row.n_links) == (len(a), len(b), links.total())
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.count_sum == sum(n * counts[p] for p, n in links.items())
        assert row.n_best == sum(n for p, n in links.items() if counts[p] == best[p[1]])


def test_rare_links_are_counted_like_frequent_ones(spark, files, monkeypatch):
    docs = spark.createDataFrame([(i % 3, f"lantern harbor {i} unseen") for i in range(40)], "doc_id long, text string")
    aligned = alignment.align(docs, *files)
    whole = sorted(alignment.with_link_counts(aligned).collect())
    monkeypatch.setattr(alignment, "FREQUENT_SHARE", 0.05)
    assert sorted(alignment.with_link_counts(aligned).collect()) == whole
    assert alignment.with_link_counts(alignment.align(docs.limit(0), *files)).count() == 0


def test_gallop_finds_lower_bounds():
    rng = random.Random(1)
    for _ in range(200):
        long = sorted(rng.sample(range(1000), rng.randint(1, 200)))
        short = sorted({*rng.sample(range(long[-1] + 1), rng.randint(0, min(20, long[-1]))), long[-1]})
        assert alignment.gallop(short, long) == [next(i for i, x in enumerate(long) if x >= end) for end in short]
