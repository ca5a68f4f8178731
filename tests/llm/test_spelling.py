"""Spelling variants against a comparison of all words.  All words are made up."""

import random

from sheetfold.llm import spelling


def distance_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start:] == b[start + 1 :] or len(a) == len(b) and a[start + 1 :] == b[start + 1 :])


def plain_variants(counts, times):
    near = {w: [v for v in counts if distance_one(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) if near[w] else None for w in counts}
    form = {w: f if f and counts[f] >= times * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    # Few letters and long repeats, so that bigrams tie and repeat inside words.
    words = {"".join(rng.choices(letters, k=rng.randint(6, 9))) for letters in ("ab", "abé", "lantern") for _ in range(150)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "harbor", "harbour", "harbours"}
    counts = {w: 5 ** rng.randint(1, 6) for w in sorted(words)}
    rows = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, "y") for w in counts] + [(None, 9, "x")]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n long, form string"), times=5)
    expected = plain_variants(counts, 5)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    assert sum(len(w) > 2 for _, w, *_ in expected if w) > 50


def test_pivots_are_the_cheapest_disjoint_bigrams():
    rng = random.Random(4)
    for _ in range(300):
        places = sorted(rng.sample(range(1, 12), rng.randint(3, 6)))
        counts = [rng.randint(1, 9) for _ in places]
        pairs = [(i, j) for j in range(len(places)) for i in range(j) if places[j] - places[i] >= 2]
        i, j = spelling.cheapest_disjoint(places, counts)
        assert (i, j) in pairs and counts[i] + counts[j] == min(counts[a] + counts[b] for a, b in pairs)


def test_words_of_odd_texts(spark):
    texts = [None, "", "123 !!", "Don't STOP Élan élan×x", "a" * 30000]
    docs = spark.createDataFrame([(1, t, "extra") for t in texts], "doc_id long, text string, word string")
    found = sorted(r.word for r in spelling.words_of(docs).collect())
    assert found == sorted(["don", "t", "stop", "Élan", "élan×x", "a" * 30000])
    counted = spelling.frequent_words(spelling.words_of(docs.union(docs)), min_length=6, min_count=2)
    assert {tuple(r) for r in counted.collect()} == {("élan×x", 2), ("a" * 30000, 2)}
    assert spelling.group_variants(spelling.frequent_words(spelling.words_of(docs.limit(0)))).count() == 0
