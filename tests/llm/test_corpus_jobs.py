"""Corpus jobs against plain versions of what they compute.

All texts, chats and vectors are made up for the tests."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sheetfold.llm import chat, language, licenses, neighbours, packing, pieces, quality, repeats, simhash, vector_dedup
from sheetfold.llm.components import connected_components

WORDS = "river stone amber quiet lantern meadow copper winter harbor violet thunder garden silver maple ocean".split()
ODD = [None, "", " \n\t ", "x", "é ß 한글 🎉", "!!! ***", "word " * 3000]


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(words))


def documents(spark, texts):
    """Texts numbered from 0, with an extra column named like a result."""
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_components_follow_chains(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 100), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_simhash_links_all_pairs_within_distance(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    bits = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(8)}
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, bits long")
    got = {tuple(sorted(r)) for r in simhash.links(nodes).collect()}
    true = {(i, j) for i, a in enumerate(signed) for j, b in enumerate(signed) if i < j and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert got == true and true


def test_simhash_groups_copies_and_odd_texts(spark):
    texts = [prose(1), prose(2), prose(1).upper(), *ODD]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(3)] == [0, 1, 0]
    assert {got[i].fingerprint for i in (3, 4, 5)} == {"0" * 16} and got[5].component_id == 3
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_word_encoder_holds_no_word_list_of_all_texts():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = pa.array(["river stone, amber quiet. " * 100] * packing.TEXTS_TOGETHER)
    tracemalloc.start()
    count = sum(1 for _ in encoder.encode(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(texts) and peak < texts.nbytes


def test_packing_loses_no_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*(prose(i, 10 + 97 * i) for i in range(12)), *ODD, "don't İstanbul x² <|endoftext|> é, ΑΣ."]
    got = packing.pack(documents(spark, texts), path, capacity=512).collect()
    plain = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        mine = sorted((r for r in got if r.doc_id == doc), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in mine), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in mine] == np.cumsum([0, *(r.length for r in mine)])[:-1].tolist()
    for sequence in {r.sequence_id for r in got}:
        held = sorted((r.offset, r.length) for r in got if r.sequence_id == sequence)
        total = sum(n for _, n in held)
        assert total <= 512 and total & (total - 1) == 0
        assert [o for o, _ in held] == np.cumsum([0, *(n for _, n in held)])[:-1].tolist()
    assert packing.pack(documents(spark, texts).limit(0), path).count() == 0


def test_most_documents_stay_whole():
    lengths = [random.Random(i).choice([3, 40, 300, 900, 1500, 2500, 4096, 9000]) for i in range(3000)]
    bins, pieces = packing.HarmonicBins(4096, 0), []
    for doc, length in enumerate(lengths):
        pieces += bins.add(doc, bytes(4 * length))
    pieces += bins.rest()
    sizes, parts = {}, {}
    for doc, _, length, ids, _, sequence, _ in pieces:
        assert len(ids) == 4 * length > 0
        sizes[sequence] = sizes.get(sequence, 0) + length
        parts[doc] = parts.get(doc, 0) + 1
    assert sum(sizes.values()) == sum(lengths) and sum(n < 4096 for n in sizes.values()) <= 12
    # A sequence cuts at most one document.
    assert sum(parts.values()) <= len(lengths) + len(sizes)
    assert np.mean([parts[i] == 1 for i, n in enumerate(lengths) if n <= 4096]) > 0.6


def test_waiting_bins_are_bounded_without_short_documents():
    bins = packing.HarmonicBins(4096, 0)
    for doc in range(500):
        list(bins.add(doc, bytes(4 * 2100)))
        assert len(bins.waiting) <= packing.MOST_WAITING and bins.filler_tokens < 4096


def test_pieces_are_the_best_split_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [prose(3), "a  b   c ", *ODD]
    coded = pieces.encode_documents(documents(spark, texts), path).withColumn("back", pieces.decoded(F.col("ids"), path))
    got = {r.doc_id: r for r in coded.collect()}
    assert [got[i].back for i in range(len(texts))] == texts
    model = pieces.PieceModel(path)
    scores = {piece: model.automaton.get(piece)[1] for piece in model.automaton}

    def best(word):
        table = [0.0]
        for stop in range(1, len(word) + 1):
            table.append(max(table[i] + scores.get(word[i:stop], -np.inf) for i in range(stop)))
        return table[-1]

    for word in ("▁lantern", "▁thunderharbor", "▁▁▁x,"):
        found = sum(scores[model.bytes_of[i].decode().replace(" ", "▁")] for i in model.split(word))
        assert found == pytest.approx(best(word))


def test_repeated_passage_stays_once(spark):
    passage = "Every lantern by the harbor burned amber, and the quiet meadow behind it froze in winter, while copper bells rang over the stone garden until the ocean took them away. Violet thunder crossed the river at night, so maple leaves fell on every silver stone."
    texts = ["One river. " + passage, "Some violet maple " + passage + " and more thunder", "A clean silver text.", *ODD]
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert got[0].text == texts[0] and not got[0].removed
    assert "copper bells rang" not in got[1].text and got[1].text.startswith("Some violet maple") and "more thunder" in got[1].text
    kept, at = "", 0
    for span in got[1].removed:
        kept, at = kept + texts[1][at : span.start], span.start + span.length
    assert kept + texts[1][at:] == got[1].text
    assert all(got[i].text == texts[i] for i in range(2, len(texts)))


def test_repeats_without_marks_spaces_or_long_clauses(spark):
    rng = random.Random(5)
    # Made-up passages: a list of single words, one sentence without marks, and Chinese characters and Thai letters in no order.
    listed, plain = ", ".join(rng.choices(WORDS, k=60)), " ".join(rng.choices(WORDS, k=60))
    chinese, thai = ("".join(chr(low + rng.randrange(40)) for _ in range(160)) for low in (0x4E00, 0x0E01))
    passages = [listed, plain, chinese, thai]
    texts = [f"Opening {i} {p} closing" for i, p in enumerate(passages)] + [f"other start {p} other end" for p in passages] + [f"short {thai[:40]} name"]
    got = {r.doc_id: r.text for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert all(got[i] == texts[i] for i in (0, 1, 2, 3, 8))
    for i in range(4, 8):
        assert got[i].startswith("other start") and got[i].endswith("other end")
        assert len(repeats.words_of(got[i]).starts) <= 4 + 2 * repeats.SLACK


def test_repeated_lines_and_paragraphs_go_at_the_length_asked_for(spark):
    texts = [
        "Stone.\nRiver at night\nA first ending",
        "Amber\nriver at night!\n\nStone\nAn ending of river at night",
        "Copper bells\nrang over\nthe garden\n\nMaple",
        "Quiet\n\nCopper bells rang\nover the garden\n\nQuiet\nOcean",
        "stone\n\nmaple",
    ]
    assert all(not r.removed for r in repeats.remove_repeats(documents(spark, texts)).collect())
    got = [r.text for r in repeats.remove_repeats(documents(spark, texts), min_line_words=1).orderBy("doc_id").collect()]
    assert got == [texts[0], "Amber\nAn ending of river at night", texts[2], "Quiet\n\nOcean", ""]


def test_repeated_line_goes_but_a_heading_stays(spark):
    line = prose(7, words=18)
    texts = [f"Amber harbor\n{line}\nfirst", f"Amber harbor\n{line.upper()}\nsecond"]
    docs = documents(spark, texts)
    assert [r.text for r in repeats.remove_repeats(docs).orderBy("doc_id").collect()] == [texts[0], "Amber harbor\nsecond"]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_pipeline_keeps_rows_without_id_and_repeated_rows_once(spark):
    rows = [(1, prose(1), "a", 5), (1, prose(1), "a", 5), (1, prose(2), "b", 5), (None, prose(3), "c", 5), (None, prose(1), "d", 5), (2, prose(2), None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    once = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r.lang for r in once.collect()) == ["a", "b", "c"] and once.columns == docs.columns
    cut = corpus_pipeline.unrepeated_text(spark, docs.where("lang <> 'd'"), "")
    assert sorted(r.lang for r in cut.collect()) == ["a", "a", "b", "c"] and cut.columns == docs.columns


def test_language_of_unseen_text(spark):
    tongues = {"a": WORDS, "b": [w[::-1] for w in WORDS]}
    said = lambda lang, seed: " ".join(random.Random(seed).choices(tongues[lang], k=80))
    known = spark.createDataFrame([(said(l, i), l) for l in "ab" for i in range(30)] + [(None, "a"), ("x", None)], "text string, lang string")
    learned = language.learn_dictionaries(known)
    texts = [said("a", 99), said("b", 98), *ODD]
    got = {r.doc_id: r for r in language.identify(documents(spark, texts), learned).collect()}
    assert (got[0].lang_pred, got[1].lang_pred) == ("a", "b") and got[0].accepted
    assert [got[i].lang_pred for i in (2, 3, 4, 7)] == ["und"] * 4 and not got[2].accepted
    assert {r.lang_pred for r in language.identify(documents(spark, texts), {}).collect()} == {"und"}
    signs = language.identify(documents(spark, ["½", "²①", "Ⅷ", "ª"]), learned).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in signs] == [True, True, True, False]


def test_language_examples_are_different_texts_of_any_length(spark):
    rows = [("same words", "a")] * 50 + [("other words", "a"), ("long " * 100, "b"), (None, "b")]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=2, longest_example=20)
    assert {lang: sorted(text.decode().split("\n")) for lang, text in learned.items()} == {"a": ["other words", "same words"], "b": ["long " * 4]}
    assert language.learn_dictionaries(spark.createDataFrame([], "text string, lang string")) == {}


def test_quality_of_held_out_texts(spark):
    texts = [prose(i) if i % 2 else prose(i).upper().replace(" ", "!! ") for i in range(120)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(1, None), (500, 1)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    got = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(80, 120)) and all(0 <= s <= 1 for s in got.values())
    repeated = docs.union(docs.where("doc_id = 1")).union(docs.where("doc_id = 1"))
    assert np.array_equal(quality.fit(repeated, labels).weights, model.weights)
    assert quality.features("x", ["1000", "nan", "inf", "web"])[0].tolist() == quality.features("x", ["1001", "nan", "inf", "web"])[0].tolist()
    numbers, values = quality.features(texts[1], [])
    v = model.vectors[numbers] * values[:, None]
    pairs = sum(float(v[i] @ v[j]) for i in range(len(v)) for j in range(i))
    logit = model.bias + float(model.weights[numbers] @ values) + pairs
    assert model.score(numbers, values) == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-4)


def test_license_places_match_a_plain_search(spark):
    texts = ["Under the MIT License; under the\nmit license!", "CC BY-NC 4.0, cc by nc", "apache license, version 2.0", "mit license under the", *ODD]
    got = {r.doc_id: r for r in licenses.scan(documents(spark, texts)).collect()}
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        phrases = [t.text.split() for t in licenses.TEMPLATES if t.is_phrase]
        places = [i for i in range(len(words)) for p in phrases if words[i : i + len(p)] == p]
        row = got[doc]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))


def test_license_notices_match_a_search_of_every_block(spark):
    """Notices made up from the templates, with words dropped, swapped and repeated."""
    rng = random.Random(3)
    notices = [t for t in licenses.TEMPLATES if not t.is_phrase]
    texts = ["", None, "license " * 50]
    for number in range(90):
        words = notices[number % len(notices)].text.split()
        kept = [w if rng.random() > 0.04 * (number % 8) else rng.choice(WORDS) for w in words]
        texts.append(f"{prose(number, rng.randint(0, 40))} {' '.join(kept)} {prose(-number, rng.randint(0, 40))}")
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    split = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    for doc, words in enumerate(split):
        found, best = set(got[doc].base_labels.split(",")) - {""}, 1.0 if got[doc].n_base else 0.0
        for t in notices:
            tokens, length = set(t.text.split()), -(-3 * len(t.text.split()) // 2)
            share = max((len(tokens.intersection(words[i : i + length])) for i in range(len(words))), default=0) / len(tokens)
            if share >= t.share:
                found.add(t.label)
                best = max(best, share)
        assert (got[doc].labels, got[doc].score) == (",".join(sorted(found)), pytest.approx(best)), texts[doc]
    plain = {w: sum(w in words for words in split) for w in ("license", "the", "absent")}
    assert licenses.word_frequencies(docs, list(plain)) == plain
    assert licenses.scan(docs.limit(0)).count() == 0


def test_chats_of_every_layout_read_back(spark):
    control = "</s>[INST] ok <\\|im_end|> <|im_start|>"
    record = "messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>, instruction string, input string, output string, note string"
    rows = [
        (1, [("user", control), ("assistant", None)], None, None, None, None, "x"),
        (2, None, [("human", "hi"), ("gpt", control)], None, None, None, None),
        (3, None, None, "add", "1 2", "3", None),
        (4, None, None, "add", None, "3", "x"),
        (5, None, None, None, None, None, "unknown"),
        (6, [], None, None, None, None, None),
    ]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, " + record))
    got = {r.conv_id: r.turns and [tuple(t) for t in r.turns] for r in chats.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {
        1: [("user", control), ("assistant", "")],
        2: [("user", "hi"), ("assistant", control)],
        3: [("user", "add\n1 2"), ("assistant", "3")],
        4: [("user", "add"), ("assistant", "3")],
        5: None,
        6: [],
    }


def test_fields_beside_a_list_of_turns_keep_every_turn(spark):
    said = [("user", "hi"), ("assistant", "yes")]
    rows = [
        (1, said, "be kind", None, None),
        (2, said, None, "hi", None),  # the prompt repeats the first turn
        (3, said[1:], "be kind", "hi", None),
        (4, [("system", "be kind"), *said], "be kind", "hi", None),
        (5, None, "be kind", "hi", "yes"),
        (6, None, "be kind", None, None),
    ]
    record = "conv_id long, messages array<struct<role:string,content:string>>, system string, prompt string, response string"
    chats = chat.format_chats(spark.createDataFrame(rows, record))
    got = {r.conv_id: r.turns and [tuple(t) for t in r.turns] for r in chats.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    kind = [("system", "be kind")]
    assert got == {1: kind + said, 2: said, 3: kind + said, 4: kind + said, 5: kind + said, 6: None}


def vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 16))
    near = [base[i % 10] + rng.normal(0, 0.04 * (1 + i % 4), 16) for i in range(120)]
    rows = [(i, v.tolist(), int(i % 60 % 2)) for i, v in enumerate([*base, *near, base[3]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, base[3].tolist(), None)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_vector_links_match_all_pairs(spark):
    rows, table = vectors(spark)
    usable = [r for r in rows if r[0] < 1000]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(table).collect()}
    assert len(got) == len(rows) and linked.sum() > len(usable)
    assert [got[r[0]].n_links for r in usable] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in rows if r[0] >= 1000)


def test_vector_links_of_repeated_rows_and_ids(spark):
    a, b, far = [1.0, 0.0, 0.1], [1.0, 0.01, 0.1], [0.0, 1.0, 0.0]
    rows = [(1, a, 0), (1, a, 0), (2, b, 0), (3, far, 0), (3, b, 1), (4, b, 1), (None, a, 0)]
    got = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in got) == [(0, 0, None), (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (3, 1, 3), (4, 1, 3)]
    assert vector_dedup.near_duplicates(vectors(spark)[1].limit(0)).count() == 0


def test_neighbours_break_ties_by_id(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((7, 48))
    rows = [(i, base[i % 7].tolist()) for i in range(700)] + [(7, base[0].tolist())] * 9 + [(None, base[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect()
    found = {}
    for row in got:
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert found == {q: [i for i in range(q % 7, 700, 7) if i != q][:5] for q in range(0, 700, 50)}


def test_neighbours_reach_the_recall(spark):
    rows, table = vectors(spark)
    usable = {r[0]: np.array(r[1]) / np.linalg.norm(r[1]) for r in rows if r[0] < 1000 or r[0] == 2000}
    got = neighbours.nearest(table, table.where("vec_id % 10 = 0"), k=5).collect()
    asked = [i for i in usable if i % 10 == 0]
    true = {(q, i) for q in asked for i in sorted((i for i in usable if i != q), key=lambda i: (-float(usable[q] @ usable[i]), i))[:5]}
    assert len(got) == len(true) and len({(r.query_id, r.vec_id) for r in got} & true) >= 0.9 * len(true)
    assert all(abs(r.score - float(usable[r.query_id] @ usable[r.vec_id])) < 1e-12 for r in got)
    assert neighbours.nearest(table.limit(0), table, k=5).count() == 0


def test_neighbours_are_the_same_however_queries_are_dealt(spark, monkeypatch):
    table = vectors(spark)[1]
    index = neighbours.fit(table, 5)
    whole = neighbours.nearest(table, table, k=5, index=index).collect()
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    assert sorted(neighbours.nearest(table, table, k=5, index=index).collect()) == sorted(whole)
