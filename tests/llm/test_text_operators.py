"""Packing, pieces, page text, chat, fingerprints, language and quality on small tables."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.llm import chat, html_text, language, packing, pieces, quality_model, quality_rules, winnowing


def test_packing_covers_each_token_once(odd_docs, no_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = packing.pack_documents(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).coalesce(1), path).collect()
    encode = Tokenizer.from_file(path)
    for doc in odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        ids = np.array(encode.encode(doc.text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for piece in sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in ends.values())
    assert packing.pack_documents(no_docs, path).count() == 0


def test_word_tokens_equal_the_tokenizer(tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    encode, tokens = Tokenizer.from_file(path), packing.WordTokens(path)
    # made up for the test: separators and the tokenizer's own marks within text
    for text in ("a\x1cb", "a \x1f b\x85c\u2003d", "One<|endoftext|>two", "End. <|endoftext|>", "<|ENDOFTEXT|> It's", "Plain text, it's."):
        assert tokens.encode([text])[0].tolist() == encode.encode(text, add_special_tokens=False).ids + [2]

    # made up for the test: letters of several scripts, signs and digits in any order
    letters = [chr(c) for c in (*range(0x21, 0x250), *range(0x370, 0x530), 0x300, 0x345, 0x4E1C, 0x1F642)] + list(" \t\n''sStTlLrRdD019") * 20
    drawn = random.Random(5)
    texts = ["".join(drawn.choices(letters, k=drawn.randrange(40))) for _ in range(3000)] + [None, ""]
    for text, ids in zip(texts, tokens.encode(texts), strict=True):
        assert ids.tolist() == encode.encode(text or "", add_special_tokens=False).ids + [2]


def test_packing_places_like_documents_together():
    subjects = [np.arange(100 * (i % 20), 100 * (i % 20) + 50, dtype="<u4") for i in range(60)]
    first = {doc for doc, _, _, sequence, _ in packing.pack_shard(subjects, window=128) if sequence == 0}
    assert first == {0, 20, 40}
    copies = [np.arange(100 * (i % 4), 100 * (i % 4) + 50, dtype="<u4") for i in range(40)]
    sequences = {}
    for doc, _, _, sequence, _ in packing.pack_shard(copies, window=500):
        sequences.setdefault(sequence, set()).add(doc % 4)
    assert [sequences[i] for i in range(4)] == [{0}, {1}, {2}, {3}]


def test_packing_brings_like_documents_of_all_partitions_together(spark, words, tokenizer_dir):
    subjects = [words(30, i) for i in range(8)]
    rows = [(i, " ".join([subjects[i // 8]] * 20)) for i in range(64)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartitionByRange(8, F.col("doc_id") % 8)
    homes = {}
    for r in packing.pack_documents(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json")).collect():
        homes.setdefault(r.doc_id // 8, set()).add(r.sequence_id >> 36)
    assert sum(map(len, homes.values())) <= 8 + 7  # each border between partitions parts one subject at most


def test_packing_looks_up_all_terms_of_a_long_seed():
    seed, other = np.arange(200, dtype="<u4"), np.arange(1000, 1100, dtype="<u4")
    docs = [seed, other, other + 200, seed[:100], seed[100:], seed[100:]]
    assert {doc for doc, _, _, sequence, _ in packing.pack_shard(docs, window=500) if sequence == 0} == {0, 3, 4, 5}


def test_pieces_equal_the_library_and_decode(odd_docs, no_docs, tokenizer_dir):
    import sentencepiece

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_pieces(odd_docs, path)
    for doc, row in zip(odd_docs.collect(), encoded.collect(), strict=True):
        assert row.ids == (None if doc.text is None else library.encode(doc.text))
    assert [r.text for r in pieces.decode_pieces(encoded, path).collect()] == [r.text for r in odd_docs.collect()]
    assert pieces.encode_pieces(no_docs, path).count() == 0


def test_page_text(spark):
    page = lambda story: (f"<html><head><title>t</title></head><body><div>Site of\nall news</div><div class='cookie-notice'>Accept {story}</div>"
                          f"<div><h1>{story} &amp; more</h1><p>Said <b>{story}</b><br>twice<p>End</div><div>All rights kept</div></body>")
    marked = "<nav>Menu</nav><article><p>Quoted line</p><aside>Buy</aside><p>Own&nbsp;line</article><div class=comments>Nice</div><foot"
    rows = [(1, "http://a.example/x/1", page("Rain")), (2, "http://a.example/x/2", page("Wind")), (3, "http://b.example/", marked),
            (4, "http://b.example/", marked), (5, None, None), (6, "http://c.example", ""), (None, None, "<p>a")]
    found = {r.page_id: r for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1)).collect()}
    assert found[3].text == found[4].text == "Quoted line\n\nOwn line"
    assert found[5].text == found[6].text == "" and found[None].text == "a" and len(found) == 7
    lines = [html_text.page_lines(page(x)) for x in ("Rain", "Wind")]
    assert html_text.main_text(*lines) == "Rain & more\n\nSaid Rain twice"


def test_shared_lines_are_a_longest_common_subsequence():
    assert html_text.shared_lines(list("abcbdab"), list("bdcaba")) in ({1, 2, 3, 5}, {1, 2, 5, 6}, {1, 4, 5, 6}, {1, 3, 5, 6}, {3, 4, 5, 6})
    assert html_text.shared_lines([], ["a"]) == set()


def test_chat_reads_back_what_it_formats(spark):
    texts = ["<|end|>", "a\\", "<|", "|>\n", "\\<|more|>\\\\", None, ""]
    rows = [(1, i, "assistant" if i % 3 else "us|>\ner", t) for i, t in enumerate(texts)] + [(2, None, None, "x"), (2, 0, "assistant", "y"), (2, 0, "assistant", "y")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    found = {r.conv_id: r for r in made.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r, t or "") for _, _, r, t in rows[:7]]
    assert found[1].learned == "".join(t or "" for _, _, r, t in rows[:7] if r == "assistant")
    assert found[2].formatted == "<|turn:|>\nx<|end|><|turn:assistant|>\ny<|more|>y<|end|>"
    assert all("".join(s.text for s in r.segments) == r.formatted for r in found.values())


def test_fingerprints_find_shared_passages(spark, odd_docs, words):
    shared = words(12, 5)
    rows = spark.createDataFrame([(words(40, 6) + " " + shared, shared + " " + words(50, 7))], "a string, b string")
    a, b = winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b"))
    both = rows.select(F.size(F.array_intersect(winnowing.hashes(a), winnowing.hashes(b))).alias("n"), winnowing.positions(a).alias("at")).first()
    assert both.n >= 1 and both.at == sorted(both.at) and both.at[-1] <= 47
    kept = [r.kept for r in odd_docs.select(winnowing.fingerprint(F.col("text")).alias("kept")).collect()]
    assert kept[0] == kept[1] == kept[2] == [] and len(kept[3]) == 1 and kept[5] == kept[6] and kept[8] == kept[9]
    tie = spark.createDataFrame([("a " * 30,)], "t string").select(winnowing.positions(winnowing.fingerprint(F.col("t"))).alias("at")).first().at
    assert tie[0] == 7  # the rightmost of eight equal hashes


def test_languages_of_mixed_text(spark, odd_docs, no_docs):
    said = {"en": "the river runs through the quiet valley and the weather there is often wet ", "fr": "une grande maison blanche avec beaucoup de fleurs rouges dans le jardin ",
            "ru": "большой белый дом стоит у реки и там всегда много людей "}
    rows = [(i, said[k] * 3, k) for i, k in enumerate(list(said) * 5)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    mixed = said["en"] * 2 + said["fr"] * 4
    names, shares, spans = model.label([mixed, said["ru"], None, "123 ...", ""])
    assert names == ["fr", "ru", "und", "und", "und"] and [x["lang"] for x in spans[0]] == ["en", "fr"] and 0.5 < shares[0] < 1
    assert mixed[spans[0][1]["start"]:].startswith("une grande")
    assert language.identify_languages(odd_docs, model).count() == odd_docs.count()
    assert language.documents_with_language(odd_docs, model).columns == odd_docs.columns
    assert language.identify_languages(no_docs, model).count() == 0
    assert language.learn_languages(no_docs, F.lit(True)).label(["one"]) == [["und"], [0.0], [[]]]


def test_quality_model_separates_held_out_junk(spark, words, odd_docs, no_docs):
    good = [(i, words(80, i).capitalize() + ".", 1) for i in range(300)]
    junk = [(i, " | ".join(words(60, i).split()), 0) for i in range(300, 400)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, quality int")
    use = F.col("doc_id") % 3 != 1
    model = quality_model.learn_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), use)
    scores = {r.doc_id: r.score for r in quality_model.quality_scores(docs, model).collect()}
    held = [(scores[i], q) for i, _, q in good + junk if i % 3 == 1]
    assert np.mean([(s >= 0.5) == (q == 1) for s, q in held]) > 0.95 and 0.6 < model.prior < 0.9
    assert all(0 <= r.score <= 1 for r in quality_model.quality_scores(odd_docs, model).collect())
    assert quality_model.good_documents(odd_docs, model).columns == odd_docs.columns and quality_model.quality_scores(no_docs, model).count() == 0


def test_quality_rule_counts(spark, odd_docs, no_docs):
    text = "a b c x a b c\n#1\n#1\n \n \n|"
    rows = quality_rules.quality_rules(spark.createDataFrame([(1, text)], "doc_id int, text string"), {}).first()
    assert (rows.n_words, rows.word_chars, rows.n_symbols, rows.n_dup_lines, rows.n_repeat_words, rows.base_failed, rows.kept) == (10, 12, 3, 1, 6, True, False)
    found = quality_rules.quality_rules(odd_docs, quality_rules.learn_references(odd_docs))
    assert found.count() == odd_docs.count() and quality_rules.learn_references(no_docs) == {}


def test_quality_rules_reject_text_without_common_words(spark, words):
    usual = [(i, words(300, i), "xx") for i in range(20)]
    unusual = [(100 + n, words(n, n).translate(str.maketrans("kalomirutesn", "bydfgchjpqvw")), None) for n in (60, 300)]
    docs = spark.createDataFrame(usual + unusual, "doc_id int, text string, lang string")
    found = {r.doc_id: r for r in quality_rules.quality_rules(docs, quality_rules.learn_references(docs)).collect()}
    assert all(r.kept == (i < 100) and not r.base_failed for i, r in found.items())


def test_unknown_scripts_count_for_no_language(spark):
    docs = spark.createDataFrame([(i, "the river and the stone" if i % 2 else "der fluss und der stein", "en" if i % 2 else "de") for i in range(40)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs, F.lit(True))
    names, shares, spans = model.label(["the river", "река", "the река and", None])
    assert names[0] == "en" and names[1] in ("en", "de") and names[3] == "und"
    assert shares == [1.0, 0.0, 0.6, 0.0] and spans[0] == [{"start": 0, "length": 9, "lang": "en"}]
    assert language.documents_with_language(spark.createDataFrame([(1, "the river"), (2, "река")], "doc_id long, text string"), model).count() == 1


def test_labels_do_not_depend_on_how_texts_are_cut(monkeypatch, words):
    draw = np.random.default_rng(3)
    model = language.LanguageModel(["a", "b", "c"], draw.normal(size=(language.BUCKETS, 3)).astype(np.float32), np.ones((len(language._NAMES), 3), bool))
    texts = [words(n, n) for n in (0, 1, 50, 400, 3, 900)]
    whole = model.label(texts)
    monkeypatch.setattr(language, "PART", 100)
    monkeypatch.setattr(language, "HELD", 50)
    assert model.label(texts) == whole


def test_models_without_training_texts(no_docs, odd_docs):
    model = language.learn_languages(no_docs, F.lit(True))
    assert {r.lang for r in language.identify_languages(odd_docs, model).collect()} == {"und"}
    labels = no_docs.selectExpr("doc_id", "start AS quality")
    scores = quality_model.quality_scores(odd_docs, quality_model.learn_quality(odd_docs, labels, F.lit(True))).collect()
    assert len(scores) == odd_docs.count() and {r.score for r in scores} == {0.5}
