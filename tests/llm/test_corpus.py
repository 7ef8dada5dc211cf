"""Corpus operations against brute force, exact round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkstats.llm import decontamination, language_id, language_model, licenses, near_duplicates, packing, quality, repeats, token_counts, url_filter
from linkstats.llm.suffix_array import suffix_array

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, cut STRING, fingerprint STRING, n_words STRING"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = "the and of river stone über été niño house. Light, 12 fox*** green\tblue \n".split(" ")


def made_up_texts() -> list[str | None]:
    """Random texts with copies, near copies, shared passages, repetition, and null, empty and blank ones."""
    rng = random.Random(7)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", texts[2][:150] + texts[3], "a" * 400, "ab" * 80, None, "", " \n ", "5 * 5", "x" * 99]
    return [*texts, texts[3].upper(), "word " * 3000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en" if i % 3 else None, "clash", None, "clash") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def benchmark(spark):
    texts = made_up_texts()
    return spark.createDataFrame([("b1", texts[4]), ("b2", "Niño, HOUSE"), ("b3", None), (None, "the"), ("b5", "..."), ("b1", texts[4])], "item_id STRING, text STRING")


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_near_duplicates_equal_a_comparison_of_all_pairs(documents):
    found = by_id(near_duplicates.near_duplicate_groups(documents))
    marks = {i: near_duplicates.fingerprint(text and text.encode()) for i, text in enumerate(made_up_texts())}
    group = {i: i for i in marks}
    for _ in marks:
        for a, b in combinations(marks, 2):
            if (marks[a] ^ marks[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: (row.fingerprint, row.component_id) for i, row in found.items()} == {i: (f"{marks[i]:016x}", group[i]) for i in marks}
    kept = near_duplicates.first_of_each_group(documents)
    assert kept.columns == documents.columns and set(by_id(kept)) == set(group.values())


def test_nearby_fingerprints_are_linked_wherever_their_bits_differ(spark):
    rng = random.Random(3)
    marks = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(30))]
    marks += [mark ^ sum(1 << b for b in rng.sample(range(64), k)) for mark in marks for k in (1, 2, 3, 4)]
    table = spark.createDataFrame([(i, int(np.uint64(m).astype(np.int64))) for i, m in enumerate(marks)], "node BIGINT, fingerprint BIGINT")
    found = {tuple(sorted(pair)) for pair in near_duplicates.linked_fingerprints(table).collect()}
    assert found == {(a, b) for a, b in combinations(range(len(marks)), 2) if (marks[a] ^ marks[b]).bit_count() <= 3}


def test_language_model_beats_single_words_on_held_out_texts(spark):
    rng = random.Random(1)
    pairs = ["red apple", "blue sky", "old stone house", "green tea cup"]
    rows = [(i, " ".join(rng.choices(pairs, k=30))) for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, None), (61, "unseen")], "doc_id BIGINT, text STRING")
    found = by_id(language_model.language_model_scores(docs))
    held_out = [row for row in found.values() if row.held_out and row.n_tokens > 2]
    assert held_out and all(row.score > row.base_score for row in held_out)
    assert all(row.held_out == (zlib.crc32(str(i).encode()) % 7 == 2) for i, row in found.items())
    assert found[60].n_tokens == 1
    model = language_model.train(docs)
    words = {word for _, text in rows for word in text.split()} | {"unseen", "neverseen", ""}
    scores = by_id(language_model.score(spark.createDataFrame(list(enumerate(sorted(words))), "doc_id BIGINT, text STRING"), model))
    end = {word: scores[i].score for i, word in enumerate(sorted(words))}
    assert all(score < 0 for score in end.values())


@pytest.mark.skipif(not TOKENIZERS, reason="needs the folder of tokenizer files in TOKENIZER_DIR")
def test_packed_sequences_give_every_text_back(documents):
    path = os.path.join(TOKENIZERS, packing.TOKENIZER)
    pieces = packing.pack(documents, path, length=64).collect()
    tokenizer, texts = Tokenizer.from_file(path), made_up_texts()
    whole: dict[int, list[int]] = {}
    for piece in sorted(pieces, key=lambda piece: (piece.doc_id, piece.start)):
        assert piece.start == len(whole.setdefault(piece.doc_id, []))
        whole[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert whole == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}
    filled = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += piece.length
    assert all(filled[i] == 64 for i in range(len(filled) - 1))


def test_quality_counts(documents):
    found = by_id(quality.judge_quality(documents))
    for i, text in enumerate(made_up_texts()):
        words = (text or "").split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(j, j + 3)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert found[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_suffix_array_equals_sorting():
    rng = random.Random(2)
    for _ in range(300):
        text = [*(rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 50))), 0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def without_seen_windows(texts: list[str | None]) -> dict[int, tuple[int, int, bytes]]:
    """Size, removed bytes and what is left of every text, by a table of all windows."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        expected[i] = (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    return expected


@pytest.mark.parametrize("many", [repeats.MANY_STRETCHES, 1])
def test_repeated_text_equals_a_table_of_all_windows(documents, many):
    found = by_id(repeats.without_repeats(documents, many))
    assert {i: (row.n_bytes, row.n_removed, bytes(row.kept)) for i, row in found.items()} == without_seen_windows(made_up_texts())
    assert repeats.texts_without_repeats(documents, many).columns == documents.columns


def test_a_quote_from_the_second_of_two_equal_parts_is_cut(spark):
    rng = random.Random(6)
    letters = lambda least, most: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=rng.randint(least, most)))
    texts = []
    for _ in range(1500):
        part, rest = letters(37, 45), letters(60, 120)
        texts += [letters(0, 90) + part + letters(0, 25) + part + rest, letters(0, 90) + part + rest + letters(0, 30)]
    found = by_id(repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")))
    assert {i: bytes(row.kept) for i, row in found.items()} == {i: kept for i, (_, _, kept) in without_seen_windows(texts).items()}


def test_repeats_among_runs_of_nul_bytes_are_cut(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(700):
        part = "".join(rng.choices("abcd\0", k=40))
        texts += [part + "\0" * rng.randint(40, 130) + rng.choice(["", "x", part[:9]]) for _ in range(3)]
    found = by_id(repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")))
    assert {i: bytes(row.kept) for i, row in found.items()} == {i: kept for i, (_, _, kept) in without_seen_windows(texts).items()}


def test_texts_of_an_unlabelled_corpus_stay(spark):
    texts = ["some words", "12 + 5", None, "", "été", "Ω 3", "..."]
    unlabelled = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id BIGINT, text STRING, lang STRING")
    kept = language_id.in_a_language(unlabelled)
    assert kept.columns == unlabelled.columns and set(by_id(kept)) == {0, 4, 5}
    assert language_id.in_a_language(unlabelled.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    own = {"en": ["the", "with", "thing", "house"], "de": ["der", "und", "schön", "ich"], "fr": ["les", "été", "vous", "que"]}
    rng = random.Random(4)
    truth = {i: rng.choice(sorted(own)) for i in range(150)}
    rows = [(i, " ".join(rng.choices(own[lang], k=6)), lang) for i, lang in truth.items()]
    found = by_id(language_id.predicted_languages(spark.createDataFrame([*rows, (200, None, "en"), (201, "12 + 5", "en"), (202, "été", None)], "doc_id BIGINT, text STRING, lang STRING")))
    assert all(found[i].lang_pred == lang for i, lang in truth.items() if found[i].held_out)
    assert (found[200].lang_pred, found[201].lang_pred, found[202].lang_pred) == ("und", "und", "fr")
    assert all(0 <= row.score <= 1 for row in found.values())


def test_token_counts_equal_greedy_matching():
    vocabulary = [bytes([b]) for b in b"abcd "] + [b" ab", b"abc", b"bcd", b"cda", b"dab", b"abcda"]
    counter, longest = token_counts.PieceCounter(vocabulary), max(map(len, vocabulary))
    rng = random.Random(5)
    for _ in range(500):
        word, at, n = bytes(rng.choices(b"abcd ", k=rng.randint(0, 20))), 0, 0
        while at < len(word):
            at += next(size for size in range(longest, 0, -1) if word[at : at + size] in vocabulary and at + size <= len(word))
            n += 1
        assert counter.count(word) == n
    assert counter.count(b"axb") == 1


def test_benchmark_text_is_found_with_its_place(documents, benchmark):
    found = by_id(decontamination.find_benchmark_text(documents, benchmark))
    texts = made_up_texts()
    assert found[4].n_hit == found[4].n_words and "b1" in found[4]["items"]
    for i, row in found.items():
        data = (texts[i] or "").encode()
        plain = decontamination.plain_words(data).decode()
        assert ("b2" in row["items"]) == (" niño house " in plain)
        assert sum(len(decontamination.plain_words(data[a:b]).split()) for a, b in row.spans) == row.n_hit
    kept = decontamination.without_benchmark_text(documents, benchmark)
    assert kept.columns == documents.columns and set(by_id(kept)) == {i for i, row in found.items() if not row.n_hit}


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("released under the terms of the MIT license", ["mit"]),
        ("released under some MIT license", []),
        ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc-4.0"]),
        ("Copyright (c) 2001 Jane Doe. All rights reserved.", ["reserved"]),
        ("licensed under the 3-clause BSD license", ["bsd"]),
        ("licensed under the " + "x" * 5000 + " BSD license", ["bsd"]),
        ("cc by cc by", ["cc-by"]),
        ("", []),
    ],
)
def test_license_templates(text, labels):
    found = licenses.Scanner(licenses.PHRASES, licenses.TEMPLATES).scan(text.encode())
    assert found[5] == labels and 0 <= found[6] <= 1
    if text == "cc by cc by":
        assert found[:4] == (4, 2, 0, 2)


def test_whole_licences_are_told_from_those_that_open_alike():
    def written(markup: str) -> str:
        return re.sub(r"\{\d+\}", "the holders", re.sub(r"\[[^]]*\] ?", "", markup))

    labels = lambda text: licenses.Scanner(licenses.PHRASES, licenses.TEMPLATES).scan(text.encode())[5]
    mit, conditions, names, advertising, disclaimer = map(written, (licenses.MIT, licenses.BSD_CONDITIONS, licenses.BSD_NAMES, licenses.BSD_ADVERTISING, licenses.BSD_DISCLAIMER))
    assert labels(mit) == ["mit"]
    assert labels(mit.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil. THE SOFTWARE IS")) == []
    assert labels(mit[: mit.index(", subject to")] + "." + mit[mit.index(" THE SOFTWARE IS") :]) == []
    assert labels(conditions + disclaimer) == ["bsd-2-clause"]
    assert labels(conditions + "3. " + names + disclaimer) == ["bsd-3-clause"]
    assert labels(conditions + "3. " + advertising + "4. " + names + disclaimer) == ["bsd-4-clause"]
    assert labels(conditions) == []


def test_url_rules_and_templates(spark):
    rows = [(1, "HTTP://WWW.Example.com/en/1?x=/a"), (2, "http://a.example.com/en/1"), (3, "http://b.net/fr/1#t"), (4, "no host"), (5, None), (6, "http://b.org/q"), (7, "http://net/es/"), (8, "http://notcom/")]
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_filter.filter_urls(spark.createDataFrame(rows, "page_id BIGINT, url STRING")).collect()}
    assert found[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[2][2:] == ("example.com/en/", "block") and found[3][2:] == ("net/fr/", "block") and found[7][2:] == ("net/es/", "block")
    assert found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6] == ("b.org", "/q", None, "allow") and found[8][2] is None


def test_a_mostly_blocked_template_is_rejected(spark):
    rows = [("h", "/x/#", 50, 40, 40), ("h", "/y/#", 50, 40, 0), ("h", "/z/#", 50, 0, 0)]
    templates = url_filter.path_templates(spark.createDataFrame(rows, "host STRING, shape STRING, n BIGINT, labelled BIGINT, blocked BIGINT"))
    purity = {row.template: row.purity for row in url_filter.judged_templates(templates).collect()}
    assert purity["/x/#/"] > 0.9 and purity["/y/#/"] < 0.1 and 0.1 < purity["/z/#/"] < 0.9


def test_branches_that_differ_far_down_have_templates_of_their_own(spark):
    rows = [("h", "/a/b/c/d/x", 50, 40, 40), ("h", "/a/b/c/d/y", 50, 40, 0), ("h", "/a", 10, 0, 0), ("h", "", 5, 0, 0)]
    found = url_filter.path_templates(spark.createDataFrame(rows, "host STRING, shape STRING, n BIGINT, labelled BIGINT, blocked BIGINT")).collect()
    assert {row["shape"]: row.template for row in found} == {"/a/b/c/d/x": "/a/b/c/d/x/", "/a/b/c/d/y": "/a/b/c/d/y/", "/a": "/a/", "": "/"}


def test_a_template_without_labelled_urls_is_allowed_however_much_is_blocked(spark):
    blocked = [(i, f"http://a.net/fr/{i}") for i in range(60)]
    rows = [*blocked, (100, "http://a.net/en/1"), (101, "http://clean.org/en/1")]
    found = {row.page_id: row for row in url_filter.filter_urls(spark.createDataFrame(rows, "page_id BIGINT, url STRING")).collect()}
    assert all(found[i].verdict == "block" and found[i].purity > 0.9 for i, _ in blocked)
    assert all((found[i].verdict, found[i].purity) == ("allow", None) for i in (100, 101))


def test_empty_tables(spark, documents, benchmark):
    none = documents.limit(0)
    found = [near_duplicates.near_duplicate_groups(none), language_model.language_model_scores(none), quality.judge_quality(none), repeats.without_repeats(none), language_id.predicted_languages(none), decontamination.find_benchmark_text(none, benchmark), licenses.find_licenses(none), url_filter.filter_urls(spark.createDataFrame([], "page_id BIGINT, url STRING"))]
    if TOKENIZERS:
        found += [packing.pack(none, os.path.join(TOKENIZERS, packing.TOKENIZER)), token_counts.count_tokens(none, os.path.join(TOKENIZERS, token_counts.VOCABULARY))]
    assert all(df.count() == 0 for df in found)
