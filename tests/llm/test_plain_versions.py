"""Corpus operations against plain versions of what they compute, written without the library, on made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from urllib.parse import urlsplit

import pytest
import tiktoken.load
from xxhash import xxh64_intdigest

from linkstats.llm import decontamination, language_id, language_model, licenses, near_duplicates, quality, token_counts, url_filter

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SPACED, PLAIN = re.compile("[^\x20\x09-\x0d]+"), re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
WORDS = "The of River| stone über x# CC-BY General public License all rights RESERVED. a1 \n \n\n \t éé & 7".split(" ")


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up() -> dict[int, str | None]:
    rng = random.Random(11)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice([1, 2, 3, 9, 60, 200]))) for _ in range(120)]
    return dict(enumerate([*texts, None, "", " \n", "word", "same line\nsame line\n \nother", "\x00a\x1cb\x85c\xa0d", texts[7] + " x"]))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(list(made_up().items()), "doc_id BIGINT, text STRING").repartition(4)


def rows_of(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_fingerprints(documents):
    found = rows_of(near_duplicates.near_duplicate_groups(documents))
    for i, text in made_up().items():
        words = SPACED.findall(lowered(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
        bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert found[i].fingerprint == f"{bits:016x}"


def test_language_model_counts_and_base_scores(documents):
    tokens = {i: [*SPACED.findall(lowered(text)), None] for i, text in made_up().items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(token for i, own in tokens.items() if not held_out[i] for token in own)
    total, kinds = sum(counts.values()), len(counts)
    for i, row in rows_of(language_model.language_model_scores(documents)).items():
        base = sum(math.log10((counts[token] + 1) / (total + kinds + 1)) for token in tokens[i])
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[i], len(tokens[i]), sum(token in counts for token in tokens[i]), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-6) and row.score < 0


def test_quality_counts(documents):
    for i, row in rows_of(quality.judge_quality(documents)).items():
        text = made_up()[i] or ""
        words, lines = SPACED.findall(text), [line for line in text.split("\n") if SPACED.search(line)]
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (row.base_failed and row.kept)


@pytest.mark.parametrize("text", ["и в не на что", "i w nie na się", "och det är att som", "言葉です"])
def test_good_texts_of_many_languages_are_kept(spark, text):
    other = " ".join(text[k % len(text)] * 2 + str(k) for k in range(0, 300, 3))
    assert quality.judge_quality(spark.createDataFrame([(1, f"{text} {other}")], "doc_id BIGINT, text STRING")).first().kept


@pytest.mark.skipif(not TOKENIZERS, reason="needs the folder of tokenizer files in TOKENIZER_DIR")
def test_token_counts_of_a_table(documents):
    path = os.path.join(TOKENIZERS, token_counts.VOCABULARY)
    pieces = set(tiktoken.load.load_tiktoken_bpe(path))
    longest = max(map(len, pieces))
    for i, row in rows_of(token_counts.count_tokens(documents, path)).items():
        n = 0
        for word in (made_up()[i] or "").encode().split():
            word, at = b" " + word, 0
            while at < len(word):
                at += next((size for size in range(longest, 0, -1) if word[at : at + size] in pieces and at + size <= len(word)), len(word))
                n += 1
        assert row.n_tokens == n


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 90])
def test_benchmark_windows(spark, documents, block_bytes):
    texts = made_up()
    items = {"b": " ".join(PLAIN.findall(texts[7] or "")[:30]), "a": "Stone? ÜBER", "none": "...", "c": texts[20], "d": "nowhere at all", "é": "General, public", "whole": texts[20], "five": " ".join(PLAIN.findall(texts[7])[5:10])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id STRING, text STRING")
    windows = {}
    for item, text in items.items():
        words = PLAIN.findall(lowered(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    for i, row in rows_of(decontamination.find_benchmark_text(documents, benchmark, block_bytes=block_bytes)).items():
        words, hit, own = PLAIN.findall(lowered(texts[i])), set(), set()
        for window, named in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    own |= named
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(own))
        assert len(row.spans) == sum(k - 1 not in hit for k in hit)
    kept = decontamination.without_benchmark_text(documents, benchmark, block_bytes=block_bytes)
    assert kept.columns == documents.columns and kept.count() < documents.count()


@pytest.mark.parametrize("size", [1, 2, 3, 10])
def test_windows_are_found_whole_or_in_stretches(size):
    """Few different words, so that windows overlap, repeat and share their seeds."""
    rng = random.Random(size)
    for _ in range(300):
        items = {str(i): rng.choices("abc", k=rng.randrange(1, 30)) for i in range(4)}
        text = rng.choices("abcd", [9, 9, 9, 1], k=rng.randrange(60))
        if rng.random() < 0.7:
            text += items["2"][: rng.randrange(30)] + ["d"] + items["3"][rng.randrange(9) :]
        hit, own = set(), set()
        for item, words in items.items():
            for k in range(max(1, len(words) - size + 1)):
                window = words[k : k + size]
                for at in range(len(text) - len(window) + 1):
                    if text[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        own.add(item)
        plain = {item: f" {' '.join(words)} ".encode() for item, words in items.items()}
        for most in (10**6, 25):
            found = decontamination.Windows([(item, part) for item, text_ in plain.items() for part in decontamination.stretches(text_, size, most)], size)
            n_words, named, runs = found.find(" ".join(text).encode())
            assert (n_words, named) == (len(text), sorted(own))
            assert {k for first, end, *_ in runs for k in range(first, end)} == hit


def test_licence_phrases(documents):
    for i, row in rows_of(licenses.find_licenses(documents)).items():
        words = PLAIN.findall(lowered(made_up()[i]))
        found = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if tuple(words[k : k + len(phrase)]) == phrase]
        starts = [k for k, _ in found]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == sorted({label for _, label in found}) and set(row.base_labels) <= set(row.labels)


@pytest.mark.parametrize(("word", "label"), [("lesser", "lgpl"), ("affero", "agpl"), ("", "gpl")])
def test_notices_of_the_gnu_licences(word, label):
    notice = f"You can redistribute it and/or modify it under the terms of the GNU {word} General Public License as published by the Free Software Foundation."
    assert licenses.Scanner(licenses.PHRASES, licenses.TEMPLATES).scan(notice.encode())[5] == sorted({"gpl", label})


def test_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    hosts = ["example.com", "www.Example.com", "a.www.example.com", "notexample.com", "x.net", "net", "b.org", "com"]
    urls = dict(enumerate(f"http://{host}{path}{end}" for host in hosts for path in ("", "/", "/en", "/en/1", "/fr/2", "/es/3/en/") for end in ("", "?q=/en/", "#://x")))
    pages = spark.createDataFrame(list(urls.items()), "page_id BIGINT, url STRING")
    for row in url_filter.filter_urls(pages).collect():
        parts = urlsplit(urls[row.page_id])
        host, path = parts.netloc.lower(), parts.path
        fitting = [rule for rule in rules if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule) and (rule is None or row.verdict == rules[rule])


def test_templates_take_evidence_from_other_hosts(spark):
    rows = [(i, f"http://a{i % 9}.net/fr/{i}") for i in range(90)] + [(i, f"http://b.org/{'fr' if i % 2 else 'en'}/{i}") for i in range(100, 120)]
    found = {row.page_id: row.verdict for row in url_filter.filter_urls(spark.createDataFrame(rows, "page_id BIGINT, url STRING")).collect()}
    assert all(found[i] == ("block" if i < 90 or i % 2 else "allow") for i, _ in rows)


def test_a_very_deep_path_is_one_template(spark):
    deep = "/a" * 500
    rows = [("h", deep, 3, 0, 0), ("h", "/b/#", 50, 0, 0)]
    found = {row["shape"]: row.template for row in url_filter.path_templates(spark.createDataFrame(rows, "host STRING, shape STRING, n BIGINT, labelled BIGINT, blocked BIGINT")).collect()}
    assert found == {deep: deep + "/", "/b/#": "/b/#/"}


def test_texts_that_no_language_describes_go(spark):
    rng = random.Random(2)
    good = [(i, " ".join(rng.choices(["the", "with", "thing", "house"], k=30)), "en") for i in range(60)]
    noise = [(100, "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(80)), None), (101, "5 + 5", "en"), (102, None, "en")]
    kept = language_id.in_a_language(spark.createDataFrame(good + noise, "doc_id BIGINT, text STRING, lang STRING"))
    assert kept.columns == ["doc_id", "text", "lang"] and set(rows_of(kept)) == set(range(60))
