"""Main texts of pages, Merkle proofs and repaired conversations, on small made-up rows."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from linkstats.llm import conversations, html_text, merkle


def main_text(html: str) -> str:
    return " ".join(text for _, text in html_text.Page("host", html).blocks)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<body><nav>Menu</nav><article><h1>A &amp; B</h1><p>One  <b>bo</b>ld\n word<p>Two<br>lines</article><footer>F</footer>", "A & B One bold word Two lines"),
        ("<p>a &lt;b&gt; c &#233; &copy 2 < 3 &nbsp; x", "a <b> c é © 2 < 3 x"),
        ("<script>var t='<p>no</p>';</script><style>p{}</style>yes<!-- <p>no</p> --><title>no</title>", "yes"),
        ("<body class='has-sidebar'><div class='sidebar-left'>no</div><div>yes</div>", "yes"),
        ("<form action=x><main><p>yes</p><input value='a>b'></main><p>no</p></form>", "yes"),
        ("<article>yes<aside>no</aside><section id=comments><article>no</article></section><header>by me</header></article>", "yes by me"),
        ("<div role=main>yes</div><header>no</header><div><span class='ad'>no<span>no</span>no</span> yes</div>", "yes yes"),
        ("<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>", "a b c d e"),
        ("<a title='never closed>text", "text"),
        ("<!-- never closed <p>text", ""),
        ("no markup\tat all", "no markup at all"),
        ("", ""),
    ],
)
def test_main_text_of_a_page(html, text):
    assert main_text(html) == text


def test_very_long_pages_take_time_in_proportion():
    long = "<p class='x'>word &amp; " * 60_000 + "<" * 10_000 + "<a b=\"" * 10_000
    assert main_text(long).startswith("word & word &")


def test_texts_that_a_site_repeats_are_removed(spark):
    rng = random.Random(1)
    words = lambda n: " ".join(rng.choices("abcdefgh", k=n))
    rows, expected = [], {}
    for i in range(60):
        body = [words(12) for _ in range(rng.randint(1, 4))]
        html = "<div class=x1>Sign up now</div><div class=x2>" + "".join(f"<p>{text}</p>" for text in body) + f"</div><div class=x{i}>All about us</div>"
        rows.append((i, f"http://Site.example/{i}", html, "clash", "clash"))
        expected[i] = " ".join(body)
    for i, html in ((100, "<p>Sign up now</p>"), (101, "<p>Sign up now</p>"), (102, None)):
        rows.append((i, "http://other.example/", html, None, None))
        expected[i] = "Sign up now" if html else ""
    rows += [(103, None, "<p>x</p>", None, None)] * 2
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING, text STRING, host STRING").repartition(3)
    found = html_text.main_texts(pages)
    assert found.columns == ["page_id", "url", "text"] and found.count() == len(rows)
    assert {row.page_id: row.text for row in found.collect()} == expected | {103: "x"}
    assert html_text.main_texts(pages.limit(0)).count() == 0


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [hashed("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("part_size", [1, 16, 4096])
def test_proofs_lead_from_every_document_to_the_root(spark, part_size):
    sizes = {None: 3, "a": 290, "b": 1, "é": 17, "B": 16, "": 2}
    rows = [(i * 7 % 1009, source, None if i % 5 else "en", i, f"Text {i}") for source, n in sizes.items() for i in range(n)]
    rows += [rows[5], (None, "a", None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, lang STRING, n_chars INT, text STRING").repartition(5)

    def leaf(row: tuple) -> str:
        return hashed("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))

    subroots = {}
    for source in sizes:
        own = sorted((row for row in rows if row[1] == source), key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        subroots[source] = root_of([leaf(row) for row in own])
    root = root_of([subroots[source] for source in sorted(sizes, key=lambda source: (source is not None, (source or "").encode()))])
    proofs = merkle.dataset_proofs(documents, F.col("source"), part_size=part_size)
    found = proofs.withColumn("folded", merkle.folded_root("leaf", "steps")).withColumn("other", merkle.folded_root(F.lit(hashed("x")), "steps")).collect()
    assert sorted((row.leaf, row.subroot) for row in found) == sorted((leaf(row), subroots[row[1]]) for row in rows)
    assert all(row.root == row.folded == root != row.other for row in found)


def test_proofs_of_one_document_and_of_none(spark):
    one = spark.createDataFrame([(1, None, None, None, None)], "doc_id BIGINT, source STRING, lang STRING, n_chars INT, text STRING")
    row = merkle.dataset_proofs(one).first()
    assert row.leaf == row.subroot == row.root == hashed("1:1----") and row.steps == []
    assert merkle.dataset_proofs(one.limit(0)).count() == 0


SOUND, BEGUN = re.compile("(s?(ua)+)?"), re.compile("(s?(ua)*u?)?")


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of turns ``(initial, fault)``, by trying all ways in the order of cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, said = heappop(heap)
        if i == len(turns) and SOUND.fullmatch(said):
            return cost, letters
        if (i, said[-1:]) in seen:
            continue
        seen.add((i, said[-1:]))
        options = [(5, "I", i, said + role) for role in "ua"]
        if i < len(turns):
            initial, fault = turns[i]
            extra = 5 if fault == "t" else 0
            options.append((2, "D", i + 1, said))
            if fault not in "bd":
                options += [(extra, "K", i + 1, said + initial)] + [(1 + extra, "R", i + 1, said + role) for role in "ua"]
        for price, letter, then, now in options:
            if BEGUN.fullmatch(now):
                heappush(heap, (cost + price, letters + letter, then, now))


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(1500):
        turns = [(rng.choice("uauasx"), rng.choice("-----bdt")) for _ in range(rng.randint(0, 25))]
        assert conversations.repair(["".join(turn) for turn in turns]) == cheapest(turns)


def test_conversations_are_judged_and_repaired(spark):
    # Made-up turns: out of order, with a gap, a duplicate, a blank and a truncated one, nulls, and one conversation of blanks.
    rows = [
        (1, 4, "assistant", "Fine."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 5, "user", "\t "), (1, 6, "user", "And th"),
        (2, None, "assistant", "Yes."), (2, 3, None, "What?"), (3, 1, "user", None), (3, 2, "assistant", ""),
    ]
    table = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id BIGINT, turn BIGINT, role STRING, text STRING, code STRING").repartition(4)
    found = {row.conv_id: tuple(row)[1:] for row in conversations.repair_reports(table).collect()}
    assert found[1] == (2, 1, 1, 1, 2, 6, "KKDKDD", hashed("system:Be kind.\nuser:Hi!\nassistant:Fine."))
    assert found[2] == (0, 0, 0, 0, 1, 2, "RR", hashed("user:Yes.\nassistant:What?"))
    assert found[3] == (0, 2, 0, 0, 0, 4, "DD", hashed(""))
    repaired = sorted(tuple(row) for row in conversations.repaired_conversations(table).collect())
    assert repaired == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Fine."), (2, 0, "user", "Yes."), (2, 1, "assistant", "What?")]
    assert conversations.repair_reports(table.limit(0)).count() == 0


def test_a_long_conversation(spark):
    table = spark.range(30_000).select(F.lit("c").alias("conv_id"), F.col("id").alias("turn"), F.expr("if(id % 2 = 0, 'user', 'assistant')").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    row = conversations.repair_reports(table.where("turn <> 7")).first()
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 2, 29_999)
