"""The main text of web pages, by site style trees.

The pages of one host are laid over each other in one tree. A node stands for an
element by the names of the elements around it. What the pages put there is
more or less important: a text that most of them repeat says nothing about any
of them, and neither does a place that always looks the same. Both are measured
as entropy, and texts of low importance are removed from each page.

Where a page itself says what an element is for, no statistics are needed: menus,
footers, adverts, forms, comments and the like have no importance, and an article has
all of it. The tree decides on everything else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkstats.llm.corpus import pieces, read_table, stored
from linkstats.llm.hash_tables import HashTables, bucket_of, store
from linkstats.llm.url_filter import url_parts
from linkstats.session import new_folder

#: A comment, a declaration, or a tag with its name and attributes. Quantifiers give nothing back, so time stays linear.
MARKUP = re.compile(r"""<(?:!--(?:.*?--!?>|.*)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']*+(?:"[^"]*+"|'[^']*+'))*+[^>"']*+|[^>]*+)(?:>|\Z))""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements whose content is no markup.
RAW = {name: re.compile(f"</{name}", re.I) for name in ("script", "style", "title", "textarea", "iframe", "xmp", "noembed", "noframes")}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body br caption center dd details dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
#: An element of the key ends an open one of these, if that is the innermost.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"}}

#: What elements without importance are called, as elements and as a part of their class, id or role.
IDLE_TAGS = set("head nav aside footer menu dialog noscript template button select datalist svg math object audio video canvas search".split())
IDLE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs pagination footer"
    " sidebar aside complementary contentinfo comment comments disqus respond cookie cookies consent notice notices popup modal newsletter subscribe share sharing social related".split()
)
#: These say that an element goes without such a part, or wraps it.
WITHOUT = {"no", "without", "has", "with"}

IDLE, FORM, OPEN, MAIN = range(4)

#: Texts below this importance are removed. It is made up of what the place looks like, to this part, and of what it says.
LEAST_IMPORTANCE, LOOKS = 0.2, 0.1
#: As many further pages are imagined to say something else, so that a few pages that happen to agree prove nothing.
DOUBT = 8
BUCKETS = 64


def standing(tag: str, attributes: str, outer: int) -> int:
    """What an element inside one of standing ``outer`` is for: nothing of interest, a form, the article, or not known."""
    if outer == IDLE or tag in IDLE_TAGS or (tag == "header" and outer != MAIN):
        return IDLE
    if "=" in attributes and tag not in ("html", "body"):
        named = ATTRIBUTE.findall(attributes)
        for kind, value in named:
            for name in value.strip("\"'").lower().split():
                parts = re.split(r"[-_:]+", name)
                if kind.lower() != "itemprop" and WITHOUT.isdisjoint(parts) and not IDLE_NAMES.isdisjoint(parts):
                    return IDLE
        if any((kind.lower(), value.strip("\"'").lower()) in (("role", "main"), ("itemprop", "articlebody")) for kind, value in named):
            return MAIN
    if tag in ("article", "main"):
        return MAIN
    return FORM if tag == "form" else outer


class Page:
    """The blocks of text of a page that are of interest, and the nodes of the site's tree that they hang from."""

    def __init__(self, host: str, html: str):
        self.blocks: list[tuple[int | None, str]] = []
        self.looks: dict[int, list[str]] = {}
        top = xxh64_intdigest(host)
        # Open elements: their name, standing, and node in the tree.
        self.open = [("", OPEN, top)]
        self.text: list[str] = []
        at, end = 0, len(html)
        while at < end:
            markup = MARKUP.search(html, at)
            stop = markup.start() if markup else end
            if stop > at and self.open[-1][1] > FORM:
                self.text.append(html[at:stop])
            if not markup:
                break
            at = markup.end()
            if markup[2]:
                tag = markup[2].lower()
                if markup[1]:
                    self._close(tag)
                else:
                    self._begin(tag, markup[3])
                    if tag in RAW:
                        closing = RAW[tag].search(html, at)
                        at = closing.start() if closing else end
        self._end_block()

    def _end_block(self) -> None:
        if self.text:
            text = "".join(self.text)
            words = (unescape(text) if "&" in text else text).split()
            if words:
                _, own, node = self.open[-1]
                self.blocks.append((node if own == OPEN else None, " ".join(words)))
            self.text = []

    def _begin(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._end_block()
            if self.open[-1][0] == "p":
                self.open.pop()
            while self.open[-1][0] in ENDS.get(tag, ()):
                self.open.pop()
        if tag in VOID:
            return
        _, outer, node = self.open[-1]
        own = standing(tag, attributes, outer)
        if own == OPEN:
            self.looks.setdefault(node, []).append(tag)
        if tag in BLOCKS or own == IDLE:
            if own == OPEN:
                node = xxh64_intdigest(f"{tag} {re.sub(r'[0-9]+', '#', ' '.join(value for _, value in ATTRIBUTE.findall(attributes)))}", node)
                self.looks.setdefault(node, [])
            self.open.append((tag, own, node))

    def _close(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break


def key_of(node: int, text: str) -> int:
    return node ^ xxh64_intdigest(text)


def _signed(numbers: list[int]) -> pa.Array:
    return pa.array(np.array(numbers, np.uint64).view(np.int64))


def idle_texts(pages: DataFrame) -> str:
    """Store which texts are of low importance where they stand, given ``host`` and ``html``; returns the folder.

    Only counts of hashes are gathered, summed within every batch of pages first,
    so a host with a large part of all pages is no burden to any one task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            seen: Counter = Counter()
            for host, html in zip(*(column.to_pylist() for column in piece.columns)):
                page = Page(host, html)
                seen.update((node, xxh64_intdigest(" ".join(tags)), False) for node, tags in page.looks.items())
                seen.update({(node, key_of(node, text), True) for node, text in page.blocks if node is not None})
            nodes, values, is_text = zip(*seen) if seen else ((), (), ())
            columns = [_signed(nodes), _signed(values), pa.array(is_text, pa.bool_()), pa.array(list(seen.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "value", "is_text", "n"])

    counted = pages.select("host", "html").mapInArrow(count, "node long, value long, is_text boolean, n long")
    counted = stored(counted.groupBy("node", "value", "is_text").agg(F.sum("n").alias("n")), "site-trees")
    nodes = counted.where("NOT is_text").groupBy("node").agg(F.sum("n").alias("m"), F.sum(F.expr("n * ln(n)")).alias("alike"))
    looks = F.when(F.col("m") > 1, 1 - F.col("alike") / F.col("m") / F.log("m")).otherwise(1.0)
    says = F.log((F.col("m") + DOUBT) / F.col("n")) / F.log(F.col("m") + DOUBT)
    idle = counted.where("is_text AND n > 1").join(nodes, "node").where(LOOKS * looks + (1 - LOOKS) * says < LEAST_IMPORTANCE)

    folder = new_folder(pages.sparkSession, "idle-texts")
    bucket = F.expr(f"shiftrightunsigned(shiftrightunsigned(value, 32) * {BUCKETS}, 32)").cast("int")

    def keep(group: pa.Table) -> pa.Table:
        keys = np.unique(group["value"].to_numpy().view(np.uint64))
        store(folder, f"idle-{bucket_of(keys[:1], BUCKETS)[0]}", {"keys": keys, "values": np.ones(len(keys), "u1")})
        return pa.table({"n": [len(keys)]})

    idle.select(bucket.alias("bucket"), "value").groupBy("bucket").applyInArrow(keep, "n long").agg(F.sum("n")).first()
    return folder


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of every page, for rows of ``page_id, url, html``.

    Character references are decoded; white space inside a block counts as one
    space, and so does the end of a block. A null page or one without text of
    importance gives an empty text, a page without markup is all text. Pages
    without a host are taken as those of one site. Repeated rows are judged
    alike, further columns are ignored, and an empty table gives an empty result.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    parsed = pages.select("page_id", "url", url_parts()[0].alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    folder = idle_texts(parsed)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = HashTables(folder, BUCKETS)
        for piece in pieces(batches, 3):
            found = [Page(host, html).blocks for host, html in zip(piece.column(2).to_pylist(), piece.column(3).to_pylist())]
            keys = np.array([key_of(node, text) for blocks in found for node, text in blocks if node is not None], np.uint64)
            idle = iter(tables.rows("idle", keys, "u1")[:, 0].tolist())
            texts = [" ".join(text for node, text in blocks if node is None or not next(idle)) for blocks in found]
            yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return parsed.mapInArrow(extract, f"page_id {id_type}, url string, text string")


def main_texts_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    return main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
