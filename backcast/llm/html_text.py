"""Main text of web pages, found by removing what a site repeats.

Every block-level element of a page is hashed with all it contains.  Spark
counts in how many different main texts of a host each such subtree occurs, and
subtrees that recur across a good part of them are template and are deleted.  Of
what is left, the text inside the page's article (or main) element is kept,
without menus, forms, adverts, notices and reader comments.  What stands in an
article is never template, however often it recurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.llm.common import read_table, saved, text_chunks

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
#: Elements never closed by an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is no part of an article.
UNREAD = frozenset("nav aside footer form button select menu dialog head".split())
#: Names in a class, id or role that mark something other than the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner sidebar cookie cookies consent notice "
    "comment comments respond nav navbar navigation menu breadcrumb breadcrumbs footer newsletter "
    "subscribe share sharing social related popup modal".split()
)
#: Those that say what an article element is; others may name its topic.
KINDS = frozenset("ad ads advert adverts advertisement sponsored comment comments".split())
#: Names of reader comments, whose articles are never the page's own.
REPLIES = frozenset("comment comments respond".split())
#: Start tags that end an open element of the second set.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
_SCOPE = frozenset("ul ol dl table article main section div body".split())
#: Subtrees that may be template are sought among so many elements around a text,
#: the outermost ones.  Pages rarely nest half as deep.
DEEPEST = 64
_HIDDEN = "script|style|noscript|template|textarea|title|svg|iframe"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|(?P<comment>\Z))"  # without an end it takes the rest
    rf"|<(?P<hidden>{_HIDDEN})\b.*?(?:</(?P=hidden)\s*>|(?P<rest>\Z))"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_OPENED = re.compile(rf"<!--|<(?:{_HIDDEN})\b", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _marks(attributes: str) -> set[str]:
    return set(" ".join("".join(groups) for groups in _NAMES.findall(attributes)).lower().split())


class Page:
    """Blocks of text of one page, and the subtrees around each.

    Elements that start at one of ``spared`` are read whatever their name.
    """

    def __init__(self, html: str, spared: frozenset[int] = frozenset()):
        self.html = html
        self.spared = spared
        self.holders: set[int] = set()  # starts of the elements around each unread article
        self.nodes: list[list[int]] = []  # start and end of each element in the source
        self.around: set[int] = set()  # nodes of articles and of the elements that hold them
        self.blocks: list[tuple[str, list[int], int, bool]] = []
        self._open: list[tuple[str, int, int, bool]] = []  # name, node, main rank, unread
        self._names: dict[str, int] = {}  # how many elements of each name are open
        self._replies: set[int] = set()  # nodes of reader comments
        self._text: list[str] = []
        self._read()

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            _, _, rank, unread = self._open[-1] if self._open else ("", 0, 0, False)
            self.blocks.append((text, self._holding(), rank, unread))

    def _holding(self) -> list[int]:
        """Nodes of the open elements, from the outermost one on."""
        return [entry[1] for entry in self._open[:DEEPEST]]

    def _close(self, depth: int, end: int) -> None:
        for entry in self._open[depth:]:
            self.nodes[entry[1]][1] = end
            left = self._names.pop(entry[0]) - 1
            if left:
                self._names[entry[0]] = left
        del self._open[depth:]

    def _last(self, names: set[str], stop: frozenset[str]) -> int | None:
        """Depth of the innermost open element of ``names`` above any of ``stop``."""
        if self._names.keys().isdisjoint(names):
            return None
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] in names:
                return depth
            if self._open[depth][0] in stop:
                return None
        return None

    def _start(self, name: str, attributes: str, at: int) -> None:
        for depth in (self._last({"p"}, _SCOPE), self._last(CLOSES.get(name, set()), _SCOPE)):
            if depth is not None and depth < len(self._open):
                self._close(depth, at)
        if name in VOID:
            return
        _, _, rank, unread = self._open[-1] if self._open else ("", 0, 0, False)
        marks = _marks(attributes) if attributes else set()
        if not marks.isdisjoint(REPLIES) and name not in ("html", "body"):
            self._replies.add(len(self.nodes))
        if at not in self.spared:
            named = KINDS if name == "article" and rank < 2 else MARKS
            unread = unread or name in UNREAD or (name not in ("html", "body") and not marks.isdisjoint(named))
            unread = unread or (rank == 0 and (name == "header" or "header" in marks))
        if unread and name in ("article", "main"):
            around = [*self._holding(), len(self.nodes)]
            if self._replies.isdisjoint(around):
                self.holders.update([self.nodes[n][0] for n in around[:-1]] + [at])
        if not unread:
            rank = max(rank, 2 if name == "article" else int(name == "main" or "main" in marks))
        if rank == 2 and name == "article":
            self.around.update(self._holding(), [len(self.nodes)])
        self._open.append((name, len(self.nodes), rank, unread))
        self._names[name] = self._names.get(name, 0) + 1
        self.nodes.append([at, len(self.html)])

    def _read(self) -> None:
        html, done, token = self.html, 0, None
        last = html.rfind(">") + 1  # no tag ends behind it, so none is sought there
        for token in _TOKEN.finditer(html, 0, last):
            if token.start() > done:
                self._text.append(unescape(html[done : token.start()]))
            done = token.end()
            name = (token["name"] or "").lower()
            if name in BLOCKS:
                self._flush()
                if not token["end"]:
                    self._start(name, token["attributes"], token.start())
                elif (depth := self._last({name}, frozenset())) is not None:
                    self._close(depth, done)
            elif name == "br":
                self._text.append(" ")
        if token is None or (token["comment"] is None and token["rest"] is None):
            opened = _OPENED.search(html, max(done, last))
            self._text.append(unescape(html[done : opened.start() if opened else len(html)]))
        self._flush()
        self._close(0, len(html))

    def _hash(self, start: int, end: int) -> int:
        return xxhash.xxh64_intdigest(self.html[start:end]) - 2**63

    def main_text(self) -> tuple[int, list[tuple[str, list[int], int, bool]]]:
        """Rank of the main text (2 in an article, 1 in a main element) and its blocks."""
        rank = max((b[2] for b in self.blocks if not b[3]), default=0)
        return rank, [b for b in self.blocks if b[2] == rank and not b[3]]

    def result(self) -> tuple[int, list[dict]]:
        """Hash of the main text, and every block with the subtrees around it.

        Elements that hold the article are no template, so they are left out.
        So is all that the article holds, and single paragraphs and headings of
        a main element: a passage that many articles quote is text.
        """
        rank, kept = self.main_text()
        body = xxhash.xxh64_intdigest("\n".join(b[0] for b in kept)) - 2**63
        around = self.around.union(*(b[1] for b in kept)) if rank == 0 else self.around
        hashes: dict[int, int] = {}
        out = []
        for text, nodes, own, unread in self.blocks:
            trees = [n for n in nodes if n not in around or (rank == 0 and n == nodes[-1])]
            if own == rank == 2 and not unread:
                trees = []
            elif own == rank == 1 and not unread:
                trees = [n for n in trees if self.html[self.nodes[n][0] + 1] not in "pPhH"]
            for n in trees:
                if n not in hashes:
                    hashes[n] = self._hash(*self.nodes[n])
            out.append({"text": text, "trees": [hashes[n] for n in trees], "main": own == rank and not unread})
        return body, out


def read_page(html: str) -> Page:
    """The page, with elements read in spite of their names if they hold its article.

    They do if there is no other article, and less text outside them.
    """
    page = Page(html)
    rank, kept = page.main_text()
    if rank < 2 and page.holders:
        other = Page(html, frozenset(page.holders))
        if sum(len(b[0]) for b in other.main_text()[1]) > sum(len(b[0]) for b in kept):
            return other
    return page


def _host(url: str) -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][^:/]*://(?:[^/?#]*@)?([^/?#:]*)", 1), F.lit("")))


def extract_text(pages: DataFrame, many: int = 5, share: float = 0.3) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text``, ``n_chars``.

    Blocks of text stand in page order, one to a line, with white space inside a
    block turned into one blank.  A subtree is template if it occurs around at
    least ``many`` different main texts of the same host, and around at least
    ``share`` of all that the host has.  A NULL or empty page
    has an empty text; pages with a NULL url count as one host.  Repeated rows
    are kept, and count once as template.  Other columns are ignored.  Time and
    memory grow in proportion to a page's length, also if its tags are broken.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_chunks(frames, "html"):
            frame["body"], frame["blocks"] = zip(*(read_page(h).result() for h in frame.pop("html")), strict=True)
            yield frame

    slim = pages.select("page_id", "url", "html", _host("url").alias("host"))
    slim = slim.withColumn("page", F.xxhash64("host", "html"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slim.schema if f.name != "html")
    blocks = "array<struct<text: string, trees: array<bigint>, main: boolean>>"
    parsed = slim.mapInPandas(run, f"{kinds}, body bigint, blocks {blocks}")

    # a NULL subtree on every page counts the main texts of the host
    trees = F.array_append(F.array_distinct(F.flatten("blocks.trees")), F.lit(None).cast("long"))
    seen = parsed.select("host", "page", "body", F.explode(trees).alias("tree"))
    found_in = seen.select("host", "tree", "body").distinct().groupBy("host", "tree").count()
    often = saved(found_in.where(F.col("count") >= many))
    texts = often.where("tree IS NULL").select("host", F.col("count").alias("texts"))
    template = often.where("tree IS NOT NULL").join(texts, "host").where(F.col("count") >= share * F.col("texts"))
    template = template.select("host", "tree")
    gone = seen.join(template, ["host", "tree"]).groupBy("page").agg(F.collect_set("tree").alias("gone"))
    main = F.filter("blocks", lambda b: b["main"])  # all that is shuffled to the join
    kept = parsed.select("page_id", "url", "page", main["text"].alias("texts"), main["trees"].alias("trees"))
    template = F.transform("trees", lambda t: F.coalesce(F.arrays_overlap(t, F.col("gone")), F.lit(False)))
    left = F.filter(F.arrays_zip(F.col("texts"), template.alias("template")), lambda b: ~b["template"])
    out = kept.join(gone, "page", "left").select("page_id", "url", F.array_join(left["texts"], "\n").alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
