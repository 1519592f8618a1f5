"""Main text of web pages, found with a style tree per site.

Pages of one host share a template. Their element trees are merged, and every
branch gets an importance from 0 to 1: the entropy of its layouts (the tags below
it) and of its texts over the host's distinct pages. Branches that look and read
the same everywhere are furniture and are removed from each page, also inside
articles. A region whose tag, role or class names it as furniture is removed, too. Only
if nothing else is left of a page do regions stay whose texts and layouts both vary over
many pages: there, the name misleads.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsight.llm.common import map_batches, slices, small_side
from formsight.runtime import freeze

ARTICLE = {"article", "main"}
#: Elements whose content is no text of the page.
HIDDEN = {"head", "script", "style", "noscript", "template", "iframe", "svg", "button", "select", "textarea", "title",
          "object", "canvas"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Words of class, id and role attributes that name a region outside the article.
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                   "comments", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "header", "menu",
                   "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
                   "respond", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
                   "widget"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that a new one of the same group closes when the page leaves them open.
_CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
_HOLDERS = {"ul", "ol", "dl", "table", "article", "section", "div", "td", "th", "blockquote", "main", "body"}


@dataclass(eq=False)
class Region:
    """An element that names itself as furniture: its path, the tags in it, and the region around it."""

    path: str
    outer: Region | None
    tags: list[str] = field(default_factory=list)
    #: Whether it is a part of the page; an element around an article or around all text is none.
    apart: bool = True

    def around(self) -> list[Region]:
        """This region and those around it, the outermost first."""
        return [*(self.outer.around() if self.outer else []), self]


@dataclass
class Place:
    """An open element; ``tags`` are those right below it."""

    tag: str
    path: str = ""
    hidden: bool = False
    article: bool = False
    region: Region | None = None
    tags: list[str] = field(default_factory=list)


class PageParser(HTMLParser):
    """Text blocks of a page with their place in the tree, and the layout of each branch."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Place("")]
        self.blocks: list[tuple[str, Region | None, str]] = []
        self.layouts: dict[str, list[str]] = defaultdict(list)
        self.text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text and not self.open[-1].hidden:
            self.blocks.append((self.open[-1].path, self.open[-1].region, text))

    def shut(self, at: int) -> None:
        """Close the open elements from position ``at`` on."""
        for place in self.open[at:]:
            self.layouts[place.path].append(" ".join(place.tags))
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            elif tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in _CLOSED_BY.get(tag, ()):
                    self.shut(at)
                    break
                if self.open[at].tag in _HOLDERS:
                    break
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        above = self.open[-1]
        above.tags.append(tag)
        # Numbers in names often tell pages apart, as in post-123, but not places in the template.
        kind = re.sub(r"\d+", "#", names)
        path, region = f"{above.path}/{tag}.{kind}" if kind else f"{above.path}/{tag}", above.region
        for around in region.around() if region else ():
            around.tags.append(tag)
            around.apart &= tag not in ARTICLE
        if tag in ARTICLE:
            region = None
        elif tag not in ("html", "body") and (tag in FURNITURE and not (above.article and tag == "header")
                                              or FURNITURE_NAMES & set(re.split(r"[^a-z]+", names))):
            region = Region(path, region)
        self.open.append(Place(tag, path, above.hidden or tag in HIDDEN, above.article or tag in ARTICLE, region))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                if tag not in INLINE:
                    self.end_block()
                self.shut(at)
                break

    def handle_data(self, data: str) -> None:
        self.text.append(data)


#: A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")


def _digest(parts: list[str]) -> int:
    return int.from_bytes(blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def read_page(html: str) -> tuple[list[dict], list[dict]]:
    """Blocks with ``path``, ``region`` (path of the furniture region around, or none) and ``text``; and the branches.

    A branch is a path with digests of its texts and tags on this page; ``named`` ones are furniture regions.
    """
    parser = PageParser()
    parser.feed(_CUT_TAG.sub("", html))
    parser.close()
    parser.end_block()
    parser.shut(1)
    chains = [region.around() if region else [] for _, region, _ in parser.blocks]
    for region in min(chains, key=len, default=[]):
        if all(region in chain for chain in chains):
            region.apart = False
    blocks, texts, tags = [], defaultdict(list), defaultdict(list)
    for (path, _, text), chain in zip(parser.blocks, chains):
        region = next((r for r in chain if r.apart), None)
        blocks.append({"path": path, "region": region and region.path, "text": text})
        texts[False, path].append(text)
        if region:
            texts[True, region.path].append(text)
            tags[region.path] = region.tags
    return blocks, [{"named": named, "path": path, "text": _digest(found),
                     "tags": _digest(tags[path] if named else parser.layouts[path])} for (named, path), found in texts.items()]


_BLOCKS = pa.list_(pa.struct([("path", pa.string()), ("region", pa.string()), ("text", pa.string())]))
_BRANCHES = pa.list_(pa.struct([("named", pa.bool_()), ("path", pa.string()), ("text", pa.int64()), ("tags", pa.int64())]))


def _parse(pages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            blocks, branches = zip(*(read_page(html or "") for html in batch.column("html").to_pylist()))
            # Pages that differ only in their furniture are the same page under several addresses.
            # The longest text counts in any case: it may be an article in a misnamed region.
            same = [_digest([max((b["text"] for b in page), key=len, default=""),
                             *(b["text"] for b in page if b["region"] is None)]) for page in blocks]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(same, pa.int64()), pa.array(blocks, _BLOCKS), pa.array(branches, _BRANCHES)],
                ["page_id", "url", "host", "page", "blocks", "branches"])
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"),
                        F.col("html").cast("string").alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    return map_batches(rows, run, f"page_id {kind}, url string, host string, page long, "
                       "blocks array<struct<path:string,region:string,text:string>>, "
                       "branches array<struct<named:boolean,path:string,text:long,tags:long>>")


def _entropy(rows: DataFrame, value: str) -> DataFrame:
    """Per host and branch: number of distinct pages, and entropy of ``value`` as a share of its maximum."""
    branch = ["host", "named", "path"]
    sums = (rows.groupBy(*branch, value).agg(F.count("*").alias("n"))
            .groupBy(*branch).agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s")))
    share = F.when(F.col("pages") > 1, 1 - F.col("s") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
    return sums.select(*branch, "pages", share.alias(value))


def judge_branches(parsed: DataFrame, threshold: float = 0.3, min_pages: int = 5, prior_pages: int = 20) -> DataFrame:
    """Per ``host``: ``dull`` paths, whose layout and texts hardly vary, and ``lively`` furniture regions, where both do.

    Pages with the same longest text and the same texts outside furniture regions count
    once. Branches on fewer than ``min_pages``
    distinct pages of a host are not judged. The name of a furniture region
    counts as much as ``prior_pages`` pages on which it is the same.
    """
    once = parsed.select("host", "page", F.explode("branches").alias("b")).select("host", "page", "b.*").distinct()
    both = _entropy(once, "text").join(_entropy(once, "tags").drop("pages"), ["host", "named", "path"])
    pages = F.col("pages")
    dull = ~F.col("named") & (F.greatest("text", "tags") < threshold)
    lively = F.col("named") & (F.least("text", "tags") * pages / (pages + prior_pages) >= threshold)
    return both.where((pages >= min_pages) & (dull | lively)).groupBy("host").agg(
        F.collect_set(F.when(dull, F.col("path"))).alias("dull"), F.collect_set(F.when(lively, F.col("path"))).alias("lively"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    White space inside a block becomes one space and blocks are joined by line
    feeds. A heading that all pages share stays if the text below it does. A null or
    empty page has an empty text, repeated rows get a row each, and pages without a host
    are treated as one site.
    """
    parsed = freeze(_parse(pages))
    judged = small_side(judge_branches(parsed))
    among = lambda paths, path: F.coalesce(F.array_contains(paths, path), F.lit(False))
    main = lambda b: b["region"].isNull() & ~among("dull", b["path"])

    def heads_main(block: Column, at: Column) -> Column:
        """Whether a block is a heading right before main text of the same section."""
        below = F.get("blocks", at + 1)
        section = F.regexp_extract(block["path"], r"^(.*/)h[1-6](\.[^/]*)?$", 1)
        return block["region"].isNull() & (section != "") & F.coalesce(main(below) & below["path"].startswith(section), F.lit(False))
    kept = F.filter("blocks", lambda b, at: main(b) | heads_main(b, at))
    misnamed = F.filter("blocks", lambda b: ~among("dull", b["path"]) & among("lively", b["region"]))
    rows = (parsed.join(judged, "host", "left").withColumn("kept", kept)
            .withColumn("kept", F.when(F.size("kept") > 0, F.col("kept")).otherwise(misnamed))
            .select("page_id", "url", F.array_join("kept.text", "\n").alias("text")))
    return rows.withColumn("n_chars", F.length("text").cast("long"))
