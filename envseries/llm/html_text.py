"""The main text of web pages, by a style tree of each site.

Pages of one host share their layout. Their element trees are merged: each branch, named by
its elements and classes, gathers how often each content occurs in it over all pages of the
host. Branches whose content hardly varies (notices, teasers, share bars) have low entropy and
are of low importance; so are elements whose kind or whole class name says that they hold no text of
the page. The text of a page is its article without such branches and elements, or the
rest of the page if it has no article. Headings that many articles share stay.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm.storage import prepare_workers, stored

FEW_BITS = 0.5
MIN_PAGES = 20
SPREAD = 64
TAG = re.compile(r"<!--(?:.*?-->|.*)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+|[\"'])*+)>", re.S)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "annotation", "canvas", "object"}
HEADING = re.compile(r"/h[1-6](\.[^/]*)?$")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "math", "mfrac", "mi", "mn", "mo", "mrow", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "semantics"}
CLOSED_BY_THEMSELVES = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "thead", "tbody"}
NO_TEXT = {"nav", "footer", "aside", "form", "head", "menu", "dialog", "button", "select"}
NO_TEXT_CLASSES = {"ad", "ads", "advert", "advertisement", "banner", "sponsored", "sponsor", "promo", "cookie", "cookies",
                   "consent", "notice", "notices", "gdpr", "popup", "modal", "newsletter", "subscribe", "comment",
                   "comments", "disqus", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs",
                   "footer", "share", "social", "related", "search", "contentinfo", "complementary", "alert", "login"}
PAGE_HEADER = {"header", "masthead"}
# These may stand next to the words above in a class name. With any other word the name says something else: "no-sidebar".
LAYOUT_WORDS = {"area", "bar", "block", "body", "bottom", "box", "container", "inner", "items", "left", "links", "list", "module",
                "outer", "page", "posts", "primary", "right", "secondary", "section", "site", "skip", "top", "widget", "wrap", "wrapper"}


def _names(attributes: str) -> list[str]:
    return [name for found in CLASS.findall(attributes) for name in "".join(found).lower().split()]


def _says(labels: list[str], words: set[str]) -> bool:
    """Whether a whole class name, id or role consists of some of the words, layout aside."""
    return any(parts & words and parts <= words | LAYOUT_WORDS for parts in (set(re.split(r"[-_]+", label)) for label in labels))


def blocks(page: str | None) -> list[tuple[str, str, bool]]:
    """The text blocks of a page, in order: the branch each is in, its text, and whether it is in an article.

    Elements that hold no text of the page by their kind or class are left out, unless the main element or the page's
    longest article is in them. Shorter articles in them are comments or teasers.
    """
    page = page or ""
    found: list[tuple[str, str, bool, tuple[int, ...], int]] = []
    outside: list[tuple] = []
    stack: list[str] = []
    names: list[str] = []
    parts: list[str] = []
    at, hidden, article = 0, 0, 0
    # The element that hides the current place; those around the current article that would hide it; and that article.
    hider, within, number = 0, (), 0

    def close_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append(("/".join(names), text, bool(article), within, number))
            parts.clear()

    def leave(depth: int) -> None:
        nonlocal hidden, article, hider, within, number
        del stack[depth:], names[depth:]
        while outside and outside[-1][0] > depth:
            _, hidden, article, hider, within, number = outside.pop()
        hidden = hidden if hidden <= depth else 0
        article = article if article <= depth else 0

    while tag := TAG.search(page, at):
        if not hidden and tag.start() > at:
            parts.append(page[at:tag.start()])
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name or name in INLINE and name not in stack and (closing or not tag[3]):
            continue
        if name in VOID:
            if not hidden and name in ("br", "hr"):
                parts.append(" ")
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if closing:
            if name in stack:
                if name not in INLINE:
                    close_block()
                leave(len(stack) - 1 - stack[::-1].index(name))
            continue
        labels = _names(tag[3]) if tag[3] else []
        low = name in NO_TEXT or _says(labels, NO_TEXT_CLASSES) or not article and (name in PAGE_HEADER or _says(labels, PAGE_HEADER))
        # Within an open inline element, others of its name are kept too, so that each closing tag ends its own.
        if name in INLINE and not low and name not in stack or tag[3].endswith("/"):
            continue
        if name not in INLINE:
            close_block()
            if stack and (stack[-1] == "p" or stack[-1] == name and name in CLOSED_BY_THEMSELVES):
                leave(len(stack) - 1)
        stack.append(name)
        names.append(".".join([name, *labels[:1]]))
        if low and not hidden and name not in ("html", "body"):
            hidden, hider = len(stack), at
        if name in ("article", "main") or "main" in labels:
            if hidden:
                outside.append((len(stack), hidden, article, hider, within, number))
                if name != "main":
                    within, number = (*within, hider), at
                hidden, article = 0, len(stack)
            article = article or len(stack)
    if not hidden:
        parts.append(page[at:])
    close_block()
    return _without_side_articles(found)


def _without_side_articles(found: list[tuple[str, str, bool, tuple[int, ...], int]]) -> list[tuple[str, str, bool]]:
    """The blocks outside hidden elements, and those in the hidden elements around the longest article."""
    plain = [block for block in found if not block[3]]
    if len(plain) < len(found):
        shown = [block for block in plain if block[2]] or plain
        sizes = {((), 0): sum(len(text) for _, text, *_ in shown)}
        for _, text, _, within, number in found:
            if within:
                sizes[within, number] = sizes.get((within, number), 0) + len(text)
        longest = max(sizes, key=sizes.get)[0]
        found = [block for block in found if block[3] == longest[:len(block[3])]]
    return [block[:3] for block in found]


def _branch(name: str) -> int:
    return xxhash.xxh64_intdigest(name.encode()) - (1 << 63)


def _contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of each content of each branch, summed over a batch."""
    for batch in batches:
        rows = [(host, _branch(branch), xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63))
                for host, page in zip(batch["host"], batch["html"]) for branch, text in {b[:2] for b in blocks(page)}]
        frame = pd.DataFrame(rows, columns=["host", "branch", "content"])
        yield frame.groupby(["host", "branch", "content"], dropna=False).size().rename("n").reset_index()


def unimportant_branches(pages: DataFrame, few_bits: float = FEW_BITS, min_pages: int = MIN_PAGES) -> DataFrame:
    """For every ``host``, the hashes of branches of low importance as one array ``low``.

    Importance is the entropy of a branch's contents in bits. It does not grow with the number of pages that repeat
    the same few contents. Branches with less than ``few_bits`` go, if another branch of the host varies at least twice as
    much, as a site may hold many copies of one page. A branch on fewer than ``min_pages`` pages tells too little.
    """
    contents = pages.mapInPandas(_contents, "host string, branch long, content long, n long")
    tree = contents.groupBy("host", "branch", "content").agg(F.sum("n").alias("n")).groupBy("host", "branch").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("bits"))
    entropy = F.log2("pages") - F.col("bits") / F.col("pages")
    tree = stored(tree.where(F.col("pages") >= min_pages).select("host", "branch", entropy.alias("importance")))
    most = tree.groupBy("host").agg(F.max("importance").alias("most"))
    return tree.join(most, "host").where((F.col("importance") < few_bits) & (2 * F.col("importance") < F.col("most"))).groupBy(
        "host").agg(F.collect_set("branch").alias("low"))


def main_text(page: str | None, low: set[int]) -> str:
    """The blocks of a page's article, or of the whole page if it has none, that are not in unimportant branches."""
    found = blocks(page)
    found = [block for block in found if block[2]] or found
    return "\n".join(text for branch, text, in_article in found
                     if not low or in_article and HEADING.search(branch) or _branch(branch) not in low)


def page_texts(pages: DataFrame) -> DataFrame:
    """Columns ``page_id``, ``url`` and ``text``. Null pages have an empty text; pages without a host share one tree."""
    prepare_workers(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    @F.pandas_udf("string")
    def text(rows: pd.Series, low: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, set() if branches is None else set(np.asarray(branches).tolist()))
                          for page, branches in zip(rows, low)], dtype=object)
    # Each host's list is small: copies of it let the pages of a large host be spread.
    low = stored(unimportant_branches(pages.select("host", "html"))).withColumn("spot", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = pages.withColumn("spot", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int"))
    return spread.join(low, ["host", "spot"], "left").select("page_id", "url", text("html", "low").alias("text"))


def document_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    found = page_texts(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
