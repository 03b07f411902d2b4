"""Main-text extraction that learns where each host keeps its articles.

Every page scores its containers by the share of its own text that they hold, and votes for the
innermost one that holds all of it, named by a path of tags and classes with numbers generalised.
The host's winning path is then extracted from all its pages, so a side column that nothing marks
as such is left out where the other pages have none. A page on which the winner holds clearly less
than is usual for the host has another layout and uses its own container.

``header`` elements count as boilerplate with all they hold, headlines included.
"""

from __future__ import annotations

import html
import re
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import shared_dir

_TAG = re.compile(
    r"""<(?:!--(?:.*?-->|.*)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?|[!?/][^>]*>?)""", re.S
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is text of another kind, never markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "ul", "ol", "dl", "center"}
# Elements that never hold main text.
_NEVER = {"nav", "footer", "menu", "dialog", "button", "select", "svg", "math", "object"}
# Elements that seldom do: some sites wrap a complete page in a form.
_APART = _NEVER | {"head", "header", "aside", "form"}
# Elements that end a block of text; others are inline and add nothing, not even a space.
_BLOCKS = _CONTAINERS | _APART | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "figure", "figcaption", "hr",
    "th", "thead", "tfoot", "caption", "address", "fieldset", "details", "summary",
}
_HEADLINES = {"h1", "h2"}  # text of the page even where they are links
_TITLES = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words of a class, id or role that mark menus, adverts, notices and reader comments.
_APART_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disclaimer", "discussion", "footer", "header", "links", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "replies", "respond",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
_REPLIES = {"comment", "comments", "discussion", "replies", "respond"}  # often longer than the article
_NEGATIONS = {"has", "with", "no", "without", "hide"}
_FEW_HOSTS = 100_000  # up to so many winning paths are copied to every task
_KEPT = {"html", "body", "main", "article"} | _TITLES  # never apart because of a class
_DEEPEST = 200  # containers nested deeper count as part of the one around them
_CLEARLY_LESS = 0.5  # of the share of a page's text that the winning path usually holds


class Block(NamedTuple):
    """A paragraph's text, the path of its containers and how much of it is link text.

    ``marks`` are the tags and names around it that usually stand for boilerplate.
    """

    path: str
    text: str
    linked: int
    marks: frozenset[str] = frozenset()


def _words(name: str) -> list[str]:
    return re.split(r"[-_\d]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())


def _marks(tag: str, names: list[str]) -> set[str]:
    found = {tag} if tag in _APART else set()
    for name in names if tag not in _KEPT else ():
        words = _words(name)
        telling = {0, len(words) - 1} | {i for i, word in enumerate(words) if word in _REPLIES}
        if words[0] not in _NEGATIONS and any(words[i] in _APART_WORDS and words[i - 1] not in _NEGATIONS for i in telling):
            found.add("." + name)
    return found


def read_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, without those in elements that never hold main text."""
    page = page or ""
    blocks: list[Block] = []
    stack: list[tuple[str, str, frozenset[str]]] = []  # tag, path, marks
    parts: list[str] = []
    linked, in_link, in_headline, at = 0, False, False, 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                _, path, marks = stack[-1] if stack else ("", "", frozenset())
                blocks.append(Block(path, text, min(linked, len(text)), marks))
            parts.clear()
        linked = 0

    while at < len(page):
        tag = _TAG.search(page, at)
        stop = tag.start() if tag else len(page)
        if stop > at and not (stack and stack[-1][2] & _NEVER):
            text = page[at:stop]
            if "&" in text:
                text = html.unescape(text)
            parts.append(text)
            if in_link and not in_headline:
                linked += len(text)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:  # comment or declaration
            continue
        name = tag[2].lower()
        if name == "a":
            in_link = not tag[1]
        if name in _BLOCKS:
            in_headline = name in _HEADLINES and not tag[1]
        if name == "br":
            parts.append(" ")
        if name in _BLOCKS:
            flush()
        if tag[1]:
            if any(name == entry[0] for entry in stack):
                flush()
                while stack.pop()[0] != name:
                    pass
            continue
        if name in _RAW:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _BLOCKS and stack and stack[-1][0] == "p":
            stack.pop()  # a new block ends an open paragraph
        found = [m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(tag[3])] if tag[3] else []
        names = [word for value in found for word in value.split()]
        around = stack[-1][2] if stack else frozenset()
        apart = around | _marks(name, names)
        if (name in _CONTAINERS or apart) and not tag[3].endswith("/") and name not in ("br", "hr", "img", "input", "meta", "link"):
            if apart != around:
                flush()
            path = stack[-1][1] if stack else ""
            if len(stack) < _DEEPEST:
                label = ".".join([name, *sorted({re.sub(r"\d+|/", "#", word.lower()) for word in names})])
                path = f"{path}/{label}" if path else label
            stack.append((name, path, apart))
    flush()
    return blocks


def _inside(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def own_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that are not boilerplate.

    A mark does not count on a page where most of the unlinked text bears it; marks of reader
    comments count unless there is no other text.
    """
    sizes: dict[str, int] = {}
    for block in blocks:
        for mark in block.marks:
            sizes[mark] = sizes.get(mark, 0) + len(block.text) - block.linked
    whole = sum(len(b.text) - b.linked for b in blocks)
    void = {
        mark for mark, size in sizes.items()
        if 2 * size > whole and (size == whole or _REPLIES.isdisjoint(_words(mark[1:])))
    }
    return [b for b in blocks if b.marks <= void]


def _unlinked(blocks: list[Block]) -> list[Block]:
    return [b for b in blocks if 2 * b.linked < len(b.text)]


def container_scores(blocks: list[Block]) -> dict[str, float]:
    """The share of the page's text, boilerplate and links aside, in each container with over half of it.

    Such containers lie inside each other; they are listed from the outermost to the innermost.
    """
    sizes: dict[str, int] = {}
    for block in _unlinked(own_blocks(blocks)):
        sizes[block.path] = sizes.get(block.path, 0) + len(block.text)
    held: dict[str, int] = {}
    for path, size in sizes.items():
        for container in accumulate(path.split("/"), "{}/{}".format) if path else ():
            held[container] = held.get(container, 0) + size
    whole = sum(sizes.values())
    return {c: held[c] / whole for c in sorted(held, key=len) if 2 * held[c] > whole}


def main_container(blocks: list[Block]) -> str | None:
    """The innermost container with all text of the page that is neither boilerplate nor links."""
    return max((c for c, share in container_scores(blocks).items() if share == 1), key=len, default=None)


def main_text(page: str | None, container: str | None, usual: float = 1.0) -> str:
    """The text inside ``container`` and directly around it, such as a headline above the body.

    Other containers beside it are left out. The page's own main container takes its place if
    ``container`` holds clearly less of the page's text than the ``usual`` share; marked text
    outside ``container`` does not count.
    """
    blocks = read_blocks(page)
    own = own_blocks(blocks)
    inside = [b for b in own if container and _inside(b.path, container)]
    held = sum(len(b.text) for b in _unlinked(inside))
    beside = sum(len(b.text) for b in _unlinked(own) if not b.marks and not _inside(b.path, container or ""))
    if not inside or held < _CLEARLY_LESS * usual * (held + beside):
        container = main_container(blocks)
        return " ".join(b.text for b in own if not container or _inside(b.path, container))
    return " ".join(b.text for b in own if not b.path or _inside(b.path, container) or _inside(container, b.path))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text, container)``: the main text of every page and its host's winning path.

    Null and empty pages give an empty text. Pages without a readable host vote together. Of paths
    with equally many votes the one that holds more of the pages' text wins, then the last by name.
    Repeated rows are kept and vote each; other columns are ignored.
    """
    shared_dir(pages.sparkSession)

    @F.pandas_udf("array<struct<container: string, share: double, vote: boolean>>")
    def score(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            scores = container_scores(read_blocks(text))
            best = max((c for c in scores if scores[c] == 1), key=len, default=None)
            found.append([{"container": c, "share": share, "vote": c == best} for c, share in scores.items()])
        return pd.Series(found, dtype=object)

    @F.pandas_udf("string")
    def extract(texts: pd.Series, containers: pd.Series, usual: pd.Series) -> pd.Series:
        return pd.Series([main_text(*page) for page in zip(texts, containers, usual)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.col(html_col).alias("_html"), host.alias("_host"))
    scores = rows.select("_host", F.explode(score("_html")).alias("s")).groupBy("_host", "s.container").agg(
        F.count_if("s.vote").alias("votes"), F.avg("s.share").alias("usual")
    )
    best = F.max(F.struct("votes", "usual", "container"))
    winners = scores.groupBy("_host").agg(best.alias("w")).select("_host", "w.container", "w.usual")
    winners = winners.checkpoint()
    if winners.count() <= _FEW_HOSTS:
        winners = F.broadcast(winners)  # the pages then stay where they were read
    return rows.join(winners, "_host", "left").select(
        F.col("_id").alias(id_col), F.col("_url").alias(url_col), extract("_html", "container", "usual").alias("text"), "container"
    )
