"""Main text of a web page by the distribution of text over its lines.

Markup is stripped to one line for each block element with text. A line weighs its characters outside
links; markup only changes weights. Page furniture (menus, adverts, comments and so on) weighs nothing, and
where a page marks its article, neither does what is outside, while links inside count. The weights
are summed over a sliding window of lines. Main text starts where the sums surge and ends where they
dive, and everything between is kept but the furniture.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

WINDOW = 3
#: A window holds no main text up to this share of the page's highest window sum, or up to so many
#: characters if that is less: one long block must not hide the shorter paragraphs.
FLOOR = 0.05
FLOOR_CHARS = 15

#: Elements whose content is no text of the page.
HIDDEN = "noscript|template|select|iframe|object|svg|canvas"
#: The same, and without an end they reach to the end of the page.
RAW = "script|style|textarea|title"
#: Elements of page furniture.
FURNITURE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button"}
#: Elements with text of their own, which no class name makes furniture.
PROSE = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption td th caption article main body html".split())
#: First words of class names, ids and roles of page furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|global|top|bottom|left|right|user|reader)[-_]?)?"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|navbar|nav|navigation|menu|footer|masthead|header|"
    r"breadcrumbs?|comments?|disqus|respond|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|"
    r"subscri\w+|signup|login|related|recommended|share|sharing|social|pagination|pager|toolbar|complementary|"
    r"contentinfo|search)(?=$|[\s_-])", re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that never end a line.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?:{RAW}|{HIDDEN})\b[^>]*/>|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<({HIDDEN})\b[^>]*>.*?</\2\s*>|<[!?][^>]*>|"""
    r"""<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.I | re.S)


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    if name in PROSE or "=" not in attributes:
        return False
    return any(FURNITURE_NAMES.search(" ".join(filter(None, m.groups()))) for m in NAMED.finditer(attributes)) \
        and not (in_article and name == "header")


def lines_of(page: str) -> Iterator[tuple[str, int, str | None]]:
    """(text, characters outside links, container) of every line with text that is not furniture, and an
    empty text for each stretch of furniture. The container is ``article``, ``main`` or none."""
    tags = [(m.start(), m.end(), m[3], (m[4] or "").lower(), m[5] or "") for m in TOKEN.finditer(page)]
    parts: list[str] = []
    linked = at = skip_to = links = 0
    depth = {"article": 0, "main": 0}
    never_closed: set[str] = set()

    def line() -> tuple[str, int, str | None]:
        text = " ".join("".join(parts).split())
        return text, max(0, len(text) - linked), next((k for k in depth if depth[k] > 0), None)

    for i, (start, end, closing, name, attributes) in enumerate(tags):
        if i < skip_to:
            continue
        if start > at:
            text = unescape(page[at:start])
            parts.append(text)
            linked += len(text) if links > 0 else 0
        at = end
        if not name:
            continue
        if name == "a":
            links = 0 if closing else 1
        elif name == "br":
            parts.append(" ")
        elif name not in INLINE:
            if any(parts) and (found := line())[0]:
                yield found
            parts, linked = [], 0
        if name in depth and not (not closing and is_furniture("", attributes, False)):
            depth[name] = max(0, depth[name] + (-1 if closing else 1))
        elif not closing and name not in VOID and name not in never_closed and is_furniture(
                name, attributes, depth["article"] > 0):
            open_now = 0
            for j in range(i, len(tags)):
                if tags[j][3] == name:
                    open_now += -1 if tags[j][2] else 1
                    if not open_now:
                        break
            else:
                if name != "footer":  # an element that never ends must not swallow the article
                    never_closed.add(name)
                    continue
                j = len(tags) - 1
                at = len(page)
            skip_to, at = j + 1, max(at, tags[j][1])
            links = 0
            yield "", 0, None
    parts.append(unescape(page[at:]))
    yield line()


def main_text(page: str | None) -> str:
    """Main text of a page, its blocks separated by an empty line; empty if there is none."""
    lines = list(lines_of(page or ""))
    container = next((c for c in ("article", "main") if any(x[2] == c and x[1] for x in lines)), None)
    weights = np.array([len(t) * (c == container) if container else w for t, w, c in lines], float)
    sums = np.convolve(weights, np.ones(WINDOW))
    if not sums.any():
        return ""
    dense = np.concatenate([[False], sums > min(FLOOR * sums.max(), FLOOR_CHARS), [False]])
    surges, dives = np.flatnonzero(dense[1:] & ~dense[:-1]), np.flatnonzero(~dense[1:] & dense[:-1])
    kept: list[str] = []
    for surge, dive in zip(surges, dives):
        # Window k holds the lines k - WINDOW + 1 to k; the text starts and ends with lines that have weight.
        heavy = np.flatnonzero(weights[max(0, surge - WINDOW + 1) : dive]) + max(0, surge - WINDOW + 1)
        if not len(heavy):
            continue
        kept += [text for text, _, c in lines[heavy[0] : heavy[-1] + 1] if text]
        weights[: heavy[-1] + 1] = 0
    return "\n\n".join(kept)


def extract(html: Column | str) -> Column:
    """Main text of a column of pages; empty for a null."""
    return F.arrow_udf(lambda pages: pa.array((main_text(p.as_py()) for p in pages), pa.string()), "string")(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))
