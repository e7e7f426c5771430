"""The main text of web pages, by the distribution of text over line blocks.

Markup is stripped into lines, one per block element. Lines of page furniture
(menus, headers, footers, sidebars, notices, adverts, forms, comments) are left out.
Of a page that marks its article or main element, all other lines inside it are the text.

Elsewhere a line that is mostly link text may be part of a menu or of the article, and
the lines around it decide. The lengths of lines of running text are summed over sliding
windows; a surge is where the sum rises from zero and a dive where it falls back to
zero. Link lines between a surge and its dive belong to the article, all others to menus.

Defined results: null and empty pages, and pages of furniture only, give the
empty text. Unclosed elements end with their parent or with the page. Pages are
handled one by one, so repeated rows give repeated results.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm.workers import map_arrow

#: Lines per window.
WINDOW = 3
#: Outside a marked article, a line with at least this share of its text in links is a link line.
LINKS = 0.7
#: Characters of a line of running text, at least.
RUNNING = 80

#: Elements without text of the page; those that may stand inside a sentence don't end the line around them.
SILENT = {"script", "style", "noscript", "template", "iframe", "svg", "canvas", "object", "select", "textarea", "button", "math"}
FURNITURE = {"head", "nav", "footer", "aside", "form", "menu", "dialog"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Outside an article, words in class, id or role that name page furniture; "no-sidebar" and the like describe the content instead.
FURNITURE_WORDS = re.compile(
    r"(?:^|[\s_-])(?<!no-)(?<!has-)(?<!with-)(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|topbar|"
    r"cookies?|consent|notice|alert|popup|modal|overlay|subscribe|newsletter|signup|login|share|sharing|social|related|recommended|"
    r"comments?|disqus|replies|contentinfo|complementary|search)(?:$|[\s_-])|(?:^|\s)(?:(?:site|page|main|global|top)[_-])?header(?:$|\s)",
    re.I,
)
#: Inside an article, whole class names that name furniture. Ids there are link targets of the text and say nothing, but for the readers' comments.
FURNITURE_CLASSES = {
    "ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "breadcrumb", "breadcrumbs", "sidebar", "newsletter", "subscribe", "signup",
    "share", "sharing", "social", "social-share", "related", "related-posts", "recommended", "comment", "comments", "comment-list", "replies", "popup", "modal", "cookie-notice",
}
COMMENTS = {"comments", "disqus_thread"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>",
    re.S | re.I,
)


def is_furniture(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element's name or its class, id and role mark it as page furniture."""
    if name in SILENT or name in FURNITURE or (name == "header" and not inside):
        return True
    if not attributes or name in ("html", "body"):
        return False
    named = [(kind.lower(), a or b or c) for kind, a, b, c in NAMED.findall(attributes)]
    if not inside:
        return bool(FURNITURE_WORDS.search(" ".join(value for _, value in named)))
    words = {(kind, word.lower()) for kind, value in named for word in value.split()}
    classes = {word for kind, word in words if kind == "class"}
    return bool(classes & FURNITURE_CLASSES) or (name not in HEADINGS and any(("id", word) in words for word in COMMENTS))


def lines_of(page: str) -> list[tuple[str, int, bool]]:
    """The page's lines that hold text, as (text, length that counts, is it a link line)."""
    lines: list[tuple[str, int, bool, bool]] = []
    open_tags: list[tuple[str, bool, bool]] = []  # name, is it furniture, is it in an article
    parts: list[str] = []
    linked = 0
    in_link = 0
    hidden: list[str] = []  # furniture that begins inside a line: the element and those of its name within it

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            off, inside = open_tags[-1][1:] if open_tags else (False, False)
            links = not off and not inside and linked >= LINKS * len(text)
            lines.append((text, 0 if off or links else len(text), links, inside))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            text = html.unescape(text)
            parts.append(text)
            if in_link:
                linked += len(" ".join(text.split()))

    at = 0
    for tag in TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if hidden and name == hidden[0]:
            hidden.pop() if tag[2] else hidden.append(name)
            continue
        if hidden and not (tag[2] and any(name == open_tag[0] for open_tag in open_tags)):
            continue  # an element left open ends with the one around it
        if name in INLINE or name in SILENT:
            inside = bool(open_tags) and open_tags[-1][2]
            if name == "br":
                parts.append(" ")
            elif name == "a":
                in_link = 0 if tag[2] else 1
            if not (tag[2] or hidden or name in VOID or tag[4].endswith("/")) and is_furniture(name, tag[4], inside):
                hidden.append(name)
            continue
        if name in VOID and name != "hr":
            continue
        hidden.clear()
        end_line()
        if tag[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if depth is not None:
                del open_tags[depth:]
            continue
        if open_tags and open_tags[-1][0] in SELF_CLOSING.get(name, ()):
            open_tags.pop()
        off, inside = open_tags[-1][1:] if open_tags else (False, False)
        off = off or is_furniture(name, tag[4], inside)
        open_tags.append((name, off, inside or (not off and name in ("article", "main"))))
    add(page[at:])
    end_line()
    marked = any(inside and counts for _, counts, _, inside in lines)
    return [(text, counts, links) if inside or not marked else (text, 0, False) for text, counts, links, inside in lines]


def stretches(lengths: list[int]) -> list[tuple[int, int]]:
    """Line ranges of running text: from each surge of its windowed length to the last such line before the dive."""
    running = [length if length >= RUNNING else 0 for length in lengths] + [0] * WINDOW
    found, surge = [], None
    for i in range(len(running)):
        total = sum(running[max(0, i - WINDOW + 1) : i + 1])
        if total and surge is None:
            surge = i
        elif not total and surge is not None:
            found.append((surge, i - WINDOW + 1))
            surge = None
    return found


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by line feeds; white space inside a block is one space."""
    lines = lines_of(page or "")
    in_text = {i for begin, end in stretches([counts for _, counts, _ in lines]) for i in range(begin, end)}
    return "\n".join(text for i, (text, counts, links) in enumerate(lines) if counts or (links and i in in_text))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text (main text, empty if none) and n_chars (its code points) of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return map_arrow(pages.select("page_id", "url", "html"), run, f"page_id {kinds['page_id']}, url string, text string, n_chars long")
