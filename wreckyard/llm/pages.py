"""The main text of web pages by the distribution of text over their lines.

Markup is stripped into one line for each block of the page. The lengths of the lines'
text are summed over a sliding window: where the sum surges, the main text begins, and
where it dives to nothing, the text ends. Menus, notices, forms and the like are left out,
and links count as empty lines. A page that marks its article keeps all blocks from the
first to the last running text of the article, and nothing outside it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard.llm.texts import map_texts

#: Lines summed by the window, and the characters that begin a text.
WINDOW_LINES = 3
SURGE_CHARS = 80

#: The end of a sentence, with closing quotes and brackets.
SENTENCE = re.compile(r"""[.!?\u2026\u3002\uff01\uff1f]["'\u201d\u2019\u00bb)\]]*$""")

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)""", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
#: Elements whose text is never part of an article.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "noscript", "template", "button", "select", "svg", "object", "canvas", "audio", "video"}
#: Words in a class, id or role that hint at the same for any other element.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "promoted", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Those of them that name texts by readers, which are left out however long they are.
READER_WORDS = {"comment", "comments", "disqus", "replies", "reply"}
#: Elements that stand within a line.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr",
}
#: Inline elements whose edges still part words.
SPACING = {"br", "td", "th"}


class Line(NamedTuple):
    text: str
    #: Characters outside links; those of a main heading count even if it is a link.
    plain: int
    in_article: bool
    heading: bool


class Hint:
    """An element whose names hint that it is no main text.

    It is left out if it has no running text. If a name says nothing else, such as "sidebar"
    but not "has-sidebar", it is left out unless most of the page's running text is in it.
    """

    def __init__(self, name: str, level: int, plainly: bool, parent: int | None):
        self.name, self.level, self.plainly, self.parent = name, level, plainly, parent
        self.running = 0


def hint_words(attributes: str) -> tuple[set[str], bool]:
    """The telling words in an element's class, id and role, and whether they are all of a name."""
    found: set[str] = set()
    plainly = False
    for match in NAMED.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            if words and words <= ASIDE_WORDS:
                found, plainly = words | (found if plainly else set()), True
            elif not plainly:
                found |= words & ASIDE_WORDS
    return found, plainly


def without_hinted(lines: list[Line], within: list[int | None], hints: list[Hint]) -> list[Line]:
    """The lines except those of hinted elements to leave out; ``within`` has each line's innermost."""
    total = 0
    for line, at in zip(lines, within, strict=True):
        running = line.plain if line.plain >= SURGE_CHARS else 0
        total += running
        if at is not None:
            hints[at].running += running
    for hint in reversed(hints):
        if hint.parent is not None:
            hints[hint.parent].running += hint.running
    kept: list[bool] = []
    for hint in hints:
        kept.append((hint.parent is None or kept[hint.parent]) and hint.running > (total / 2 if hint.plainly else 0))
    return [line for line, at in zip(lines, within, strict=True) if at is None or kept[at]]


def page_lines(html: str) -> list[Line]:
    """The lines that may be main text."""
    lines: list[Line] = []
    within: list[int | None] = []
    hints: list[Hint] = []
    opened: Counter[str] = Counter()
    open_hints: dict[str, list[int]] = defaultdict(list)
    hinted: int | None = None
    pieces: list[str] = []
    skipped: str | None = None
    depth = link = articles = plain = at = 0
    heading = False

    def end_line() -> None:
        nonlocal plain
        if text := " ".join(unescape("".join(pieces)).split()):
            lines.append(Line(text, plain, articles > 0, heading))
            within.append(hinted)
        pieces.clear()
        plain = 0

    def add(text: str) -> None:
        nonlocal plain
        if text and skipped is None:
            pieces.append(text)
            plain += 0 if link and not heading else len(text.strip())

    while match := TAG.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        opening = not match[1]
        if opening and name in RAW:
            closing = re.compile(rf"</{re.escape(name)}[\s/>]", re.IGNORECASE).search(html, at)
            at = closing.start() if closing else len(html)
            continue
        words, plainly = hint_words(match[3]) if opening and match[3] else (set(), False)
        readers = plainly and bool(words & READER_WORDS)
        if skipped is not None:
            if opening and name in ARTICLE and not readers and not skipped.startswith("!"):
                skipped = None
            else:
                if name == skipped.lstrip("!"):
                    depth += 1 if opening else -1
                    if not depth:
                        skipped = None
                continue
        if name not in INLINE:
            end_line()
            heading = opening and name == "h1"
        elif name in SPACING:
            add(" ")
        if name in ARTICLE:
            if opening and readers:
                skipped, depth = f"!{name}", 1
            else:
                articles = max(0, articles + (1 if opening else -1))
        elif opening and name not in VOID and name not in ("html", "body") and (name in ASIDE or readers or plainly and name in INLINE):
            skipped, depth = ("!" if readers else "") + name, 1
        elif name == "a":
            link = int(opening)
        elif opening and name not in VOID:
            opened[name] += 1
            if words and name not in INLINE and name not in ("html", "body"):
                hints.append(Hint(name, opened[name], plainly, hinted))
                hinted = len(hints) - 1
                open_hints[name].append(hinted)
        elif opened[name]:
            opened[name] -= 1
            if open_hints[name] and hints[open_hints[name][-1]].level > opened[name]:
                ended = open_hints[name][-1]
                while hinted is not None and hinted >= ended:
                    open_hints[hints[hinted].name].pop()
                    hinted = hints[hinted].parent
    add(html[at:])
    end_line()
    return without_hinted(lines, within, hints)


def article_span(lines: list[Line]) -> tuple[int, int]:
    """First line of an article's text and the line after its last.

    Running text is where the sum over a window surges; headings and sentences count however
    short they are. Before the first and after the last of it, the text goes on until the sum
    dives to nothing. So only link lists and notices at the edges are left out, never a block within.
    """
    lengths = [line.plain for line in lines]
    surge = min(SURGE_CHARS, max([1, *lengths]))
    sums = [sum(lengths[i : i + WINDOW_LINES]) for i in range(len(lengths))]
    running = [i for i, line in enumerate(lines) if line.plain and (sums[i] >= surge or line.heading or SENTENCE.search(line.text))]
    if not running:
        return 0, 0
    first, last = running[0], running[-1] + 1
    while first and any(lengths[max(0, first - WINDOW_LINES) : first]):
        first -= 1
    while last < len(lines) and any(lengths[last : last + WINDOW_LINES]):
        last += 1
    return first, last


def main_text(html: str | None) -> str:
    """The main text's blocks, parted by empty lines; empty if the page has none."""
    lines = page_lines(html or "")
    if any(line.in_article for line in lines):
        lines = [line for line in lines if line.in_article]
        first, last = article_span(lines)
        return "\n\n".join(line.text for line in lines[first:last])
    lengths = [line.plain for line in lines]
    surge = min(SURGE_CHARS, max([1, *lengths]))
    kept: list[str] = []
    inside = False
    for i, line in enumerate(lines):
        ahead = sum(lengths[i : i + WINDOW_LINES])
        inside = ahead > 0 if inside else lengths[i] > 0 and ahead >= surge
        if inside:
            kept.append(line.text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``text``, the main text of the whole ``html``, to the columns ``keep``.

    Null, empty and text-free pages give an empty text; unclosed tags, comments and
    quotes end with the page.
    """
    return map_texts(pages, keep, "html", lambda: lambda htmls: [list(map(main_text, htmls))], "text string")


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    pages = spark.read.parquet(f"{path}/pages.parquet")
    return extract_text(pages, ["page_id", "url"]).withColumn("n_chars", F.char_length("text").cast("long"))
