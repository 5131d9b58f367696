"""Main text of web pages.

A page is cut into blocks at its block-level tags. What stands in menus, page
headers, footers, sidebars, adverts, notices, forms or reader comments, by tag,
role or class, is left out at once. The other blocks are judged in two passes.
The first decides clear cases: blocks with mostly links go, and long blocks
with the stop words that running text has stay. The second gives every block
left open, such as a heading or a one-word paragraph, the label of the nearest
decided block in the same article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from frostline.llm.batches import map_texts

#: Frequent words of running text in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from he in is it not of on or that the this to was which with
    auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu
    au ce dans du elle est et il la le les ne pas pour que qui sur un une
    con de del el en las lo los no para por se su y
    """.split()
)
#: Tags that begin and end a block of text.
BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul
    """.split()
)
#: Tags without an end tag.
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags whose content is never read as text.
RAW_TAGS = frozenset("script style textarea title".split())
#: Tags whose content is not part of an article.
OUTSIDE_TAGS = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object select svg template".split()
)
#: Words in a class, id or role that mark such content.
OUTSIDE_WORDS = frozenset(
    """
    ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split()
)
#: The open element that a start tag ends, unless one of the second place is open within it.
ENDED_BY_START = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<(!--|[!?/])""")
MARKS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
MARK_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|display\s*:\s*none""", re.I)
WORD = re.compile(r"\w+")

LONG_CHARS = 70
STOP_DENSITY = 0.1
LINK_DENSITY = 0.5


@dataclass
class Block:
    """A block of text: which article it stands in (0: none), whether it is a list item, and its share of link text."""

    text: str
    article: int
    listed: bool
    linked: float

    def clear_label(self) -> bool | None:
        """Whether the block is main text, as far as it shows by itself."""
        if self.linked > LINK_DENSITY and (self.listed or not self.article):
            return False
        if "©" in self.text and not self.article:
            return False
        if len(self.text) < LONG_CHARS:
            return None
        words = WORD.findall(self.text.lower())
        running = sum(map(STOP_WORDS.__contains__, words)) >= STOP_DENSITY * len(words)
        return True if running else None if self.article else False


def stands_outside(tag: str, attributes: str, article: int) -> bool:
    """Whether an element holds something else than the article, by its tag and marks."""
    if tag in OUTSIDE_TAGS or (tag == "header" and not article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    words = [w.lower() for found in MARKS.findall(attributes) for w in MARK_WORD.findall(found)]
    if tag == "article":
        return "comment" in words
    for before, word in zip(["", *words], words):
        if word in OUTSIDE_WORDS and before not in ("has", "no", "with", "without"):
            return True
    return HIDDEN.search(attributes) is not None


def page_blocks(html: str) -> Iterator[Block]:
    """Blocks of text outside menus, adverts and the like, in page order."""
    open_tags: list[tuple[str, bool, int]] = []  # tag, whether it stands outside, number of its article
    open_count: Counter[str] = Counter()
    parts: list[str] = []
    links: list[str] = []
    articles, in_link, at = 0, False, 0
    outside, article = False, 0
    last_end = html.rfind(">") + 1  # no tag begins a search that could only fail

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        """End the innermost open element of these tags and all in it."""
        nonlocal outside, article
        if not any(open_count[tag] for tag in tags):
            return
        for k in range(len(open_tags) - 1, -1, -1):
            tag = open_tags[k][0]
            if tag in within:
                return
            if tag in tags:
                open_count.subtract(tag for tag, _, _ in open_tags[k:])
                del open_tags[k:]
                _, outside, article = open_tags[-1] if open_tags else ("", False, 0)
                return

    def block() -> Iterator[Block]:
        text = " ".join(unescape("".join(parts)).split())
        if text and not outside:
            linked = len(" ".join(unescape(" ".join(links)).split())) / len(text)
            yield Block(text, article, any(tag == "li" for tag, _, _ in open_tags[-3:]), linked)
        parts.clear()
        links.clear()

    def read(text: str) -> None:
        if text and not outside:
            parts.append(text)
            if in_link:
                links.append(text)

    while found := TAG.search(html, at, max(at, last_end)):
        read(html[at : found.start()])
        at = found.end()
        if found[4]:  # a comment or declaration
            end = html.find("-->" if found[4] == "!--" else ">", found.start() + 2)
            at = len(html) if end < 0 else end + (3 if found[4] == "!--" else 1)
            continue
        ends, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in BLOCK_TAGS:
            yield from block()
            if open_tags and open_tags[-1][0] == "p":
                close({"p"})
            in_link = False
        elif tag == "br":
            read(" ")
        elif tag == "a":
            in_link = not ends
        if ends:
            close({tag})
        elif tag in RAW_TAGS:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in EMPTY_TAGS and (tag in BLOCK_TAGS or tag in OUTSIDE_TAGS):
            close(*ENDED_BY_START.get(tag, (set(),)))
            aside = outside or stands_outside(tag, attributes, article)
            if tag in ("article", "main") and not aside:
                articles += 1
                article = articles
            outside = aside
            open_tags.append((tag, outside, article))
            open_count[tag] += 1
    read(html[at:].partition("<!--")[0])
    yield from block()


def main_text(html: str | None) -> str:
    """The page's article, one line for each block; empty if there is none."""
    blocks = list(page_blocks(html or ""))
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    labels = [b.clear_label() for b in blocks]

    def nearest(order: range) -> list[tuple[int, bool] | None]:
        """The last decided block of the same article before each one, in the given order."""
        found: list[tuple[int, bool] | None] = [None] * len(blocks)
        last, article = None, -1
        for k in order:
            if blocks[k].article != article:
                last, article = None, blocks[k].article
            if labels[k] is not None:
                last = (k, labels[k])
            found[k] = last
        return found

    kept = []
    for k, before, after in zip(
        range(len(blocks)), nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    ):
        decided = [x for x in (before, after) if x]
        # of two that are as near, one that is main text counts; with none at all the block speaks for itself
        label = min(decided, key=lambda x: (abs(x[0] - k), not x[1]))[1] if decided else True
        if label:
            kept.append(blocks[k].text)
    return "\n".join(kept)


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Rows (id, url, text, n_chars), one for each row of ``pages``.

    ``text`` is the article of the whole page, with character references
    decoded, white space within a block as one space and one line for each
    block. A null or empty page, and one without an article, has an empty text.
    Null and repeated ids are kept as they are.
    """

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        sizes = pa.array(map(len, texts), pa.int64())
        columns = [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), sizes]
        return pa.RecordBatch.from_arrays(columns, [id_column, url_column, "text", "n_chars"])

    kind = pages.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, `{url_column}` string, text string, n_chars long"
    return map_texts(pages, {"id": id_column, "url": url_column, "html": html_column}, "html", extract, schema)
