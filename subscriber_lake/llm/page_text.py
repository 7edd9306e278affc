"""Main text of web pages: blocks are judged by stop words, length and links, unclear ones by their neighbours."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm.text_batches import per_text

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this
to was we were which will with you
au aux avec ce ces dans des du elle en est et il je la le les leur mais ne nous par pas plus pour qui que sa se ses
son sur un une vous
aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht noch oder
sich sie sind so um und von vor war wie wird zu zum zur
al como con de del el ella era esta este fue ha hay las lo los más muy no nos o para pero por sin sobre su sus también
una uno y ya
""".split())
MIN_DENSITY = 0.2  # share of stop words that running text has at least
MIN_WORDS = 10  # shorter blocks are unclear
MAX_LINKS = 0.5  # share of letters inside links above which a block is a menu

BLOCKS = frozenset("""
address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot
th thead tr ul
""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style noscript template iframe object svg math canvas audio video".split())
ARTICLE = frozenset(["article", "main"])
BOILERPLATE = frozenset("nav aside footer form menu dialog button select textarea".split())
# Words in the class, id or role of elements that do not belong to the article.
BOILERPLATE_NAMES = frozenset("""
ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer
disqus footer login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies
share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
# Words that make such a name tell what an element has, not what it is ("content-with-sidebar", "comments-open").
DESCRIBING = frozenset("closed has no open with without".split())
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORD = re.compile(r"[^\W\d_]+")


class Region(NamedTuple):
    """What the elements around a text say about it."""

    hidden: bool = False
    boilerplate: bool = False
    article: bool = False


@dataclass
class Block:
    region: Region
    parts: list[str]
    linked: int = 0  # letters inside links

    def main(self) -> bool | None:
        """True for running text, False for boilerplate, None when unclear."""
        words = WORD.findall("".join(self.parts).lower())
        letters = sum(map(len, words))
        if self.region.boilerplate or self.linked > MAX_LINKS * letters:
            return False
        if len(words) >= MIN_WORDS and sum(w in STOP_WORDS for w in words) >= MIN_DENSITY * len(words):
            return True
        return None


def is_boilerplate(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element's kind or names mark it as something else than article text."""
    if tag in BOILERPLATE or tag == "header" and not in_article:
        return True
    for name in (n for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()):
        words = {w.lower() for w in NAME.findall(name)}
        if tag in ("html", "body", *ARTICLE):
            words &= {name.lower()}  # large elements count only by a whole name
        if words.isdisjoint(DESCRIBING) and not words.isdisjoint(BOILERPLATE_NAMES):
            return True
    return False


class BlockReader(HTMLParser):
    """Divides a page into blocks of text with their regions and links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Region]] = [("", Region())]
        self.count: Counter[str] = Counter()  # open elements by tag
        self.blocks: list[Block] = []
        self.new_block = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.new_block |= tag in BLOCKS
        if tag in VOID:
            return
        if tag in BLOCKS:
            self.handle_endtag("p")  # paragraphs are often left open
        outer = self.open[-1][1]
        article = outer.article or tag in ARTICLE
        self.count[tag] += 1
        self.open.append((tag, Region(outer.hidden or tag in HIDDEN,
                                      outer.boilerplate or is_boilerplate(tag, attrs, article), article)))

    def handle_endtag(self, tag: str) -> None:
        self.new_block |= tag in BLOCKS
        while self.count[tag]:
            closed, _ = self.open.pop()
            self.count[closed] -= 1
            if closed == tag:
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_data(self, data: str) -> None:
        region = self.open[-1][1]
        if region.hidden or self.new_block and not data.strip():
            return
        if self.new_block or self.blocks[-1].region != region:
            self.blocks.append(Block(region, [" "] if self.new_block else []))
            self.new_block = False
        self.blocks[-1].parts.append(data)
        if self.count["a"]:
            self.blocks[-1].linked += sum(map(len, WORD.findall(data)))


def settle(blocks: list[Block]) -> list[bool]:
    """Whether each block is main text.

    An unclear block inside an article element belongs to it.  Elsewhere it
    takes the judgement of the nearest clear block outside articles; of two
    equally near ones that of the later, as headings belong to what follows.
    Without any, it is main text only if the page has no article element.
    """
    first = [block.main() for block in blocks]
    clear = [i for i, block in enumerate(blocks) if first[i] is not None and not block.region.article]
    no_article = not any(block.region.article for block in blocks)

    def inherited(i: int) -> bool:
        if blocks[i].region.article:
            return True
        after = bisect(clear, i)
        near = [*clear[after:after + 1], *clear[max(0, after - 1):after]]
        return first[min(near, key=lambda n: abs(n - i))] if near else no_article

    return [inherited(i) if judged is None else judged for i, judged in enumerate(first)]


def main_text(html: str) -> str:
    """The article of a page as plain text, its blocks joined by single spaces."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    kept = [part for block, good in zip(reader.blocks, settle(reader.blocks), strict=True) if good for part in block.parts]
    return " ".join("".join(kept).split())


def extract_text(df: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns of ``df`` but ``html_col``, with the page's main ``text`` and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out, character references decoded and
    white space made single spaces.  A NULL or empty page has an empty text.
    Columns of ``df`` named like a result are replaced; an empty table gives
    no rows.
    """
    found = per_text(lambda: lambda html: (text := main_text(html), len(text)), "text string, n_chars long")
    names = [c for c in df.columns if c not in (html_col, "text", "n_chars")]
    return df.select(*names, found(F.col(html_col)).alias("__found")).select(*names, "__found.text", "__found.n_chars")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url", "html"))
