"""Main text of web pages.

Markup decides where a page names its main part (``article`` or ``main``) and
its furniture (menus, footers, adverts, forms and so on).  For pages that name
no main part, a host's repeated text decides: runs of whole blocks that also stand
on pages about something else, and are long enough, are boilerplate.  Pages with the
same longest block are about the same thing, so a story that is stored twice with
different footers stays on both pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.url_filter import host_and_path
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

# Runs of repeated blocks with at least so many tokens are boilerplate.
REPEATED_TOKENS = 6
# A block on more than so many pages and on half of its host's can't tell what a page is about.
STORED_COPIES = 3

MAIN = frozenset("article main".split())
FURNITURE = frozenset(
    "nav header footer aside form script style noscript template iframe object svg button select "
    "textarea dialog head title menu".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|header|menu|nav|navigation|"
    r"newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split())


HEAD = frozenset("base link meta noscript script style template title".split())
CELLS = frozenset("td th caption template object button".split())
# Open elements that a start tag ends, and those beyond which it ends none.
ENDS = {
    **{tag: (frozenset(["p"]), CELLS) for tag in (BLOCKS | {"aside", "footer", "form", "header", "menu", "nav"})},
    "li": (frozenset(["li"]), frozenset("ul ol menu".split())),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), frozenset(["table"]))),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (frozenset(["thead", "tbody", "tfoot"]), frozenset(["table"]))),
}
TABLE_PARTS = frozenset("table thead tbody tfoot tr".split())


class PageReader(HTMLParser):
    """Collects the text blocks of a page, those of its main part apart.

    Elements end where HTML ends them, with or without an end tag.  Furniture
    is skipped; what only its name marks as such isn't if the main part is in it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.main: list[str] = []
        self.plain: list[str] = []
        self.words: list[str] = []
        self.in_main, self.has_main = 0, False
        # Open elements, each with what it is skipped by: "tag", "name" or nothing.
        self.open: list[tuple[str, str]] = []
        self.counts: Counter[str] = Counter()
        self.skips: Counter[str] = Counter()

    @property
    def skipped(self) -> bool:
        return bool(self.skips["tag"] or self.skips["name"])

    def end_block(self) -> None:
        if text := " ".join("".join(self.words).split()):
            (self.main if self.in_main else self.plain).append(text)
        self.words = []

    def end_element(self, tags: frozenset[str], barrier: frozenset[str]) -> None:
        """Ends the innermost open element of ``tags`` and all within it, unless one of ``barrier`` is between."""
        if not any(self.counts[tag] for tag in tags):
            return
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] in tags:
                break
            if self.open[place][0] in barrier:
                return
        while len(self.open) > place:
            tag, skip = self.open[-1]
            if tag in BLOCKS and not self.skipped:
                self.end_block()
                self.in_main -= tag in MAIN
            self.open.pop()
            self.counts[tag] -= 1
            self.skips[skip] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.counts["head"] and tag not in HEAD:
            self.end_element(frozenset(["head"]), frozenset(["template"]))
        if tag in ENDS:
            self.end_element(*ENDS[tag])
        if tag == "br" and not self.skipped:
            self.words.append(" ")
        if tag in VOID:
            if tag == "hr" and not self.skipped:
                self.end_block()
            return
        if tag in MAIN and not self.in_main and not self.skips["tag"] and self.skips["name"]:
            self.open = [(name, "" if skip == "name" else skip) for name, skip in self.open]
            self.skips["name"] = 0
        named = tag not in ("html", "body", *MAIN) and any(
            k in ("class", "id", "role") and v and FURNITURE_NAMES.search(v) for k, v in attrs)
        skip = "tag" if tag in FURNITURE else "name" if named else ""
        if not self.skipped and (tag in BLOCKS or tag in FURNITURE):
            self.end_block()
            if tag in MAIN:
                self.in_main += 1
                self.has_main = True
        self.open.append((tag, skip))
        self.counts[tag] += 1
        self.skips[skip] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and not self.skipped:
            self.end_block()
        if tag not in ("html", "body"):
            self.end_element(frozenset([tag]), frozenset() if tag in TABLE_PARTS else CELLS if tag in BLOCKS | FURNITURE
                             else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_element(frozenset(["head"]), frozenset())
        if not self.skipped:
            self.words.append(data)


def text_blocks(html: str | None) -> tuple[bool, list[str]]:
    """Whether the page names its main part, and the blocks of that part or else of the page."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.has_main, reader.main if reader.has_main else reader.plain


def page_blocks(pages: DataFrame, id_col: str) -> DataFrame:
    """``(id, url, host, named, blocks, page)`` for every row; ``page`` tells a host's different texts apart."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [text_blocks(h.as_py()) for h in part.column(2)]
                hosts = [host_and_path(u)[0] for u in part.column(1).to_pylist()]
                yield pa.record_batch([*part.columns[:2], pa.array(hosts, pa.string()),
                                       pa.array([f[0] for f in found], pa.bool_()),
                                       pa.array([f[1] for f in found], pa.list_(pa.string()))],
                                      ["id", "url", "host", "named", "blocks"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, "url", "html").mapInArrow(
        rows, f"id {kind}, url string, host string, named boolean, blocks array<string>").withColumn(
        "page", F.xxhash64("host", "blocks"))


def repeated_blocks(pages: DataFrame) -> DataFrame:
    """``(page, repeated)``: hashes of the blocks that pages of the host about something else have too."""
    blocks = F.explode(F.transform("blocks", lambda b: F.struct(F.xxhash64(b).alias("block"), F.char_length(b).alias("length"))))
    entries = cut_lineage(pages.select("host", "page", blocks.alias("b")).select("host", "page", "b.*").distinct())
    sizes = entries.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    spread = entries.groupBy("host", "block").agg(F.count(F.lit(1)).alias("held_by")).filter("held_by > 1")
    common = (F.col("held_by") > STORED_COPIES) & (2 * F.col("held_by") > F.col("pages"))
    longest = F.max(F.struct(~F.coalesce(common, F.lit(False)), "length", "block"))["block"]
    topics = entries.join(spread, ["host", "block"], "left").join(sizes, "host").groupBy("page").agg(longest.alias("topic"))
    repeated = (entries.join(spread, ["host", "block"]).join(topics, "page").groupBy("host", "block")
                .agg(F.min("topic").alias("a"), F.max("topic").alias("b")).filter("a < b").select("host", "block"))
    return entries.join(repeated, ["host", "block"]).groupBy("page").agg(F.collect_set("block").alias("repeated"))


def unique_runs(blocks: list[str], repeated: list[bool], tokens: int) -> str:
    """The text without runs of repeated blocks that have at least ``tokens`` tokens."""
    kept: list[str] = []
    for again, run in groupby(zip(blocks, repeated), key=lambda pair: pair[1]):
        run = [block for block, _ in run]
        if not again or sum(block.count(" ") + 1 for block in run) < tokens:
            kept += run
    return "\n\n".join(kept)


def main_texts(pages: DataFrame, tokens: int = REPEATED_TOKENS, id_col: str = "page_id") -> DataFrame:
    """``(id, url, text, n_chars)`` for every row of ``pages`` (``url``, ``html``).

    White space within a block becomes one space; blocks are joined by an empty
    line.  Null and empty pages have an empty text.
    """
    names_main = F.coalesce(F.col("html").rlike("(?i)<(?:article|main)[\\s>]"), F.lit(False))
    named = page_blocks(pages.filter(names_main), id_col).select(
        "id", "url", F.array_join("blocks", "\n\n").alias("text"))
    others = page_blocks(pages.filter(~names_main), id_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [unique_runs(b, r, tokens) for b, r in zip(*(x.to_pylist() for x in batch.columns[2:]))]
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])

    kept = (others.join(repeated_blocks(others), "page", "left")
            .select("id", "url", "blocks", F.transform("blocks", lambda b: F.coalesce(
                F.array_contains("repeated", F.xxhash64(b)), F.lit(False))).alias("again"))
            .mapInArrow(rows, named.schema))
    return named.union(kept).select(F.col("id").alias(id_col), "url", "text",
                                    F.char_length("text").cast("long").alias("n_chars"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(read_table(spark, data_dir, "pages"))
