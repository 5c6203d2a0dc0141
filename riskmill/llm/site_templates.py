"""Extract the main text of web pages by removing site templates and other boilerplate.

The subtrees of every page are hashed and counted per host. A subtree that appears on most of a host's pages is
treated as part of the site template and removed, regardless of its markup. Boilerplate that varies between pages,
such as ads and reader comments, is detected by its markup instead.

Only hashes are shuffled for counting, and map-side aggregation keeps large hosts from causing skew.
"""

from collections.abc import Callable, Iterator, Set
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.llm.html_blocks import HEADINGS, Block, parse_blocks
from riskmill.operators.skew import HotKeys, skew_join
from riskmill.sinks.scratch import ScratchSpace

# An article with less than this fraction of the text of the page's largest article is treated as a teaser.
_MIN_ARTICLE_SHARE = 0.25

BlockPredicate = Callable[[Block], bool]


@dataclass(frozen=True)
class RecurrenceThreshold:
    """A subtree recurs if it appears on at least ``pages``, and more than ``share``, of a host's distinct pages."""

    pages: int
    share: float

    def holds(self) -> Column:
        """Return the threshold predicate over the ``pages`` and ``host_pages`` columns."""
        return (F.col("pages") >= self.pages) & (
            F.col("pages") > self.share * F.col("host_pages")
        )


@dataclass(frozen=True)
class TemplateRule:
    """Template detection thresholds. They are stricter inside article markup, where real content can also repeat."""

    around_article: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.5)
    inside_article: RecurrenceThreshold = RecurrenceThreshold(pages=5, share=0.85)


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Add ``text`` to rows with ``url`` and ``html``: the article's blocks in document order, joined by one space.

    Character references are decoded and whitespace is collapsed. Null HTML or a boilerplate-only page yields an
    empty string. A page whose URL is null or has no host has no template. Duplicate pages are counted once, so
    they are not mistaken for a template, and each still gets its text. Empty input produces no rows.
    """
    templates = (
        ScratchSpace(pages.sparkSession, "site-templates")
        .save(site_templates(pages, rule))
        .rows
    )
    with_host = pages.select(
        extract_host(F.col("url")).alias("host"), F.struct("*").alias("row")
    )

    @F.arrow_udf("string")
    def extract(html: pa.Array, around: pa.Array, inside: pa.Array) -> pa.Array:
        rows = (
            (page.as_py() or "", a.as_py() or (), i.as_py() or ())
            for page, a, i in zip(html, around, inside)
        )
        return pa.array(
            (
                extract_article_text(parse_blocks(page), set(a), set(i))
                for page, a, i in rows
            ),
            pa.string(),
        )

    text = extract("row.html", "around", "inside")
    joined = skew_join(with_host, templates, ["host"], "left")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def site_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """For each ``host`` with a template, return the subtree hashes to remove ``around`` and ``inside`` its articles.

    Each hash must occur on a minimum fraction of the host's pages, so the array sizes are bounded by a small
    multiple of the average number of subtrees per page.
    """

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = (parse_blocks(html.as_py()) for html in batch["html"])
            digests = (
                sorted({block.digest for block in tree.blocks()}) for tree in trees
            )
            subtrees = pa.array(digests, pa.list_(pa.int64()))
            yield pa.record_batch({"host": batch["host"], "subtrees": subtrees})

    with_host = pages.select(extract_host(F.col("url")).alias("host"), "html").filter(
        "host != '' AND html != ''"
    )
    distinct_pages = with_host.mapInArrow(
        hash_subtrees, "host string, subtrees array<long>"
    ).distinct()
    materialized = (
        ScratchSpace(pages.sparkSession, "page-subtrees").save(distinct_pages).rows
    )
    host_counts = materialized.groupBy("host").agg(F.count("*").alias("host_pages"))
    exploded = materialized.select("host", F.explode("subtrees").alias("subtree"))
    subtree_counts = exploded.groupBy("host", "subtree").agg(
        F.count("*").alias("pages")
    )
    candidates = subtree_counts.filter(
        F.col("pages") >= min(rule.around_article.pages, rule.inside_article.pages)
    )
    around = rule.around_article.holds()
    inside = rule.inside_article.holds()
    recurring = skew_join(
        candidates, host_counts, ["host"], busy=HotKeys.find(materialized, ["host"])
    ).filter(around | inside)
    return recurring.groupBy("host").agg(
        F.collect_list(F.when(around, F.col("subtree"))).alias("around"),
        F.collect_list(F.when(inside, F.col("subtree"))).alias("inside"),
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or an empty string if there is none."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.coalesce(F.lower(host), F.lit(""))


def extract_article_text(
    page: Block, around: Set[int] = frozenset(), inside: Set[int] = frozenset()
) -> str:
    """Extract one page's article text, given the template hashes to remove ``around`` and ``inside`` the article."""

    def is_content(block: Block) -> bool:
        wraps_article = block.holds_main or (
            block.holds_title and 2 * block.chars > page.chars
        )
        return wraps_article or not block.is_furniture

    def make_content_filter(template_hashes: Set[int]) -> BlockPredicate:
        return lambda block: is_content(block) and block.digest not in template_hashes

    if articles := _find_article_elements(page, is_content, around):
        text = _collect_text(articles, make_content_filter(inside))
    else:
        text = _extract_text_around_title(page, make_content_filter(around))
    # If the template covers an entire article element, the article is duplicated across URLs, so ignore the template.
    return text or _collect_text(
        _find_article_elements(page, is_content, frozenset()), is_content
    )


def _find_article_elements(
    page: Block, is_content: BlockPredicate, template_hashes: Set[int]
) -> list[Block]:
    """Return the page's primary article elements, falling back to its main element."""
    visited = page.blocks(
        lambda block: is_content(block)
        and block.tag != "article"
        and not block.is_header
    )
    content_blocks = list(filter(is_content, visited))
    articles = [block for block in content_blocks if block.tag == "article"]
    if titled := [article for article in articles if article.holds_title]:
        articles = titled
    elif any(
        block.tag == "h1" and block.digest not in template_hashes
        for block in content_blocks
    ):
        articles = [
            article
            for article in articles
            if article.chars >= _MIN_ARTICLE_SHARE * page.chars
        ]
    articles = [
        article for article in articles if article.digest not in template_hashes
    ]
    max_chars = max((article.chars for article in articles), default=0)
    innermost_main = [block for block in content_blocks if block.holds_main][-1:]
    return [
        article
        for article in articles
        if article.chars >= _MIN_ARTICLE_SHARE * max_chars
    ] or innermost_main


def _extract_text_around_title(page: Block, keep: BlockPredicate) -> str:
    """For pages without article markup, extract the innermost block with the title and most of the remaining text.

    A block whose class or id marks it as content qualifies with less text. If none qualifies, use the whole page.
    """

    def in_body(block: Block) -> bool:
        return keep(block) and not block.is_header

    body_blocks = list(filter(in_body, page.blocks(in_body)))
    char_counts: dict[Block, int] = {}
    for block in [*reversed(body_blocks), page]:
        char_counts[block] = sum(
            len(part) if isinstance(part, str) else char_counts.get(part, 0)
            for part in block.parts
        )
    titled = [
        block
        for block in body_blocks
        if block.holds_title and block.tag != "h1" and len(block.parts) > 1
    ]
    named_content = [block for block in titled if block.is_named_content]
    candidates = [
        block for block in titled if 2 * char_counts[block] > char_counts[page]
    ]
    candidates += [
        block
        for block in named_content
        if char_counts[block] >= _MIN_ARTICLE_SHARE * char_counts[page]
    ]
    return (
        _collect_text([min(reversed(candidates), key=char_counts.get)], keep)
        if candidates
        else _collect_text([page], in_body)
    )


def _collect_text(roots: list[Block], keep: BlockPredicate) -> str:
    """Join the text of blocks that satisfy ``keep``. Article headers contribute their headings but not the byline."""
    fragments = []
    for part in (
        part
        for root in roots
        for part in root.walk(lambda block: keep(block) and not block.is_header)
    ):
        if isinstance(part, str):
            fragments.append(part)
        elif part.is_header and keep(part):
            header_blocks = part.blocks(
                lambda block: keep(block) and block.tag not in HEADINGS
            )
            headings = [
                block
                for block in header_blocks
                if block.tag in HEADINGS and keep(block)
            ]
            fragments += [
                node
                for heading in headings
                for node in heading.walk(keep)
                if isinstance(node, str)
            ]
    return " ".join(fragments)
