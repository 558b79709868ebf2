"""Extract the main text of web pages by removing site-level boilerplate.

Every element's subtree is hashed, the hashes are counted per host, and subtrees shared by many of
the host's pages are removed. Frequency counts cannot detect boilerplate that changes on every page,
such as adverts and reader comments, so markup is used to locate the article in what remains.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, compress
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillsight.functions import alias_expressions
from tillsight.functions.literals import array_literal
from tillsight.llm.batches import rebatch_by_text_size
from tillsight.llm.documents import unnest_rows, clean_text
from tillsight.llm.outline import Element, Outline, ElementRole, parse_outline
from tillsight.operators.skew import is_small, join_by_key
from tillsight.sources.scratch import Materializer, materialize, workspace

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
)
_PAGE_BATCH_SIZE = 256


class RecurrenceThreshold(NamedTuple):
    """Minimum count and fraction of a host's distinct pages for a subtree to count as template."""

    pages: int
    share: float


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for subtrees outside and inside an article, and on pages without article markup.

    The threshold inside articles is higher because they quote each other and reuse paragraphs.
    """

    beside_article: RecurrenceThreshold = RecurrenceThreshold(2, 0.0)
    within_article: RecurrenceThreshold = RecurrenceThreshold(5, 0.6)
    unmarked: RecurrenceThreshold = RecurrenceThreshold(3, 0.3)


def extract_main_text(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return ``pages`` (url, html) with the html column replaced by the main ``text``.

    Blocks are separated by a blank line. ``template_chars`` counts the characters removed as site
    template. Null html produces empty text. Pages with the same article, including duplicate rows,
    count once per host, so a heavily duplicated article is not mistaken for a template. Template
    detection skips pages whose url has no host. Ids are not used and may be null.
    """
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    passthrough = struct(pages.colRegex("`(?s)(?!html$).*`")).alias("row")
    outlines = _parse_outlines(
        pages.select(passthrough, host.alias("host"), clean_text("html").alias("text"))
    )
    outlines = materialize(outlines.withColumn("page", monotonically_increasing_id()))
    with workspace(pages.sparkSession) as store:
        recurring_elements = materialize(
            _find_recurring_elements(outlines, config, store)
        )

    # For the broadcast size estimate, eight positions count as one narrow row.
    if is_small(
        recurring_elements.agg(expr("sum(1 + size(recurring) / 8)")).first()[0] or 0
    ):
        recurring_elements = broadcast(recurring_elements)
    annotated_outlines = outlines.join(recurring_elements, "page", "left").select(
        "row", *Outline._fields, "recurring"
    )
    schema = (
        StructType([annotated_outlines.schema["row"]])
        .add("text", "string")
        .add("deleted", "long")
    )
    texts = annotated_outlines.mapInArrow(_extract_main_text_batches, schema)
    return unnest_rows(texts, text=col("text"), template_chars=col("deleted"))


def extract_article(
    outline: Outline, deleted: Iterable[Element] = ()
) -> tuple[str, Element | None]:
    """Return the article text without ``deleted`` elements, and its article/main element, if any."""
    blocks, link_chars, elements = outline
    by_role = [[] for _ in ElementRole]
    for element in elements:
        by_role[element.role].append(element)
    titles = by_role[ElementRole.TITLE]

    # A wrapper around the title and most of the text is not boilerplate, regardless of its markup.
    lengths = _RemainingTextLengths(blocks, deleted := list(deleted))
    first_title = next((title for title in titles if lengths.of(title)), None)
    wrappers = {e for e in elements if _contains(e, first_title) and lengths.is_most(e)}
    deleted += [
        element for element in by_role[ElementRole.FURNITURE] if element not in wrappers
    ]

    lengths = _RemainingTextLengths(blocks, deleted)
    candidates = [
        e
        for e in by_role[ElementRole.ARTICLE] + by_role[ElementRole.MAIN]
        if lengths.of(e)
    ]
    article = max(
        candidates, key=lambda e: (e.role, lengths.of(e), e.end - e.first), default=None
    )
    deleted += [
        header
        for header in by_role[ElementRole.HEADER]
        if not _contains(article, header)
    ]
    if article:
        # Treat nested articles as reader comments unless they hold most of the article's text.
        comments = (
            e
            for e in by_role[ElementRole.ARTICLE]
            if 2 * lengths.of(e) <= lengths.of(article)
        )
        container, lengths = article, _RemainingTextLengths(
            blocks, [*deleted, *comments]
        )
    else:
        link_heavy_indices = (
            n for n, block in enumerate(blocks) if 2 * link_chars[n] > len(block)
        )
        lengths = _RemainingTextLengths(
            blocks, [*deleted, *(Element(0, n, n + 1, 0) for n in link_heavy_indices)]
        )
        title = next((title for title in titles if lengths.of(title)), None)
        containers = (
            e
            for e in elements
            if _contains(e, title) and lengths.of(e) > lengths.of(title)
        )
        container = next(
            filter(lengths.is_most, containers), Element(0, 0, len(blocks), 0)
        )
    content_blocks = compress(
        blocks[container.first : container.end], lengths.is_left[container.first :]
    )
    return "\n\n".join(content_blocks), article


class _RemainingTextLengths:
    """Prefix sums for the text length remaining in each element after deletions."""

    def __init__(self, blocks: list[str], deleted: Iterable[Element]):
        depth_deltas = [0] * (len(blocks) + 1)
        for element in deleted:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        self.is_left = [not depth for depth in accumulate(depth_deltas)]
        remaining_lengths = (
            len(block) * is_retained for block, is_retained in zip(blocks, self.is_left)
        )
        self._before = list(accumulate(remaining_lengths, initial=0))
        self.total = self._before[-1]

    def of(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.first]

    def is_most(self, element: Element) -> bool:
        return 2 * self.of(element) > self.total


def _contains(outer: Element | None, inner: Element | None) -> bool:
    return (
        bool(outer and inner) and outer.first <= inner.first and inner.end <= outer.end
    )


def _parse_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page into an outline, an ``article`` hash and a threshold index per element."""
    element_type = pa.struct(
        {"digest": pa.int64(), **dict.fromkeys(Element._fields[1:], pa.int32())}
    )
    parsed_schema = pa.schema(
        {
            "blocks": pa.list_(pa.string()),
            "linked": pa.list_(pa.int32()),
            "elements": pa.list_(element_type),
            "limits": pa.list_(pa.int32()),
            "article": pa.int64(),
        }
    )

    def parse_page(html: str) -> tuple:
        outline = parse_outline(html)
        text, article = extract_article(outline)
        threshold_indices = [
            int(e.first < article.end and article.first < e.end) if article else 2
            for e in outline.elements
        ]
        return *outline, threshold_indices, xxhash.xxh3_64_intdigest(text.encode()) >> 1

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            columns = zip(*map(parse_page, batch["text"].to_pylist()))
            batch = batch.drop_columns("text")
            for field, values in zip(parsed_schema, columns):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch

    schema = StructType([*pages.drop("text").schema, *from_arrow_schema(parsed_schema)])
    return pages.mapInArrow(parse_batches, schema)


def _find_recurring_elements(
    outlines: DataFrame, config: TemplateConfig, store: Materializer
) -> DataFrame:
    """Return the positions of ``recurring`` elements for each ``page`` that has any."""
    outlines_with_host = outlines.where("host IS NOT NULL")
    subtrees = outlines_with_host.selectExpr(
        "page", "host", "article", "limits", "posexplode(elements.digest)"
    )
    subtrees = subtrees.selectExpr(
        "*", "limits[pos] AS kind", "xxhash64(host, col, limits[pos]) AS subtree"
    )
    distinct_page_count = count_distinct("article")
    host_counts = store(
        outlines_with_host.groupBy("host").agg(distinct_page_count.alias("host_pages"))
    )
    subtree_counts = subtrees.groupBy("host", "kind", "subtree").agg(
        distinct_page_count.alias("pages")
    )

    thresholds = (config.beside_article, config.within_article, config.unmarked)
    min_pages, min_fraction = (
        array_literal(values)[col("kind")] for values in zip(*thresholds)
    )
    subtree_counts = join_by_key(
        store(subtree_counts.where(col("pages") >= min_pages)), host_counts, "host"
    )
    template_subtrees = subtree_counts.where(
        col("pages") >= min_fraction * col("host_pages")
    ).select("subtree")
    matches = join_by_key(
        subtrees.select("page", "pos", "subtree"), template_subtrees, "subtree"
    )
    return matches.groupBy("page").agg(
        *alias_expressions(recurring="collect_list(pos)")
    )


def _extract_main_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def extract_page_text(
        blocks: list[str],
        link_chars: list[int],
        elements: list[dict],
        recurring_positions,
    ) -> tuple:
        outline = Outline(
            blocks, link_chars, [Element(**element) for element in elements]
        )
        template_elements = [
            outline.elements[position] for position in recurring_positions or ()
        ]
        template_chars = (
            sum(map(len, blocks))
            - _RemainingTextLengths(blocks, template_elements).total
        )
        return extract_article(outline, template_elements)[0], template_chars

    for batch in batches:
        for start in range(0, batch.num_rows, _PAGE_BATCH_SIZE):
            row, *columns = batch.slice(start, _PAGE_BATCH_SIZE).columns
            texts, template_chars = zip(
                *map(extract_page_text, *(column.to_pylist() for column in columns))
            )
            yield pa.record_batch(
                {"row": row, "text": list(texts), "deleted": list(template_chars)}
            )
