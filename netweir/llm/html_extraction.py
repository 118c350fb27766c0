"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of each host.

Each task first merges pages with the same host and shape (layout hash). To handle skewed hosts, these
partial wrappers are merged in up to 4,096 salted buckets per host, and then into the final wrapper. The
merge order depends only on the shapes, not on how the pages were stored.

If a host's wrapper is too large to join to every page, the host gets one wrapper per layout instead. Spark
aggregates term statistics by path across the host's pages, and each layout uses the totals for its own terms.

The wrapper separates template text from the region that holds the host's long, variable content. Each page
is matched against its wrapper to extract the text of the slots in that region.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    isnull,
    length,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from netweir.llm.batches import (
    rows_to_batches,
    compute_columns,
    map_batches,
    batches_to_rows,
    slice_by_bytes,
)
from netweir.llm.corpus import read_table, sanitize_text
from netweir.llm.html_blocks import Block, parse_blocks
from netweir.llm.urls import url_host
from netweir.llm.wrappers import (
    LINKS,
    PROSE,
    PROSE_TAGS,
    TEXT,
    TermStats,
    Term,
    apply,
    layout_hash,
    layout_wrapper,
    merge,
    build_page_expression,
    iter_term_stats,
)
from netweir.plans.stored import Lookup, ScratchScope, MaterializedFrame

_NUM_SALTS = 4096
# Hosts whose wrapper has more terms than this are split by layout.
_SPLIT_TERM_THRESHOLD = 2000
_PARTIAL_WRAPPER_SCHEMA = pa.schema(
    [
        ("host", pa.string()),
        ("salt", pa.int64()),
        ("shape", pa.int64()),
        ("wrapper", pa.binary()),
    ]
)
_TERM_STATS_TYPES = (
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.list_(pa.string()),
)
_TERM_STATS_SCHEMA = pa.schema(
    [
        ("host", pa.string()),
        ("shape", pa.int64()),
        *zip(TermStats._fields, _TERM_STATS_TYPES),
    ]
)
# A container needs this share of its parent's weight to be the main region. Repeated containers, such as
# comments and teasers, are down-weighted, and a container with the headline is boosted.
_MAIN_CONTENT_RATIO = 0.6
_LIST_FACTOR = 0.2
_HEADLINE_FACTOR = 2
_BODY_TEXT_TAGS = PROSE_TAGS | {PROSE, "caption", "dd", "dt", "figcaption", "h1", "li"}
_TABLE_TAGS = {"table", "td", "th", "tr"}


def _merge_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["html"])
    ):
        merged: dict[tuple[str, int], Term] = {}
        for host, html in batches_to_rows([pages]):
            page = build_page_expression(parse_blocks(html))
            shape = layout_hash(page)
            merged[host, shape] = (
                merge(merged[host, shape], page) if (host, shape) in merged else page
            )
        rows = (
            (host, shape % _NUM_SALTS, shape, term.to_bytes())
            for (host, shape), term in merged.items()
        )
        yield from rows_to_batches(rows, _PARTIAL_WRAPPER_SCHEMA)


def _merge_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted rows into one wrapper per host and salt, or null if the host must be split by layout.

    The salt is emitted as the `shape` for the next merge stage.
    """

    def merge_group(rows: Iterator[tuple]) -> bytes | None:
        wrapper = None
        for (_, is_split), shape_rows in groupby(
            rows, lambda row: (row[2], row[3] is None)
        ):
            if is_split:
                return None
            shape_wrapper = reduce(
                merge, (Term.from_bytes(row[3]) for row in shape_rows)
            )
            wrapper = merge(wrapper, shape_wrapper) if wrapper else shape_wrapper
            if sum(1 for _ in wrapper.walk()) > _SPLIT_TERM_THRESHOLD:
                return None
        return wrapper.to_bytes()

    groups = groupby(batches_to_rows(batches), itemgetter(0, 1))
    return rows_to_batches(
        ((host, 0, salt, merge_group(rows)) for (host, salt), rows in groups),
        _PARTIAL_WRAPPER_SCHEMA,
    )


def _extract_shapes(pages: DataFrame) -> DataFrame:
    pages_with_host = pages.select(
        url_host(sanitize_text("url")).alias("host"),
        sanitize_text("html").alias("html"),
    )
    return map_batches(
        pages_with_host.where("host != ''"),
        _merge_equal_shapes,
        from_arrow_schema(_PARTIAL_WRAPPER_SCHEMA),
    )


def _compute_term_stats(shapes: DataFrame) -> DataFrame:
    def extract_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layouts = (
            (host, shape, Term.from_bytes(serialized))
            for host, shape, serialized in batches_to_rows(batches)
        )
        rows = (
            (host, shape, *stats)
            for host, shape, layout in layouts
            for _, stats in iter_term_stats(layout)
        )
        return rows_to_batches(rows, _TERM_STATS_SCHEMA)

    return map_batches(
        shapes.select("host", "shape", "wrapper"),
        extract_stats,
        from_arrow_schema(_TERM_STATS_SCHEMA),
    )


def _get_split_host_shapes(
    shapes: DataFrame, host_wrappers: Lookup, scratch: ScratchScope
) -> DataFrame | None:
    """Return the shapes of hosts that are split by layout, or None if there are no such hosts."""
    split_hosts = host_wrappers.rows.where("wrapper IS NULL").select("host")
    return (
        None
        if split_hosts.isEmpty()
        else scratch.store(
            scratch.lookup(split_hosts).join_spread(shapes, "host", "left_semi")
        )
    )


def _build_host_wrappers(partial_wrappers: DataFrame) -> DataFrame:
    for _ in ("by salt", "by host"):
        sorted_wrappers = partial_wrappers.repartition(
            "host", "salt"
        ).sortWithinPartitions("host", "salt", "shape")
        partial_wrappers = map_batches(
            sorted_wrappers, _merge_partial_wrappers, partial_wrappers.schema
        )
    return partial_wrappers.select("host", "wrapper")


def _aggregate_term_stats(shapes: DataFrame) -> DataFrame:
    is_constant = (count("digest") == count("*")) & (F.min("digest") == F.max("digest"))
    lists = array_sort(array_distinct(flatten(collect_set("lists"))))
    agg_exprs = F.sum("seen"), F.sum("chars"), when(is_constant, F.min("digest")), lists
    return (
        _compute_term_stats(shapes)
        .groupBy("host", "path")
        .agg(*agg_exprs)
        .toDF("host", *TermStats._fields)
    )


def _build_layout_wrappers(
    shapes: DataFrame, term_stats: DataFrame, scratch: ScratchScope
) -> DataFrame:
    def build_wrappers(
        layouts: pa.Array, layout_stats: pa.Array
    ) -> dict[str, list[bytes]]:
        stats_by_path = (
            {row["path"]: TermStats(**row) for row in stats.as_py()}
            for stats in layout_stats
        )
        wrappers = map(
            layout_wrapper, map(Term.from_bytes, layouts.to_pylist()), stats_by_path
        )
        return {"wrapper": [wrapper.to_bytes() for wrapper in wrappers]}

    layouts = scratch.store(
        shapes.groupBy("host", "shape").agg(F.min("wrapper").alias("wrapper"))
    )
    terms = scratch.lookup(term_stats).join_spread(
        _compute_term_stats(layouts).select("host", "shape", "path"), ["host", "path"]
    )
    layout_stats = terms.groupBy("host", "shape").agg(
        collect_list(struct(*TermStats._fields)).alias("totals")
    )
    wrapper = compute_columns(
        build_wrappers, "wrapper BINARY", col("wrapper"), col("totals")
    )["wrapper"]
    return layouts.join(layout_stats, ["host", "shape"]).select(
        "host", "shape", wrapper.alias("layout_wrapper")
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a `wrapper` for each `host`, serialized for `Term.from_bytes`. Pages without a host are ignored.

    A host that is split by layout has a null wrapper, plus one row of `TermStats` for each `path`.
    """
    with ScratchScope() as scratch:
        shapes = scratch.store(_extract_shapes(pages))
        host_wrappers = scratch.lookup(_build_host_wrappers(shapes))
        split_shapes = _get_split_host_shapes(shapes, host_wrappers, scratch)
        term_stats = _aggregate_term_stats(
            shapes.limit(0) if split_shapes is None else split_shapes
        )
        return MaterializedFrame(
            host_wrappers.rows.unionByName(term_stats, allowMissingColumns=True)
        ).rows


def _with_wrappers(
    pages_with_host: DataFrame,
    html: Column,
    shapes: DataFrame,
    wrappers: DataFrame | None,
) -> DataFrame:
    """Join each page to the `wrapper` for its host, or for its layout if the host is split."""

    def compute_shapes(html_values: pa.Array) -> dict[str, list[int | None]]:
        pages = (
            None if page is None else build_page_expression(parse_blocks(page))
            for page in html_values.to_pylist()
        )
        return {"shape": [page and layout_hash(page) for page in pages]}

    with ScratchScope() as scratch:
        if wrappers is None:
            shapes = scratch.store(shapes)
            host_wrappers = Lookup(_build_host_wrappers(shapes))
        else:
            host_wrappers = Lookup(
                wrappers.where("path IS NULL").select("host", "wrapper")
            )
        pages_with_wrapper = host_wrappers.join_spread(
            pages_with_host,
            "host",
            "left",
            host_wrappers.rows.withColumn("split", isnull("wrapper")),
        )
        if (
            split_shapes := _get_split_host_shapes(shapes, host_wrappers, scratch)
        ) is None:
            return pages_with_wrapper
        term_stats = _aggregate_term_stats(split_shapes)
        if wrappers is not None:
            # Use statistics from the current pages only for terms missing from the provided wrappers.
            provided_stats = wrappers.where("path IS NOT NULL").drop("wrapper")
            term_stats = provided_stats.unionByName(
                term_stats.join(provided_stats, ["host", "path"], "left_anti")
            )
        layout_wrappers = Lookup(
            _build_layout_wrappers(split_shapes, term_stats, scratch)
        )
    pages_with_shape = pages_with_wrapper.withColumns(
        compute_columns(compute_shapes, "shape BIGINT", when(col("split"), html))
    )
    joined = layout_wrappers.join_spread(pages_with_shape, ["host", "shape"], "left")
    return joined.withColumn("wrapper", coalesce("wrapper", "layout_wrapper"))


def _content_weight(term: Term) -> float:
    """Weight a term by its average amount of variable text per page, excluding links and the headline."""
    if term.label == TEXT:
        return 0 if term.is_template_text else term.chars / term.seen
    is_list = (
        term.repeated
        and term.tag not in _BODY_TEXT_TAGS
        and sum(part.label == TEXT for part in term.walk()) > 1
    )
    return (
        0
        if term.tag == "h1"
        else sum(map(_content_weight, term.parts)) * (_LIST_FACTOR if is_list else 1)
    )


def _has_headline(term: Term) -> bool:
    headings = (node for node in term.walk() if node.tag == "h1")
    return any(
        slot.blocks and not slot.is_template_text
        for heading in headings
        for slot in heading.walk()
    )


def _score_region(term: Term) -> float:
    return _content_weight(term) * (_HEADLINE_FACTOR if _has_headline(term) else 1)


def _find_main_region(page: Term) -> Term:
    """Return the page's main `article`, or else the smallest container with the headline and most of the weight."""
    region = max(
        (term for term in page.walk() if term.tag == "main"),
        key=_score_region,
        default=page,
    )
    if articles := [term for term in region.walk() if term.tag == "article"]:
        best = max(
            articles, key=lambda term: (_has_headline(term), _content_weight(term))
        )
        if (
            _has_headline(best)
            or not best.parts
            or _content_weight(best)
            >= (1 - _MAIN_CONTENT_RATIO) * _content_weight(region)
        ):
            return best
    while region.parts:
        best = max(region.parts, key=_score_region)
        siblings = [part for part in region.parts if part is not best]
        has_continuation = any(
            part.label == best.label and _content_weight(part) for part in siblings
        )
        has_sibling_text = region is not page and any(
            part.tag in _BODY_TEXT_TAGS and _content_weight(part) for part in siblings
        )
        is_fragment = not _has_headline(best) and (
            has_continuation or has_sibling_text or any(map(_has_headline, siblings))
        )
        if (
            best.tag in _BODY_TEXT_TAGS
            or is_fragment
            or _score_region(best)
            <= _MAIN_CONTENT_RATIO * sum(map(_score_region, region.parts))
        ):
            break
        region = best
    return region


def _iter_content_blocks(term: Term, plain: bool) -> Iterator[Block]:
    """Yield a region's blocks, skipping links and template text unless they are part of its `plain` body text."""
    if plain or not (term.label == LINKS or term.is_template_text):
        yield from term.blocks
    for part in term.parts:
        is_plain_part = "." not in part.label and (
            part.tag in _BODY_TEXT_TAGS or part.tag in _TABLE_TAGS or part.tag[0] == "("
        )
        yield from _iter_content_blocks(
            part, plain and (is_plain_part or part.tag == "h1")
        )


def main_text(html: str, wrapper: Term | None = None) -> str:
    """Return the text of a page's main region in document order. Without a wrapper, use only the page's statistics."""
    page = build_page_expression(parse_blocks(html))
    # A wrapper with no variable text was built from duplicate pages, so it can't separate template from content.
    if wrapper and _content_weight(wrapper):
        apply(wrapper, page)
    region = _find_main_region(page)
    return " ".join(
        block.text
        for block in sorted(_iter_content_blocks(region, plain=region is not page))
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace the `text` and `n_chars` columns by extracting the main text from each page's `html`.

    Wrappers are inferred from `pages` unless `wrappers` is provided. Character references are decoded,
    whitespace is collapsed, and blocks are joined with a single space. Null, empty or boilerplate-only HTML
    produces an empty string. A page whose `url` is null or has no host is processed without a wrapper. There
    is no page size limit. If containers tie on weight, their parent is selected. All rows are returned,
    including duplicates and rows with a null id.
    """

    def extract_text(
        html_values: pa.Array, serialized_wrappers: pa.Array
    ) -> dict[str, list[str]]:
        deserialize = lru_cache(maxsize=64)(
            lambda wrapper: wrapper and Term.from_bytes(wrapper)
        )
        return {
            "text": list(
                map(
                    main_text,
                    html_values.to_pylist(),
                    map(deserialize, serialized_wrappers.to_pylist()),
                )
            )
        }

    # Temporarily alias the input columns to avoid name collisions with the join's internal columns.
    original_names = {f"own{index}": name for index, name in enumerate(pages.columns)}
    aliases = {name.lower(): alias for alias, name in original_names.items()}
    pages_with_host = pages.toDF(*original_names).withColumn(
        "host", url_host(sanitize_text(aliases["url"]))
    )
    pages_with_wrapper = _with_wrappers(
        pages_with_host,
        sanitize_text(aliases["html"]),
        _extract_shapes(pages),
        wrappers,
    )
    text = compute_columns(
        extract_text, "text STRING", sanitize_text(aliases["html"]), col("wrapper")
    )["text"]
    passthrough_cols = [
        col(alias).alias(name)
        for alias, name in original_names.items()
        if name.lower() not in ("text", "n_chars")
    ]
    return pages_with_wrapper.select(
        *passthrough_cols,
        text.alias("text"),
        length(text).cast("long").alias("n_chars"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every crawled page, excluding menus, ads and comments."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )
