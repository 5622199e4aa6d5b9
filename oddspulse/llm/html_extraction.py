"""Extract the main text of web pages using per-host templates (see `html_templates`).

An occurrence vector has an entry for every page of a host, so it is never stored. It is reduced to a sum of
hashes, which allows partial aggregation before the shuffle. A page's layout is the set of its tokens that recur
on its host. Each layout gets its own template from host-level aggregates, so no group is larger than one page.
"""

from collections.abc import Iterator
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.llm.arrays import rebatch_by_bytes
from oddspulse.llm.corpus import sanitize_text
from oddspulse.llm.html_pages import parse_page
from oddspulse.llm.html_templates import (
    SiteTemplate,
    Token,
    infer_template,
    main_text,
    count_page_tokens,
)
from oddspulse.sources.scratch import materialize, staged

HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
# The `Token` fields that form its key, and those that can be computed from a single page.
TOKEN_KEY = Token._fields[: Token._fields.index("prose")]
PAGE_FIELDS = Token._fields[: Token._fields.index("latest")]
OCCURRENCE_ARROW_SCHEMA = pa.schema(
    (name, pa.string() if name == "tag" else pa.int64())
    for name in ("host", "page", "title", "count", *PAGE_FIELDS)
)
TEMPLATE_FIELDS = dict.fromkeys(("slots", "texts", "inserts"), pa.list_(pa.int64())) | {
    "varies": pa.bool_()
}
TEMPLATE_SCHEMA = "layout bigint, slots array<bigint>, texts array<bigint>, inserts array<bigint>, varies boolean"


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and `n_chars` for each row of `pages`.

    The text contains the title and article blocks in document order, one per line, with character references
    decoded and whitespace collapsed. Pass `templates` to reuse the result of `infer_site_templates(pages)`.

    Null or empty HTML and pages without an article produce empty text. Extraction falls back to the page's own
    markup if it has no URL, is the only page on its host, or does not match its host's template. Duplicate rows
    get identical results, and duplicate pages retain their article. Each page is parsed in full in one task,
    regardless of length or depth. Extra columns are ignored, and empty input returns an empty DataFrame.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, column="html"):
            fields = zip(*(chunk[name].to_pylist() for name in TEMPLATE_FIELDS))
            texts = list(
                map(
                    main_text,
                    map(parse_page, chunk["html"].to_pylist()),
                    starmap(_build_template, fields),
                )
            )
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    templates = infer_site_templates(pages) if templates is None else templates
    # Templates have one row per page, too many to broadcast. A shuffle hash join avoids sorting the HTML.
    pages_with_templates = _select_pages_with_host(pages).join(
        templates.hint("shuffle_hash"), "page", "left"
    )
    extracted = pages_with_templates.mapInArrow(
        extract, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def infer_site_templates(pages: DataFrame) -> DataFrame:
    """Return the page hash and its layout's `SiteTemplate` fields for each page on a host with multiple pages."""

    def infer_layout_templates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            templates = [
                infer_template(Token(**token) for token in tokens.as_py())
                for tokens in batch["tokens"]
            ]
            fields = zip(
                *(
                    (list(t.slots), list(t.texts), list(t.inserts), t.varies)
                    for t in templates
                )
            )
            columns = starmap(pa.array, zip(fields, TEMPLATE_FIELDS.values()))
            yield pa.record_batch(
                [batch["layout"], *columns], ["layout", *TEMPLATE_FIELDS]
            )

    with (
        staged(extract_token_occurrences(pages)) as occurrences,
        staged(aggregate_recurring_tokens(occurrences)) as recurring_tokens,
        staged(_compute_layouts(occurrences, recurring_tokens)) as layouts,
    ):
        layout_tokens = (
            layouts.drop("page")
            .distinct()
            .select("host", "layout", F.explode("tokens").alias("token"))
        )
        token_stats = layout_tokens.join(
            _with_duplicate_counts(recurring_tokens), ["host", "token"]
        )
        tokens_by_layout = token_stats.groupBy("layout").agg(
            F.collect_list(F.struct(*Token._fields)).alias("tokens")
        )
        with staged(
            tokens_by_layout.mapInArrow(infer_layout_templates, TEMPLATE_SCHEMA)
        ) as templates:
            return materialize(
                layouts.join(templates, "layout").select("page", *TEMPLATE_FIELDS)
            )


def extract_token_occurrences(pages: DataFrame) -> DataFrame:
    """Return the nonzero occurrence vector entries: one row per token for each page that has a host."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, column="html"):
            rows = [
                (host, page, title, count, *token[: len(PAGE_FIELDS)])
                for host, page, html in zip(*chunk.to_pydict().values())
                for title, tokens in [_parse_title_and_tokens(html)]
                for token, count in tokens
            ]
            yield pa.record_batch(list(zip(*rows)), OCCURRENCE_ARROW_SCHEMA)

    pages_with_host = _select_pages_with_host(pages).filter(F.col("host").isNotNull())
    return pages_with_host.select("host", "page", "html").mapInArrow(
        tokenize,
        ", ".join(
            f"{name} {'string' if name == 'tag' else 'bigint'}"
            for name in OCCURRENCE_ARROW_SCHEMA.names
        ),
    )


def _parse_title_and_tokens(html: str) -> tuple[int, list[tuple[Token, int]]]:
    page = parse_page(html)
    return page.title_token, count_page_tokens(page)


def aggregate_recurring_tokens(occurrences: DataFrame) -> DataFrame:
    """Aggregate tokens found on multiple pages of a host. Equal `pages` and `vector` define an equivalence class."""
    token_stats = occurrences.groupBy("host", *TOKEN_KEY).agg(
        F.sum("prose").alias("prose"),
        F.sum("titles").alias("titles"),
        F.sum("leads").alias("leads"),
        F.min("earliest").alias("earliest"),
        F.max("earliest").alias("latest"),
        F.count("*").alias("pages"),
        F.sum(F.hash("page", "count")).alias("vector"),
        (F.min("title") < F.max("title")).alias("several_titles"),
    )
    return token_stats.filter(F.col("pages") > 1)


def _compute_layouts(occurrences: DataFrame, recurring_tokens: DataFrame) -> DataFrame:
    """Collect each page's recurring `tokens` and hash them into a `layout` key."""
    recurring_occurrences = occurrences.join(
        recurring_tokens, ["host", "token"], "semi"
    )
    tokens_by_page = recurring_occurrences.groupBy("host", "page").agg(
        F.sort_array(F.collect_set("token")).alias("tokens")
    )
    return tokens_by_page.withColumn("layout", F.xxhash64("host", "tokens"))


def _with_duplicate_counts(recurring_tokens: DataFrame) -> DataFrame:
    """Add per-container counts of the prose and titles duplicated from other pages."""
    texts_by_container = recurring_tokens.filter(F.col("tag") == "").groupBy(
        "host", F.col("container").alias("token")
    )
    duplicate_counts = texts_by_container.agg(
        F.expr("sum(prose - prose div pages)").alias("repeated_prose"),
        F.expr("sum(titles - titles div pages)").alias("repeated_titles"),
    )
    return recurring_tokens.join(duplicate_counts, ["host", "token"], "left").fillna(
        0, ["repeated_prose", "repeated_titles"]
    )


def _build_template(
    slots: list[int] | None, texts: list[int], inserts: list[int], varies: bool
) -> SiteTemplate:
    return (
        SiteTemplate()
        if slots is None
        else SiteTemplate(tuple(slots), frozenset(texts), frozenset(inserts), varies)
    )


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    hostname = F.lower(F.regexp_extract("url", HOST_PATTERN, 1))
    host_hash = F.when(hostname != "", F.xxhash64(hostname)).alias("host")
    pages_with_host = pages.select(
        F.col("page_id").cast("bigint"), "url", host_hash, sanitize_text("html")
    )
    return pages_with_host.withColumn("page", F.xxhash64("page_id", "url", "html"))
