"""Tests that HTML extraction returns full articles, without boilerplate, from synthetic sites."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddspulse.llm.corpus import TABLES
from oddspulse.llm.html_extraction import (
    extract_main_text,
    aggregate_recurring_tokens,
    extract_token_occurrences,
)
from oddspulse.llm.html_pages import Block, parse_page
from oddspulse.llm.html_templates import SiteTemplate, main_text
from tests.llm.random_sites import Site
from tests.llm.support import prose, table
from tests.support import rows

NAV_LINKS = "".join(f'<a href="/{i}">Section {i}</a> ' for i in range(5))
LEGAL_TEXT = prose(-1, 300)

# Like the article itself, the {advert} and {comments} placeholders vary from page to page.
LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><nav>{NAV_LINKS}</nav></header><div class="cookie-bar">We use cookies</div>
        <main><article><header><h1>{{title}}</h1></header>{{body}}<div class="ad-slot">{{advert}}</div>
        <form><p>Subscribe</p></form></article><section id="comments">{{comments}}</section></main>
        <aside>{LEGAL_TEXT}</aside><footer>{{advert}}</footer>""",
    "opaque": f"""<div class="q1">{NAV_LINKS}</div><div class="q2"><p>{LEGAL_TEXT}</p></div><div class="q3">{{advert}}</div>
        <div class="q4"><div class="q5"><h1>{{title}}</h1>{{body}}<p class="q6">Read more every day</p></div>
        <div class="q7"><h3>Voices</h3>{{comments}}</div></div>""",
    "title-apart": f"""<div class="k1"><h1>The Site</h1></div><div class="k2"><h1>{{title}}</h1>
        <div class="k3">{{body}}</div></div><div class="k4">{{comments}}</div><div class="k5">{LEGAL_TEXT}</div>""",
    "classless": f"<div>{NAV_LINKS}</div><div><h1>{{title}}</h1>{{body}}</div><div>{{advert}}</div><div>{LEGAL_TEXT}</div>",
    "table": f"<table><tr><td>{NAV_LINKS}<td><h2>{{title}}</h2>{{body}}<td>{LEGAL_TEXT}<tr><td>Imprint</table>",
    "wrapped": """<form><div class="layout-sidebar"><div><h1>{title}</h1>{body}</div>
        <div id="sidebar">{advert}</div></div></form>""",
    "inner-comments": "<main><h1>{title}</h1>{body}<section><h2>Comments (3)</h2>{comments}</section></main>",
}


def make_page(layout: str, seed: int, paragraphs: list[str]) -> tuple[str, str]:
    """Return the HTML of a generated page and its expected main text."""
    title = prose(seed + 100, 5)
    comment_texts = (prose(seed * 9 + i + 300, 45) for i in range(seed % 5))
    comments = "".join(
        f'<div class="z"><b>reader</b><p>{comment}</p></div>'
        for comment in comment_texts
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    rendered = layout.format(
        title=title, body=body, advert=prose(seed + 200, 12), comments=comments
    )
    return (
        f"<html><head><title>{title}</title></head><body>{rendered}</body></html>",
        "\n".join([title, *paragraphs]),
    )


def article(seed: int) -> list[str]:
    return [
        prose(seed * 10 + n + 1_000, 3 if seed == 4 else 40)
        for n in range(1 + seed % 4)
    ]


@pytest.fixture(scope="module")
def sites() -> dict[str, list[tuple[str, str]]]:
    semantic = LAYOUTS["semantic"]
    classless = LAYOUTS["classless"]
    return {
        **{
            name: [make_page(layout, seed, article(seed)) for seed in range(10)]
            for name, layout in LAYOUTS.items()
        },
        "copies": [make_page(semantic, 1, article(1))] * 10,
        "near-copies": [
            make_page(semantic, seed, [*article(3), f"edition {seed}"])
            for seed in range(10)
        ],
        "common-line": [
            make_page(semantic, seed, [*article(seed), *["Said often."] * (seed % 3)])
            for seed in range(12)
        ],
        "pair": [
            make_page(semantic, seed, [*article(seed), "Said twice."])
            for seed in range(2)
        ],
        "alone": [make_page(semantic, 4, article(4))],
        "shifting": [
            make_page("<div>Today only</div>" * (n % 4 == 1) + classless, n, article(n))
            for n in range(10)
        ],
        "two-layouts": [
            make_page(LAYOUTS["opaque"] if n % 2 else semantic, n, article(n))
            for n in range(21)
        ],
    }


@pytest.fixture(scope="module")
def extracted(spark, sites) -> dict[str, str]:
    pages = [
        (n, f"https://{host}.example/{n}", html)
        for host in sites
        for n, (html, _) in enumerate(sites[host])
    ]
    return dict(
        rows(extract_main_text(table(spark, TABLES["pages"], pages)), "url", "text")
    )


@pytest.mark.parametrize(
    "host",
    [
        *LAYOUTS,
        "copies",
        "near-copies",
        "common-line",
        "pair",
        "alone",
        "shifting",
        "two-layouts",
    ],
)
def test_extracts_main_text_from_every_page(sites, extracted, host):
    for page_id, (_, text) in enumerate(sites[host]):
        assert extracted[f"https://{host}.example/{page_id}"] == text


def count_extraction_mismatches(spark, pages: list[tuple[str, str]]) -> int:
    """Count the pages of a single host whose extracted text differs from the expected text."""
    records = [
        (page_id, f"https://large.example/{page_id}", html)
        for page_id, (html, _) in enumerate(pages)
    ]
    actual = dict(
        rows(
            extract_main_text(table(spark, TABLES["pages"], records)), "page_id", "text"
        )
    )
    return sum(actual[page_id] != text for page_id, (_, text) in enumerate(pages))


@pytest.mark.parametrize(
    ("frame", "rare"),
    [
        ("{}", 40),
        ("{}", 3),
        ('<div id="top">{{advert}}</div><div id="app">{}</div>', 40),
    ],
    ids=["forty pages", "three pages", "within a common frame"],
)
def test_infers_template_for_rare_layout_on_large_host(spark, frame, rare):
    layouts = [
        frame.format(LAYOUTS[name]) for name in ["opaque"] * rare + ["semantic"] * 1_000
    ]
    assert (
        count_extraction_mismatches(
            spark,
            [make_page(layout, n, article(n)) for n, layout in enumerate(layouts)],
        )
        == 0
    )


def test_excludes_duplicate_articles_from_template(spark):
    assert (
        count_extraction_mismatches(
            spark,
            [make_page(LAYOUTS["title-apart"], n, article(n)) for n in range(60)] * 2,
        )
        == 0
    )


ARTICLE_TEMPLATE = "<h1>{title}</h1>{body}"
LATE_ARTICLE_LAYOUTS = {
    "ninth": "<div>teaser</div>" * 8 + f"<div>{ARTICLE_TEMPLATE}</div>",
    "amid-fifty": "".join(
        f'<div class="row-{n}">{ARTICLE_TEMPLATE if n == 30 else "{advert}"}</div>'
        for n in range(50)
    ),
    "table-row": "<table>"
    + "<tr><td>teaser" * 8
    + f"<tr><td>{ARTICLE_TEMPLATE}<tr><td>{LEGAL_TEXT}</table>",
}


@pytest.mark.parametrize("layout", LATE_ARTICLE_LAYOUTS)
def test_extracts_article_after_many_similar_siblings(spark, layout):
    pages = [
        make_page(LATE_ARTICLE_LAYOUTS[layout], seed, article(seed))
        for seed in range(10)
    ]
    assert [main_text(parse_page(html), SiteTemplate()) for html, _ in pages] == [
        text for _, text in pages
    ]
    assert count_extraction_mismatches(spark, pages) == 0


def find_mismatched_hosts(
    spark, pages_by_host: dict[str, list[tuple[str, str]]]
) -> set[str]:
    """Return the hosts with at least one page whose extracted text differs from the expected text."""
    pages = [
        (host, html, text)
        for host in pages_by_host
        for html, text in pages_by_host[host]
    ]
    records = [
        (page_id, f"https://{host}.example/{page_id}", html)
        for page_id, (host, html, _) in enumerate(pages)
    ]
    actual = dict(
        rows(
            extract_main_text(table(spark, TABLES["pages"], records)), "page_id", "text"
        )
    )
    return {
        host for page_id, (host, _, text) in enumerate(pages) if actual[page_id] != text
    }


def render_page_template(markup: str, blocks: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and expected main text, with seeded text for {t} (short title), {a} to {d}, and {long}."""
    word_counts = {"t": 5, "a": 60, "b": 30, "c": 12, "d": 3, "long": 120}
    texts = {
        name: prose(seed * 10 + i, n_words)
        for i, (name, n_words) in enumerate(word_counts.items())
    }
    return markup.format(**texts), blocks.replace("|", "\n").format(**texts)


def test_extracts_article_at_any_depth_below_title(spark):
    def make_layout(depth: int, inner: str, outer: str) -> str:
        return f"<div><h1>{{t}}</h1>{'<div>' * depth}<p>{{a}}</p>{'</div>' * depth}{inner}</div>{outer}"

    noise_div = '<div class="x"><p>{long}</p></div>'
    layouts = {
        f"in{depth}": make_layout(depth, noise_div, "") for depth in range(1, 13)
    }
    layouts |= {
        f"out{depth}": make_layout(depth, "", noise_div)
        for depth in (*range(1, 13), 200)
    }
    hosts = {
        host: [render_page_template(markup, "{t}|{a}", seed) for seed in range(10)]
        for host, markup in layouts.items()
    }
    assert not find_mismatched_hosts(spark, hosts)


# Article content that resembles boilerplate in one respect, as (markup, expected text blocks).
ARTICLE_PARTS = {
    "table": (
        "<table><tr><th>Item<th>Sum<tr><th>Net<td>{d}<tr><td>Tax<td>{c}</table>",
        "Item|Sum|Net|{d}|Tax|{c}",
    ),
    "sentence": (
        "<p>The same words every time.</p><ul><li>Salt<li>{d}</ul>",
        "The same words every time.|Salt|{d}",
    ),
    "links": (
        "<section><h2>Sources</h2><ul><li><a href=1>{b}</a><li><a href=2>{c}</a><li><a href=3>Atlas</a></ul></section>",
        "Sources|{b}|{c}|Atlas",
    ),
    "section-id": ('<section id="market-share"><p>{b}</p></section>', "{b}"),
    "anchor": (
        '<section id="navigation"><h2>Navigation</h2><p>{b}</p></section>',
        "Navigation|{b}",
    ),
    "heading-id": (
        '<h2 id="social-impact">{d}</h2><h2 id="comments">{c}</h2>',
        "{d}|{c}",
    ),
    "span": ('<p>{b} <span class="share-price">{d}</span> {c}</p>', "{b} {d} {c}"),
    "related-work": (
        "<section><h2>Related work</h2><p>{b}</p></section>",
        "Related work|{b}",
    ),
}
PAGE_TEMPLATE = f"<nav>{NAV_LINKS}</nav><article><header><h1>{{t}}</h1><p>{{a}}</p></header><p>{{long}}</p>%s</article>Imprint"


def test_preserves_article_parts_for_any_host_size(spark):
    all_parts = "".join(markup for markup, _ in ARTICLE_PARTS.values()), "|".join(
        b for _, b in ARTICLE_PARTS.values()
    )
    sites = [
        (f"{name}-{size}", *ARTICLE_PARTS[name], size)
        for name in ARTICLE_PARTS
        for size in (1, 2, 7, 8, 10)
    ]
    hosts = {
        host: [
            render_page_template(
                PAGE_TEMPLATE % markup, "{t}|{a}|{long}|" + blocks, seed
            )
            for seed in range(size)
        ]
        for host, markup, blocks, size in [*sites, ("all", *all_parts, 1_000)]
    }
    assert not find_mismatched_hosts(spark, hosts)


def test_template_determines_whether_ambiguous_blocks_are_boilerplate(spark):
    cases = {
        "own-notice": ('<div class="notice"><p>{b}</p></div>', "|{b}"),
        "site-notice": ('<div class="notice"><p>We have moved.</p></div>', ""),
        "site-box": ('<div class="k9"><p>Sign up today.</p></div>', ""),
        "site-links": ("<ul><li><a href=1>Print</a><li><a href=2>Send</a></ul>", ""),
        "teasers": (
            '<div class="related-posts"><h3>More</h3><ul><li><a href=1>{c}</a></ul></div>',
            "",
        ),
    }
    hosts = {
        host: [
            render_page_template(
                PAGE_TEMPLATE % markup, "{t}|{a}|{long}" + blocks, seed
            )
            for seed in range(5)
        ]
        for host, (markup, blocks) in cases.items()
    }
    assert not find_mismatched_hosts(spark, hosts)


def test_equivalence_classes_match_explicit_occurrence_vectors(spark):
    sites = [Site.drawn(seed).pages() for seed in range(12)]
    expected = defaultdict(set)
    actual = defaultdict(set)
    for host, pages in enumerate(sites):
        parsed = [parse_page(html).sequence for _, html, _ in pages]
        counts = [
            Counter(
                item.token if isinstance(item, Block) else item.role for item in items
            )
            for items in parsed
        ]
        for token in set().union(*counts):
            if sum(token in page for page in counts) > 1:
                expected[host, tuple(page[token] for page in counts)].add(token)
    pages_df = table(
        spark,
        TABLES["pages"],
        [(0, url, html) for pages in sites for url, html, _ in pages],
    )
    for *class_key, token in rows(
        aggregate_recurring_tokens(extract_token_occurrences(pages_df)),
        "host",
        "pages",
        "vector",
        "token",
    ):
        actual[tuple(class_key)].add(token)
    assert (
        sorted(map(sorted, actual.values())) == sorted(map(sorted, expected.values()))
        and len(actual) > 50
    )


def test_prefers_many_short_divs_over_one_long_block():
    paragraphs = [prose(seed, 20) for seed in range(60)]
    divs = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    html = f'<div class="a">{divs}</div><div class="b"><p>{LEGAL_TEXT}</p></div>'
    assert main_text(parse_page(html), SiteTemplate()) == "\n".join(paragraphs)


def test_accuracy_on_sites_with_random_layouts(spark):
    pages = [page for seed in range(1_000, 1_300) for page in Site.drawn(seed).pages()]
    pages_df = table(
        spark,
        TABLES["pages"],
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(pages)],
    )
    actual = dict(rows(extract_main_text(pages_df), "url", "text"))
    expected_words = Counter(
        (url, word) for url, _, text in pages for word in text.split()
    )
    actual_words = Counter(
        (url, word) for url, text in actual.items() for word in text.split()
    )
    true_positives = (expected_words & actual_words).total()
    assert (
        true_positives >= 0.97 * expected_words.total()
        and true_positives >= 0.97 * actual_words.total()
    )
    assert sum(actual[url] == text for url, _, text in pages) >= 0.9 * len(pages)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just  text, 1 < 2", "just text, 1 < 2"),
        (f"<nav>{NAV_LINKS}</nav><footer>Imprint</footer>", ""),
        (
            "<P>a&amp;b&nbsp;&#x1F4C8; &lt;i&gt;\n c<b>d</b><p><b>e<br>f",
            "a&b 📈 <i> cd\ne\nf",
        ),
        (
            '<script>if (a<b) x="</p>"</script><!-- <p>no</p> --><p title="a>b">yes</p><style>p{}',
            "yes",
        ),
        (
            '<p>a <span hidden>b</span><button>c</button>d</p><p style="display: none">e</p>',
            "a d",
        ),
        (
            "<article><p>a<ul><li>b<li>c<ul><li>d</ul></ul><table><tr><td>e<td>f</table></article>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<div><div>a paragraph in a div</div><div>b</div></div>",
            "a paragraph in a div\nb",
        ),
        ('<pre><span class="comment"># kept</span></pre></div></b>', "# kept"),
        (
            "<article><section><p>one two three</p></section><section><p>4</p></section></article>",
            "one two three\n4",
        ),
        ("<header><h1>The Site</h1></header><h2>Title</h2><p>a</p>", "Title\na"),
        (
            "<title>Hi | X</title><div><div><h2>Hi</h2></div><div id=b><p>a long text</div></div>",
            "Hi\na long text",
        ),
        (
            "<div><h1>T</h1><section><p>one two three</section><section><p>4</section></div>",
            "T\none two three\n4",
        ),
        *(
            (
                f"<{tag}><h1>T</h1><div><p>{LEGAL_TEXT}</div><section><p>a</section><section><p>b",
                f"T\n{LEGAL_TEXT}\na\nb",
            )
            for tag in ("article", "div")
        ),
        (
            '<article><p>a <a href="/">b</a></p><div id=x>Cheap <a href="/">Buy</a></div><p>c</p></article>',
            "a b\nc",
        ),
        ('<article><div>a <a href="/">b</a></div><div>c</div></article>', "a b\nc"),
        (
            "<main><h1>T</h1><p>a</p><div><h2>2 Responses</h2><p>b</div><div><h2>Responses</h2></div>",
            "T\na\nResponses",
        ),
        ("a&#" + "9" * 5_000 + ";b", "a\ufffdb"),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(html, text):
    assert main_text(parse_page(html), SiteTemplate()) == text


TAGS = "p div h1 h2 li td tr a b header article main nav svg script".split()
TAG_SOUP_TOKENS = [
    f"<{slash}{tag}{attr}>"
    for tag in TAGS
    for slash in ("", "/")
    for attr in ("", " class=header", " id='ad'")
]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(TAG_SOUP_TOKENS)
        | st.sampled_from(["word ", "<", "<!--", "&", "Comments"]),
        max_size=40,
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = main_text(parse_page("".join(fragments)), SiteTemplate())
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())
