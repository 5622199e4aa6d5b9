"""Websites with random layouts and ground-truth article text. All pages are synthetic."""

import random
from dataclasses import dataclass

from tests.llm.support import prose

# Maps each page section to its semantic HTML tag and descriptive CSS class names.
PAGE_SECTIONS = {
    "header": ("header", ["site-header", "masthead"]),
    "menu": ("nav", ["main-menu", "navbar"]),
    "notice": ("div", ["cookie-notice", "consent"]),
    "sidebar": ("aside", ["sidebar", "widget-area"]),
    "advert": ("div", ["ad-slot", "sponsored"]),
    "related": ("aside", ["related-posts", "recommended"]),
    "comments": ("section", ["comments", "comment-list"]),
    "comment": ("article", ["comment", "reply"]),
    "footer": ("footer", ["footer", "site-footer"]),
    "main": ("main", ["content", "primary"]),
    "article": ("article", ["post", "story"]),
    "title": ("div", ["entry-title", "headline"]),
    "body": ("div", ["entry-content", "story-body"]),
    "paragraph": ("div", ["para", "text"]),
    "box": ("div", ["box", "inner"]),
}
LAYOUT_OPTIONS = {
    "naming": ["semantic", "telling", "opaque", "opaque", "none"],
    "title": ["h1", "h1", "h1", "h2", "h2", "div"],
    "declared": ["{title} | {site}", "{site}: {title}", "{title}", "{site}", ""],
    "title_apart": [False, False, True],
    "body": ["plain", "plain", "wrapped", "split", "sections", "divs", "breaks"],
    "sidebar": ["none", "fixed", "teasers", "changing"],
    "comments": ["none", "boxes", "boxes", "list"],
    "heading": ["Comments", "{} responses", "Voices", ""],
    "site_name": ["h1", "b"],
    "inner_advert": [False, True],
    "sidebar_first": [False, True],
    "rich": [False, True],
    "pages": [1, 3, 8, 25],
}


@dataclass(frozen=True)
class Site:
    """A site with one value for each of `LAYOUT_OPTIONS` and a CSS class name for each of `PAGE_SECTIONS`."""

    seed: int
    style: dict
    names: dict

    @classmethod
    def drawn(cls, seed: int) -> "Site":
        rng = random.Random(seed)
        style = {name: rng.choice(options) for name, options in LAYOUT_OPTIONS.items()}
        is_opaque = style["naming"] == "opaque"
        class_names = {
            section: (
                _random_words(rng, 1, 1)
                if is_opaque
                else rng.choice(PAGE_SECTIONS[section][1])
            )
            for section in PAGE_SECTIONS
        }
        return cls(seed, style, class_names)

    def pages(self) -> list[tuple[str, str, str]]:
        """Return the URL, HTML and main text of each page."""
        page_numbers = range(self.style["pages"])
        return [
            (
                f"https://s{self.seed}.example/{n}",
                *self._page(random.Random(f"{self.seed}/{n}")),
            )
            for n in page_numbers
        ]

    def _part(self, section: str, inner_html: str) -> str:
        tag = PAGE_SECTIONS[section][0] if self.style["naming"] == "semantic" else "div"
        class_attr = (
            "" if self.style["naming"] == "none" else f' class="{self.names[section]}"'
        )
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _page(self, page_rng: random.Random) -> tuple[str, str]:
        site_rng = random.Random(self.seed)
        tag = self.style["site_name"]
        site_name = _random_words(site_rng, 2, 3)
        header = self._part(
            "header",
            f"<{tag}>{site_name}</{tag}><p>{_random_words(site_rng, 4, 12)}</p>",
        )
        header += self._part("menu", _random_links(site_rng, 1))
        notice = self._part(
            "notice", f"<p>{_random_words(site_rng, 15, 50)}</p><button>OK</button>"
        )
        form = f"<form><p>{_random_words(site_rng, 5, 20)}</p><input name=mail></form>"
        footer = self._part(
            "footer",
            f"<p>{_random_words(site_rng, 10, 60)}</p>{_random_links(site_rng, 1)}",
        )
        article, blocks = self._article(page_rng)
        related = self._part(
            "related",
            f"<h3>{_random_words(site_rng, 2, 2)}</h3>{_random_links(page_rng, 7)}",
        )
        columns = [
            self._part("main", article + related + self._comments(page_rng) + form),
            self._sidebar(site_rng, page_rng),
        ]
        content = self._part(
            "box", "".join(columns[:: -1 if self.style["sidebar_first"] else 1])
        )
        body = (
            header
            + notice * page_rng.randrange(2)
            + self._part("advert", _random_words(page_rng, 5, 25))
            + content
            + footer
        )
        page_title = self.style["declared"].format(title=blocks[0], site=site_name)
        return (
            f"<html><head><title>{page_title}</title></head><body>{body}</body></html>",
            "\n".join(blocks),
        )

    def _article(self, rng: random.Random) -> tuple[str, list[str]]:
        layout = self.style["body"]
        title = _random_words(rng, 3, 9)
        tag = self.style["title"]
        elements = [
            self._piece(rng, self.style["rich"] and index > 0)
            for index in range(rng.randint(1, 9))
        ]
        midpoint = (len(elements) + 1) // 2
        halves = [
            "".join(markup for markup, _ in half)
            for half in (elements[:midpoint], elements[midpoint:])
            if half
        ]
        if layout in ("split", "sections"):
            halves = [
                (
                    self._part("body", half)
                    if layout == "split"
                    else f"<section>{half}</section>"
                )
                for half in halves
            ]
        # Without class names, an advert inside the article would be indistinguishable from a paragraph.
        has_advert = self.style["inner_advert"] and self.style["naming"] != "none"
        advert = self._part(
            "advert",
            f'{_random_words(rng, 4, 15)} <a href="//shop.example">Buy now</a>',
        )
        body = (advert * has_advert).join(halves)
        body = self._part("body", body) if layout in ("wrapped", "breaks") else body
        texts = [text for _, blocks in elements for text in blocks]
        heading = (
            self._part("title", title) if tag == "div" else f"<{tag}>{title}</{tag}>"
        )
        heading = self._part("box", heading) if self.style["title_apart"] else heading
        return self._part("article", heading + body), [title, *texts]

    def _piece(self, rng: random.Random, rich: bool) -> tuple[str, list[str]]:
        """Return the markup and text blocks of a random paragraph or other article element."""
        tag = (
            rng.choice(["p", "p", "p", "h2", "ul", "table", "blockquote", "pre"])
            if rich
            else "p"
        )
        if tag in ("ul", "table"):
            items = [_random_words(rng, 1, 10) for _ in range(4)]
            template = (
                "<li>{}</li>" * 4
                if tag == "ul"
                else "<tr><td>{}</td><td>{}</td></tr>" * 2
            )
            return f"<{tag}>{template.format(*items)}</{tag}>", items
        if tag != "p":
            text = _random_words(rng, 2, 6 if tag == "h2" else 40)
            return f"<{tag}>{text}</{tag}>", [text]
        prefix = _random_words(rng, 3, 50)
        link_text = _random_words(rng, 1, 4)
        suffix = _random_words(rng, 3, 40)
        inner_html = (
            f'{prefix}\n  <a href="/more">{link_text}</a> &amp; <em>{suffix}</em>'
        )
        markup_by_layout = {
            "divs": self._part("paragraph", inner_html),
            "breaks": f"{inner_html}<br><br>",
        }
        return markup_by_layout.get(self.style["body"], f"<p>{inner_html}</p>"), [
            f"{prefix} {link_text} & {suffix}"
        ]

    def _comments(self, rng: random.Random) -> str:
        if self.style["comments"] == "none":
            return ""
        comments = [
            f"<b>{_random_words(rng, 1, 2)}</b><p>{_random_words(rng, 5, 70)}</p>"
            for _ in range(rng.randrange(7))
        ]
        boxes_html = "".join(self._part("comment", comment) for comment in comments)
        list_html = "<ol>{}</ol>".format(
            "".join(f"<li>{comment}</li>" for comment in comments)
        )
        heading = (
            f"<h3>{self.style['heading'].format(len(comments))}</h3>"
            if self.style["heading"]
            else ""
        )
        return self._part(
            "comments",
            heading + (list_html if self.style["comments"] == "list" else boxes_html),
        )

    def _sidebar(self, site_rng: random.Random, page_rng: random.Random) -> str:
        teasers = (
            f'<h4><a href="/t">{_random_words(page_rng, 3, 8)}</a></h4><p>{_random_words(page_rng, 10, 30)}</p>'
            for _ in range(4)
        )
        markup_by_layout = {
            "fixed": f"<p>{_random_words(site_rng, 30, 200)}</p>",
            "changing": f"<p>{_random_words(page_rng, 20, 80)}</p>",
            "teasers": "".join(self._part("box", teaser) for teaser in teasers),
        }
        inner_html = markup_by_layout.get(self.style["sidebar"])
        return (
            self._part(
                "sidebar", f"<h3>{_random_words(site_rng, 1, 3)}</h3>{inner_html}"
            )
            if inner_html
            else ""
        )


def _random_words(rng: random.Random, min_words: int, max_words: int) -> str:
    return prose(rng.getrandbits(64), rng.randint(min_words, max_words))


def _random_links(rng: random.Random, max_words: int) -> str:
    return "<ul>{}</ul>".format(
        "".join(
            f'<li><a href="/{n}">{_random_words(rng, 1, max_words)}</a></li>'
            for n in range(5)
        )
    )
