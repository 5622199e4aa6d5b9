"""Infer a site's template from token equivalence classes (Arasu and Garcia-Molina, 2003).

A token is an element's role or a text within that role, and its occurrence vector holds its count on each page of
the host. Tokens generated by the same template fragment share a vector and form an equivalence class. A class is
valid if its tokens are consistently ordered and it is nested in valid classes. Text not covered by a valid class
is slot content, and the slot with the most prose contains the article.

Text within that slot is removed only if it both repeats across the site and has markup that separates it from the
article: its own container, a link-only list, or a name commonly used for boilerplate.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import dropwhile, pairwise, takewhile
from typing import NamedTuple

from oddspulse.llm.html_pages import (
    FURNITURE,
    HEADER,
    HEADINGS,
    ROOT_ROLE,
    SUSPECT,
    Block,
    Element,
    Page,
)

# Per-character weight for slots whose tag marks them as the main content.
TAG_WEIGHTS = {"article": 10, "main": 3}
# Weight for slots that contain or directly follow the page title, which favours them over comments and teasers.
TITLE_WEIGHT = 5
# A slot with at least this fraction of the best slot's prose is part of it, or holds the article in another layout.
RUNNER_UP_RATIO = 0.25
# Pages are treated as duplicates, not template instances, if less than this fraction of their main text varies.
MIN_VARIATION = 0.1


class Token(NamedTuple):
    """A token's statistics over a set of pages. A text token has an empty `tag` and its element as `parent`.

    `prose` and `titles` count the unmarked characters and titles in a text, or directly inside a container.
    `leads` counts how often a container holds the text directly after a title. `earliest` and `latest` bound the
    token's first position on each page, and `several_titles` is true if those pages have different titles.
    `repeated_prose` and `repeated_titles` are subtracted from a container's totals to count each text on one page only.
    """

    token: int
    parent: int
    container: int
    kind: int
    tag: str
    prose: int
    titles: int
    leads: int
    earliest: int
    latest: int = 0
    pages: int = 1
    vector: int = 0
    several_titles: bool = False
    repeated_prose: int = 0
    repeated_titles: int = 0


@dataclass(frozen=True)
class SiteTemplate:
    """A site's article slot roles (best first), template texts, and inserts (template texts found in most articles).

    `varies` is true if the site's pages differ, in which case any text not in `texts` is page-specific.
    """

    slots: tuple[int, ...] = ()
    texts: frozenset[int] = frozenset()
    inserts: frozenset[int] = frozenset()
    varies: bool = False


def count_page_tokens(page: Page) -> list[tuple[Token, int]]:
    """Return the distinct tokens of a page with their occurrence counts."""
    first_seen = {}
    counts = Counter()
    prose = Counter()
    titles = Counter()
    for position, item in enumerate(page.sequence):
        if isinstance(item, Block):
            token, owner = item.token, item.owner
            first_seen.setdefault(
                token, (owner.role, owner.container.role, 0, "", position)
            )
            if not owner.marks:
                for key in (token, owner.container.role):
                    prose[key] += item.prose
                    titles[key] += owner.is_title
        else:
            token = item.role
            first_seen.setdefault(
                token,
                (
                    (item.parent or item).role,
                    item.container.role,
                    item.kind,
                    item.tag,
                    position,
                ),
            )
        counts[token] += 1
    leads = Counter(
        container.role for container, *_ in _iter_title_container_paths(page)
    )
    return [
        (
            Token(
                token, *metadata, prose[token], titles[token], leads[token], position
            ),
            counts[token],
        )
        for token, (*metadata, position) in first_seen.items()
    ]


def infer_template(layout_tokens: Iterable[Token]) -> SiteTemplate:
    """Infer the template for one layout, given a page's tokens that repeat on its host, with host-level totals."""
    tokens = {token.token: token for token in layout_tokens}
    tokens = {
        key: token
        for key, token in tokens.items()
        if token.tag or not _is_duplicate_article_text(token, tokens[token.parent])
    }
    elements = _discount_cross_layout_duplicates(tokens)
    texts = [token for token in _iter_nested_class_tokens(tokens) if not token.tag]
    total_weights = _compute_slot_weights(elements, [])
    variable_weights = _compute_slot_weights(elements, texts)
    if max(variable_weights.values()) < MIN_VARIATION * max(total_weights.values()):
        return SiteTemplate(_select_best_slots(elements, total_weights))
    slots = _select_best_slots(elements, variable_weights)

    def is_insert(text: Token) -> bool:
        ancestor = elements[text.parent]
        while ancestor.token != ROOT_ROLE and not variable_weights.get(ancestor.token):
            ancestor = elements[ancestor.parent]
        return (
            not text.titles
            and 2 * text.pages > ancestor.pages
            and 2 * variable_weights[ancestor.token] >= total_weights[ancestor.token]
        )

    inserts = frozenset(text.token for text in texts if is_insert(text))
    return SiteTemplate(
        slots, frozenset(text.token for text in texts), inserts, varies=True
    )


def main_text(page: Page, template: SiteTemplate) -> str:
    """Extract the page's title and the text of its article slot."""
    body = _find_article_slot(page, template)
    if body is None:
        return ""
    article_elements = _collect_article_elements(page, body)
    blocks = [
        block
        for block in page.blocks
        if block.owner in article_elements and _is_content(block, body, template)
    ]
    blocks = _drop_teasers(_drop_boilerplate_containers(blocks, template), body)
    if blocks and not any(block.owner.is_title for block in blocks):
        blocks[:0] = _select_headlines(
            page.blocks[: page.blocks.index(blocks[0])], body, template
        )
    return "\n".join(block.text for block in _drop_template_inserts(blocks, template))


def _iter_title_container_paths(page: Page) -> Iterator[list[Element]]:
    """For each title, yield the path from the next text's container up to their lowest common ancestor."""
    for title, following in pairwise(
        block.owner for block in page.blocks if not block.owner.marks
    ):
        if title.is_title:
            path = [following.container]
            while path[-1] is not title:
                if title.depth > path[-1].depth:
                    title = title.parent
                else:
                    path.append(path[-1].parent)
            if title.parent:
                yield path


def _is_duplicate_article_text(text: Token, owner: Token) -> bool:
    """Check if a text is from a duplicated article: it has one title and is on at most half its element's pages."""
    return not text.several_titles and 2 * text.pages <= owner.pages


def _discount_cross_layout_duplicates(tokens: Mapping[int, Token]) -> dict[int, Token]:
    """Return a layout's elements, counting static text from the host's other layouts only once."""
    prose, titles = Counter(), Counter()
    for token in tokens.values():
        if token.tag:
            prose[token.token] += token.prose - token.repeated_prose
            titles[token.token] += token.titles - token.repeated_titles
        else:
            prose[token.container] += token.prose - token.prose // token.pages
            titles[token.container] += token.titles - token.titles // token.pages
    return {
        role: token._replace(prose=prose[role], titles=titles[role])
        for role, token in tokens.items()
        if token.tag
    }


def _iter_nested_class_tokens(tokens: Mapping[int, Token]) -> Iterator[Token]:
    """Yield tokens that are consistently ordered within their class and nested in valid tokens, outermost first."""
    valid_tokens, last_by_class = {ROOT_ROLE}, {}
    for token in sorted(
        tokens.values(), key=lambda token: (-token.pages, token.earliest, token.token)
    ):
        previous = last_by_class.get(class_key := (token.pages, token.vector))
        in_order = (
            previous is None
            or previous.earliest < token.earliest
            and previous.latest < token.latest
        )
        if in_order:
            last_by_class[class_key] = token
        # A role is tied to its parent regardless of position, but out-of-order text is treated as page content.
        if token.parent in valid_tokens and (in_order or token.tag):
            valid_tokens.add(token.token)
            yield token


def _compute_slot_weights(
    elements: Mapping[int, Token], template_texts: Iterable[Token]
) -> dict[int, int]:
    """Compute each container's prose length, excluding template texts and applying tag and title weights.

    Weights are scaled to the host's total page count so that containers in rare layouts are not penalised.
    """
    prose = Counter()
    titles = Counter()
    tag_weights = {}
    for text in template_texts:
        prose[text.container] -= text.prose
        titles[text.container] -= text.titles
    for element in sorted(elements.values(), key=lambda token: token.earliest):
        tag_weights[element.token] = max(
            TAG_WEIGHTS.get(element.tag, 1), tag_weights.get(element.parent, 1)
        )
    title_roles = {
        role
        for role, element in elements.items()
        if element.leads or element.titles + titles[role]
    }
    factors = {
        role: tag_weights[role] * (TITLE_WEIGHT if role in title_roles else 1)
        for role in elements
    }
    total_pages = elements[ROOT_ROLE].pages
    return {
        role: (element.prose + prose[role])
        * total_pages
        // element.pages
        * factors[role]
        for role, element in elements.items()
        if role == element.container
    }


def _select_best_slots(
    elements: Mapping[int, Token], weights: Mapping[int, int]
) -> tuple[int, ...]:
    """Select the top slots and expand each to the container its text spans. Same-kind fragments are scored together."""
    weight_by_kind = Counter()
    for role, weight in weights.items():
        weight_by_kind[elements[role].kind] += weight
    parent_roles = {element.parent for element in elements.values()}
    title_containers = _find_title_containers(elements)
    sections = (
        role
        for role, weight in weights.items()
        if weight and elements[role].tag == "section"
    )
    section_containers = title_containers & {
        elements[elements[role].parent].container for role in sections
    } - {ROOT_ROLE}

    def can_expand(role: int) -> bool:
        return (
            role != ROOT_ROLE
            and elements[role].tag != "article"
            and role not in title_containers
        )

    def is_fragment(role: int) -> bool:
        outer = elements[elements[role].parent].container
        has_same_kind = weight_by_kind[elements[role].kind] > weights[role]
        return outer != ROOT_ROLE and (
            role not in parent_roles or has_same_kind and outer in title_containers
        )

    def expand_slot(role: int) -> int:
        weight = weights[role]
        while can_expand(role):
            outer = elements[elements[role].parent].container
            added_weight = (
                weights[outer] + weight_by_kind[elements[role].kind] - weights[role]
            )
            if outer not in section_containers and added_weight < (
                1 if is_fragment(role) else RUNNER_UP_RATIO * weight
            ):
                break
            role, weight = outer, weight + added_weight
        return role

    fragments = [
        role
        for role in weights
        if weights[role] and can_expand(role) and is_fragment(role)
    ]
    fragment_weights = Counter()
    for role in fragments:
        fragment_weights[elements[role].kind] += weights[role]
    totals = {
        **weights,
        **{role: fragment_weights[elements[role].kind] for role in fragments},
    }
    min_weight = max(1, RUNNER_UP_RATIO * max(weights.values()))
    ranked_roles = sorted(
        (role for role in totals if totals[role] >= min_weight),
        key=lambda role: (-totals[role], role),
    )
    return tuple(dict.fromkeys(map(expand_slot, ranked_roles)))


def _find_title_containers(elements: Mapping[int, Token]) -> set[int]:
    """Find the innermost container holding each title and the text after it, falling back to the title's container."""
    containers = [
        token
        for token in elements.values()
        if token.token == token.container != ROOT_ROLE
    ]
    outermost_first = sorted(containers, key=lambda token: token.earliest)
    lead_roles = {token.token for token in containers if token.leads}
    for token in reversed(outermost_first):
        if token.token in lead_roles:
            lead_roles.add(elements[token.parent].container)
    nearest_lead = {}
    for token in outermost_first:
        nearest_lead[token.token] = (
            token.token
            if token.token in lead_roles
            else nearest_lead.get(elements[token.parent].container)
        )
    return {
        nearest_lead.get(role) or role
        for role, element in elements.items()
        if element.titles
    }


def _find_article_slot(page: Page, template: SiteTemplate) -> Element | None:
    """Find the page's best template slot. If there is none or the title is elsewhere, infer one from the page."""
    lead_elements = {
        element
        for elements in _iter_title_container_paths(page)
        for element in elements
    }
    by_role = _select_best_per_role(page, template, lead_elements)
    template_slots = [by_role[role] for role in template.slots if role in by_role]
    if title_slots := [slot for slot in template_slots if slot in lead_elements] or [
        slot for slot in template_slots if slot.has_title
    ]:
        return title_slots[0]
    tokens = [token for token, _ in count_page_tokens(page)]
    elements = {token.token: token for token in tokens if token.tag}
    weights = _compute_slot_weights(
        elements, [token for token in tokens if token.token in template.texts]
    )
    page_slots = [by_role[role] for role in _select_best_slots(elements, weights)]
    title_slots = [
        slot for slot in page_slots if slot.has_title or slot in lead_elements
    ]
    alternative_slots = [
        slot
        for slot in title_slots
        if template_slots and slot not in _ancestors_to_article(template_slots[0])
    ]
    return next(iter(alternative_slots + template_slots + page_slots), None)


def _select_best_per_role(
    page: Page, template: SiteTemplate, lead_elements: set[Element]
) -> dict[int, Element]:
    """Select one unmarked element per role, ranking candidates (e.g. a column's cells) by title and variable prose."""
    prose = Counter()
    for block in page.blocks:
        if not block.owner.marks and block.token not in template.texts:
            prose[block.owner] += block.prose
    unmarked = [element for element in reversed(page.elements) if not element.marks]
    for element in unmarked:
        prose[element.parent] += prose[element]
    unmarked.sort(
        key=lambda element: (
            prose[element] > 0,
            element in lead_elements,
            element.has_title,
            prose[element],
        )
    )
    return {element.role: element for element in unmarked}


def _collect_article_elements(page: Page, body: Element) -> set[Element]:
    """Collect the elements in `body` and any enclosing `article`, excluding record lists that follow the body."""
    ancestors = _ancestors_to_article(body)
    article_elements = set(ancestors) if ancestors[-1].tag == "article" else {body}
    kinds = {element.kind for element in article_elements}
    body_elements = {body}
    sections = {
        element.parent
        for element in page.elements
        if element.tag == "p" and element.parent.tag == "section"
    }
    for element in page.elements:
        if (
            element.parent in body_elements
            or element.parent in article_elements
            and element in sections
        ):
            body_elements.add(element)
        elif element.parent in article_elements:
            if (
                element.kind in kinds
                or element.tag == "td"
                or page.kinds.get(element.kind, 1) == 1
            ):
                article_elements.add(element)
    return article_elements | body_elements


def _drop_boilerplate_containers(
    blocks: list[Block], template: SiteTemplate
) -> list[Block]:
    """Filter possible boilerplate containers using the template, always dropping those that precede the article.

    A link list is kept unless most articles have the same one. A container with a boilerplate-like name is kept
    if the site template shows that it mostly holds page-specific prose.
    """
    text_length = Counter()
    page_prose = Counter()
    boxes_with_content = set()
    for block in blocks:
        if box := block.owner.box:
            text_length[box] += len(block.text)
            page_prose[box] += block.prose * (
                template.varies and block.token not in template.texts
            )
            if block.token not in template.inserts:
                boxes_with_content.add(box)

    def should_keep(box: Element) -> bool:
        if box.marks & SUSPECT:
            return 2 * page_prose[box] > text_length[box]
        return box in boxes_with_content and not box.marks & HEADER

    content_blocks = (
        block for block in blocks if not block.owner.box or should_keep(block.owner.box)
    )
    return list(dropwhile(lambda block: block.owner.box, content_blocks))


def _drop_template_inserts(blocks: list[Block], template: SiteTemplate) -> list[Block]:
    """Drop text shared by most articles if its kind of `div` or named paragraph contains nothing else.

    Headings, lists, tables and plain paragraphs mixed in with article content are kept however often they repeat.
    """
    if not template.inserts:
        return blocks
    content_elements = set()
    for block in blocks:
        if block.token not in template.inserts or block.owner.in_list:
            content_elements.update(
                takewhile(
                    lambda element: element not in content_elements,
                    block.owner.outwards(),
                )
            )
    content_kinds = {element.kind for element in content_elements}

    def is_standalone_insert(owner: Element) -> bool:
        if owner.container.tag == "div" and owner.container.kind not in content_kinds:
            return True
        return (
            bool(owner.name)
            and owner.tag not in HEADINGS
            and owner.kind not in content_kinds
        )

    return [block for block in blocks if not is_standalone_insert(block.owner)]


def _drop_teasers(blocks: list[Block], body: Element) -> list[Block]:
    """Drop `div` blocks in nested container kinds where every text ends in a link, such as adverts and teasers."""
    content_kinds = {
        block.owner.container.kind
        for block in blocks
        if not block.ends_in_link or block.owner.is_title
    }
    if not content_kinds:
        return blocks
    return [
        b
        for b in blocks
        if b.owner.container.kind in content_kinds
        or b.owner.container is body
        or b.owner.tag != "div"
    ]


def _ancestors_to_article(element: Element) -> list[Element]:
    """Return an element and its ancestors up to the nearest `article`, or up to the root if there is none."""
    ancestors = [element]
    while ancestors[-1].parent and ancestors[-1].tag != "article":
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _is_content(block: Block, body: Element, template: SiteTemplate) -> bool:
    """Check if a block is content. Article headers (headings and lead) qualify; site headers and boilerplate do not."""
    owner = block.owner
    if owner.marks & FURNITURE or not owner.marks & HEADER:
        return not owner.marks & FURNITURE
    if _ancestors_to_article(owner)[-1].tag == "article":
        return owner.tag in HEADINGS or block.token not in template.inserts
    parent = owner.container.parent or owner.container
    if template.texts and (owner.tag in HEADINGS or block.token in template.texts):
        return block.token not in template.texts
    return parent in (body, body.parent) and parent.role != ROOT_ROLE


def _select_headlines(
    preceding: list[Block], body: Element, template: SiteTemplate
) -> list[Block]:
    """From the blocks before the body, select the last title, its lead text and any heading directly above the body."""
    unboxed = (
        block
        for block in preceding
        if not block.owner.box and block.token not in template.texts
    )
    candidates = [block for block in unboxed if _is_content(block, body, template)]
    start = max(
        (index for index, block in enumerate(candidates) if block.owner.is_title),
        default=len(candidates),
    )
    title_blocks = [
        block
        for block in candidates[start:]
        if block.owner.container is candidates[start].owner.container
    ]
    adjacent_headings = [
        block
        for block in candidates[-1:]
        if block is preceding[-1] and block.owner.tag in HEADINGS
    ]
    return title_blocks + [
        block for block in adjacent_headings if block not in title_blocks
    ]
