"""Tokenise a single HTML page and extract its article text from the content slots of a site template.

Parsing never drops visible text. Boilerplate signals in an element's markup are only recorded as evidence about
a slot, and never count against the article or its ancestors.
"""

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tag categories. Containers are block elements that can hold an entire article.
CONTAINER_TAGS = frozenset("body main article section div td center".split())
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hgroup legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}
# Tags that never contain an article, and class, id or role keywords that indicate site boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg template".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)

MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Matches numeric character references that are too long for Python to convert.
OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")

# Element traits as bit flags. The last three are boilerplate signals, strongest first: a boilerplate tag or hidden
# element (APART), a boilerplate name (NAMED), or only a boilerplate keyword within the name (HINTED).
CONTAINER, LIST, MAIN, ARTICLE, TITLE, HEADING, PROSE, FORM, APART, NAMED, HINTED = (
    1 << bit for bit in range(11)
)
BOILERPLATE_TRAITS = APART | NAMED | HINTED
TAGS_BY_TRAIT = {
    CONTAINER: CONTAINER_TAGS,
    LIST: {"ul", "ol"},
    MAIN: {"main"},
    ARTICLE: {"article"},
    TITLE: {"h1"},
    HEADING: HEADING_TAGS,
    PROSE: PROSE_TAGS,
    FORM | NAMED: {"form"},
    APART: BOILERPLATE_TAGS,
}
TRAITS_BY_TAG = {
    tag: sum(bits for bits, tags in TAGS_BY_TRAIT.items() if tag in tags)
    for tag in BLOCK_TAGS | BOILERPLATE_TAGS
}
# Slots above this ratio of repeated to unique characters are treated as rotating ads or notices.
REPEATED_TO_UNIQUE_RATIO = 4


class Page(NamedTuple):
    """A parsed page, stored as three sets of parallel lists.

    *Tokens* are the start and end tags of block elements and the text blocks, each hashed with its DOM path.
    *Elements* are the block elements plus inline elements flagged as boilerplate, with parents before children.
    A *piece* is the text fragment that belongs to one element within one text block.
    """

    tokens: list[int]
    # Per element: parent index, trait flags, and the start token of the nearest container (itself or an ancestor).
    parents: list[int]
    traits: list[int]
    slots: list[int]
    # Per piece: owning element, token index of its block, non-link character count, and text.
    owners: list[int]
    places: list[int]
    weights: list[int]
    texts: list[str]


class SlotStats(NamedTuple):
    """A host's character counts for one container: unique to a page (``novel``) or repeated on many (``recycled``)."""

    novel: int = 0
    recycled: int = 0


class _OpenTag(NamedTuple):
    tag: str
    path: int
    element: int


def hash_path(parent_hash: int, name: str) -> int:
    return xxh3_64_intdigest(name.encode(), parent_hash) >> 1


def _describe_element(
    tag: str, attribute_text: str, in_content: bool
) -> tuple[str, int]:
    """Return an element's DOM path segment, stripped of page-specific numbers, and its trait flags."""
    traits = TRAITS_BY_TAG.get(tag, 0) | NAMED * (tag == "header" and not in_content)
    if not attribute_text:
        return tag, traits
    attributes = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        traits |= APART
    if attributes.get("role") == "main":
        traits |= MAIN

    names = [
        attributes.get("id", ""),
        *attributes.get("class", "").split(),
        attributes.get("role", ""),
    ]
    id_words, *class_words = (
        re.findall(r"(?<![a-z0-9])([a-z]+)[0-9]*(?![a-z0-9])", name) for name in names
    )
    words = [*id_words, *itertools.chain(*class_words)]
    keywords = (
        BOILERPLATE_KEYWORDS
        if in_content or "header" not in words
        else BOILERPLATE_KEYWORDS | {"header"}
    )
    # The last word of a class gives the element's type. Ids are often generated from headings, so every word must match.
    if (id_words and keywords.issuperset(id_words)) or any(
        name[-1] in keywords for name in class_words if name
    ):
        traits |= HINTED if tag in HEADING_TAGS else NAMED
    elif not keywords.isdisjoint(words):
        traits |= HINTED
    return " ".join([tag, *words]), traits


def tokenise(source: str, seed: int = 0) -> Page:
    """Parse HTML into a ``Page``, inferring omitted end tags. Pages with different seeds share no tokens."""
    page = Page([seed], [0], [CONTAINER], [seed], [], [], [], [])
    stack = [_OpenTag("body", seed, 0)]
    open_blocks = ["body"]
    open_tag_counts = Counter()
    in_content, text_buffer = [False], []

    def add_text(raw_text: str) -> None:
        if raw_text:
            text = html.unescape(raw_text)
            text_buffer.append(
                (
                    stack[-1].element,
                    text,
                    0 if open_tag_counts["a"] else len(text.strip()),
                )
            )

    def flush_block() -> None:
        if block := text_buffer and " ".join(
            "".join(text for _, text, _ in text_buffer).split()
        ):
            for owner, parts in itertools.groupby(
                text_buffer, key=lambda part: part[0]
            ):
                _, texts, weights = zip(*parts)
                page.owners.append(owner)
                page.places.append(len(page.tokens))
                page.weights.append(sum(weights))
                page.texts.append("".join(texts))
            page.tokens.append(hash_path(stack[-1].path, f">{block}"))
        text_buffer.clear()

    def open_tag(tag: str, attribute_text: str) -> None:
        _, path, parent = stack[-1]
        name, traits = _describe_element(tag, attribute_text, in_content[parent])
        if tag in BLOCK_TAGS:
            flush_block()
            path = hash_path(path, name)
            page.tokens.append(path)
            open_blocks.append(tag)
        if is_element := tag in BLOCK_TAGS or traits & BOILERPLATE_TRAITS:
            page.parents.append(parent)
            page.traits.append(traits)
            page.slots.append(path if traits & CONTAINER else page.slots[parent])
            in_content.append(in_content[parent] or bool(traits & (MAIN | ARTICLE)))
        stack.append(
            _OpenTag(tag, path, len(page.parents) - 1 if is_element else parent)
        )
        open_tag_counts[tag] += 1

    def close_tag(tag: str) -> None:
        while True:
            current = stack[-1]
            if current.tag in BLOCK_TAGS:
                flush_block()
                page.tokens.append(~current.path)
                open_blocks.pop()
            stack.pop()
            open_tag_counts[current.tag] -= 1
            if current.tag == tag:
                return

    source = OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", source)
    position = 0
    for match in MARKUP_PATTERN.finditer(source):
        add_text(source[position : match.start()])
        position, tag = match.end(), (match["tag"] or "").lower()
        if tag in ("br", "hr"):
            flush_block()
        elif tag in VOID_TAGS or tag in ("", "html", "head", "body"):
            continue
        elif match["end"]:
            if open_tag_counts[tag]:
                close_tag(tag)
        elif tag in BLOCK_TAGS or not match["attributes"].endswith("/"):
            while tag in BLOCK_TAGS and (
                open_blocks[-1] == "p"
                or open_blocks[-1] in IMPLIED_END_TAGS.get(tag, ())
            ):
                close_tag(open_blocks[-1])
            open_tag(tag, match["attributes"])
    add_text(source[position:])
    close_tag("body")
    return page


class _SubtreeTotals:
    """Text statistics for the given ``pieces``, aggregated over each element's subtree."""

    def __init__(self, page: Page, pieces: Iterable[int]):
        self.pieces = list(pieces)
        # Combined traits of each element and its ancestors.
        self.within = page.traits.copy()
        for element, parent in enumerate(page.parents):
            self.within[element] |= self.within[parent]

        # Per subtree: non-link character counts (total, prose, headings) and the traits of elements that contain text.
        self.weight, self.prose, self.headings, self.holds = (
            [0] * len(page.parents) for _ in range(4)
        )
        has_text = [False] * len(page.parents)
        for piece in self.pieces:
            owner = page.owners[piece]
            has_text[owner] = True
            self.weight[owner] += page.weights[piece]
            self.prose[owner] += (
                page.weights[piece] if page.traits[owner] & PROSE else 0
            )
            self.headings[owner] += (
                page.weights[piece] if page.traits[owner] & HEADING else 0
            )
        for element in reversed(range(1, len(page.parents))):
            if has_text[element]:
                parent = page.parents[element]
                has_text[parent] = True
                self.holds[element] |= page.traits[element]
                self.holds[parent] |= self.holds[element]
                for sums in (self.weight, self.prose, self.headings):
                    sums[parent] += sums[element]


def _filter_blocks_outside(
    page: Page, pieces: Iterable[int], excluded_roots: set[int]
) -> list[int]:
    excluded = set(excluded_roots)
    for element, parent in enumerate(page.parents):
        if parent in excluded:
            excluded.add(element)
    return [piece for piece in pieces if page.owners[piece] not in excluded]


def _find_boilerplate_elements(page: Page, totals: _SubtreeTotals) -> set[int]:
    """Return the elements flagged as boilerplate, excluding those that wrap the article."""
    # Attribute each piece to its nearest enclosing flagged element, or to the root (element 0) if there is none.
    nearest_flagged = [0] * len(page.parents)
    for element, parent in enumerate(page.parents):
        nearest_flagged[element] = (
            element
            if page.traits[element] & BOILERPLATE_TRAITS
            else nearest_flagged[parent]
        )
    own_weight, own_traits = Counter(), Counter()
    for piece in totals.pieces:
        own_weight[nearest_flagged[page.owners[piece]]] += page.weights[piece]
        own_traits[nearest_flagged[page.owners[piece]]] |= totals.within[
            page.owners[piece]
        ]

    def wraps_article(element: int) -> bool:
        subtree_traits = totals.holds[element]
        traits = page.traits[element]
        root_traits = own_traits[0] & (MAIN | ARTICLE | HEADING)
        if subtree_traits & MAIN or traits & APART:
            return bool(subtree_traits & MAIN)
        has_headline = subtree_traits & TITLE or (
            traits & FORM
            and subtree_traits & HEADING
            and not root_traits & (MAIN | ARTICLE)
        )
        if (
            subtree_traits & ARTICLE
            and not root_traits & ARTICLE
            and (has_headline or traits & (ARTICLE | FORM) or not root_traits)
        ):
            return True
        has_most_text = (
            totals.weight[element] - totals.headings[element] > own_weight[0]
        )
        may_be_article = subtree_traits & (PROSE | ARTICLE) or traits & (FORM | HINTED)
        return bool(
            has_most_text and may_be_article and (has_headline or not root_traits)
        )

    # Check the most likely wrappers first, outer before inner. A wrapper's text is then attributed to the root.
    boilerplate = set(nearest_flagged) - {0}
    scores = {
        elem: (
            totals.holds[elem] & MAIN,
            totals.holds[elem] & (TITLE | ARTICLE),
            totals.weight[elem],
        )
        for elem in boilerplate
    }
    for element in sorted(
        boilerplate, key=lambda elem: (scores[elem], -elem), reverse=True
    ):
        if nearest_flagged[page.parents[element]] not in boilerplate and wraps_article(
            element
        ):
            boilerplate.remove(element)
            own_weight[0] += own_weight[element]
            own_traits[0] |= own_traits[element]
    return boilerplate


def _find_common_ancestor(page: Page, elements: set[int]) -> int:
    """Return the lowest common ancestor. Elements are in preorder, so only the first and last need checking."""
    low, high = min(elements), max(elements)
    while low != high:
        low, high = sorted((low, page.parents[high]))
    return low


def extract_article_text(
    page: Page, template: Mapping[int, SlotStats]
) -> tuple[str, bool]:
    """Return the page's article text and whether it was located using ``template``, which is keyed by token.

    Template text is removed first. The *primary slot* is the one with the most unique text across the host, and
    slots that contain almost only repeated text are removed. The article root is the outermost ``article`` or
    ``main`` element around the primary slot, or else the smallest element containing that slot and all prose. Within
    it, only menus and flagged boilerplate are excluded, and text is never dropped for being short.
    """
    pieces = [
        piece
        for piece, token_index in enumerate(page.places)
        if page.tokens[token_index] not in template
    ]
    totals = _SubtreeTotals(page, pieces)
    boilerplate = _find_boilerplate_elements(page, totals)
    candidates = _filter_blocks_outside(page, pieces, boilerplate)

    slot_weights, first_owners = Counter(), {}
    for piece in candidates:
        owner = page.owners[piece]
        slot_weights[page.slots[owner]] += page.weights[piece]
        first_owners.setdefault(page.slots[owner], owner)
    if not slot_weights.total():
        # If every page on a host has the same article, it is indistinguishable from the template.
        return (
            extract_article_text(page, {})
            if template
            else (_join_text_blocks(page, candidates), False)
        )

    def score_slot(slot: int) -> tuple[int, int, int]:
        inherited_traits = totals.within[first_owners[slot]]
        return (
            inherited_traits & ARTICLE or inherited_traits & MAIN,
            template.get(slot, SlotStats()).novel,
            slot_weights[slot],
        )

    primary_slot = max(+slot_weights, key=score_slot)
    slot_stats = (
        (slot, template[slot])
        for slot in slot_weights
        if slot in template and slot != primary_slot
    )
    repetitive_slots = {
        slot
        for slot, stats in slot_stats
        if stats.recycled > REPEATED_TO_UNIQUE_RATIO * stats.novel
    }
    # An atypical page may have most of its text in a container that is not in the template.
    content_slots = {
        primary_slot,
        *[slot for slot, _ in slot_weights.most_common(1) if slot not in template],
    }
    content_pieces = [
        piece
        for piece in candidates
        if page.weights[piece]
        and page.slots[page.owners[piece]] not in repetitive_slots
    ]

    owners = {page.owners[piece] for piece in content_pieces}
    enclosing_trait = score_slot(primary_slot)[0]
    if enclosing_trait:
        article = _find_common_ancestor(
            page, {elem for elem in owners if page.slots[elem] == primary_slot}
        )
    else:
        article = _find_common_ancestor(
            page,
            {
                elem
                for elem in owners
                if page.slots[elem] in content_slots or page.traits[elem] & PROSE
            },
        )
    while (
        not page.traits[article] & CONTAINER
        or totals.within[page.parents[article]] & enclosing_trait
    ):
        article = page.parents[article]

    def should_exclude(element: int) -> bool:
        traits = page.traits[element]
        weight = totals.weight[element]
        if element in boilerplate:
            # A keyword hint alone is not enough to exclude an element that is mostly prose.
            return bool(traits & (APART | NAMED)) or 2 * totals.prose[element] <= weight
        is_all_links = (
            traits & (CONTAINER | LIST)
            and not weight
            and not totals.holds[element] & TITLE
        )
        return bool(is_all_links) and not totals.within[element] & ARTICLE

    excluded_elements = set(
        filter(should_exclude, range(article + 1, len(page.parents)))
    )
    outside_pieces = set(_filter_blocks_outside(page, pieces, {article}))
    article_pieces = [
        piece
        for piece in _filter_blocks_outside(page, pieces, excluded_elements)
        if piece not in outside_pieces
        and page.slots[page.owners[piece]] not in repetitive_slots
    ]
    is_title = [
        bool(totals.within[owner] & TITLE and not totals.within[owner] & APART)
        for owner in page.owners
    ]
    if (
        not any(is_title[piece] for piece in article_pieces)
        and not totals.within[page.owners[article_pieces[0]]] & HEADING
    ):
        # The headline may precede the article or be in a header inside it.
        title_candidates = {
            *candidates,
            *(set(pieces) - outside_pieces if article else ()),
        }
        article_pieces[:0] = sorted(
            piece
            for piece in title_candidates
            if piece < article_pieces[0] and is_title[piece]
        )[-1:]
    return _join_text_blocks(page, article_pieces), primary_slot in template


def _join_text_blocks(page: Page, pieces: Iterable[int]) -> str:
    blocks = itertools.groupby(pieces, key=page.places.__getitem__)
    texts = (
        " ".join("".join(page.texts[piece] for piece in block).split())
        for _, block in blocks
    )
    return "\n".join(filter(None, texts))
