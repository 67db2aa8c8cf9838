"""HTML segmentation into text blocks with shallow features (Kohlschütter, Fankhauser and Nejdl, 2010)."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Matches a comment, an element whose content is not rendered as text, a tag, or a declaration, even if truncated.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Used to truncate references that are longer than any code point and could exceed Python's integer parsing limit.
NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")

# Block-level elements, void elements (no end tag), and elements whose text is always treated as hidden.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())

# Tag names and class, id or role keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disclaimer foot footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
WORD_BOUNDARY = re.compile(
    r"(?<=[a-z])(?=[A-Z]|(?:area|block|box|item|list|wrap|wrapper)\b)"
)
# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element without identifying its role.
QUALIFIERS = frozenset("category has no tag with without".split())

FEATURES = (
    "in_furniture",
    "in_article",
    "beside_article",
    "is_prose",
    "is_headline",
    "link_density",
    "n_words",
    "previous_link_density",
    "previous_n_words",
    "next_link_density",
    "next_n_words",
)


class Element(NamedTuple):
    """An open HTML element and the state inherited from its ancestors.

    ``furniture`` is the page offset of the nearest enclosing boilerplate element, or 0 if there is none. ``may_wrap``
    is true if that element could wrap the whole page: it is a form, or its boilerplate keyword is part of a compound
    name such as "content-sidebar-wrap".
    """

    name: str = ""
    block: str = ""
    is_unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    furniture: int = 0
    may_wrap: bool = False


def text_blocks(page: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return a page's visible text blocks in document order, and the ``FEATURES`` values for each.

    Character references are decoded and whitespace is collapsed. One ``<br>`` becomes a space; two end a block.
    """
    texts, elements, stats = [], [], []
    for runs in _iter_block_text_runs(page):
        if words := "".join(text for text, _ in runs).split():
            n_link_words = sum(len(text.split()) for text, elem in runs if elem.in_link)
            texts.append(" ".join(words))
            elements.append(max(runs, key=lambda run: len(run[0].strip()))[1])
            stats.append((min(n_link_words / len(words), 1.0), len(words)))
    exempt = {0, _find_content_wrapper(elements, [n_words for _, n_words in stats])}
    has_article = any(
        elem.in_article and elem.furniture in exempt and elem.block in PROSE_TAGS
        for elem in elements
    )
    padded = [(0.0, 0), *stats, (0.0, 0)]
    features = []
    for elem, block_stats, prev_stats, next_stats in zip(
        elements, stats, padded, padded[2:]
    ):
        region = (
            elem.furniture not in exempt,
            elem.in_article,
            has_article and not elem.in_article,
        )
        features.append(
            (
                *region,
                elem.block in PROSE_TAGS,
                elem.block == "h1",
                *block_stats,
                *prev_stats,
                *next_stats,
            )
        )
    return texts, features


def _find_content_wrapper(elements: list[Element], word_counts: list[int]) -> int:
    """Return the offset of a content wrapper misclassified as boilerplate, or 0 if there is none.

    The wrapper must contain the headline and more words than appear outside all boilerplate.
    """
    n_words = Counter()
    for elem, count in zip(elements, word_counts):
        n_words[elem.furniture] += count
    candidates = {
        elem.furniture
        for elem in elements
        if elem.block == "h1" and (elem.may_wrap or not elem.furniture)
    }
    return 0 if 0 in candidates else max([0, *candidates], key=n_words.__getitem__)


def _iter_block_text_runs(page: str) -> Iterator[list[tuple[str, Element]]]:
    """Yield each block's text runs (the text between tags), each paired with its enclosing element."""
    stack = [Element()]
    n_open = Counter()
    runs = []
    position = 0
    follows_break = False
    for tag in MARKUP.finditer(page):
        if tag.start() > position and not stack[-1].is_unseen:
            runs.append((_unescape_html(page[position : tag.start()]), stack[-1]))
            follows_break = follows_break and runs[-1][0].isspace()
        position = tag.end()
        name = (tag["name"] or "").lower()
        if runs and (name in BLOCK_TAGS or name == "br" and follows_break):
            yield runs
            runs = []
        if follows_break := name == "br":
            runs.append((" ", stack[-1]))

        # Implied end tags: a block closes an open paragraph, and a link, list item or cell closes the previous one.
        implied_end = "p" if name in BLOCK_TAGS else name if name == "a" else None
        sibling_end = (
            name
            if name in ("li", "dd", "dt", "td", "th") and stack[-1].block == name
            else None
        )
        tag_to_close = name if tag["closing"] else sibling_end or implied_end
        n_remaining = max(n_open[tag_to_close] - 1, 0)
        while n_open[tag_to_close] > n_remaining:
            n_open[stack.pop().name] -= 1
        if (
            name
            and not tag["closing"]
            and name not in VOID_TAGS
            and not (name in HIDDEN_TAGS and tag[0][-2:] == "/>")
        ):
            stack.append(_open_element(stack[-1], name, tag["attributes"], position))
            n_open[name] += 1
    yield (
        runs
        if stack[-1].is_unseen
        else [*runs, (_unescape_html(page[position:]), stack[-1])]
    )


def _open_element(
    parent: Element, name: str, attribute_text: str, position: int
) -> Element:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE.findall(attribute_text)
    }
    is_hidden = (
        name in HIDDEN_TAGS
        or "hidden" in attributes
        or bool(HIDDEN_STYLE.search(attributes.get("style", "")))
    )
    labels = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    normalized_labels = (
        WORD_BOUNDARY.sub("-", labels).lower().split()
        if name not in ("html", "body")
        else ()
    )
    label_tokens = (re.findall("[a-z0-9]+", label) for label in normalized_labels)
    words = {name}.union(
        *(tokens for tokens in label_tokens if QUALIFIERS.isdisjoint(tokens))
    )
    is_page_header = "header" in words and not parent.in_article
    boilerplate_state = parent.furniture, parent.may_wrap
    if "main" in (name, attributes.get("role")):
        boilerplate_state = 0, False
    elif name in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS or is_page_header:
        boilerplate_state = position, name == "form" or not is_page_header and bool(
            words & ARTICLE_WORDS
        )
    return Element(
        name,
        name if name in BLOCK_TAGS else parent.block,
        parent.is_unseen or is_hidden,
        parent.in_link or name == "a" and "href" in attributes,
        parent.in_article or bool(words & ARTICLE_WORDS),
        *boilerplate_state,
    )


def _unescape_html(text: str) -> str:
    return html.unescape(NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
