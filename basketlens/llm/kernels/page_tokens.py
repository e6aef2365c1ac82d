"""Tokenize an HTML page into tags and text runs, each described by its kind and region.

Like a browser, the tokenizer tolerates missing or unmatched end tags and ``<`` in scripts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

# Token kinds. A tag's kind is its name in angle brackets, OTHER_TAG or FURNITURE_TAG (boilerplate).
OTHER_TAG = "<other>"
FURNITURE_TAG = "<furniture>"
TEXT = "text"
TITLE_TEXT = "title text"
LINK_TEXT = "link text"
FURNITURE_TEXT = "furniture text"

# HTML elements grouped by layout type.
_GROUPING_TAGS = set("blockquote dd dl dt figure li ol ul".split())
_BLOCK_TAGS = _GROUPING_TAGS | set(
    "address article aside body br caption center details dialog div fieldset figcaption footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend main menu nav p pre section summary "
    "table tbody td tfoot th thead tr".split()
)
_INLINE_TAGS = set(
    "a abbr b cite code em font i img mark q s small span strong sub sup time u".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "p": _BLOCK_TAGS - {"br"},
}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Boilerplate is content that surrounds or interrupts an article. It is detected by these tags,
# roles and class or id keywords.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright discussion disqus foot footer form gdpr menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# A header is boilerplate unless it belongs to the article.
_HEADER_WORDS = {"banner", "header", "masthead", "topbar"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Classes such as "has-sidebar" or "tag-cookies" do not describe the element's purpose.
_QUALIFIERS = ("category-", "has-", "no-", "tag-", "with-", "without-")

# Subheadings that start a boilerplate section, regardless of its markup.
_SUBHEADINGS = {"h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*+(?:(?:reader |user )?comments|leave a (?:comment|reply)|kommentare|commentaires"
    r"|comentarios|related (?:articles|posts|stories)|you (?:may|might) also like)[\W\d]*+",
    re.IGNORECASE,
)

# Confidence that an element is boilerplate.
_NOT, _PROBABLY, _SURELY = range(3)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(script|style|title|textarea|iframe|noscript)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Page(NamedTuple):
    """A tokenized page, stored as parallel lists plus two token spans.

    ``texts`` holds the decoded text of a run, None for a block-level tag, and "" for other tags and
    for boilerplate. ``sizes`` holds a run's word count, or 1 for a tag. ``article`` spans the
    element marked up as the article, if any. ``densest`` spans the element with the most paragraph
    text, regardless of its tag. Both spans include an immediately preceding title.
    """

    kinds: list[str]
    texts: list[str | None]
    sizes: list[int]
    article: range | None
    densest: range


class _ContentCandidate(NamedTuple):
    """A closed element with its paragraph word count and its parent's ``total`` when it closed."""

    words: int
    tokens: range
    label: str = ""
    total: int = 0


@dataclass(slots=True)
class _Element:
    """An open element that starts at token index ``first`` and whose text belongs to ``block``.

    ``total`` counts all words, ``words`` those in its own paragraphs, and ``lines`` child blocks.
    ``label`` is its class. ``paused_by`` is the heading tag of the current boilerplate section.
    """

    name: str = ""
    first: int = 0
    text_kind: str = TEXT
    furniture: int = _NOT
    in_article: bool = False
    claim: int = 0
    block: _Element | None = None
    words: int = 0
    lines: int = 0
    total: int = 0
    label: str = ""
    has_title: bool = False
    paused_by: str = ""
    article: _Element | None = None
    last_prose: _ContentCandidate | None = None


def _parse_attributes(source: str) -> dict[str, str]:
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)}


def _article_markup_score(name: str, attributes: dict[str, str]) -> int:
    """Score how strongly the markup identifies an element as the article; 0 if it does not."""
    if "data-main-text" in attributes:
        return 4
    if name == "article":
        return 3
    if name == "main" or attributes.get("role") == "main":
        return 2
    return int(attributes.get("itemprop") == "articleBody")


def _name_words(name: str, attributes: dict[str, str]) -> set[str]:
    """Return an element's tag name and the descriptive keywords in its class and id."""
    if not attributes or name in ("html", "body", "main"):
        return {name}
    labels = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    labels = " ".join(label for label in labels if not label.startswith(_QUALIFIERS))
    return {name, *map(str.lower, _NAME_WORD.findall(labels))}


def _boilerplate_level(
    name: str, attributes: dict[str, str], keywords: set[str], in_article: bool
) -> int:
    if name in _BOILERPLATE_TAGS or (keywords & _HEADER_WORDS and not in_article):
        return _SURELY
    if attributes.get("role") in _BOILERPLATE_ROLES or "hidden" in attributes:
        return _SURELY
    if "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]):
        return _SURELY
    return _PROBABLY if keywords & _BOILERPLATE_WORDS else _NOT


class _PageTokenizer:
    def __init__(self):
        self.kinds, self.texts, self.sizes = [], [], []
        self.stack = [root := _Element()]
        root.block = root
        self.open_names, self.has_title = Counter(), False
        self.articles, self.blocks = [], []

    def text(self, source: str) -> None:
        element = self.stack[-1]
        text = (
            html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", source))
            if "&" in source
            else source
        )
        n_words = len(text.split())
        if element.furniture or element.paused_by:
            self._add(FURNITURE_TEXT, "", n_words)
            return
        self._add(element.text_kind, text, n_words)
        if element.text_kind != LINK_TEXT:
            # Upweight title words to distinguish a short article from a long comment.
            n_words *= 10 if element.text_kind == TITLE_TEXT else 1
            element.block.words += n_words
            element.total += n_words

    def start(self, name: str, source: str) -> None:
        while name in _IMPLICITLY_CLOSED_BY.get(self.stack[-1].block.name, ()):
            self.end(self.stack[-1].block.name)
        parent = self.stack[-1]
        if name == "h1" or (name in _SUBHEADINGS and name <= parent.paused_by):
            parent.paused_by = ""
        element = self._child(parent, name, _parse_attributes(source) if source else {})
        self._add_tag(name, element)
        if name not in _VOID_TAGS and not (source.endswith("/") and name != "a"):
            self.stack.append(element)
            self.open_names[name] += 1
        parent.block.lines += name in _BLOCK_TAGS

    def _child(
        self, parent: _Element, name: str, attributes: dict[str, str]
    ) -> _Element:
        is_content_start = name == "main" or (name == "h1" and not self.has_title)
        if is_content_start and parent.furniture == _PROBABLY:
            # Some pages wrap everything in a form, or in an element named after its sidebar.
            for wrapper in takewhile(
                lambda element: element.furniture, reversed(self.stack)
            ):
                wrapper.furniture = _NOT
        child = _Element(name, len(self.kinds) + 1)
        keywords = _name_words(name, attributes)
        is_link = name == "a" and parent.text_kind == TEXT
        child.text_kind = (
            TITLE_TEXT if name == "h1" else LINK_TEXT if is_link else parent.text_kind
        )
        child.claim = _article_markup_score(name, attributes)
        child.in_article = bool(
            parent.in_article or child.claim or keywords & _ARTICLE_WORDS
        )
        child.label = attributes.get("class", "")
        child.article = child if name == "article" else parent.article
        level = _boilerplate_level(name, attributes, keywords, child.in_article)
        # An article nested in another article's text is a comment or a teaser.
        is_nested = name == "article" and parent.article and parent.article.last_prose
        child.furniture = (
            _SURELY if parent.paused_by or is_nested else max(parent.furniture, level)
        )
        child.has_title = name == "h1" and not child.furniture
        self.has_title |= child.has_title
        child.block = child if name in _BLOCK_TAGS else parent.block
        return child

    def end(self, name: str) -> None:
        if not self.open_names[name]:
            self._add_tag(name, self.stack[-1])
            return
        while (element := self._close()).name != name:
            if element.name in _BLOCK_TAGS:
                self._add_tag(element.name, element)
        self._add_tag(name, element)

    def page(self) -> Page:
        while self.stack:
            self._close()
        best = max(
            self.blocks,
            key=lambda block: block.words,
            default=_ContentCandidate(0, range(0)),
        )
        densest = self._with_title(best.tokens)
        return Page(self.kinds, self.texts, self.sizes, self._article(densest), densest)

    def _article(self, densest: range) -> range | None:
        """Return the best article span, unless it lacks a title and a longer candidate has one."""
        if not self.articles:
            return None
        article = self._with_title(
            max(self.articles, key=lambda candidate: candidate[:2])[-1]
        )
        article_counts = self._words_by_kind(article)
        densest_counts = self._words_by_kind(densest)
        prefer_densest = (
            densest_counts[TITLE_TEXT]
            and not article_counts[TITLE_TEXT]
            and densest_counts[TEXT] > article_counts[TEXT]
        )
        return None if prefer_densest else article

    def _words_by_kind(self, span: range) -> Counter:
        word_counts = Counter()
        for i in span:
            word_counts[self.kinds[i]] += self.sizes[i]
        return word_counts

    def _with_title(self, span: range) -> range:
        if TITLE_TEXT in self.kinds[span.start : span.stop]:
            return span
        preceding_idx = reversed(range(span.start))
        text_idx = (
            i
            for i in preceding_idx
            if self.sizes[i] and not self.kinds[i].startswith("<")
        )
        title_idx = takewhile(lambda i: self.kinds[i] == TITLE_TEXT, text_idx)
        return range(min(title_idx, default=span.start), span.stop)

    def _close(self) -> _Element:
        element = self.stack.pop()
        self.open_names[element.name] -= 1
        parent = self.stack[-1] if self.stack else _Element(block=_Element())
        span = range(element.first, len(self.kinds))
        if (
            element.name in _SUBHEADINGS
            and not element.lines
            and self._opens_furniture(span)
        ):
            parent.paused_by, element.furniture = element.name, _SURELY
            for i in filter(self.texts.__getitem__, span):
                self.kinds[i], self.texts[i] = FURNITURE_TEXT, ""
            return element
        if element.claim and not element.furniture:
            self.articles.append((element.claim, element.total, span))
        if element.words:
            self.blocks.append(self._prose(parent, element, span))
            if element.name == "p" or (element.lines and element.name != "header"):
                parent.last_prose = self.blocks[-1]
        # After a title, a paragraph counts towards the parent block even if it has its own wrapper.
        is_paragraph = element.lines <= parent.has_title or element.name == "p"
        if is_paragraph or element.name in _GROUPING_TAGS:
            parent.block.words += element.words
        parent.total += element.total
        parent.has_title |= element.has_title
        return element

    def _opens_furniture(self, heading: range) -> bool:
        """Check whether a subheading after the page title starts comments or related articles."""
        text = "".join(filter(None, self.texts[heading.start : heading.stop]))
        return self.has_title and bool(_BOILERPLATE_HEADING.fullmatch(text))

    def _prose(
        self, parent: _Element, element: _Element, span: range
    ) -> _ContentCandidate:
        """Build a content candidate, merging same-class siblings separated by boilerplate."""
        n_words, prev = element.words, parent.last_prose
        is_continuation = (
            prev
            and prev.label
            and (prev.label, prev.total) == (element.label, parent.total)
        )
        if (
            is_continuation
            and FURNITURE_TAG in self.kinds[prev.tokens.stop : span.start]
        ):
            n_words = n_words + prev.words
            span = range(prev.tokens.start, span.stop)
        return _ContentCandidate(
            n_words, span, element.label, parent.total + element.total
        )

    def _add_tag(self, name: str, element: _Element) -> None:
        if element.furniture:
            kind = FURNITURE_TAG
        else:
            kind = (
                f"<{name}>"
                if name in _BLOCK_TAGS or name in _INLINE_TAGS
                else OTHER_TAG
            )
        self._add(kind, None if name in _BLOCK_TAGS else "", 1)

    def _add(self, kind: str, text: str | None, size: int) -> None:
        self.kinds.append(kind)
        self.texts.append(text)
        self.sizes.append(size)


def read_page(source: str) -> Page:
    """Tokenize a page in linear time, skipping HTML comments, scripts and styles."""
    tokenizer, position = _PageTokenizer(), 0
    for markup in _MARKUP.finditer(source):
        start, end = markup.span()
        if start > position:
            tokenizer.text(source[position:start])
        position = end
        _, closing_slash, name, attributes = markup.groups()
        if closing_slash:
            tokenizer.end(name.lower())
        elif name:
            tokenizer.start(name.lower(), attributes)
    tokenizer.text(source[position:])
    return tokenizer.page()
