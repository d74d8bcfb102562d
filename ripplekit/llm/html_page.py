"""Lenient single-pass HTML parser that represents a page as a container tree and a list of text runs."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_CONTAINERS = frozenset("article center div main section table td".split())
_LANDMARKS = frozenset("article main".split())
_LAYOUT = frozenset("div ol ul".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BLOCKS = _CONTAINERS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary tbody tfoot th thead tr ul".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED = frozenset("body head html".split())
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Open elements that a start tag implicitly closes, innermost first. Any block tag also closes a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs"
    " comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr"
    " login masthead menu menubar modal nav navbar navigation newsletter notice notification pager pagination popup"
    " promo recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_VARIABLE_PART = re.compile(r"[\d/]+")
_STATE_CLASS = re.compile(r"(?:has|is|no|with|tag|category)[-_]")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")

# Fraction of a container's score propagated to its parent, which needs over twice the content to outscore it.
_SHARE_OF_PARENT = 0.5
_HEADLINE_BONUS = 2.2
_LANDMARK_BONUS = 2.0


class _TagInfo(NamedTuple):
    """A start tag's path segment, and whether it marks definite boilerplate, likely boilerplate or a header."""

    step: str
    unwanted: bool
    suspect: bool
    header: bool


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    traits: _TagInfo
    parent: _Element | None = None
    block: _Element | None = None
    container: _Element | None = None
    in_link: bool = False
    in_landmark: bool = False
    has_headline: bool = False
    n_chars: int = 0
    dropped: bool = False


class Page:
    """An HTML page, parsed in linear time and memory with browser-like recovery from malformed markup.

    A *path* identifies containers by their tags and classes from the root down, such as ``div.post-#/article``.
    Numbers are masked and sibling positions omitted so that it matches all pages sharing a template. The root's
    path is empty.
    """

    def __init__(self, source: str):
        self._root = self._top = _Element("", _TagInfo("", False, False, False))
        self._root.block = self._root.container = self._root
        self._elements = [self._root]
        self._runs: list[tuple[int, _Element, str]] = []
        self._open: Counter[str] = Counter()
        self._block_number = 0
        self._read(source)
        self._mark_furniture()

    def best_path(self) -> str | None:
        """Return the path of the container most likely to hold the article, or None if the page has no text."""
        scores = dict.fromkeys(
            (element for element in self._elements if element.container is element), 0.0
        )
        text_lengths = [
            (element, len(text.strip()))
            for _, element, text in self._runs
            if not element.dropped
        ]
        if not any(length for _, length in text_lengths):
            return None
        for element, length in text_lengths:
            scores[element.container] += 0 if element.in_link else length
        for container in reversed(scores):
            if container.parent:
                scores[container.parent.container] += (
                    _SHARE_OF_PARENT * scores[container]
                )
            scores[container] *= _HEADLINE_BONUS if container.has_headline else 1
            scores[container] *= _LANDMARK_BONUS if container.tag in _LANDMARKS else 1
        node, segments = max(scores, key=scores.get), []
        while node.parent:
            segments.append(node.traits.step)
            node = node.parent.container
        return "/".join(reversed(segments))

    def text_at(self, path: str) -> str | None:
        """Return the text of all containers matching ``path``, excluding boilerplate, or None if none match."""
        segments = path.split("/") if path else []
        match_depths = {self._root: 0}
        for element in self._elements[1:]:
            depth = match_depths.get(element.parent)
            if depth is None or element.dropped:
                continue
            if depth == len(segments) or element.container is not element:
                match_depths[element] = depth
            elif element.traits.step == segments[depth]:
                match_depths[element] = depth + 1
        if len(segments) not in match_depths.values():
            return None
        runs = (run for run in self._runs if match_depths.get(run[1]) == len(segments))
        blocks = (
            "".join(_unescape_html(run[2]) for run in block)
            for _, block in groupby(runs, lambda run: run[0])
        )
        return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def _read(self, source: str) -> None:
        position = 0
        while markup := _MARKUP.search(source, position):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in _IMPLIED:
                continue
            if tag == "br":
                self._add_text(" ")
            elif closing:
                self._end(tag)
            elif tag not in _RAW_TEXT_END:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_tag = _RAW_TEXT_END[tag].search(source, position)
                position = end_tag.end() if end_tag else len(source)
        self._add_text(source[position:])

    def _add_text(self, text: str) -> None:
        if text:
            self._runs.append((self._block_number, self._top, text))
            self._top.n_chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._block_number += 1
            for tag_to_close in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())):
                if self._top.block.tag == tag_to_close:
                    self._end(tag_to_close)
        if tag in _VOID or attributes.endswith(("'/", '"/', " /")) or attributes == "/":
            return
        parent = self._top
        element = self._top = _Element(
            tag, _classify_tag(tag, attributes), parent, has_headline=tag == "h1"
        )
        element.block = element if tag in _BLOCKS else parent.block
        element.container = element if tag in _CONTAINERS else parent.container
        element.in_link = parent.in_link or tag == "a"
        element.in_landmark = parent.in_landmark or tag in _LANDMARKS
        self._elements.append(element)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        self._block_number += tag in _BLOCKS
        closed_tag = None if self._open[tag] else tag
        while closed_tag != tag:
            closed_tag, self._top = self._top.tag, self._top.parent
            self._open[closed_tag] -= 1

    def _mark_furniture(self) -> None:
        """Mark boilerplate elements as dropped.

        Likely boilerplate is kept if it wraps the headline and most of the text, or is syntax highlighting in a
        code block. A header inside an article is kept because it holds the headline.
        """
        descendants = self._elements[1:]
        for element in reversed(descendants):
            element.dropped = (
                element.traits.unwanted
                or element.traits.header
                and not element.in_landmark
            )
            element.parent.n_chars += 0 if element.dropped else element.n_chars
        self._mark_headlines()
        for element in descendants:
            wraps_page = (
                element.has_headline and 2 * element.n_chars > self._root.n_chars
            )
            is_exempt = wraps_page or element.block.tag == "pre"
            element.dropped |= (
                element.parent.dropped or element.traits.suspect and not is_exempt
            )
        self._mark_headlines()

    def _mark_headlines(self) -> None:
        """Flag the elements that contain an ``h1`` that has not been dropped."""
        for element in self._elements:
            element.has_headline = element.tag == "h1"
        for element in reversed(self._elements[1:]):
            element.parent.has_headline |= element.has_headline and not element.dropped


def _classify_tag(tag: str, attributes: str) -> _TagInfo:
    base_info = _TagInfo(
        tag,
        unwanted=tag in _BOILERPLATE_TAGS,
        suspect=tag == "form",
        header=tag == "header",
    )
    if not attributes:
        return base_info
    attrs = defaultdict(
        str,
        (
            (name.lower(), "".join(value))
            for name, *value in _ATTRIBUTE.findall(attributes)
        ),
    )
    classes = [name for name in attrs["class"].split() if not _STATE_CLASS.match(name)]
    labels = {
        _VARIABLE_PART.sub("#", label.lower())
        for label in classes or attrs["id"].split()
    }

    # Section and heading ids are often generated from their titles, so only tokenize the ids of layout elements.
    names = [*classes, attrs["role"], attrs["id"] if tag in _LAYOUT else ""]
    words = {word.lower() for word in _NAME_PART.findall(" ".join(names))}
    if tag == "section":
        words.add(attrs["id"].lower())
    is_hidden = (
        "hidden" in attrs
        or attrs["aria-hidden"] == "true"
        or bool(_HIDDEN_STYLE.search(attrs["style"]))
    )
    return _TagInfo(
        ".".join([tag, *sorted(labels)]),
        unwanted=base_info.unwanted or is_hidden,
        suspect=base_info.suspect or not words.isdisjoint(_BOILERPLATE_KEYWORDS),
        header=base_info.header or "header" in words,
    )


def _unescape_html(text: str) -> str:
    """Decode character references. Numeric ones are truncated first because Python rejects very long integers."""
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
