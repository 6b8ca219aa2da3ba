"""Fault-tolerant HTML parsing into a flattened tree of visible elements and their text."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# Layout containers and text structure elements. Both kinds start and end a block.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ol", "ul", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

# Matches a comment, an element whose content is not page text, a tag, or a declaration.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z][a-z])")
_CONSECUTIVE_BR = re.compile(r"\s*+<br[\s/>]", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` is the index of its parent in document order.

    Attributes are normalized to lowercase kebab-case: ``cookieBanner`` becomes ``cookie-banner``.
    """

    tag: str
    parent: int
    attributes: dict[str, str]


class TextRun(NamedTuple):
    """Text directly inside an element. Runs with the same ``block`` form one paragraph."""

    element: int
    block: int
    text: str


class Page:
    """A parsed page: its ``elements`` (body first, parents before children) and text ``runs``.

    Missing end tags are inferred and unmatched ones are ignored. Two consecutive ``br`` tags end a
    block. Time and memory are linear in the input length, regardless of nesting depth.
    """

    def __init__(self, source: str) -> None:
        self.elements = [Element("body", 0, {})]
        self.runs = []
        self._open = [0]
        self._depths = defaultdict(list)
        self._block = 0
        pos = int(source.startswith("\N{BYTE ORDER MARK}"))
        for match in _MARKUP.finditer(source):
            self._add_text(source[pos : match.start()])
            pos, (_, is_end_tag, tag, raw_attrs) = match.end(), match.groups("")
            if (tag := tag.lower()) in ("", "html", "head", "body"):
                continue
            self._block += tag in BLOCK_TAGS
            if tag == "br":
                self._add_text(" ")
                self._block += bool(_CONSECUTIVE_BR.match(source, pos))
            elif is_end_tag:
                self._end(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
            else:
                self._start(tag, raw_attrs)
        self._add_text(source[pos:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
        if text:
            self.runs.append(TextRun(self._open[-1], self._block, text))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if (
            tag in _VOID_TAGS
            or raw_attrs == "/"
            or raw_attrs.endswith((" /", '"/', "'/"))
        ):
            return
        attr_pairs = _ATTRIBUTE.findall(
            _CAMEL_CASE_BOUNDARY.sub("-", raw_attrs).lower()
        )
        attributes = {name: value.strip("\"'") for name, value in attr_pairs}
        self.elements.append(Element(tag, self._open[-1], attributes))
        self._depths[tag].append(len(self._open))
        self._open.append(len(self.elements) - 1)

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end(
        self, tags: tuple[str, ...] | frozenset[str], scope_tags: tuple[str, ...] = ()
    ) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                tag = self.elements[self._open.pop()].tag
                self._depths[tag].pop()
                self._block += tag in BLOCK_TAGS
