"""Parse HTML, including malformed markup, into a tree of layout elements and a list of visible text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Element roles inferred from markup: no signal (PLAIN), an unnamed list, table or quote or a named
# article section (PROSE), the article container (ARTICLE), or surrounding boilerplate (CHROME).
PLAIN = "plain"
PROSE = "prose"
ARTICLE = "article"
CHROME = "chrome"
TITLE_PROMINENCE = 6

_PROSE_TAGS = frozenset("ul ol dl table td blockquote figure details section".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_CONTAINER_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("div article main center fieldset address".split())
)
_HEADING_PROMINENCE = {
    f"h{level}": TITLE_PROMINENCE + 1 - level for level in range(1, 7)
}
_PARAGRAPH_TAGS = {
    *_HEADING_PROMINENCE,
    *"p li dt dd tr th thead tbody tfoot caption figcaption pre summary hgroup".split(),
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to any open paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Keywords that indicate an article section.
_SECTION_KEYWORDS = frozenset(
    "abstract appendix conclusion conclusions footnotes introduction references summary".split()
)

_TOKEN_PATTERN = re.compile(
    r"""( (?: [^<]++ | <(?![a-z!?/]) )++ )
      | <!--.*?(?:-->|\Z)
      | <(script|style|title|noscript|template|textarea|select|iframe|svg)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\2\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)( (?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+ )(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifiers such as "has-sidebar" describe a state, topic or layout rather than the element's role.
_MODIFIER_PATTERN = re.compile(
    r"\b(?:(?:has|with|without|no|is|tag|category)-\S+|content-sidebar\S*)"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{20,};?")


@dataclass(slots=True)
class Element:
    """A layout element. Unnamed paragraphs, headings and list items count as its text rather than as child elements.

    ``prominence`` is the rank of its highest-level heading, from 6 for ``h1`` down to 0 for no heading.
    """

    parent: int
    signature: str
    role: str
    in_article: bool = False
    ordinal: int = 0
    has_text: bool = False
    prominence: int = 0
    style: list[str] = field(default_factory=list)


class Page:
    """A parsed page, with ``elements`` ordered parents first and text ``blocks`` in document order.

    Each block is a tuple of the element index, the text, the number of link characters, whether this is the text's
    first occurrence in that element, and whether it is a heading.
    """

    def __init__(self, html: str):
        self.elements = [Element(-1, "body", PLAIN)]
        self.blocks = []
        self._siblings: dict[tuple[int, str], list[int]] = {}
        self._open = [("", 0)]
        self._open_tags = Counter()
        self._seen = set()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._muted_tag, self._muted_depth = "", 0
        for text, _, closing, tag, raw_attrs in _TOKEN_PATTERN.findall(html):
            if text:
                self._add_text(text)
            elif closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
        self._end_block()

    def node_ids(self, site: bytes) -> list[int]:
        """Return each element's style tree node ID: a hash of its path that distinguishes same-signature siblings."""
        ids = [xxhash.xxh3_64_intdigest(site) >> 1]
        for element in self.elements[1:]:
            segment = f"{element.signature} {element.ordinal}/{len(self._siblings[element.parent, element.signature])}"
            ids.append(xxhash.xxh3_64_intdigest(segment, ids[element.parent]) >> 1)
        return ids

    def _add_text(self, text: str) -> None:
        if not self._muted_depth:
            text = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._in_link else 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_ad = (
            tag == "ins"
            and _classify_role(
                tag, _get_element_names(tag, _parse_attributes(raw_attrs)), False
            )
            == CHROME
        )
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS or is_ad:
            self._end_block()
            while (
                (open_tag := self._open[-1][0]) == "p"
                or open_tag in _HEADING_PROMINENCE
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
            self._open.append((tag, self._element_for(tag, raw_attrs)))
            self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = "href" in raw_attrs.lower()
        elif (
            tag == "hr"
            or tag == "br"
            and "".join(self._pieces[-2:]).rstrip(" \t\r\n").endswith("\v")
        ):
            self._end_block()
        elif tag == "br":
            self._pieces.append("\v")
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif (
            tag == "button"
            or raw_attrs
            and tag not in _VOID_TAGS
            and _is_hidden(_parse_attributes(raw_attrs))
        ):
            self._muted_tag, self._muted_depth = tag, 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags.get(tag):
            self._end_block()
            self._in_link = False
            while self._pop() != tag:
                pass
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_tag

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _element_for(self, tag: str, raw_attrs: str) -> int:
        """Return the index of the element that owns the block being opened, creating the element if needed."""
        parent_idx = self._open[-1][1]
        attrs = _parse_attributes(raw_attrs) if raw_attrs else {}
        parent = self.elements[parent_idx]
        names = _get_element_names(tag, attrs) if attrs else ""
        hidden = bool(attrs) and _is_hidden(attrs)
        # Strip multi-digit numbers, as in "post-1234": they identify a page rather than a part of the template.
        signature = (
            f"{tag} {hidden} {re.sub(r'\d{2,}', '', names)}" if names or hidden else tag
        )
        parent.style.append(signature)
        if signature in _PARAGRAPH_TAGS:
            return parent_idx
        siblings = self._siblings.setdefault((parent_idx, signature), [])
        if not siblings or tag in _CONTAINER_TAGS:
            role = CHROME if hidden else _classify_role(tag, names, parent.in_article)
            in_article = parent.in_article or role == ARTICLE
            self.elements.append(
                Element(parent_idx, signature, role, in_article, len(siblings))
            )
            siblings.append(len(self.elements) - 1)
        return siblings[-1]

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            tag, element_idx = self._open[-1]
            is_new = (element_idx, text) not in self._seen
            self.blocks.append(
                (
                    element_idx,
                    text,
                    min(self._linked, len(text)),
                    is_new,
                    tag in _HEADING_PROMINENCE,
                )
            )
            self._seen.add((element_idx, text))
            element = self.elements[element_idx]
            element.has_text, element.prominence = True, max(
                element.prominence, _HEADING_PROMINENCE.get(tag, 0)
            )
        self._pieces, self._linked, self._muted_depth = [], 0, 0


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }


def _get_element_names(tag: str, attrs: dict[str, str]) -> str:
    """Join an element's class, role and id, skipping heading or section anchor ids such as "binary-search"."""
    is_topic_id = not _BOILERPLATE_KEYWORDS.issuperset(
        re.findall("[a-z]+", attrs.get("id", ""))
    )
    is_anchor = tag in _HEADING_PROMINENCE or tag in ("section", "p") and is_topic_id
    return " ".join(
        attrs[key]
        for key in ("class", "role", *(() if is_anchor else ["id"]))
        if key in attrs
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )


def _classify_role(tag: str, names: str, in_article: bool) -> str:
    tokens = {tag, *re.findall("[a-z]+", _MODIFIER_PATTERN.sub("", names))}
    if in_article or tokens & {"article", "entry", "post", "story"}:
        tokens.discard("header")
    if tokens & _BOILERPLATE_KEYWORDS or tokens & _BOILERPLATE_TAGS:
        return CHROME
    if tag in ("article", "main"):
        return ARTICLE
    return (
        PROSE
        if tag in _PROSE_TAGS and not names or tokens & _SECTION_KEYWORDS
        else PLAIN
    )
