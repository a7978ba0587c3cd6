"""Parse real-world HTML into a tree of the content a browser would render.

Missing tags are inferred according to the HTML standard, and elements that are not displayed are omitted.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

from tillcast.llm.html_style import Matches, matches_screen_media

# Element categories, from the parsing rules of the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
CELLS = frozenset("td th".split())
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("iframe noembed noframes noscript script style xmp".split())
_ESCAPABLE_TEXT_TAGS = frozenset("textarea title".split())
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_PARAGRAPH_CLOSING_TAGS = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main menu nav ol p pre search section summary table ul xmp".split()
)
_SCOPE_TAGS = CELLS | frozenset("applet caption marquee object table template".split())
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUPS | CELLS | {"caption", "tr"}
_STRUCTURAL_TAGS = (
    _PARAGRAPH_CLOSING_TAGS | _SCOPE_TAGS | _TABLE_STRUCTURE_TAGS | {"button", "select"}
)
_ITEM_SCOPE_TAGS = _STRUCTURAL_TAGS - {"address", "div", "p"}
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE_TAGS),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE_TAGS),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE_TAGS),
    "a": ({"a"}, _STRUCTURAL_TAGS),
    "button": ({"button"}, _SCOPE_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
}
# These elements exist even if their tags are omitted, and head content is hidden wherever it appears.
_ALWAYS_IMPLIED_TAGS = frozenset("html head body colgroup".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
# Elements nested deeper than this keep their text but lose their own layout, as in browsers.
_MAX_DEPTH = 150


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``displayed`` and ``visible`` are inherited; descendants can only re-enable ``visible``."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    displayed: bool = True
    visible: bool = True
    matches: Matches = Matches()
    children: list["Element | str"] = field(default_factory=list)


def _unescape(text: str) -> str:
    # Truncate numeric character references first, because int() rejects strings with thousands of digits.
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    attr_matches = reversed(_ATTRIBUTE.findall(raw_attrs))
    return {
        name.lower(): _unescape(double or single or unquoted)
        for name, double, single, unquoted in attr_matches
    }


def _tokenize(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ("start", tag, raw attributes), ("end", tag, "") and ("text", text, enclosing raw-text tag or "")."""
    pos = 0
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            yield "text", page[pos : markup.start()], ""
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            yield "end", tag, ""
        elif tag:
            yield "start", tag, markup["rest"]
            if (tag in _RAW_TEXT_TAGS or tag in _ESCAPABLE_TEXT_TAGS) and not markup[
                "rest"
            ].endswith("/"):
                text_end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                    .search(page, pos)
                    .start()
                )
                yield "text", page[pos:text_end], tag
                pos = text_end
    yield "text", page[pos:], ""


class _TreeBuilder:
    def __init__(self, body_matches: Matches):
        self.body = Element("body", matches=body_matches)
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    @property
    def in_xml(self) -> bool:
        """Whether an SVG or MathML element is open."""
        return self._innermost(["svg", "math"]) > 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if len(self._open) > _MAX_DEPTH and element.tag in _STRUCTURAL_TAGS:
                self._attach(
                    Element("div", style={"display": "block"}), element.displayed
                )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        in_scope = depth > 0 and (
            depth == len(self._open) - 1 or depth >= self._innermost(boundary_tags)
        )
        if in_scope:
            self._close_from(depth)
        return in_scope

    def _shows(self, tag: str) -> bool:
        parent = self._open[-1]
        return parent.displayed and (
            parent.tag != "details" or "open" in parent.attributes or tag == "summary"
        )

    def _attach(self, node: Element | str, displayed: bool) -> None:
        if displayed:
            self._open[min(len(self._open) - 1, _MAX_DEPTH)].children.append(node)

    def _insert(
        self, tag: str, attributes: dict[str, str], empty: bool = False
    ) -> None:
        parent = self._open[-1]
        matches = parent.matches.of_child(tag, attributes)
        style = matches.style(tag, attributes)
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), parent.visible
        )
        displayed = self._shows(tag) and style.get("display") != "none"
        element = Element(tag, attributes, style, displayed, visible, matches)
        self._attach(element, displayed)
        if not empty:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _enter_table_part(self, tag: str, table_depth: int) -> None:
        """Close any open cell, row or row group that cannot contain ``tag``, and insert its missing parents."""
        row_depth = self._innermost(["tr"]) if tag in CELLS else 0
        group_depth = self._innermost(ROW_GROUPS) if tag in CELLS or tag == "tr" else 0
        self._close_from(max(table_depth, group_depth, row_depth) + 1)
        if self._open[-1].tag == "table" and (tag in CELLS or tag == "tr"):
            self._insert("tbody", {})
        if self._open[-1].tag != "tr" and tag in CELLS:
            self._insert("tr", {})

    def _end_misnested(self, tag: str) -> None:
        """Close a misnested, hidden formatting element and reopen its unclosed blocks outside it so they render."""
        depth = self._innermost([tag])
        is_rendered = self._open[depth].displayed and self._open[depth].visible
        if not is_rendered and depth > max(
            self._innermost(_SCOPE_TAGS), len(self._open) - _MAX_DEPTH
        ):
            to_reopen = [
                node
                for node in self._open[depth + 1 :]
                if node.tag in _STRUCTURAL_TAGS or node.tag in _FORMATTING_TAGS
            ]
            self._close_from(depth)
            for element in to_reopen:
                self._insert(element.tag, element.attributes)

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _ALWAYS_IMPLIED_TAGS:
            return
        if tag in _TABLE_PART_TAGS:
            if not (table_depth := self._innermost(["table", "template"])):
                return
            self._enter_table_part(tag, table_depth)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _PARAGRAPH_CLOSING_TAGS:
            self._close(["p"], _SCOPE_TAGS | {"button"})
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close(HEADINGS, ())
        if tag == "table" and self._open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self._close(["table"], ())
        # HTML ignores the slash in <div/>, but SVG and MathML follow XML self-closing rules.
        is_self_closing = raw_attrs.endswith("/") and (
            tag in _RAW_TEXT_TAGS | _ESCAPABLE_TEXT_TAGS | {"svg", "math"}
            or self.in_xml
        )
        self._insert(
            tag,
            _parse_attributes(raw_attrs) if raw_attrs else {},
            tag in _VOID_TAGS or is_self_closing,
        )

    def end(self, tag: str) -> None:
        if tag == "br":
            self._insert(tag, {}, empty=True)
        elif tag in _TABLE_PART_TAGS or tag in ("table", "template"):
            self._close([tag], ["table", "template"] if tag != "template" else ())
        elif tag not in _STRUCTURAL_TAGS:
            if not self._close([tag], _STRUCTURAL_TAGS) and tag in _FORMATTING_TAGS:
                self._end_misnested(tag)
        elif (
            not self._close(HEADINGS if tag in HEADINGS else [tag], _SCOPE_TAGS)
            and tag == "p"
        ):
            self._insert(tag, {}, empty=True)

    def text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.tag in ("pre", "textarea", "listing") and not parent.children:
            text = text.removeprefix("\n")
        self._attach(text if parent.visible else " ", self._shows("") and text != "")


def _match_body_styles(tokens: list[tuple[str, str, str]]) -> Matches:
    """Parse stylesheets from anywhere in the page and match their selectors against ``html`` and ``body``."""
    matches = Matches.of_page(
        stylesheet
        for (_, _, raw_attrs), (kind, stylesheet, parent_tag) in pairwise(tokens)
        if (kind, parent_tag) == ("text", "style")
        and matches_screen_media(_parse_attributes(raw_attrs).get("media", ""))
    )
    for root_tag in ("html", "body"):
        root_attrs = (
            raw_attrs
            for kind, tag, raw_attrs in tokens
            if (kind, tag) == ("start", root_tag)
        )
        matches = matches.of_child(root_tag, _parse_attributes(next(root_attrs, "")))
    return matches


def parse_page(page: str) -> tuple[str | None, Element]:
    """Return the page's first title, if any, and its body element tree. Accepts any string."""
    tokens = list(
        _tokenize(re.sub(r"\r\n?", "\n", page.removeprefix("\ufeff").replace("\0", "")))
    )
    builder = _TreeBuilder(_match_body_styles(tokens))
    title = None
    for kind, value, detail in tokens:
        if kind == "start":
            builder.start(value, detail)
        elif kind == "end":
            builder.end(value)
        elif detail == "title":
            title = (
                title if title or builder.in_xml else " ".join(_unescape(value).split())
            )
        else:
            builder.text(value if detail in _RAW_TEXT_TAGS else _unescape(value))
    return title, builder.body
