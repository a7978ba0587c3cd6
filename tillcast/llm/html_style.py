"""A minimal CSS implementation for resolving text visibility and layout on a desktop screen.

Inline ``style`` attributes override the page's ``<style>`` rules, which override browser defaults.
Tag, class, ID and attribute selectors are supported, along with child and descendant combinators. Selectors
using anything else, such as ``:hover`` or a sibling combinator, never match.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

# Default styles, from the rendering section of the HTML standard. "spacing" represents a vertical margin.
_DEFAULTS_BY_KIND = {
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video": {
        "display": "none"
    },
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend main nav optgroup option search section summary tbody td tfoot th thead tr": {
        "display": "block"
    },
    "blockquote dir dl figure h1 h2 h3 h4 h5 h6 hr menu ol p table ul": {
        "display": "block",
        "spacing": "line",
    },
    "listing pre xmp": {"display": "block", "spacing": "line", "white-space": "pre"},
    "textarea": {"display": "block", "white-space": "pre"},
    "li": {"display": "list-item"},
}
_DEFAULTS = {
    tag: style for tags, style in _DEFAULTS_BY_KIND.items() for tag in tags.split()
}

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align|list-style)(?:-type)?+\s*+:"
    r"\s*+([a-z-]++)\s*+(!\s*+important)?",
    re.IGNORECASE,
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SELECTOR_PART = re.compile(
    r"""(?P<combinator>\s*+>\s*+|\s++)
      | (?P<mark>[.\#][\w-]++)
      | (?P<tag>[\w-]++|\*)
      | \[(?P<attribute>[\w-]++)(?:=(?P<value>[\w-]++|"[^"]*+"|'[^']*+'))?+\]
      | (?P<unknown>.)""",
    re.VERBOSE | re.DOTALL,
)
# Specificity of each simple selector, keyed by its first character. A tag selector adds 1.
_SPECIFICITY = {"#": 10**6, ".": 10**3, "[": 10**3, "*": 0}
_INLINE_SPECIFICITY = 10**12
_WIDTH_BOUND = re.compile(
    r"\(\s*+(min|max)-width\s*+:\s*+(\d++(?:\.\d++)?+)(px|r?em)\s*+\)"
)
_SCREEN_WIDTH = {"px": 1280, "em": 80, "rem": 80}

# (important, specificity, rule index, property, value): for a given property, the greatest tuple takes precedence.
_Declaration = tuple[bool, int, int, str, str]


def _parse_declarations(source: str) -> list[tuple[str, str, bool]]:
    return [
        (name.lower(), value.lower(), bool(important))
        for name, value, important in _DECLARATION.findall(source)
    ]


def _matches_media_condition(condition: str) -> bool:
    if match := _WIDTH_BOUND.fullmatch(condition):
        width_diff = _SCREEN_WIDTH[match[3]] - float(match[2])
        return width_diff >= 0 if match[1] == "min" else width_diff <= 0
    return condition.removeprefix("only ") in ("", "all", "screen")


def matches_screen_media(media: str) -> bool:
    """Return whether any of the comma-separated media queries is known to match a desktop screen."""
    return any(
        all(
            _matches_media_condition(part.strip())
            for part in re.split(r"\band\b", query)
        )
        for query in media.lower().split(",")
    )


def _iter_screen_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield (selectors, declarations) for top-level rules and rules nested only in matching ``@media`` blocks."""
    # Stack of open blocks, each as (prelude, whether its nested rules apply).
    stack = [("", True)]
    parts = re.split(r"([{}])", _COMMENT.sub("", stylesheet))
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            stack.append(
                (
                    prelude,
                    stack[-1][1]
                    and prelude[:6].lower() == "@media"
                    and matches_screen_media(prelude[6:]),
                )
            )
        elif len(stack) > 1:
            prelude, _ = stack.pop()
            if stack[-1][1] and not prelude.startswith("@"):
                yield prelude, text


def _parse_selector(selector: str) -> list[tuple[str, set[str]]]:
    """Parse a selector into (combinator, required features) steps, outermost first. Return ``[]`` if unsupported."""
    steps = [(" ", set())]
    for token in _SELECTOR_PART.finditer(selector.strip()):
        if token["unknown"]:
            return []
        if token["combinator"]:
            steps.append((token["combinator"].strip() or " ", set()))
        elif token["attribute"]:
            value = "=" + token["value"].strip("\"'") if token["value"] else ""
            steps[-1][1].add(f"[{token['attribute'].lower()}{value}]")
        else:
            steps[-1][1].add(token["mark"] or token["tag"].lower())
    return steps if all(required_features for _, required_features in steps) else []


def _get_selector_features(tag: str, attributes: dict[str, str]) -> set[str]:
    class_features = (f".{name}" for name in attributes.get("class", "").split())
    attr_features = (
        feature
        for name, value in attributes.items()
        for feature in (f"[{name}]", f"[{name}={value}]")
    )
    return {"*", tag, f"#{attributes.get('id', '')}", *class_features, *attr_features}


@dataclass(slots=True, eq=False)
class _Selector:
    """A node in a page's selector trie. ``longer`` indexes child nodes by combinator and most specific feature."""

    specificity: int = 0
    declarations: dict[str, _Declaration] = field(default_factory=dict)
    longer: dict[tuple[str, str], dict[frozenset[str], "_Selector"]] = field(
        default_factory=dict
    )

    def extended(self, combinator: str, required_features: set[str]) -> "_Selector":
        weights = {
            feature: _SPECIFICITY.get(feature[0], 1)
            for feature in sorted(required_features)
        }
        children = self.longer.setdefault(
            (combinator, max(weights, key=weights.get)), {}
        )
        return children.setdefault(
            frozenset(required_features),
            _Selector(self.specificity + sum(weights.values())),
        )

    def continued_by(
        self, combinator: str, features: set[str]
    ) -> Iterator["_Selector"]:
        for feature in features:
            for required_features, selector in self.longer.get(
                (combinator, feature), {}
            ).items():
                if required_features <= features:
                    yield selector


@dataclass(frozen=True, slots=True)
class Matches:
    """Selectors matched by an element (``own``), and by the element or any of its ancestors (``lineage``).

    A child's matches are derived from its parent's, which avoids traversing ancestors or checking irrelevant rules.
    """

    own: frozenset[_Selector] = frozenset()
    lineage: frozenset[_Selector] = frozenset()

    @classmethod
    def of_page(cls, stylesheets: Iterable[str]) -> "Matches":
        """Build the selector trie from a page's stylesheets and return the initial state for the root element."""
        root = _Selector()
        for index, (selectors, body) in enumerate(
            rule for sheet in stylesheets for rule in _iter_screen_rules(sheet)
        ):
            properties = {
                (name, important): value
                for name, value, important in _parse_declarations(body)
            }
            # Commas inside parentheses, as in :not(a, b, c), do not separate selectors.
            selector_list = (
                re.sub(r"\([^()]*+\)", "()", selectors).split(",") if properties else []
            )
            for steps in filter(None, map(_parse_selector, selector_list)):
                node = root
                for step in steps:
                    node = node.extended(*step)
                for (name, important), value in properties.items():
                    declaration = (important, node.specificity, index, name, value)
                    node.declarations[name] = max(
                        declaration, node.declarations.get(name, declaration)
                    )
        return cls(lineage=frozenset([root] if root.longer else []))

    def of_child(self, tag: str, attributes: dict[str, str]) -> "Matches":
        if not self.lineage:
            return self
        features = _get_selector_features(tag, attributes)
        matches = frozenset(
            match
            for combinator, selectors in ((" ", self.lineage), (">", self.own))
            for selector in selectors
            for match in selector.continued_by(combinator, features)
        )
        partial_matches = {
            selector for selector in matches if selector.longer
        } - self.lineage
        return Matches(
            matches, self.lineage | partial_matches if partial_matches else self.lineage
        )

    def style(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Resolve the CSS properties set on the element itself, excluding inherited values."""
        style = dict(_DEFAULTS.get(tag, ()))
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style["display"] = "none"
        if "align" in attributes:
            style["text-align"] = attributes["align"].lower()
        declarations = [
            declaration
            for selector in self.own
            for declaration in selector.declarations.values()
        ]
        for index, (name, value, important) in enumerate(
            _parse_declarations(attributes.get("style", ""))
        ):
            declarations.append((important, _INLINE_SPECIFICITY, index, name, value))
        style.update(declaration[-2:] for declaration in sorted(declarations))
        return style
