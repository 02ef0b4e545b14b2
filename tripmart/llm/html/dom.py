"""Parse a possibly malformed HTML page into a tree of branches and a list of text blocks."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

import xxhash

_TAG_BODY = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"<(/?)([a-zA-Z][^\s/>]*+)({_TAG_BODY})>?|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OUT_OF_RANGE_CHARREF = re.compile(r"&#[0-9]{20,};?")
_DIGITS = re.compile(r"\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Element categories, based on the HTML standard's rendering and parsing rules.
_NON_RENDERED_TAGS = (
    "script style title textarea template noscript iframe noframes".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre address caption figcaption summary".split()
)
_CONTAINER_TAGS = set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_CONTROL_TAGS = set("button select svg canvas object audio video".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}

# Tags and class, id or role keywords that identify boilerplate.
_PERIPHERAL_TAGS = set("aside footer dialog".split())
_BOILERPLATE_TAGS = set("nav form menu".split()) | _PERIPHERAL_TAGS | _CONTROL_TAGS
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
# These indicate a modifier class, such as "has-sidebar", which does not identify boilerplate.
_QUALIFIERS = set("has with no without tag category".split())
# A header with one of these in its name, or inside the article, holds the article's title.
_ARTICLE_KEYWORDS = set("article entry post story".split())

# Elements nested deeper than this are flattened into their ancestor.
_MAX_DEPTH = 200


@dataclass(slots=True, eq=False)
class Branch:
    """A tree node for a container, or for a paragraph with a class or id.

    Its ``path`` hash is the same on all pages with the same layout.
    """

    path: int
    parent: "Branch | None"
    tag: str = ""
    # Boilerplate flags: `marked` reflects its own markup; `furniture` also inherits from ancestors.
    marked: bool = False
    furniture: bool = False
    # Whether it is within a hidden or peripheral element, which is never just an article wrapper.
    aside: bool = False
    # The nearest semantic article or main content element, among itself and its ancestors.
    declared: "Branch | None" = None
    # Whether its subtree contains an <h1>.
    titled: bool = False
    # The ordered labels of its child elements, which define its presentation style.
    style: list[str] = field(default_factory=list)
    label_counts: dict[str, int] = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0


class Page:
    """A parsed page. ``branches`` lists parents first; ``blocks`` holds text in document order."""

    def __init__(self, html: str) -> None:
        self.branches = [Branch(0, None)]
        self.blocks: list[tuple[Branch, str]] = []
        self._open = [("", self.branches[0])]
        self._pieces: list[str] = []
        # Depth of the open element stack when the current link started; 0 outside links.
        self._link_depth = 0
        # Tag of the inline boilerplate element being skipped, with one entry per nesting level.
        self._muted: list[str] = []
        # The first article that contains an <h1> but is flagged as boilerplate.
        self._wrapped: Branch | None = None

        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                tag = tag.lower()
                if tag not in _END_TAG_PATTERNS:
                    self._start(tag, attributes)
                elif not attributes.endswith("/"):
                    position = _END_TAG_PATTERNS[tag].search(html, position).start()
        self._text(html[position:])
        self._finish_block()
        if self._wrapped:
            self._unwrap(self._wrapped)

    def _unwrap(self, article: Branch) -> None:
        """Clear the boilerplate flag on a misclassified article.

        Applies when the page's remaining content has no other article and less non-link text. The
        flag then comes from a page-wide form, an unclosed menu, or a class such as
        "content-sidebar-wrap". Elements flagged within the article remain boilerplate.
        """
        content_branches = [branch for branch in self.branches if not branch.furniture]
        if any(
            branch.tag == "article" or (branch.declared and branch.titled)
            for branch in content_branches
        ):
            return
        article_branches = {article}
        for branch in self.branches:
            if branch.parent in article_branches and not branch.marked:
                article_branches.add(branch)
        if _count_non_link_chars(article_branches) > _count_non_link_chars(
            content_branches
        ):
            for branch in article_branches:
                branch.furniture = False

    def _text(self, text: str) -> None:
        if self._muted:
            return
        self._pieces.append(
            unescape(_OUT_OF_RANGE_CHARREF.sub("\N{REPLACEMENT CHARACTER}", text))
        )
        if self._link_depth:
            self._open[-1][1].link_chars += len(text.strip())

    def _finish_block(self) -> None:
        self._muted.clear()
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            self._pieces.clear()
            if text:
                branch = self._open[-1][1]
                branch.chars += len(text)
                self.blocks.append((branch, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._finish_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(len(self._open) - 1)
            self._enter(tag, attributes)
            if tag == "h1":
                self._mark_titled(self._open[-1][1])
        elif tag in _CONTROL_TAGS and not attributes.endswith("/"):
            self._finish_block()
            self._enter(tag, attributes)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._finish_block()
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            if tag == "a" and "href" in attributes.lower():
                self._link_depth = len(self._open)
            if (
                tag in self._muted[:1]
                if self._muted
                else self._is_inline_furniture(attributes)
            ):
                self._muted.append(tag)

    def _is_inline_furniture(self, attributes: str) -> bool:
        """Return whether an inline element is hidden or boilerplate.

        Code blocks are exempt, since they use classes such as "comment" for syntax highlighting.
        """
        if self._open[-1][0] == "pre" or not _RELEVANT_ATTRIBUTE.search(attributes):
            return False
        names, is_hidden = _parse_names_and_hidden(attributes)
        return is_hidden or _is_boilerplate("span", names, in_article=True)

    def _mark_titled(self, branch: Branch) -> None:
        if branch.declared and branch.declared.furniture and not branch.aside:
            self._wrapped = self._wrapped or branch.declared
        while branch and not branch.furniture and not branch.titled:
            branch.titled, branch = True, branch.parent

    def _end(self, tag: str) -> None:
        if tag in self._muted[:1]:
            self._muted.pop()
        if tag == "a":
            self._link_depth = 0
        elif tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS or tag in _CONTROL_TAGS:
            self._finish_block()
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth][0] == tag:
                    self._close(depth)
                    break

    def _close(self, depth: int) -> None:
        del self._open[depth:]
        if self._link_depth > depth:
            self._link_depth = 0

    def _enter(self, tag: str, attributes: str) -> None:
        if len(self._open) > _MAX_DEPTH:
            return
        branch = parent = self._open[-1][1]
        names, is_hidden = (
            _parse_names_and_hidden(attributes) if attributes else ([], False)
        )
        label = " ".join([tag, *names])
        parent.style.append(label)
        if names or is_hidden or tag not in _PARAGRAPH_TAGS:
            # Unnamed siblings are distinguished by position; identically named ones share a path.
            sibling_index = parent.label_counts[label] = parent.label_counts.get(
                label, 0
            ) + (not names)
            path = (
                xxhash.xxh3_64_intdigest(
                    f"{label} {sibling_index}".encode(), parent.path
                )
                >> 1
            )
            is_marked = is_hidden or _is_boilerplate(
                tag, names, in_article=bool(parent.declared)
            )
            is_peripheral = parent.aside or is_hidden or tag in _PERIPHERAL_TAGS
            in_boilerplate = parent.furniture or is_marked
            branch = Branch(
                path,
                parent,
                tag,
                is_marked,
                in_boilerplate,
                is_peripheral,
                parent.declared,
            )
            if tag == "main" or "role=main" in names:
                branch.furniture, branch.declared = is_hidden, branch
            elif tag == "article":
                branch.declared = branch
            self.branches.append(branch)
        self._open.append((tag, branch))


def _count_non_link_chars(branches: Iterable[Branch]) -> int:
    return sum(max(branch.chars - branch.link_chars, 0) for branch in branches)


def _parse_names_and_hidden(attributes: str) -> tuple[list[str], bool]:
    """Return an element's names (digit-stripped classes and id, plus role) and its hidden flag."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _DIGITS.sub("", f"{values.get('class', '')} {values.get('id', '')}").split()
    if "role" in values:
        names.append(f"role={values['role'].lower()}")
    return sorted(names), "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )


def _is_boilerplate(tag: str, names: list[str], in_article: bool) -> bool:
    words = {tag} if tag == "header" else set()
    for name in names:
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        if _QUALIFIERS.isdisjoint(parts[:-1]):
            words.update(parts)
    is_site_header = (
        "header" in words and not in_article and words.isdisjoint(_ARTICLE_KEYWORDS)
    )
    return (
        tag in _BOILERPLATE_TAGS
        or is_site_header
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
