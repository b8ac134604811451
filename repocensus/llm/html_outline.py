"""Parse an HTML page into text blocks and their enclosing containers. Tolerates arbitrarily malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# HTML tags grouped by their role in text extraction.
_CONTAINER_TAGS = frozenset("article div main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
# Words in a class, id or role that indicate boilerplate, and modifiers that suppress the match (e.g. "has-sidebar").
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# A header inside these elements, or with these words in its name, is article content rather than boilerplate.
_CONTENT_TAGS = ("article", "main", "section")
_CONTENT_WORDS = frozenset("article entry post story".split())

_LEVEL_DECAY = 0.6
_MAX_PATH_SEGMENTS = 12


@dataclass(slots=True)
class Container:
    """A candidate element for the main content. Its text is ``blocks[first:stop]``."""

    steps: tuple[str, ...]
    first: int
    stop: int = 0
    score: float = 0.0
    has_title: bool = False

    @property
    def path(self) -> str:
        """Tags and classes of the container and its nearest ancestors. Digits are omitted as they vary by page."""
        return ">".join(self.steps)


def _parse_attributes(markup: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(markup)
    }


def _find_boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes:
        for name in " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
            if not words & _MODIFIER_WORDS:
                markers |= words & _BOILERPLATE_WORDS
            if words & _CONTENT_WORDS:
                markers.discard("header")
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            markers.add("hidden")
    return markers


class Outline:
    """A page's non-boilerplate text ``blocks`` and scored ``containers``. The first container is the page root.

    Each block adds its non-link character count minus its link character count to its container's score. A fraction
    of that score propagates to the parent, so the innermost container holding most of the text scores highest.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.containers = [Container(("body",), 0)]
        self._around = self.containers[:]
        self._open: list[str] = []
        self._open_count: Counter[str] = Counter()
        self._furniture: list[int] = []
        self._pieces: list[str] = []
        self._linked = 0

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._end(self._open[-1])
        self._end_block()
        self.containers[0].stop = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if not self._furniture:
            self._pieces.append(unescape(text))
            if self._open_count["a"]:
                self._linked += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if block := " ".join("".join(self._pieces).split()):
                self.blocks.append(block)
                self._around[-1].score += max(len(block) - 2 * self._linked, 0.1)
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, markup: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or (tag not in _BLOCK_TAGS and tag != "a" and markup.endswith("/"))
        ):
            return
        if tag in _SIBLING_CLOSED_TAGS and self._open and self._open[-1] == tag:
            self._end(tag)
        # Ancestors of the main content are not boilerplate, regardless of name; some sites wrap whole pages in a form.
        if tag == "main" or (
            tag in ("article", "h1")
            and [self._open[i] for i in self._furniture[:2]] == ["form"]
        ):
            self._furniture.clear()

        attributes = _parse_attributes(markup) if markup else {}
        markers = _find_boilerplate_markers(tag, attributes)
        if (
            markers
            and tag != "main"
            and not (
                markers == {"header"} and any(map(self._open_count.get, _CONTENT_TAGS))
            )
        ):
            self._furniture.append(len(self._open))
        self._open.append(tag)
        self._open_count[tag] += 1
        if tag == "h1" and not self._furniture and len(self._around) > 1:
            self._around[-1].has_title = True
        if tag in _CONTAINER_TAGS:
            classes = sorted(
                set(re.sub(r"\d+", "", attributes.get("class", "")).lower().split())
            )
            segments = (
                *self._around[-1].steps[1 - _MAX_PATH_SEGMENTS :],
                ".".join([tag, *classes]),
            )
            self._around.append(Container(segments, len(self.blocks)))
            if not self._furniture:
                self.containers.append(self._around[-1])

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._open_count[tag]:
            closed_tag = self._open.pop()
            self._open_count[closed_tag] -= 1
            if self._furniture and self._furniture[-1] == len(self._open):
                self._furniture.pop()
            if closed_tag in _CONTAINER_TAGS:
                self._end_block()
                container = self._around.pop()
                container.stop = len(self.blocks)
                # Skip score decay inside an article or below a title, so the title is extracted with the body.
                skip_decay = (
                    self._open_count["article"]
                    or self._around[-1].has_title
                    and closed_tag != "article"
                )
                self._around[-1].score += container.score * (
                    1 if skip_decay else _LEVEL_DECAY
                )

    def best(self) -> Container:
        """Return the highest-scoring container, breaking ties by document order."""
        return max(self.containers, key=lambda container: container.score)

    def text_at(self, path: str) -> str | None:
        """Return the text of all containers matching ``path`` in document order, or None if none match."""
        matched_blocks, next_block = None, 0
        for container in self.containers:
            if container.path == path:
                matched_blocks = matched_blocks or []
                matched_blocks += self.blocks[
                    max(container.first, next_block) : container.stop
                ]
                next_block = max(next_block, container.stop)
        return None if matched_blocks is None else "\n".join(matched_blocks)
