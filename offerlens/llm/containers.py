"""Parse an HTML page into containers and score each as a candidate for the main content."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from string import digits
from typing import NamedTuple

from offerlens.functions.markup import parse_attributes, decode_references, walk_html

# Tags that can contain an article, tags that contain prose, and other tags that start a new text block.
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_PAGE_TAGS = frozenset(["body", "html"])
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}
_OTHER_BLOCK_TAGS = frozenset(
    "address aside br caption center dd details dialog dl dt fieldset figcaption figure footer form header hr html "
    "li menu nav ol summary table th title tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PROSE_TAGS | _OTHER_BLOCK_TAGS
# Tags and class/id/role keywords that indicate noise (boilerplate around the article).
_NOISE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template "
    "textarea title video".split()
)
_NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer discussion foot footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply responses "
    "share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class/id/role keywords that indicate an article.
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Classes such as "has-sidebar" or "tag-ads" describe an element's surroundings or topic, not its role.
_STATE_CLASS = re.compile(r"\b(has|no|with|without)-\S+")
_TOPIC_CLASS = re.compile(r"(?<!\S)(category|tag|topic)-\S+")
_LAYOUT_CLASS = re.compile(
    r"(?<!\S)(layout-\S+|(left|right)-sidebar|sidebar-(left|right|none))"
)
_WORD = re.compile("[A-Z]?[a-z][a-z0-9]*|[A-Z]+|[0-9][a-z0-9]*")
_NUMBER = re.compile("[0-9]+")

# Text weight decays with each ancestor level and is heavily penalized inside noise elements.
_DECAY = 0.6
_NOISE_FACTOR = 0.002
_ARTICLE_TAG_FACTOR = 4.0
_ARTICLE_WORD_FACTOR = 1.3
_TITLE_FACTOR = 2.25
# Maximum depth of a path, including the container itself. Also limits how far text scores propagate upward.
_LEVELS = 6


@dataclass(eq=False)
class Container:
    """An element containing text blocks. ``first`` and ``stop`` delimit its slice of the page's blocks."""

    parent: "Container | None"
    steps: tuple[str, ...]
    factor: float
    noise: "Container | None" = None
    is_header: bool = False
    has_title: bool = False
    prose: float = 0
    n_chars: int = 0
    n_unlinked: int = 0
    first: int = 0
    stop: int | None = None

    @property
    def path(self) -> str:
        """The selector path with page-specific parts normalized away, e.g. "body>div.post>article"."""
        return ">".join(self.steps)

    @property
    def score(self) -> float:
        """The non-link character count, weighted by nesting depth and markup hints."""
        if self.has_title and not self.is_whole_page:
            # A title boosts its container even inside a noise element, such as a form wrapping the whole page.
            return (
                self.prose
                * self.factor
                * (1 / _TITLE_FACTOR if self.noise else _TITLE_FACTOR)
            )
        return self.prose * self.factor * (_NOISE_FACTOR if self.noise else 1)

    @property
    def is_whole_page(self) -> bool:
        """Whether this is the root or the body."""
        return self.steps[-1] in _PAGE_TAGS

    def lies_in(self, path: str) -> bool:
        """Return whether any ancestor container has the given path."""
        ancestor = self.parent
        while ancestor and ancestor.path != path:
            ancestor = ancestor.parent
        return ancestor is not None

    def continues(self, main: "Container") -> bool:
        """Return whether this can continue the article in ``main``: not link-dense or in a different noise element."""
        return self.noise in (None, main.noise) and not _is_link_dense(
            self.n_unlinked, self.n_chars
        )


class _ParseContext(NamedTuple):
    tag: str
    container: Container
    block_tag: str = ""
    is_link: bool = False
    is_inline_noise: bool = False


@dataclass
class Page:
    """A page's containers and text blocks. Each block is paired with its enclosing noise element, if any."""

    containers: list[Container]
    blocks: list[tuple[str, Container | None]] = field(default_factory=list)

    def best(self) -> Container:
        """Return the highest-scoring container, based on this page alone."""
        return max(self.containers, key=lambda container: container.score)

    def article(self, paths: Sequence[str]) -> tuple[str, str]:
        """Return the article's path and text, using the first match in ``paths`` and falling back to ``best``.

        A later path takes precedence if it is the page's best container and is nested in the earlier match. In that
        case the earlier path belongs to another template and is only a wrapper here.

        All containers matching the path are extracted in document order. If the path ends in a div or td without a
        class, matches other than the top-scoring one are skipped when link-dense or in a different noise element.
        """
        candidates = [
            container
            for container in self.containers
            if container.noise is not container
        ]
        candidate_paths = {container.path for container in candidates}
        best = self.best()
        path = next((path for path in paths if path in candidate_paths), best.path)
        if best.path in paths and best.lies_in(path):
            path = best.path
        matches = [container for container in candidates if container.path == path]
        if matches[0].steps[-1] in ("div", "td"):
            # Without a class, only content can distinguish article sections from unrelated siblings.
            main = max(matches, key=lambda container: container.score)
            matches = [
                container
                for container in matches
                if container is main or container.continues(main)
            ]
        lines, next_block = [], 0
        for container in matches:
            stop = len(self.blocks) if container.stop is None else container.stop
            blocks = self.blocks[max(next_block, container.first) : stop]
            lines += (text for text, noise in blocks if noise is container.noise)
            next_block = max(next_block, stop)
        return path, "\n".join(lines)


def parse_page(html: str) -> Page:
    """Split a page into text blocks and score their enclosing containers. Malformed markup never raises."""
    page = Page([Container(None, ("html",), 1)])
    stack = [_ParseContext("", page.containers[0])]
    fragments: list[tuple[str, _ParseContext]] = []
    for open_elements, start_tag, text in walk_html(f"<!---->{html}"):
        while len(stack) > len(open_elements) + 1:
            closed = stack.pop()
            if closed.tag in _BLOCK_TAGS:
                _flush_block(page, fragments)
            if closed.container is not stack[-1].container:
                closed.container.stop = len(page.blocks)
        if start_tag:
            if start_tag in _BLOCK_TAGS:
                _flush_block(page, fragments)
            stack.append(_enter_element(page, stack, *open_elements[-1]))
        if text:
            fragments.append((text, stack[-1]))
    _flush_block(page, fragments)
    for container in reversed(page.containers):
        if container.parent and container.noise is not container:
            container.parent.n_chars += container.n_chars
            container.parent.n_unlinked += container.n_unlinked
    return page


def _enter_element(
    page: Page, stack: list[_ParseContext], tag: str, attribute_text: str
) -> _ParseContext:
    if stack[-1].tag == tag and tag in ("p", "li"):
        # The previous sibling had no end tag; reset its context so this element does not inherit it.
        stack[-1] = stack[-2]._replace(tag=tag)
    _, container, block_tag, is_link, is_inline_noise = stack[-1]
    step, factor, noise_markers = _classify_element(tag, attribute_text)
    if noise_markers or tag in _CONTAINER_TAGS:
        steps = (*container.steps[1 - _LEVELS :], step)
        container = Container(
            container, steps, factor, container.noise, first=len(page.blocks)
        )
        if noise_markers:
            container.noise, container.is_header = container, noise_markers == {
                "header"
            }
        elif tag == "main":
            # Ancestors of <main> are layout wrappers, even if their names suggest noise.
            container.noise = None
        page.containers.append(container)
    if tag in _BLOCK_TAGS:
        return _ParseContext(tag, container, tag, is_link)
    return _ParseContext(
        tag,
        container,
        block_tag,
        is_link or tag == "a",
        is_inline_noise or bool(noise_markers),
    )


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attribute_text: str) -> tuple[str, float, set[str]]:
    """Return an element's path step, score factor and noise markers."""
    if tag in _PAGE_TAGS:
        return tag, 1, set()
    attributes = parse_attributes(attribute_text)
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    if not _ARTICLE_WORDS.isdisjoint([tag, *labels.split()]):
        # Strip these only from article elements; elsewhere, "sidebar-left" identifies the sidebar itself.
        labels = _LAYOUT_CLASS.sub("", _TOPIC_CLASS.sub("", labels))
    words = {
        word.lower().rstrip(digits)
        for word in _WORD.findall(_STATE_CLASS.sub("", labels))
    }
    noise_markers = (words & _NOISE_WORDS) | ({tag} & _NOISE_TAGS)
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        noise_markers.add("hidden")
    classes = _TOPIC_CLASS.sub(
        "", (attributes.get("class") or attributes.get("id", "")).lower()
    )
    class_names = set(_NUMBER.sub("0", classes).split())
    factor = (
        _ARTICLE_TAG_FACTOR
        if tag == "article"
        else _ARTICLE_WORD_FACTOR if {tag, *words} & _ARTICLE_WORDS else 1
    )
    return (
        ".".join([tag, *sorted(class_names)]),
        0 if noise_markers else factor,
        noise_markers,
    )


def _is_link_dense(n_unlinked: int, n_chars: int) -> bool:
    """Return whether less than a quarter of the text is outside links."""
    return 4 * n_unlinked < n_chars


def _flush_block(page: Page, fragments: list[tuple[str, _ParseContext]]) -> None:
    if not fragments:
        return
    content = [
        (decode_references(text), context)
        for text, context in fragments
        if not context.is_inline_noise
    ]
    fragments.clear()
    if not (text := " ".join("".join(text for text, _ in content).split())):
        return
    _, container, block_tag, *_ = content[0][1]
    n_unlinked = sum(
        len(text.strip()) for text, context in content if not context.is_link
    )
    container.n_chars += len(text)
    container.n_unlinked += n_unlinked
    if block_tag not in _PROSE_TAGS and _is_link_dense(n_unlinked, len(text)):
        return
    noise = container.noise
    if (
        block_tag in _HEADING_TAGS
        and noise
        and noise.is_header
        and not noise.parent.is_whole_page
    ):
        # Attribute a heading inside a header to the header's parent container.
        container = noise.parent
    page.blocks.append((text, container.noise))
    container.has_title |= block_tag == "h1"
    for level in range(_LEVELS):
        container.prose += n_unlinked * _DECAY**level
        if container.noise is container or not (container := container.parent):
            break
