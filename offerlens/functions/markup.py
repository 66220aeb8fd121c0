"""Text extraction from selected HTML elements in stored shop pages.

Shop pages are not well-formed XML, so Spark's XPath functions reject them, and where an unclosed element ends
depends on the surrounding elements. This is the only step that runs in Python: it makes a single pass over each
page, in Arrow batches, and exits early once all fields are extracted.
"""

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, lru_cache
from html import unescape
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Serialize this module with the task so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches a script or style block, tag, comment or declaration (possibly truncated), plus the text up to the next one.
_HTML_TOKEN = re.compile(
    r"""<(?:
          (script|style)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=/]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)|/(?!>))*+) (/?>|\Z)
        | !-- .*? (?:-->|\Z)
        | [!?/] [^>]*+ >?
    ) ((?:[^<]++|<(?![a-z!?/]))*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# Start tags repeat across a shop's pages, so their formatted path steps are cached.
_STEP_CACHE_SIZE = 4096

# A decimal character reference with more digits than any valid code point needs.
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{8,})")
_SPACES_AND_DIGITS = re.compile(r"[\s0-9]+")

_PAGES_PER_SLICE = 128

# An element's tag name and raw attribute text.
OpenElement = tuple[str, str]


class Selector(NamedTuple):
    """Matches elements by tag, optional id and required classes."""

    tag: str
    id: str | None = None
    classes: tuple[str, ...] = ()

    @property
    def marker(self) -> str:
        """A substring of every matching element's attribute text, used as a cheap prefilter."""
        return self.id or (self.classes[0] if self.classes else "")

    def matches(self, element: OpenElement) -> bool:
        tag, attribute_text = element
        if tag != self.tag or self.marker not in attribute_text:
            return False
        element_id, classes = _parse_id_and_classes(attribute_text)
        return self.id in (None, element_id) and classes.issuperset(self.classes)


class Field(NamedTuple):
    """Extraction rule for the text of the first ``selector`` match, optionally under an ancestor matching ``inside``.

    With ``strip_pieces``, leading and trailing whitespace is stripped from each text node; otherwise only the
    concatenated text is stripped.
    """

    selector: Selector
    inside: Selector | None = None
    strip_pieces: bool = False


def parse_in_slices(
    parse_row: Callable[..., object], result_type: pa.DataType, *columns: pa.Array
) -> pa.Array:
    """Apply ``parse_row`` to each row of a batch. Duplicate rows within a slice are parsed once.

    Python objects use far more memory than Arrow arrays, so only one slice of the batch is converted at a time.
    """
    results = [pa.array([], result_type)]
    for offset in range(0, len(columns[0]), _PAGES_PER_SLICE):
        values = (
            column.slice(offset, _PAGES_PER_SLICE).to_pylist() for column in columns
        )
        results.append(pa.array(list(map(cache(parse_row), *values)), result_type))
    return pa.concat_arrays(results)


def extract_field_texts(
    layout: Column, page: Column, layouts: Mapping[str, Mapping[str, Field]]
) -> Column:
    """Extract the text of each field in the page's layout into a struct: null for missing elements, '' for empty ones."""
    field_names = list(
        dict.fromkeys(name for fields in layouts.values() for name in fields)
    )

    def parse_page(layout_name: str, body: str | None) -> dict[str, str]:
        return parse_fields(body or "", layouts.get(layout_name, {}))

    @arrow_udf(", ".join(f"{name} string" for name in field_names))
    def parse_pages(layout_names: pa.Array, pages: pa.Array) -> pa.Array:
        result_type = pa.struct(dict.fromkeys(field_names, pa.string()))
        return parse_in_slices(parse_page, result_type, layout_names, pages)

    return parse_pages(layout, page)


def parse_fields(page: str, fields: Mapping[str, Field]) -> dict[str, str]:
    """Return the text of each field found in the page."""
    pending_fields = {
        name: field for name, field in fields.items() if field.selector.marker in page
    }
    tags = {
        selector.tag
        for field in pending_fields.values()
        for selector in (field.selector, field.inside)
        if selector
    }
    containers: dict[str, tuple[int, OpenElement]] = {}
    field_fragments: dict[str, list[str]] = {}
    capture_stack: list[tuple[int, list[str]]] = []
    for path, start_tag, text in walk_html(page):
        while capture_stack and capture_stack[-1][0] > len(path):
            capture_stack.pop()
        if start_tag in tags:
            for name, (selector, ancestor_selector, _) in list(pending_fields.items()):
                if ancestor_selector and not _is_open(containers.get(name), path):
                    if ancestor_selector.matches(path[-1]):
                        containers[name] = len(path), path[-1]
                elif selector.matches(path[-1]):
                    del pending_fields[name]
                    capture_stack.append(
                        (len(path), field_fragments.setdefault(name, []))
                    )
        for _, fragments in capture_stack:
            fragments.append(text)
        if not pending_fields and not capture_stack:
            break
    return {
        name: _join_text(fragments, fields[name].strip_pieces)
        for name, fragments in field_fragments.items()
    }


class LocatedElement(NamedTuple):
    """An element's byte range in the page text and its count of non-whitespace, non-digit characters.

    ``location`` holds the path steps of the parent and the element; ``outer`` is the grandparent's step.
    """

    location: str
    outer: str
    start: int
    length: int
    n_marks: int


@dataclass(slots=True)
class _ElementState:
    steps: tuple[str, ...]
    start: int
    marks_before: int
    has_own_text: bool = False
    n_children_with_text: int = 0


def extract_located_texts(page: Column) -> Column:
    """Extract a page's ``text`` and ``elements`` into a struct; see ``parse_locations``."""
    element_schema = (
        "struct<location: string, outer: string, start: int, length: int, n_marks: int>"
    )

    @arrow_udf(f"text binary, elements array<{element_schema}>")
    def parse_pages(pages: pa.Array) -> pa.Array:
        element_type = pa.struct(
            zip(LocatedElement._fields, [pa.string()] * 2 + [pa.int32()] * 3)
        )
        result_type = pa.struct(
            {"text": pa.binary(), "elements": pa.list_(element_type)}
        )
        format_step = lru_cache(_STEP_CACHE_SIZE)(_format_path_step)
        return parse_in_slices(
            lambda body: parse_locations(body or "", format_step), result_type, pages
        )

    return parse_pages(page)


def _format_path_step(tag: str, attribute_text: str) -> str:
    element_id, classes = _parse_id_and_classes(attribute_text)
    return ".".join([f"{tag}#{element_id}" if element_id else tag, *sorted(classes)])


def parse_locations(
    page: str, format_step: Callable[[str, str], str] = _format_path_step
) -> tuple[bytes, list[LocatedElement]]:
    """Return the page text as UTF-8, and every element that has direct text or multiple children with text.

    Locations look like "div.box > span#title", or "p > b[2]" for the second such element to close. Elements store
    offsets instead of copies of the text, so the output size is linear in the page size regardless of nesting depth.
    """
    content, n_marks = bytearray(), 0
    stack: list[_ElementState] = []
    elements: list[LocatedElement] = []
    location_counts: dict[str, int] = {}
    for path, start_tag, text in chain(walk_html(page), [([], None, "")]):
        while len(stack) > len(path):
            closed = stack.pop()
            if closed.has_own_text or closed.n_children_with_text > 1:
                base_location = " > ".join(closed.steps[-2:])
                location_counts[base_location] = occurrence = (
                    location_counts.get(base_location, 0) + 1
                )
                location = (
                    base_location
                    if occurrence == 1
                    else f"{base_location}[{occurrence}]"
                )
                outer = "".join(closed.steps[:-2])
                length = len(content) - closed.start
                elements.append(
                    LocatedElement(
                        location,
                        outer,
                        closed.start,
                        length,
                        n_marks - closed.marks_before,
                    )
                )
            if stack and (closed.has_own_text or closed.n_children_with_text):
                stack[-1].n_children_with_text += 1
        if start_tag:
            ancestor_steps = stack[-1].steps[-2:] if stack else ()
            stack.append(
                _ElementState(
                    (*ancestor_steps, format_step(*path[-1])), len(content), n_marks
                )
            )
        if stack and text:
            text = decode_references(text)
            stack[-1].has_own_text |= bool(text.strip())
            content += text.encode(errors="replace")
            n_marks += len(_SPACES_AND_DIGITS.sub("", text))
    return bytes(content), elements


def walk_html(page: str) -> Iterator[tuple[list[OpenElement], str | None, str]]:
    """For each tag or comment, yield the stack of open elements, the tag just opened (if any) and the following text."""
    path: list[OpenElement] = []
    open_counts: dict[str, int] = {}
    for match in _HTML_TOKEN.finditer(page):
        _, is_end_tag, tag, attribute_text, terminator, text = match.groups()
        if terminator:
            tag = tag.lower()
            if not is_end_tag:
                path.append((tag, attribute_text))
                if terminator == ">" and tag not in _VOID_TAGS:
                    open_counts[tag] = open_counts.get(tag, 0) + 1
                    yield path, tag, text
                    continue
                yield path, tag, ""
                path.pop()
            elif open_counts.get(tag):
                closed_tag = None
                while closed_tag != tag:
                    closed_tag = path.pop()[0]
                    open_counts[closed_tag] -= 1
        yield path, None, text


def parse_attributes(attribute_text: str) -> dict[str, str]:
    """Parse an element's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }


def decode_references(text: str) -> str:
    """Decode HTML character references. Out-of-range code points of any length become U+FFFD."""
    if "&" not in text:
        return text
    # Python rejects very long integer strings. Truncating to eight digits still leaves the value out of range.
    return unescape(
        _LONG_CHAR_REFERENCE.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text
        )
    )


def _is_open(
    container: tuple[int, OpenElement] | None, path: list[OpenElement]
) -> bool:
    """Check, by identity, whether the container element is still on the path at its recorded depth."""
    return (
        container is not None
        and container[0] <= len(path)
        and path[container[0] - 1] is container[1]
    )


def _parse_id_and_classes(attribute_text: str) -> tuple[str, set[str]]:
    attributes = parse_attributes(attribute_text)
    return attributes.get("id", ""), set(attributes.get("class", "").split())


def _join_text(fragments: list[str], strip_pieces: bool) -> str:
    decoded = map(decode_references, fragments)
    return "".join(map(str.strip, decoded) if strip_pieces else decoded).strip()
