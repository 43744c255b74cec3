"""Tokenize HTML into tags and text in linear time, tolerating malformed markup as browsers do."""

import html
import re
from collections.abc import Iterator

# Elements whose content is not markup and is never part of a page's prose.
_RAW_ELEMENTS = "script|style|title|textarea|noscript|iframe|template"
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>{_RAW_ELEMENTS})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | (?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def iter_tags_and_text(page: str) -> Iterator[tuple[str, str]]:
    """Yield ``(tag, attribute_text)`` for tags, lower-cased like ``p`` or ``/p``, and ``("", decoded_text)`` for text.

    Comments, declarations, scripts, styles and similar elements are skipped, to the end of the page if unclosed.
    """
    position = 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            yield "", _decode_entities(page[position : match.start()])
        if match["tag"]:
            yield match["tag"].lower(), match["attributes"]
        position = match.end()
    if position < len(page):
        yield "", _decode_entities(page[position:])


def parse_attributes(attribute_text: str) -> dict[str, str]:
    """Map a tag's lower-cased attribute names to their raw values, keeping the first of any duplicates."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(attribute_text))
    }


def _decode_entities(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's int parsing limit and are not valid code points.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", text))
