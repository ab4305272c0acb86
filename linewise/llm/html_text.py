"""Extract the visible text, title, meta tags and links from an HTML page."""

import re
from html import unescape
from typing import NamedTuple

# Once started, every alternative matches (at worst to the end of the input), so malformed markup
# is parsed in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*+>|\Z)
        |(/?[a-z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?
        |[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{100,};?")

# Block tags start a new line, cell tags only separate words, and URL attributes yield links.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary"
    " table tr ul".split()
)
_CELL_TAGS = frozenset({"td", "th"})
_URL_ATTRIBUTE_BY_TAG = {
    "a": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}


class ParsedPage(NamedTuple):
    """Content extracted from a page. ``text`` has one line per block, with whitespace collapsed."""

    text: str
    title: str | None = None
    metas: tuple[dict[str, str], ...] = ()
    links: tuple[dict[str, str], ...] = ()


def _collapse_whitespace(text: str) -> str:
    if "&" in text:
        text = unescape(_OVERLONG_REFERENCE_PATTERN.sub("\ufffd", text))
    return " ".join(text.split())


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _collapse_whitespace("".join(values))
        for name, *values in _ATTRIBUTE_PATTERN.findall(source)
    }


def parse_page(html: str) -> ParsedPage:
    """Parse HTML leniently, skipping scripts, styles and comments. The title is the first line."""
    parts = _MARKUP_PATTERN.split(html)
    title = None
    metas = []
    links = []
    lines = [[parts[0]]]
    fields = iter(parts[1:])
    for raw_text_tag, content, tag, attributes, text in zip(*[fields] * 5):
        if tag:
            tag = tag.lower()
            if tag in _URL_ATTRIBUTE_BY_TAG:
                if url := _parse_attributes(attributes).get(_URL_ATTRIBUTE_BY_TAG[tag]):
                    links.append(
                        {
                            "path": f"{tag.upper()}@/{_URL_ATTRIBUTE_BY_TAG[tag]}",
                            "url": url,
                        }
                    )
            elif tag == "meta":
                metas.append(_parse_attributes(attributes))
            if (element := tag.lstrip("/")) in _BLOCK_TAGS:
                lines.append([])
            elif element in _CELL_TAGS:
                lines[-1].append(" ")
        elif raw_text_tag and title is None and raw_text_tag.lower() == "title":
            title = _collapse_whitespace(content)
        if text:
            lines[-1].append(text)
    visible_lines = [
        title,
        *(_collapse_whitespace("".join(line)) for line in lines if line),
    ]
    return ParsedPage(
        "\n".join(filter(None, visible_lines)), title, tuple(metas), tuple(links)
    )
