"""Extract the visible text, title, meta tags and links from an HTML page with a lenient single-pass parser."""

import html
import re
from typing import NamedTuple

# HTML elements that start a new line.
_BLOCK_TAGS = (
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tr ul"
).split()
# The separator that replaces each tag. Unlisted tags are stripped too, so only the most common inline tags are listed.
_TAG_SEPARATORS = {
    **dict.fromkeys(_BLOCK_TAGS, "\n"),
    "td": " ",
    "th": " ",
    **dict.fromkeys(("a", "b", "em", "i", "span"), ""),
}
_BARE_TAG_SEPARATORS = {
    f"<{slash}{tag}>": separator
    for tag, separator in _TAG_SEPARATORS.items()
    for slash in ("", "/")
}
# The URL attribute of each linking element.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "script": "src",
}

# Unclosed markup extends to the end of the page, as in a browser. This also keeps the scan linear-time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|template)(?![^\s/>])({_ATTRIBUTES})>?(.*?)(?:</\1\s*+>|\Z)"
    rf"|/?([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    rf"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_page(source: str) -> Page:
    """Parse an HTML page. The text has one line per title or block, with entities decoded and whitespace collapsed."""
    titles, metas, links = [], [], []

    def replace_markup(match: re.Match) -> str:
        if (separator := _BARE_TAG_SEPARATORS.get(match[0])) is not None:
            return separator
        raw_tag, raw_attributes, content, tag, attributes = match.groups()
        tag = (raw_tag or tag or "").lower()
        attributes = raw_attributes or attributes
        if attributes and tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif attributes and tag in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                links.append({"tag": tag, "url": url})
        elif tag == "title" and content:
            titles.append(_collapse_whitespace(_unescape(content)))
            return f"\n{content}\n"
        return _TAG_SEPARATORS.get(tag, "")

    lines = _unescape(_MARKUP.sub(replace_markup, source.replace("\n", " "))).split(
        "\n"
    )
    text = "\n".join(filter(None, map(_collapse_whitespace, filter(None, lines))))
    return Page(text, titles[0] if titles else None, metas, links)


def _collapse_whitespace(line: str) -> str:
    """Trim and collapse whitespace. Space is the only printable whitespace, so most lines can skip the split."""
    return (
        line.strip()
        if line.isprintable() and "  " not in line
        else " ".join(line.split())
    )


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(value_groups))
        for name, *value_groups in _ATTRIBUTE.findall(text)
    }


def _unescape(text: str) -> str:
    """Decode HTML entities. Overlong numeric references are replaced first to avoid Python's integer digit limit."""
    return html.unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text
