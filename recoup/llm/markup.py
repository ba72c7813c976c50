"""A lenient tokenizer that splits HTML into tags and text.

The standard library's parser can raise or take quadratic time on malformed markup, and web crawls
trigger both cases. These patterns accept any input and scan each character about once.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = "start", "end", "text"

_MARKUP = re.compile(
    r"""<(?:
        (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
        | !(?=--) .*? (?:-->|\Z)
        | [!?/] [^>]*+ >?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Elements whose content is neither markup nor prose, and is skipped up to the end tag.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "iframe", "noscript")
}
# Truncate numeric references to eight digits, which already exceeds every code point. Python
# raises an error when converting a string with thousands of digits to an int.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def iter_html_events(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (START, tag, raw attributes), (END, tag, "") and (TEXT, decoded text, "") events."""
    cursor = 0
    while match := _MARKUP.search(html, cursor):
        if match.start() > cursor:
            yield TEXT, _decode_entities(html[cursor : match.start()]), ""
        cursor = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            yield END, tag, ""
        elif tag in _RAW_TEXT_ENDS:
            cursor = _RAW_TEXT_ENDS[tag].search(html, cursor).start()
        elif tag:
            yield START, tag, match["attrs"]
            if tag == "svg" and match["attrs"].endswith("/"):
                yield END, tag, ""
    yield TEXT, _decode_entities(html[cursor:]), ""


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a tag's raw attributes into a mapping from name to unquoted value."""
    return {name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(raw_attrs)}


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
