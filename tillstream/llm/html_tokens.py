"""An HTML tokenizer that runs in linear time, even on malformed input.

The standard library parser rescans the rest of the page at every unterminated tag, so a single
malformed page can stall a task for hours.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Matches a comment, tag or declaration. Each may extend to the end of the input, which avoids backtracking.
_MARKUP = re.compile(
    r"""<(?: !--(?: -?> | .*?(?:--!?>|\Z) )
           | (?P<slash>/?) (?P<name>[A-Za-z][^\s/>]*) (?P<rest>(?: [^>=]+ | =\s*(?:"[^"]*"|'[^']*')? )*) >?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SELF_CLOSING = re.compile(r"""[\s"']?/""")
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE | re.ASCII)
    for name in ("script", "style")
}

# Truncate long numeric references: eight digits already exceed the Unicode range, and `int` rejects thousands.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Tag(NamedTuple):
    name: str
    is_end: bool
    rest: str = ""

    def attributes(self) -> dict[str, str]:
        return {
            name.lower(): unescape("".join(value))
            for name, *value in _ATTRIBUTE.findall(self.rest)
        }


def tokenize_html(html: str) -> Iterator[Tag | str]:
    """Yield tags with lowercased names and the unescaped text between them. `<x/>` yields a start and an end tag.

    Comments, declarations and script and style contents are skipped. As in a browser, unterminated
    markup consumes the rest of the input, and a `<` that doesn't start markup is treated as text.
    """
    html, position = _LONG_REFERENCE.sub(r"&#\1", html), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield unescape(html[position : markup.start()])
        (slash, name, raw_attributes), position = markup.groups(), markup.end()
        if not name:
            continue
        tag = Tag(name.lower(), bool(slash), raw_attributes)
        yield tag
        if tag.is_end:
            continue
        if _SELF_CLOSING.fullmatch(raw_attributes[-2:]):
            yield Tag(tag.name, True)
        elif tag.name in _RAW_TEXT_END:
            position = _RAW_TEXT_END[tag.name].search(html, position).start()
    if position < len(html):
        yield unescape(html[position:])
