"""Separate a message's body from its quoted text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]{0,3}>)+ ?")
_QUOTE_TAG_PATTERN = re.compile(
    r"(\[quote(?:[= ][^\]]{0,200})?\]|\[/quote\])", re.IGNORECASE
)
# Matches the attribution lines that email clients put before a quote, in English, French, German and Spanish.
_ATTRIBUTION_PATTERN = re.compile(
    r".{0,200}\b(?:wrote|writes|a écrit|schrieb|escribió)\b.{0,80}:\s*"
)
_CODE_FENCE = "```"


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """Split a message into its trimmed body and a list of (nesting level, quote) pairs, with levels starting at 1.

    Quotes are lines prefixed with ``>`` and text enclosed in ``[quote]`` tags. Both markers are ignored inside
    fenced code. An attribution line that introduces a quote, such as "Kim wrote:", is dropped.
    """
    if ">" not in text and "[" not in text:
        return text.replace("\r\n", "\n").strip(), []
    sections = [
        (level, [line for _, line in lines])
        for level, lines in groupby(_iter_quote_levels(text), itemgetter(0))
    ]
    for (level, lines), (next_level, _) in zip(sections, sections[1:]):
        while lines and not lines[-1].strip():
            lines.pop()
        if (
            lines
            and next_level > level
            and lines[-1].rstrip().endswith(":")
            and _ATTRIBUTION_PATTERN.fullmatch(lines[-1])
        ):
            lines.pop()
    section_texts = [
        (level, "\n".join(lines).strip("\n"))
        for level, lines in sections
        if any(map(str.strip, lines))
    ]
    return "\n".join(part for level, part in section_texts if not level).strip(), [
        section for section in section_texts if section[0]
    ]


def _iter_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield (nesting level, text) for each line, or each line segment between tags, with quote markers removed."""
    tag_depth, in_code_block = 0, False
    for line in text.replace("\r\n", "\n").split("\n"):
        if line.startswith(_CODE_FENCE) or in_code_block:
            in_code_block ^= line.startswith(_CODE_FENCE)
            yield tag_depth, line
            continue
        prefix_match = _QUOTE_PREFIX_PATTERN.match(line)
        prefix_depth, content = (
            (prefix_match[0].count(">"), line[prefix_match.end() :])
            if prefix_match
            else (0, line)
        )
        parts = _QUOTE_TAG_PATTERN.split(content) if "[" in content else [content]
        for index, part in enumerate(parts):
            if index % 2:
                tag_depth = max(tag_depth + (-1 if part[1] == "/" else 1), 0)
            elif len(parts) == 1 or part.strip():
                yield tag_depth + prefix_depth, part
