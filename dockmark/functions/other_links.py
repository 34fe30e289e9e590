"""Extract raw HTML links and reference-style Markdown links from notes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, arrow_udf, regexp_replace, size

from dockmark.functions import html_text
from dockmark.functions.links import PLAIN_LINK
from dockmark.functions.markdown import CODE, LINES
from dockmark.functions.text import NON_SPACE, find_all, replace_matches
from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

# Placeholder for text that links must not span. The backtick stops the new line from matching as a definition.
_BARRIER = "\n`"

_DEFINITION = rf"^\[[^\[\]\n]++\]:[ \t]*+{NON_SPACE}++"
_BRACKETS = r"!?(?:\[[^\[\]\n]*+\])++"
# Unlike a browser, this treats a stray "<" in prose as text, so an unclosed tag ends at the next "<".
_START_TAG = r"""<[A-Za-z](?:[^<>"'`=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>]*+))*+>"""
_HIDDEN = r"(?is:<!--.*?(?:-->|\z)|<(script|style)[\s>].*?(?:</\1|\z))"


def extract_other_links(content: Column) -> Column:
    """Return ``(syntax, is_embed, written)`` for each HTML or reference-style link in the prose, in document order.

    For ``html``, ``written`` is a tag as returned by :func:`html_text.extract_link_tags`. For ``reference``,
    it is the target from the reference's first definition. Undefined references are ignored.
    """

    def resolve_batch(batch: pa.Array) -> pa.Array:
        link_type = pa.struct(
            {"syntax": pa.string(), "is_embed": pa.bool_(), "written": pa.string()}
        )
        return pa.array(
            [list(_resolve_references(tokens or [])) for tokens in batch.to_pylist()],
            pa.list_(link_type),
        )

    prose = regexp_replace(content, f"{LINES}(?=`)(?:{CODE})", _BARRIER)
    # Mask only the brackets of wiki and inline links, since a label may contain an HTML image.
    prose = replace_matches(
        prose, PLAIN_LINK, lambda link: regexp_replace(link, r"[\[\]]", _BARRIER)
    )
    tokens = find_all(
        prose,
        rf"{LINES}(?=[<!\[])(?:{_HIDDEN}|({_START_TAG}|{_DEFINITION}|{_BRACKETS}))",
        2,
    )
    link_tokens = F.filter(
        array_remove(tokens, ""),
        lambda token: ~token.startswith("<") | _has_link_target(token),
    )
    return arrow_udf(
        resolve_batch,
        "array<struct<syntax: string, is_embed: boolean, written: string>>",
    )(link_tokens)


def _has_link_target(start_tag: Column) -> Column:
    return size(html_text.extract_link_tags(start_tag)) > 0


def _resolve_references(tokens: list[str]) -> Iterator[tuple[str, bool, str]]:
    """Resolve tokens to links sequentially, since pairing adjacent brackets depends on which references are defined."""
    definitions = [re.fullmatch(r"\[([^]]+)\]:[ \t]*(.+)", token) for token in tokens]
    targets = {
        definition[1].lower(): definition[2]
        for definition in reversed(definitions)
        if definition
    }
    for token in (
        token for token, definition in zip(tokens, definitions) if not definition
    ):
        if token.startswith("<"):
            yield "html", not re.match(r"(?i)<a[\s/]", token), token[1:]
            continue
        names = re.findall(r"\[([^]]*)\]", token.lower())
        index = 0
        while index < len(names):
            label = names[index]
            ref_name = names[index + 1] if index + 1 < len(names) else None
            if target := targets.get(ref_name) or targets.get(label):
                yield "reference", index == 0 and token.startswith("!"), target
            index += 2 if ref_name in targets or (target and ref_name == "") else 1
