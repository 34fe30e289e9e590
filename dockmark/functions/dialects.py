"""Convert wiki, outliner and exporter markup to portable Markdown.

An unclosed delimiter consumes the rest of its line or text and leaves it unchanged. No later opening
delimiter in that span could be closed either, so each span is scanned once and matching runs in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    create_map,
    lit,
    regexp_count,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from dockmark.functions.markdown import LINES
from dockmark.functions.text import (
    any_of,
    find_all,
    let,
    replace_each,
    replace_matches,
    apply_regex_rules,
)

# Maps ASCII arrows to HTML entities.
ARROWS = {
    "->": "&rarr;",
    "<-": "&larr;",
    "-->": "&rArr;",
    "=>": "&rArr;",
    "==>": "&rArr;",
    "<--": "&lArr;",
    "<=": "&lArr;",
    "<==": "&lArr;",
}

_ARROW = f"(?=[-<=])(?:{any_of(ARROWS)})"
_HIGHLIGHT = (r"==([^=\n]++)==", '<span class="text-highlight">$1</span>')

# Outliner syntax: italics, highlights, {{widgets}} and the blockquote marker.
_OUTLINER_MARKS = [(f"{LINES}__(.+)__", "*$1*"), (rf"{LINES}\^\^(.+)\^\^", "==$1==")]
_WIDGET = LINES + r"\{\{(?:.*?\}\}|.*+)"
_WIDGET_CHECKBOXES = {"TODO": "[ ]", "DONE": "[x]"}
_OUTLINER_QUOTE = (r"\[\[>\]\] *+", "> ")

# Rewrite rules for exporter shortcodes, applied in order. Unmatched groups expand to an empty string.
_SHORTCODE_RULES = [
    (r'(\[[^\]]++)(?:(\]\()\{\{< relref "([^"]++)" >\}\}(\)))?+', "$1$2$3$4"),
    (LINES + r"^(.*) \{#(?:(?! \{#)[^}\n])*+\}", "$1"),
    (LINES + r"\{\{(.*)\}\}|(\{\{.*+)", "$1$2"),
    (r'< ?figure src="([^"\n]*+)" ?>', "![]($1)"),
]

# Rules for exported inline math, then display math: (opening delimiter, body and closing delimiter, replacement).
_ESCAPED_MATHS = [
    (LINES + r"\\\\\(", r"(.+?)\\\\\)", r"\$$1\$"),
    (
        r"(?s)\\(?:begin\{equation\}|\\[(\[])",
        r"(.*?)\\(?:end\{equation\}|\\[)\]])",
        r"\$\$$1\$\$",
    ),
]
_MATHS = rf"{LINES}\$(?:\$(?s:.*?)\$\$|.*?\$)"


def wiki_prose(prose: Column) -> Column:
    """Convert ``==highlights==`` to spans and ASCII arrows to HTML entities."""
    entities = create_map(*(lit(text) for pair in ARROWS.items() for text in pair))
    return replace_matches(
        apply_regex_rules(prose, [_HIGHLIGHT]), _ARROW, lambda arrow: entities[arrow]
    )


def outliner_prose(prose: Column) -> Column:
    """Convert outliner prose to Markdown, returning the result and replacement count as ``(text, rewrites)``."""
    state = _make_rewrite_state(prose, lit(0))
    for rule in _OUTLINER_MARKS:
        state = _replace_and_count(state, *rule)
    return _replace_and_count(let(state, _convert_checkbox_widgets), *_OUTLINER_QUOTE)


def exported_source(source: Column) -> Column:
    """Unwrap the shortcodes in an exported note and convert its math delimiters to dollar signs."""
    text = apply_regex_rules(source, _SHORTCODE_RULES)
    for rule in _ESCAPED_MATHS:
        text = _replace_if_closed(text, *rule)
    return replace_matches(
        text, _MATHS, lambda formula: replace_each(formula, {"\\_": "_"})
    )


def _replace_if_closed(
    text: Column, open_pattern: str, tail_pattern: str, replacement: str
) -> Column:
    full_pattern = rf"\A{open_pattern}{tail_pattern}"
    return replace_matches(
        text,
        f"{open_pattern}(?:{tail_pattern}|.*+)",
        lambda match: regexp_replace(match, full_pattern, replacement),
    )


def _make_rewrite_state(text: Column, rewrite_count: Column) -> Column:
    return struct(text.alias("text"), rewrite_count.alias("rewrites"))


def _replace_and_count(state: Column, pattern: str, replacement: str) -> Column:
    def apply_rule(before: Column) -> Column:
        match_count = regexp_count(before["text"], lit(pattern))
        return _make_rewrite_state(
            regexp_replace(before["text"], pattern, replacement),
            before["rewrites"] + match_count,
        )

    return let(state, apply_rule)


def _convert_checkbox_widgets(before: Column) -> Column:
    def to_checkbox(widget: Column) -> Column:
        candidates = (
            when(widget.rlike(rf"\b{keyword}\b"), checkbox)
            for keyword, checkbox in _WIDGET_CHECKBOXES.items()
        )
        return when(widget.endswith("}}"), coalesce(*candidates))

    checkbox_count = size(
        array_compact(transform(find_all(before["text"], _WIDGET), to_checkbox))
    )
    text = replace_matches(
        before["text"], _WIDGET, lambda widget: coalesce(to_checkbox(widget), widget)
    )
    return _make_rewrite_state(text, before["rewrites"] + checkbox_count)
