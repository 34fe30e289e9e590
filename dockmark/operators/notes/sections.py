"""Split notes into nested sections.

In addition to the Markdown syntax supported by the other operators, this recognises setext
(underlined) headings and code fences that use tildes or more than three backticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    greatest,
    posexplode,
    size,
    sort_array,
    substring_index,
    transform,
    when,
)

from dockmark.functions import links, markdown
from dockmark.functions.markdown import HEADING_MARKER, LINES
from dockmark.functions.text import SPACE, find_all, apply_regex_rules
from dockmark.operators.relational import with_non_inlined_column

_MAX_HEADING_LEVEL = 6
_BLANK_LINE = rf"{LINES}^[{SPACE}&&[^\n]]++$"
_FENCED_CODE = LINES + r"^(`{3,}+|~{3,}+).*+(?:\n(?!\1).*+)*+(?:\n.*+)?+"

# Placeholder for a fenced code block. After substitution, no other line can start with it.
_CODE_MARK = "~~~"

_SETEXT_HEADING = rf"(?<=\A|\A\n|\n\n)(?!{_CODE_MARK}).++\n(?:=++|-++)$"
_HEADING = f"(?:{HEADING_MARKER}|{_SETEXT_HEADING})"
_SECTION = rf"{LINES}^(?={_HEADING}).*+(?:\n(?!{_HEADING}).*+)*+"


def extract_sections(notes: DataFrame) -> DataFrame:
    """Return one row per heading with its ``parent_position``, and the link count and tags up to the next heading."""
    without_code = apply_regex_rules(
        col("content"), [(_FENCED_CODE, _CODE_MARK), (_BLANK_LINE, "")]
    )
    parsed = with_non_inlined_column(notes, "texts", find_all(without_code, _SECTION))
    parsed = with_non_inlined_column(
        parsed, "lines", transform("texts", _to_atx_heading)
    )
    parsed = parsed.withColumn("anchors", markdown.build_unique_anchors(col("lines")))
    line = col("section.lines")
    text = col("section.texts")
    exploded_sections = posexplode(arrays_zip("texts", "lines", "anchors")).alias(
        "at", "section"
    )
    sections = parsed.select("file_path", exploded_sections).select(
        "file_path",
        (col("at") + 1).alias("position"),
        markdown.heading_level(line).alias("level"),
        markdown.extract_heading_text(line).alias("heading"),
        col("section.anchors").alias("anchor"),
        size(links.written_links(text)).cast("long").alias("link_count"),
        sort_array(links.text_tags(text)).alias("tags"),
    )
    return sections.select(
        *sections.columns[:5],
        _parent_position().alias("parent_position"),
        "link_count",
        "tags",
    )


def _to_atx_heading(section: Column) -> Column:
    """Return a section's first line as an ATX (``#``) heading, converting setext headings."""
    atx_prefix = when(section.rlike(r"(?d)\A.*+\n="), "# ").otherwise("## ")
    marker = when(section.rlike(rf"\A{HEADING_MARKER}"), "").otherwise(atx_prefix)
    return concat(marker, substring_index(section, "\n", 1))


def _parent_position() -> Column:
    """Return the position of the nearest preceding heading at a shallower level."""
    level = col("level")
    window = Window.partitionBy("file_path").orderBy("position")
    levels = range(1, _MAX_HEADING_LEVEL)
    latest = {
        parent_level: F.max(when(level == parent_level, col("position"))).over(window)
        for parent_level in levels
    }
    return greatest(
        *(
            when(level > parent_level, position)
            for parent_level, position in latest.items()
        )
    )
