"""Extract headings, tags, callouts, blocks, tasks and diagrams from notes.

Each note is parsed within its own row, so only the operators that aggregate need a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_min,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    stack,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from dockmark.functions import markdown
from dockmark.functions.links import text_tags
from dockmark.functions.markdown import CHECKBOX, FENCED_CODE, LINES, LIST_MARKER
from dockmark.functions.text import find_all, let, null_if_empty, trim
from dockmark.operators.relational import with_non_inlined_column

# Maps each canonical callout type to its aliases.
CALLOUT_SYNONYMS = {
    "abstract": ("summary", "tldr"),
    "tip": ("hint", "important"),
    "success": ("check", "done"),
    "question": ("help", "faq"),
    "warning": ("attention", "caution"),
    "failure": ("missing", "fail"),
    "danger": ("error",),
    "quote": ("cite",),
}

# Capture groups: name, "|metadata", fold marker, title.
_CALLOUT = r"(?s)\A[> ]++\[!([A-Za-z0-9_-]++)(\|[^\]]*+)?+\]([+-]?+)(.*+)"
_TASK_MARKER = f"{LIST_MARKER}({CHECKBOX})"
_DIAGRAM = r"(?d)\A```mermaid *+(?:\n|\z)((?:(?!```).*+(?:\n(?!```).*+)*+)?+)"


def build_heading_outline(
    notes: DataFrame, max_level: int = 3, min_headings: int = 2
) -> DataFrame:
    """Build a table of contents for each note that has enough headings and doesn't opt out. Requires note metadata."""
    lines, line = col("lines"), col("entry.lines")
    outlines = with_non_inlined_column(
        notes, "lines", markdown.extract_heading_lines(col("content"), max_level)
    )
    outlines = outlines.where(
        col("wants_outline") & (size(lines) >= min_headings)
    ).withColumns(
        {
            "anchors": markdown.build_unique_anchors(lines),
            "top_level": array_min(transform(lines, markdown.heading_level)),
        }
    )
    entries = outlines.select(
        "*", posexplode(arrays_zip("lines", "anchors")).alias("at", "entry")
    )
    return entries.select(
        "file_path",
        (col("at") + 1).alias("position"),
        (markdown.heading_level(line) - col("top_level")).alias("depth"),
        markdown.extract_heading_text(line).alias("heading"),
        col("entry.anchors").alias("anchor"),
    )


def extract_tags(notes: DataFrame) -> DataFrame:
    """Return one row per note and distinct tag, flagged as in the frontmatter, body or both. Requires note metadata."""
    tagged = notes.withColumn("text_tags", text_tags(col("content")))
    groups = stack(
        lit(3),
        *(array_intersect("tags", "text_tags"), lit(True), lit(True)),
        *(array_except("tags", "text_tags"), lit(True), lit(False)),
        *(array_except("text_tags", "tags"), lit(False), lit(True)),
    )
    grouped = tagged.select("file_path", groups.alias("group", "in_header", "in_text"))
    return grouped.select(
        "file_path", explode("group").alias("tag"), "in_header", "in_text"
    )


def extract_callouts(notes: DataFrame) -> DataFrame:
    """Return one row per blockquote starting with ``[!name]``, with its canonical type, fold state and title."""

    def find_headers(lines: Column) -> Column:
        def is_header(line: Column, index: Column) -> Column:
            previous_depth = coalesce(_quote_depth(get(lines, index - 1)), lit(0))
            return line.rlike(_CALLOUT) & (_quote_depth(line) > previous_depth)

        return F.filter(lines, is_header)

    quotes = markdown.find_lines(col("content"), r"(>.*+(?:\n>.*+)*+)")
    lines = flatten(
        transform(quotes, lambda quote: let(split(quote, "\n"), find_headers))
    )
    name, metadata, fold_marker, title = (
        regexp_extract("line", _CALLOUT, group) for group in (1, 2, 3, 4)
    )
    synonym_pairs = [
        lit(text)
        for kind, aliases in CALLOUT_SYNONYMS.items()
        for alias in aliases
        for text in (alias, kind)
    ]
    default_title = translate(
        concat(upper(substring(name, 1, 1)), substr(name, lit(2))), "-", " "
    )
    return notes.select("file_path", posexplode(lines).alias("at", "line")).select(
        "file_path",
        (col("at") + 1).alias("position"),
        _quote_depth(col("line")).alias("depth"),
        coalesce(create_map(*synonym_pairs)[lower(name)], lower(name)).alias(
            "callout_type"
        ),
        when(metadata != "", substr(metadata, lit(2))).alias("metadata"),
        when(fold_marker == "-", "collapsed")
        .when(fold_marker == "+", "expanded")
        .otherwise("none")
        .alias("fold"),
        coalesce(null_if_empty(trim(title)), default_title).alias("title"),
    )


def _quote_depth(line: Column) -> Column:
    return regexp_count(line, lit(r"\G> *+"))


def extract_blocks(notes: DataFrame) -> DataFrame:
    """Return one row per note and ``^id``, with the text of its first definition and the number of definitions."""
    blocks = notes.select(
        "file_path",
        posexplode(markdown.block_definitions(col("content"))).alias("at", "block"),
    )
    return blocks.groupBy("file_path", col("block.block_id").alias("block_id")).agg(
        min_by("block.block_text", "at").alias("block_text"),
        count("*").alias("definitions"),
    )


def extract_tasks_and_diagrams(notes: DataFrame) -> DataFrame:
    """Return one row per task item and per ``mermaid`` block, numbered within each note and kind."""

    def build_item(kind: str, index: Column, checked: Column, text: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            (index + 1).alias("position"),
            checked.alias("checked"),
            text.alias("item_text"),
        )

    def parse_task(line: Column, index: Column) -> Column:
        checked = regexp_extract(line, rf"\A{_TASK_MARKER}", 1) != "[ ] "
        return build_item(
            "task", index, checked, trim(regexp_replace(line, rf"\A{_TASK_MARKER}", ""))
        )

    def parse_diagram(code: Column, index: Column) -> Column:
        return build_item(
            "diagram",
            index,
            lit(None).cast("boolean"),
            regexp_extract(code, _DIAGRAM, 1),
        )

    content = col("content")
    tasks = markdown.find_lines(content, f"({_TASK_MARKER}.*+)")
    diagrams = F.filter(
        find_all(content, LINES + FENCED_CODE), lambda code: code.rlike(_DIAGRAM)
    )
    return notes.select(
        "file_path",
        inline(
            concat(transform(tasks, parse_task), transform(diagrams, parse_diagram))
        ),
    )
