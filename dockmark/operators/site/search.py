"""Full-text search implemented with joins, so a batch of requests runs in one job.

Requests have ``search_id`` and ``search_text``, which is ``words``, ``#tag`` or ``#tag words``.
Every search term must be a prefix of some token, and all terms must match in the same field.

Data is never partitioned by token alone, so frequent tokens do not cause skew.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    asc,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    instr,
    lit,
    lower,
    max_by,
    posexplode,
    row_number,
    sort_array,
    stack,
    struct,
    substr,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from dockmark.functions.excerpts import find_densest_window, highlight_terms
from dockmark.functions.text import trim, extract_words
from dockmark.operators.relational import (
    broadcast_if_small,
    with_non_inlined_column,
    skew_join,
    number_within_groups,
    row_bytes,
    get_shuffle_partitions,
    top_per_group,
)
from dockmark.workspace import save_with_metrics

# A term is joined to tokens on its longest prefix of one of these lengths. This needs only a few
# join keys per token instead of one per character, and leaves few false positives to filter out.
_PREFIX_LENGTHS = (1, 2, 4, 8, 16)

# Maximum number of token ranges that all search terms are merged into for Parquet predicate pushdown.
_TOKEN_RANGES = 128

# Per-task targets for in-memory aggregation: bytes of tokenized text, or candidate (posting, term) pairs.
_TEXT_BYTES_PER_TASK = 4 * 2**20
_CANDIDATES_PER_TASK = 1_000_000

_BITS_PER_LONG = 64


def tokens(text: Column) -> Column:
    """Split text into lowercase tokens, preserving punctuation and accents and applying no stemming."""
    return extract_words(lower(text))


def extract_token_positions(
    pages: DataFrame, min_partitions: int | None = None
) -> DataFrame:
    """Return one row per token occurrence in the ``title``, ``content`` and ``tags`` fields.

    Pages are repartitioned by slug before being exploded, so grouping tokens or matches by
    page needs no further shuffle. At least ``min_partitions`` partitions are used; the default
    is estimated from the total text size.
    """
    texts = _field_texts()
    fields = stack(
        lit(len(texts)),
        *(arg for name, text in texts.items() for arg in (lit(name), text)),
    )
    # An explicit count stops Spark from coalescing partitions based on their size before tokenization.
    partitioned_pages = pages.repartition(
        max(
            min_partitions or _estimate_text_task_count(pages),
            get_shuffle_partitions(pages),
        ),
        "slug",
    )
    page_fields = partitioned_pages.select("slug", fields.alias("field", "text"))
    return page_fields.select(
        "field",
        "slug",
        posexplode(tokens(col("text"))).alias("first_position", "token"),
    )


def _field_texts() -> dict[str, Column]:
    return {
        "title": col("title"),
        "content": col("page_text"),
        "tags": array_join("tags", " "),
    }


def _estimate_text_task_count(pages: DataFrame) -> int:
    return _estimate_task_count(
        pages, row_bytes(*_field_texts().values()), _TEXT_BYTES_PER_TASK
    )


def _estimate_task_count(rows: DataFrame, weight: Column, weight_per_task: int) -> int:
    """Estimate the tasks needed to use all cores and keep each task's total ``weight`` within ``weight_per_task``."""
    (total_weight,) = rows.agg(zeroifnull(F.sum(weight))).first()
    return max(
        total_weight // weight_per_task + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def search_index(pages: DataFrame) -> DataFrame:
    """Build the inverted index, with one posting per field, token and page.

    The index is range-partitioned and sorted by token and page, so each output file covers a narrow
    token range and the postings of a frequent token are spread across many files.
    """
    num_partitions = _estimate_text_task_count(pages)
    return (
        extract_token_positions(pages, num_partitions)
        .groupBy("field", "token", "slug")
        .agg(
            F.min("first_position").alias("first_position"),
            count("*").alias("occurrences"),
        )
        .repartitionByRange(num_partitions, "token", "slug")
        .sortWithinPartitions("token", "slug")
    )


def is_tag_search() -> Column:
    """Return whether a request has the form ``#tag`` or ``#tag words``."""
    return col("search_text").startswith("#")


def search(
    index: DataFrame, pages: DataFrame, requests: DataFrame, hits_per_field: int = 8
) -> DataFrame:
    """Return ranked hits for each request: top title hits, then top content hits, deduplicated by page.

    ``#tag`` searches the tag field instead, and ``#tag words`` searches only pages with that exact tag.
    Queries that differ only in case, term order or repeated terms are evaluated once.
    """
    return _search(
        partial(_partition_postings_by_page, index), pages, requests, hits_per_field
    )


def search_without_index(
    pages: DataFrame, requests: DataFrame, hits_per_field: int = 8
) -> DataFrame:
    """Return the same hits as :func:`search` by scanning the pages, which is cheaper for a single batch."""
    return _search(
        lambda _: extract_token_positions(pages), pages, requests, hits_per_field
    )


def _partition_postings_by_page(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Select the postings that may match ``terms`` and repartition them by page before the join fans out.

    With the stored layout, one task would hold a match for every page and query sharing a frequent token.
    """
    postings = index.where(_in_ranges(_token_ranges(terms)))
    candidate_counts = _find_candidates(
        postings.groupBy("field", "token").count(), terms
    )
    num_partitions = _estimate_task_count(
        candidate_counts, col("count"), _CANDIDATES_PER_TASK
    )
    return postings.repartition(
        max(num_partitions, get_shuffle_partitions(index)), "slug"
    )


def _token_ranges(terms: DataFrame) -> list[tuple[str, str | None]]:
    """Return sorted half-open ``[lower, upper)`` ranges covering every token that starts with any term."""
    term = col("term")
    ranked_terms = number_within_groups(
        terms.select(term).distinct().withColumn("all", lit(0)), "all", [term]
    )
    # 0xFF never occurs in UTF-8, so appending it sorts a term after every string it is a prefix of.
    upper_bound_term = max_by(term, concat(term.cast("binary"), lit(b"\xff")))
    buckets = ranked_terms.groupBy(
        floor((col("position") - 1) / col("group_size") * _TOKEN_RANGES)
    )
    return [
        (first, _prefix_upper_bound(last))
        for _, first, last in sorted(
            buckets.agg(F.min(term), upper_bound_term).collect()
        )
    ]


def _prefix_upper_bound(prefix: str) -> str | None:
    """Return the smallest string greater than all strings starting with ``prefix``, or None if there is none."""
    if not (stem := prefix.rstrip(chr(sys.maxunicode))):
        return None
    return stem[:-1] + ("\ue000" if stem[-1] == "\ud7ff" else chr(ord(stem[-1]) + 1))


def _in_ranges(ranges: Sequence[tuple[str, str | None]]) -> Column:
    """Build a range predicate that supports pushdown, nested as a binary search to limit comparisons per row."""
    if not ranges:
        return lit(False)
    token = col("token")
    upper_bounds = [upper for _, upper in ranges]
    mid = len(ranges) // 2
    in_bounds = (token >= ranges[0][0]) & (
        lit(True) if None in upper_bounds else token < max(upper_bounds)
    )
    return (
        in_bounds & (_in_ranges(ranges[:mid]) | _in_ranges(ranges[mid:]))
        if mid
        else in_bounds
    )


def _search(
    get_postings: Callable[[DataFrame], DataFrame],
    pages: DataFrame,
    requests: DataFrame,
    hits_per_field: int,
) -> DataFrame:
    parsed_requests = requests.select("search_id", _parse_query().alias("query"))
    term_count = array_size("query.terms")
    queries, metrics = save_with_metrics(
        parsed_requests.groupBy("query").agg(F.min("search_id").alias("query_id")),
        size=F.sum(
            term_count * row_bytes("query.tag")
            + row_bytes(array_join("query.terms", ""))
        ),
        most_terms=zeroifnull(F.max(term_count)),
        with_tag=count("query.tag"),
    )
    exploded_terms = posexplode("query.terms").alias("at", "term")
    terms = queries.select(
        "query_id",
        "query.tag",
        "query.in_tags",
        term_count.alias("terms"),
        exploded_terms,
    )
    matches = _find_matches(
        get_postings(terms),
        broadcast_if_small(terms, metrics["size"]),
        metrics["most_terms"],
    )
    if metrics["with_tag"]:
        tag_filter = col("tag").isNull() | array_contains("tags", col("tag"))
        matches = matches.join(pages.select("slug", "tags"), "slug").where(tag_filter)
    hits = _rank_matches(matches, hits_per_field).join(queries, "query_id")
    return skew_join(parsed_requests, hits, ["query"]).select(
        "search_id", "position", "slug", "field"
    )


def _parse_query() -> Column:
    text = col("search_text")
    tag_query = trim(substr(text, lit(2)))
    has_tag_filter = is_tag_search() & tag_query.contains(" ")
    terms_text = when(
        is_tag_search(), substr(tag_query, instr(tag_query, " ") + 1)
    ).otherwise(text)
    return struct(
        sort_array(array_distinct(tokens(terms_text))).alias("terms"),
        when(has_tag_filter, substring_index(tag_query, " ", 1)).alias("tag"),
        (is_tag_search() & ~has_tag_filter).alias("in_tags"),
    )


def _find_candidates(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each posting to the terms that are a prefix of its token and target its field."""
    term, token = col("term"), col("token")
    keyed_terms = terms.withColumn("prefix", coalesce(*reversed(_prefix_hashes(term))))
    candidates = postings.withColumn(
        "prefix", explode(array(_prefix_hashes(token)))
    ).join(keyed_terms, "prefix")
    # Casting to int lets Spark pack this flag and the prefix hash into a single long, its fastest join key.
    is_target_field = (col("field") == "tags").cast("int") == col("in_tags").cast("int")
    return candidates.where(token.startswith(term) & is_target_field)


def _find_matches(postings: DataFrame, terms: DataFrame, most_terms: int) -> DataFrame:
    """Return the page fields that match every term of a query, with the earliest match position."""
    # A bitmask with one bit per term counts distinct terms without a second aggregation.
    bitmask_count = bit_count(
        bit_or(call_function("shiftleft", lit(1).cast("long"), col("at")))
    )
    terms_found = (
        bitmask_count if most_terms <= _BITS_PER_LONG else count_distinct("at")
    )
    return (
        _find_candidates(postings, terms)
        .groupBy("query_id", "tag", "terms", "field", "slug")
        .agg(
            terms_found.alias("terms_found"),
            F.min("first_position").alias("first_position"),
        )
        .where(col("terms_found") == col("terms"))
    )


def _prefix_hashes(word: Column) -> list[Column]:
    return [
        when(F.length(word) >= length, F.hash(substring(word, 1, length)))
        for length in _PREFIX_LENGTHS
    ]


def _rank_matches(matches: DataFrame, hits_per_field: int) -> DataFrame:
    sort_order = [asc("first_position"), asc("slug")]
    top_matches = top_per_group(
        matches, ["query_id", "field"], sort_order, hits_per_field, "rank"
    )
    sort_key = struct((col("field") == "content").alias("is_content"), "rank", "field")
    # Each query now has at most 2 * hits_per_field rows, so partitioning by query is safe.
    hits = (
        top_matches.repartition("query_id")
        .groupBy("query_id", "slug")
        .agg(F.min(sort_key).alias("place"))
    )
    position = row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return hits.select("query_id", position.alias("position"), "slug", "place.field")


def build_search_snippets(
    hits: DataFrame, pages: DataFrame, requests: DataFrame, window: int = 30
) -> DataFrame:
    """Build a highlighted snippet per hit: the ``window`` words with the most matches, plus as many preceding words."""
    page_words, terms = col("words"), col("terms")
    request_hits = hits.join(requests, "search_id").select(
        "search_id", "slug", "search_text"
    )
    # Broadcast the hits when they are small enough, to avoid shuffling the text of every page.
    request_hits, metrics = save_with_metrics(
        request_hits, size=F.sum(row_bytes("slug", "search_text"))
    )
    texts = broadcast_if_small(request_hits, metrics["size"]).join(
        pages.select("slug", "page_text"), "slug"
    )
    # One long page can match most searches, so repartition to avoid skew in the per-word processing.
    texts = texts.repartition(get_shuffle_partitions(texts), "search_id", "slug")
    first_word = greatest(
        find_densest_window(col("page_text"), terms, window) - window, lit(0)
    )
    tokenized = with_non_inlined_column(
        texts.withColumn("terms", tokens(col("search_text"))),
        "words",
        extract_words(col("page_text")),
    )
    snippet = highlight_terms(page_words, terms, col("first_word"), 2 * window)
    with_offsets = tokenized.withColumn("first_word", first_word)
    return with_offsets.select(
        "search_id", "slug", "first_word", snippet.alias("snippet")
    )
