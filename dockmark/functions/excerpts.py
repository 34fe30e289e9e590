"""Page excerpts: leading-sentence summaries and highlighted search snippets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_remove,
    concat,
    concat_ws,
    get,
    greatest,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from dockmark.functions.text import NON_SPACE, collapse_space, let

ELLIPSIS = "..."
_HIGHLIGHT = '<span class="highlight">$0</span>'


def truncate_to_sentences(
    text: Column, target_length: int = 150, max_length: int = 300
) -> Column:
    """Return the leading sentences that fit ``target_length`` characters (at least one), truncated at ``max_length``."""

    def make_state(summary: Column, is_full: Column) -> Column:
        return struct(summary.alias("summary"), is_full.alias("is_full"))

    def append_sentence(acc: Column, fragment: Column) -> Column:
        summary = acc["summary"]
        sentence = when(fragment.endswith("."), fragment).otherwise(
            concat(fragment, lit("."))
        )
        fits = F.length(summary) + 1 + F.length(sentence) <= target_length
        return (
            when(acc["is_full"] | (fragment == ""), make_state(summary, lit(True)))
            .when(summary == "", make_state(sentence, lit(False)))
            .when(fits, make_state(concat(summary, lit(" "), sentence), lit(False)))
            .otherwise(make_state(summary, lit(True)))
        )

    def truncate(acc: Column) -> Column:
        summary = acc["summary"]
        truncated = concat(left(summary, lit(max_length)), lit(ELLIPSIS))
        return when(F.length(summary) > max_length, truncated).otherwise(summary)

    return aggregate(
        split(collapse_space(text), r"\. "),
        make_state(lit(""), lit(False)),
        append_sentence,
        truncate,
    )


def find_densest_window(text: Column, terms: Column, window_size: int) -> Column:
    """Return the start index of the ``window_size``-word window with the most hits, preferring the last on ties.

    A hit is a word that starts with one of the lowercase ``terms``. The window never includes
    the final word of the text. Returns 0 if the text is too short for a full window.
    """

    def find_best_start(hits: Column) -> Column:
        def score_window(start: Column) -> Column:
            return array(
                size(array_remove(F.slice(hits, start + 1, window_size), "")), start
            )

        # A window that doesn't start at a hit can shift right without losing any, so score only hits and the last start.
        last_start = greatest(size(hits) - window_size - 1, lit(0))
        hit_positions = F.filter(
            sequence(lit(0), last_start), lambda start: get(hits, start) != ""
        )
        return array_max(
            transform(array_append(hit_positions, last_start), score_window)
        )[1]

    # Extract one element per word: the term it starts with, or an empty string.
    terms_pattern = array_join(transform(terms, _escape_regex), "|")
    word_pattern = concat(
        lit(f"(?={NON_SPACE})("), terms_pattern, lit(f")?{NON_SPACE}*+")
    )
    return let(regexp_extract_all(lower(text), word_pattern, lit(1)), find_best_start)


def highlight_terms(words: Column, terms: Column, start: Column, length: int) -> Column:
    """Return up to ``length`` words from index ``start``, highlighting the longest matching term in each word."""

    def highlight_word(word: Column) -> Column:
        def keep_longest_match(acc: Column, term: Column) -> Column:
            return when(
                (F.length(term) > F.length(acc)) & lower(word).contains(term), term
            ).otherwise(acc)

        def wrap_match(term: Column) -> Column:
            pattern = concat(lit("(?iu)"), _escape_regex(term))
            return when(term == "", word).otherwise(
                regexp_replace(word, pattern, lit(_HIGHLIGHT))
            )

        return aggregate(terms, lit(""), keep_longest_match, wrap_match)

    snippet = array_join(
        transform(F.slice(words, start + 1, length), highlight_word), " "
    )
    return concat_ws(
        "",
        when(start > 0, ELLIPSIS),
        snippet,
        when(start + length < size(words), ELLIPSIS),
    )


def _escape_regex(term: Column) -> Column:
    return regexp_replace(term, r"\p{Punct}", r"\\$0")
