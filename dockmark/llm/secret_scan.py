"""Secret scanning: high-recall regexes find candidates, and a random forest filters out false positives.

The fitted trees are compiled to SQL conditionals, so a scan uses only built-in Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    pmod,
    right,
    size,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from dockmark.functions.text import find_all
from dockmark.llm.corpus import select_id_and_text, text_or_empty
from dockmark.llm.secret_features import CREDENTIAL_WORDS, DICTIONARY, build_features
from dockmark.operators.relational import with_non_inlined_column, dedup_latest
from dockmark.workspace import save_with_metrics, save_table

CONTEXT_CHARS = 40

# Match a quoted value of at least 8 characters in an assignment, or a run of at least
# 16 key-like characters that contains a digit or a lowercase-to-uppercase transition.
_ASSIGNED_VALUE = r"""(?<=["'])(?<=[=:]\s{0,3}.)[^\s"']{8,}+(?=["'])"""
_KEY_LIKE_RUN = r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]++"

# Match an unquoted value of any length assigned to a name that contains a credential keyword.
# The value ends at whitespace, closing punctuation, or the next assignment in a list.
_CREDENTIAL_NAME = rf"""(?<![\w.-])(?=[\w.-]++["'\]]*+\h*+[=:])(?=[\w.-]*?(?i:{CREDENTIAL_WORDS}))[\w.-]++["'\]]*+"""
_ASSIGNMENT = r"\h*+(?:[=:]++>?\h++|[=:])"
_ADDITIONAL_LABELS = (
    rf"(?:(?<=\h)(?:{_CREDENTIAL_NAME}:|(?i:basic|bearer))\h++(?=\S))*+"
)
_UNQUOTED_VALUE = r"""[^\s"'](?:(?!["'](?!\w)|[,;](?![^\s"'])|[,;&][\w.-]++=)\S)*+"""

# Match the password in a URL, up to the last @ before the host. A port followed by a path is excluded.
_URL_USER = r"""://[^\s"/:]*+:"""
_URL_PASSWORD = r"""(?!\d++/)[^\s"](?:(?!://)[^\s"@])*+(?:@[^\s"/@]*+(?=@))*+(?=@)"""

# The candidate is the capture group at the end of each match. Patterns are applied separately so that
# a match of one cannot mask a match of another.
CANDIDATE_PATTERNS = (
    f"({_ASSIGNED_VALUE}|{_KEY_LIKE_RUN})",
    f"(?>{_CREDENTIAL_NAME}{_ASSIGNMENT}){_ADDITIONAL_LABELS}({_UNQUOTED_VALUE})",
    f"{_URL_USER}({_URL_PASSWORD})",
)


def find_candidates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Search the full texts and return ``(doc_id, start, candidate, before, after, path)`` for every candidate.

    ``start`` is a zero-based code point offset. ``before`` and ``after`` hold context from the same line, up to the
    adjacent match of the same pattern. Candidates from different patterns may overlap, but identical spans and
    duplicate rows are reported once. Null text has no candidates, a null path becomes empty, and null ids are kept.
    """
    path = text_or_empty(path_col) if path_col else lit("")
    texts = select_id_and_text(docs, id_col, text_col, path.alias("path"))
    text = col("text")
    texts = with_non_inlined_column(
        texts,
        "found",
        array(*(find_all(text, pattern) for pattern in CANDIDATE_PATTERNS)),
    )
    search_exprs = (
        when(
            size(get("found", pattern_index)) > 0,
            struct(
                lit(pattern_index).alias("pattern"),
                get("found", pattern_index).alias("matches"),
                find_all(text, pattern, 1).alias("candidates"),
                F.split(text, pattern).alias("gaps"),
            ),
        )
        for pattern_index, pattern in enumerate(CANDIDATE_PATTERNS)
    )
    texts = with_non_inlined_column(
        texts.where(size(flatten("found")) > 0), "searches", array(*search_exprs)
    )
    doc_key_cols = ["doc_id", "path", "version"]
    pattern_matches = texts.withColumn("version", xxhash64("text")).select(
        *doc_key_cols, inline("searches")
    )
    candidates = pattern_matches.select(
        *doc_key_cols, "pattern", inline(transform("matches", _candidate_with_context))
    ).distinct()
    end_offset = F.sum("advance").over(
        Window.partitionBy(*doc_key_cols, "pattern").orderBy("number")
    )
    with_offsets = candidates.withColumn("start", end_offset - length("candidate"))
    # Prefer the later pattern, which keeps the value's name in ``before`` even if that name itself looks like a key.
    deduplicated = dedup_latest(
        with_offsets, [*doc_key_cols, "start", "candidate"], ["pattern"]
    )
    return deduplicated.select(
        "doc_id", "start", "candidate", "before", "after", "path"
    )


def _candidate_with_context(match: Column, number: Column) -> Column:
    """Build a struct of the candidate, its context, and its end offset relative to the end of the previous match."""
    candidate = get("candidates", number)
    gap = get("gaps", number)
    before = concat(
        right(gap, lit(CONTEXT_CHARS)), left(match, length(match) - length(candidate))
    )
    return struct(
        number.alias("number"),
        candidate.alias("candidate"),
        (length(gap) + length(match)).alias("advance"),
        substring_index(right(before, lit(CONTEXT_CHARS)), "\n", -1).alias("before"),
        substring_index(
            left(get("gaps", number + 1), lit(CONTEXT_CHARS)), "\n", 1
        ).alias("after"),
    )


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose trees are SQL expression strings over the features, so it can be serialized as JSON."""

    trees: Sequence[str]
    dictionary: Sequence[str] = DICTIONARY

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add ``probability``, the mean tree prediction, to rows with the schema of :func:`find_candidates`."""
        candidates = candidates.drop("probability")
        feature_cols = [
            value.alias(name) for name, value in build_features(self.dictionary).items()
        ]
        with_features = candidates.select(
            struct("*").alias("row"), inline(array(struct(*feature_cols)))
        )
        return with_features.select(
            "row.*", (sum(map(expr, self.trees)) / len(self.trees)).alias("probability")
        )


def fit_secret_forest(
    findings: DataFrame,
    *,
    max_findings: int = 20_000,
    trees: int = 24,
    max_depth: int = 7,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretForest:
    """Fit a random forest to labeled findings ``(candidate, before, after, path, is_secret)``.

    Unlabeled findings are ignored and duplicates count once. Inputs larger than ``max_findings`` are reduced to a
    seeded sample of about that size. With no training data, the forest classifies every candidate as a secret.
    """
    labeled = findings.select(
        "candidate", "before", "after", "path", "is_secret"
    ).dropna(subset="is_secret")
    sample_hash = xxhash64(lit(seed), *labeled.columns)
    sample = labeled.where(
        pmod(sample_hash, lit(labeled.count() or 1)) < max_findings
    ).distinct()
    features = build_features(dictionary)
    examples = sample.select(
        sample_hash.alias("draw"),
        col("is_secret").cast("double").alias("label"),
        array(*features.values()).alias("values"),
    )
    examples, metrics = save_with_metrics(examples, save_table, count=count("*"))
    if not metrics["count"]:
        return SecretForest(["1D"], dictionary)
    # Bootstrap sampling depends on partitioning and row order. The sample is bounded, so fix both for reproducibility.
    train_df = (
        examples.coalesce(1)
        .sortWithinPartitions("draw")
        .withColumn("features", array_to_vector(col("values")))
    )
    # With 0/1 labels, variance gives the same splits as Gini impurity, and a leaf's mean is its fraction of secrets.
    regressor = RandomForestRegressor(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=seed
    )
    tree_dumps = (
        iter(tree.toDebugString.splitlines()[1:])
        for tree in regressor.fit(train_df).trees
    )
    return SecretForest(
        [_tree_to_sql(debug_lines, list(features)) for debug_lines in tree_dumps],
        dictionary,
    )


def _tree_to_sql(debug_lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert the next subtree of Spark's ``toDebugString`` (``If``/``Else`` branches, ``Predict`` leaves) to SQL."""
    line = next(line for line in debug_lines if "Else" not in line)
    if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        left_sql = _tree_to_sql(debug_lines, feature_names)
        right_sql = _tree_to_sql(debug_lines, feature_names)
        return f"IF({feature_names[int(split[1])]} <= {split[2]}D, {left_sql}, {right_sql})"
    return f"{line.split()[-1]}D"


def scan_for_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return ``(doc_id, start, length, probability, is_secret)`` for every candidate from :func:`find_candidates`.

    The output contains the locations of secrets but never their values, so it can be shared more widely than the
    input. The ``min_probability`` threshold is inclusive. Other columns are ignored, and input with no
    candidates, including an empty table, returns no rows.
    """
    return forest.score(find_candidates(docs, id_col, text_col, path_col)).select(
        "doc_id",
        "start",
        length("candidate").cast("long").alias("length"),
        "probability",
        (col("probability") >= min_probability).alias("is_secret"),
    )
