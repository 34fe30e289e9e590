"""Apply a content folder's ``.gitignore`` rules so that ignored files aren't published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    length,
    lit,
    max_by,
    min_by,
    regexp_like,
    struct,
    substr,
    to_json,
    when,
)

from dockmark.functions import slugs
from dockmark.functions.ignore_rules import parse_ignore_rules
from dockmark.operators.relational import broadcast_if_small, skew_join, row_bytes
from dockmark.workspace import save_with_metrics

RULE_FILE = ".gitignore"


def is_rule_file(file_path: Column) -> Column:
    """Check whether a path refers to a ``.gitignore`` file."""
    return (file_path == RULE_FILE) | file_path.endswith(f"/{RULE_FILE}")


def evaluate_gitignore_rules(files: DataFrame) -> DataFrame:
    """Return ``(file_path, ignored, rule_file, rule_line)`` per file; the rule columns are null if no rule matches."""
    return (
        files.select("file_path")
        .join(_find_effective_rules(files), "file_path", "left")
        .fillna({"ignored": False})
    )


def exclude_gitignored(files: DataFrame) -> DataFrame:
    """Filter out files excluded by a ``.gitignore`` rule."""
    ignored = _find_effective_rules(files).where("ignored").select("file_path")
    ignored, metrics = save_with_metrics(ignored, size=F.sum(row_bytes("file_path")))
    return files.join(
        broadcast_if_small(ignored, metrics["size"]), "file_path", "left_anti"
    )


def _find_effective_rules(files: DataFrame) -> DataFrame:
    """Find the rule that determines whether each file is ignored.

    Git never descends into an excluded folder, so the outermost excluded ancestor's rule takes
    precedence over the file's own.
    """
    file_path = col("file_path")
    entry_keys = ["path", "is_folder"]
    prefixes = files.select(
        file_path, explode(slugs.path_prefixes(file_path)).alias("path")
    )
    prefixes = prefixes.withColumn("is_folder", col("path") != file_path)
    entries = (
        prefixes.where("is_folder")
        .select(*entry_keys)
        .distinct()
        .union(files.select(file_path, lit(False)))
    )
    matched_rules = _find_last_matching_rules(entries, files).where(
        col("rule.ignored") | ~col("is_folder")
    )
    candidates = skew_join(prefixes, matched_rules, entry_keys).groupBy(file_path)
    return candidates.agg(min_by("rule", length("path")).alias("rule")).select(
        file_path, "rule.*"
    )


def _find_last_matching_rules(entries: DataFrame, files: DataFrame) -> DataFrame:
    """For each file or folder, find the last matching rule in the nearest ancestor ``.gitignore`` with a match."""
    path = col("path")
    rule_file = col("file_path")
    rule_files, metrics = save_with_metrics(
        files.where(is_rule_file(rule_file)).select(
            slugs.parent_folder(rule_file).alias("base"),
            rule_file,
            parse_ignore_rules(col("body")).alias("rules"),
        ),
        size=F.sum(row_bytes("base", rule_file, to_json("rules"))),
    )
    entry_ancestors = entries.withColumn(
        "base", explode(array_append(slugs.folders_above(path), ""))
    )
    relative_path = when(col("base") == "", path).otherwise(
        substr(path, length("base") + 2)
    )

    def matches_rule(rule: Column) -> Column:
        could_match = (col("is_folder") | ~rule["folders_only"]) & path.contains(
            rule["holds"]
        )
        return could_match & regexp_like(relative_path, rule["pattern"])

    last_match = col("last")
    rule = struct(
        last_match["excludes"].alias("ignored"),
        rule_file.alias("rule_file"),
        last_match["line"].alias("rule_line"),
    )
    return (
        skew_join(
            entry_ancestors, broadcast_if_small(rule_files, metrics["size"]), ["base"]
        )
        .withColumn("last", explode(F.slice(F.filter("rules", matches_rule), -1, 1)))
        .groupBy(path, "is_folder")
        .agg(max_by(rule, length("base")).alias("rule"))
    )
