"""Translate ``.gitignore`` rules into Spark-compatible regular expressions.

Only the rule files are sent to Python. Wildcards are translated to atomic groups to prevent
catastrophic backtracking, however many wildcards a rule contains.
"""

from __future__ import annotations

import re
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

_RULE_FIELDS = {
    "line": "int32",
    "excludes": "bool",
    "folders_only": "bool",
    "holds": "string",
    "pattern": "string",
}

# Maps POSIX character classes, such as [[:digit:]], to their Java names.
_NAMED_CLASSES = {
    name.lower(): name
    for name in "Alnum Alpha Blank Cntrl Digit Graph Lower Print Punct Space Upper XDigit".split()
}

# Captures either a POSIX class name, or a character and an optional range end.
_SET_MEMBER = r"\[:([^\]]*):\]|\\?+(.)(?:-(?!\])\\?+(.))?+"
_SET = rf"\[[!^]?+(?>{_SET_MEMBER})(?:(?!\])(?:{_SET_MEMBER}))*+\]"
_TOKEN = re.compile(rf"\*+|\\.|{_SET}|.", re.DOTALL)
_NEVER_MATCH = "(?!)"


def parse_ignore_rules(body: Column) -> Column:
    """Parse a ``.gitignore`` file into an ordered array of rules.

    ``pattern`` matches a full path relative to the file's folder. ``holds`` is a substring of every matching path.
    """
    rules_type = pa.list_(pa.struct(_RULE_FIELDS))

    def parse_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_rules(text or "") for text in bodies.to_pylist()], rules_type
        )

    return arrow_udf(parse_batch, from_arrow_type(rules_type))(body)


def _parse_rules(body: str) -> list[dict[str, Any]]:
    rules = []
    for line_number, line in enumerate(
        body.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").split("\n"), 1
    ):
        tokens = [match[0] for match in _TOKEN.finditer(line.removeprefix("!"))]
        while tokens[-1:] == [" "]:
            tokens.pop()
        if folders_only := tokens[-1:] == ["/"]:
            tokens.pop()
        if tokens and not line.startswith("#"):
            literals = (
                "".join(group)
                for is_alnum, group in groupby(tokens, str.isalnum)
                if is_alnum
            )
            required_substring = max(literals, key=len, default="")
            values = (
                line_number,
                not line.startswith("!"),
                folders_only,
                required_substring,
                _path_to_regex(tokens),
            )
            rules.append(dict(zip(_RULE_FIELDS, values)))
    return rules


def _path_to_regex(tokens: list[str]) -> str:
    """Build a path regex in which each segment consumes its trailing slash. Rules with no slash match at any depth."""
    segments = [[]]
    for token in tokens:
        if token in ("/", "\\/"):
            segments.append([])
        else:
            segments[-1].append(token)
    if _is_globstar(segments[-1]):
        segments.append(["*"])
    if "/" not in "".join(tokens):
        segments.insert(0, ["**"])
    subpatterns = [""]
    for segment in segments[0 if segments[0] else 1 :]:
        if _is_globstar(segment):
            subpatterns.append("")
        else:
            subpatterns[-1] += rf"(?=[^/]){_segment_to_regex(segment)}(?:/|\z)"
    return rf"(?s)\A{_join_with_wildcard(subpatterns, '(?:[^/]++/)')}\z"


def _is_globstar(segment: list[str]) -> bool:
    return len(segment) == 1 and segment[0].startswith("**")


def _segment_to_regex(segment: list[str]) -> str:
    subpatterns = [""]
    for token in segment:
        if token.startswith("*"):
            subpatterns.append("")
        else:
            subpatterns[-1] += _token_to_regex(token)
    return _join_with_wildcard(subpatterns, "[^/]")


def _join_with_wildcard(subpatterns: list[str], wildcard: str) -> str:
    """Join subpatterns with a repeated wildcard. Inner ones use atomic groups, since their earliest match suffices."""
    first, *middle = subpatterns
    last = f"{wildcard}*{middle.pop()}" if middle else ""
    return (
        first + "".join(f"(?>{wildcard}*?{subpattern})" for subpattern in middle) + last
    )


def _token_to_regex(token: str) -> str:
    """Translate a glob token to a regex. As in git, an unclosed bracket or a trailing backslash never matches."""
    if token in ("[", "\\"):
        return _NEVER_MATCH
    if not token.startswith("["):
        return "[^/]" if token == "?" else _escape_character(token[-1])
    is_negated, members = token[1] in "!^", ""
    for member in re.finditer(_SET_MEMBER, token[1 + is_negated : -1], re.DOTALL):
        class_name, start, end = member.groups()
        if start is not None:
            members += f"{_escape_character(start)}-{_escape_character(max(start, end or start))}"
        elif class_name in _NAMED_CLASSES:
            members += rf"\p{{{_NAMED_CLASSES[class_name]}}}"
        else:
            return _NEVER_MATCH
    return f"(?!/)[{'^' * is_negated}{members}]"


def _escape_character(character: str) -> str:
    return rf"\x{{{ord(character):X}}}"
