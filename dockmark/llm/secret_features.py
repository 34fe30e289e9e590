"""Feature expressions that distinguish credentials from checksums, identifiers and placeholders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
)

from dockmark.functions.text import any_of

# Words that are common in identifiers, paths and placeholders but rare in random strings.
DICTIONARY = tuple("""
    access account admin api app auth base build cache change check class client code common config connect count
    create data default delete demo dummy enter env error example factory fake file for get handler here home host
    index input insert item key lib list load local login main manager max module name new none not null number
    object output page password path placeholder private project provider public read redacted replace request
    resource response sample secret server service session set src string test text the this time todo token type
    update user util value version with write xxx your
    """.split())

# Context keywords indicating that a nearby value is a credential, or that it is not a secret.
CREDENTIAL_WORDS = "auth|bearer|credential|key|pass|pwd|secret|token"
_NON_SECRET_WORDS = r"checksum|commit|digest|etag|example|hash|integrity|md5|public|revision|sha\d|uuid|version|\bid\b|_id\b"

# Path patterns where credentials are usually fake (samples) or usually real (config).
_SAMPLE_PATHS = r"docs?/|example|fixture|mock|readme|sample|test|\.lock$|\.md$"
_CONFIG_PATHS = (
    r"conf|credential|deploy|prod|secret|setting|\.env|\.ini$|\.properties$|\.ya?ml$"
)

# Key and token prefixes of widely used services.
_ISSUER_PREFIXES = (
    r"^(?:AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abps]-)"
)

_CHAR_CLASS_TRANSITION = (
    r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
)


def build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build numeric features from ``candidate``, ``before``, ``after`` and ``path``, treating nulls as empty."""
    candidate = coalesce("candidate", lit(""))
    before, after, path = (
        lower(coalesce(name, lit(""))) for name in ("before", "after", "path")
    )
    length = greatest(F.length(candidate), lit(1))
    preceding_word = regexp_extract(before, r"([\w.-]+)\W*$", 1)
    # The password position in a URL (user:password@host) is the same signal as a credential keyword.
    is_url_password = before.endswith(":") & after.startswith("@")

    def match_ratio(pattern: str, text: Column = candidate) -> Column:
        return (F.length(text) - F.length(regexp_replace(text, pattern, ""))) / length

    features = {
        "length": length,
        "class_changes": match_ratio(_CHAR_CLASS_TRANSITION),
        "letter_digit_changes": match_ratio(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "repeated_characters": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "separators": match_ratio("[^A-Za-z0-9]"),
        "dictionary_coverage": match_ratio(
            any_of(word.lower() for word in dictionary), lower(candidate)
        ),
        "has_issuer_prefix": candidate.rlike(_ISSUER_PREFIXES),
        "in_sample_path": path.rlike(_SAMPLE_PATHS),
        "in_settings_path": path.rlike(_CONFIG_PATHS),
        "is_assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "named_as_credential": preceding_word.rlike(CREDENTIAL_WORDS) | is_url_password,
        "named_as_harmless": preceding_word.rlike(_NON_SECRET_WORDS),
        "credential_word_nearby": concat_ws(" ", before, after).rlike(CREDENTIAL_WORDS)
        | is_url_password,
        "harmless_word_nearby": concat_ws(" ", before, after).rlike(_NON_SECRET_WORDS),
    }
    return {name: value.cast("double") for name, value in features.items()}
