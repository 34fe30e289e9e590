"""Text and URL helpers shared by the naive reference implementations."""

from __future__ import annotations

import re

SPACES = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def trim(text):
    return text.strip(SPACES)


def words(text):
    return [word for word in re.split(f"[{SPACES}]", text) if word]


def short_url(word):
    return (
        word.split("://", 1)[1].split("?")[0]
        if word.startswith(("http://", "https://"))
        else word
    )


def escape_plain_text(text):
    entities = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#039;"}
    return "".join(
        entities.get(char, char) for char in " ".join(map(short_url, words(text)))
    )


def has_scheme(target):
    return bool(re.match("[A-Za-z][A-Za-z0-9+.-]*:", target))


def is_index(slug):
    return slug.split("/")[-1] == "index"


def site_path(slug):
    return slug.removesuffix("index") if is_index(slug) else slug


def simplify_slug(slug):
    return "/" if slug == "index" else site_path(slug)


def href(source, target):
    return ("/".join([".."] * source.count("/")) or ".") + "/" + site_path(target)


def prefixes(path):
    segments = path.split("/")
    return ["/".join(segments[:count]) for count in range(1, len(segments) + 1)]


def replace_delimited(text, closers_by_opener, replacer, shortest=0):
    """Replace each span from an opening delimiter to its nearest closing delimiter.

    The replacement is ``replacer(opener, content, closer)``. A result of None skips the match.
    """

    def get_replacement(start):
        for opener, closers in closers_by_opener.items():
            if text.startswith(opener, start):
                content_start = start + len(opener)
                closer_matches = [
                    (end, closer)
                    for closer in closers
                    if (end := text.find(closer, content_start + shortest)) >= 0
                ]
                for end, closer in sorted(closer_matches)[:1]:
                    if (
                        replacement := replacer(opener, text[content_start:end], closer)
                    ) is not None:
                        return replacement, end + len(closer)
        return text[start], start + 1

    parts, position = [], 0
    while position < len(text):
        part, position = get_replacement(position)
        parts.append(part)
    return "".join(parts)
