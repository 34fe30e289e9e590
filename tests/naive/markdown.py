"""Line-based reference parser for the Markdown files in a content folder."""

from __future__ import annotations

import re
import tomllib
import unicodedata
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from itertools import count, groupby
from urllib.parse import unquote

import regex
import yaml

from tests.naive.text import SPACES, escape_plain_text, has_scheme, trim

WIKI = r"\[\[(?P<target>[^][#|\n]*)(?:#(?P<anchor>[^][#|\n]*))?(?:\|(?P<label>[^][#\n]*))?\]\]"
INLINE = rf"\[(?P<text>[^][\n]*)\]\((?P<address>[^(){SPACES}]*)\)"
LINK = re.compile(f"!?(?:{WIKI}|{INLINE})")
LIST_ITEM = r"[ \t]*(?:[-*]|[0-9]+\.) "
WIKI_MEDIA = {
    "image": "png jpg jpeg gif bmp svg webp",
    "video": "mp4 webm ogv mov mkv",
    "audio": "mp3 wav m4a ogg 3gp flac",
    "pdf": "pdf",
}


class FrontMatterLoader(yaml.SafeLoader):
    """YAML loader that reads all scalars as strings except null, true, false and decimal numbers."""

    yaml_implicit_resolvers = {}


for _kind, _pattern in {
    "null": "~|null|Null|NULL|",
    "bool": "true|True|TRUE|false|False|FALSE",
    "int": "[-+]?[0-9]+",
    "float": r"[-+]?[0-9]*\.[0-9]+",
}.items():
    FrontMatterLoader.add_implicit_resolver(
        f"tag:yaml.org,2002:{_kind}", re.compile(f"(?:{_pattern})$"), None
    )


def slug_text(text):
    replacements = {"&": "-and-", "%": "-percent", "?": "", "#": ""} | dict.fromkeys(
        SPACES, "-"
    )
    return "".join(replacements.get(char, char) for char in text)


def split_extension(path):
    stem, dot, suffix = path.rpartition(".")
    return (
        (stem, suffix) if dot and suffix.isascii() and suffix.isalnum() else (path, "")
    )


def slugify_path(path):
    stem, suffix = split_extension(path)
    segments = slug_text(stem).split("/")
    if segments[-1] == "_index":
        segments[-1] = "index"
    return "/".join(segments) + ("" if suffix in ("", "md", "html") else f".{suffix}")


def slugify_heading(heading):
    categories = "L", "M", "Nd"
    chars = [
        c
        for c in heading.lower()
        if c in " -_" or unicodedata.category(c).startswith(categories)
    ]
    return "".join(chars).replace(" ", "-")


def as_text(value):
    if isinstance(value, list):
        return ",".join(str(item) for item in value if type(item) in (str, int, float))
    return (
        str(value).lower()
        if isinstance(value, bool)
        else None if isinstance(value, dict | None) else str(value)
    )


def classify_lines(content):
    """Return (line, role) pairs: "open", "code" or "close" for fenced code blocks, otherwise "text"."""
    classified, in_code_block = [], False
    for line in content.split("\n"):
        is_fence = line.startswith("```")
        classified.append(
            (
                line,
                (
                    ("close" if in_code_block else "open")
                    if is_fence
                    else "code" if in_code_block else "text"
                ),
            )
        )
        in_code_block ^= is_fence
    return classified


def rewrite_prose(content, transform):
    """Apply ``transform`` to each prose span in each line, skipping inline code and fenced code blocks."""

    def rewrite_line(line):
        return "".join(
            span if i % 2 else transform(span)
            for i, span in enumerate(re.split("(`[^`]+`)", line))
        )

    return "\n".join(
        rewrite_line(line) if role == "text" else line
        for line, role in classify_lines(content)
    )


@dataclass
class Link:
    syntax: str
    is_embed: bool
    target: str
    anchor: str | None
    label: str | None

    @classmethod
    def parse(cls, markup):
        if markup.endswith("]"):
            parts = LINK.fullmatch(markup.replace("\\|", "|")).group(
                "target", "anchor", "label"
            )
        else:
            match = LINK.fullmatch(markup)
            parts = *match["address"].partition("#")[::2], match["text"]
        target, anchor, label = (trim(part or "") for part in parts)
        syntax = "wiki" if markup.endswith("]") else "inline"
        return cls(syntax, markup[0] == "!", target, anchor or None, label or None)

    @property
    def kind(self):
        return (
            "external"
            if has_scheme(self.target)
            else "internal" if self.target else "in_page"
        )

    @property
    def media_type(self):
        suffix = split_extension(self.target)[1]
        if self.syntax == "wiki" and self.kind != "external":
            return next(
                (
                    kind
                    for kind, suffixes in WIKI_MEDIA.items()
                    if suffix.lower() in suffixes.split()
                ),
                "transclusion",
            )
        if suffix in "mp4 webm ogg avi mov flv wmv mkv mpg mpeg 3gp m4v".split():
            return "video"
        video_ids = re.findall(r"(?=(?:watch\?v=|&v=|embed/|v/)([^&?]*))", self.target)
        has_playlist = any(
            part.startswith("list=") and part != "list="
            for part in re.split("[?&]", self.target)[1:]
        )
        return (
            "hosted_video"
            if self.kind == "external" and (has_playlist or 11 in map(len, video_ids))
            else "image"
        )

    @property
    def segments(self):
        with suppress(UnicodeDecodeError):
            if not re.search("%(?![0-9a-fA-F]{2})", self.target):
                return unquote(self.target, errors="strict").split("/")
        return self.target.split("/")

    @property
    def name(self):
        segments = [*self.segments[:-1], self.segments[-1] or "index"]
        return slugify_path(
            "/".join(segment for segment in segments if segment not in ("", ".", ".."))
            or "index"
        )


class File:
    """A parsed note or asset from the file listing. Assets are treated as empty notes."""

    def __init__(self, row):
        self.row = row
        self.path = row["file_path"]
        self.slug = slugify_path(row["file_path"])
        self.is_note = self.path.endswith(".md")
        self.kind = "note" if self.is_note else "asset"
        self.source = (
            trim((row["body"] or "").replace("\r\n", "\n")) if self.is_note else ""
        )
        self.header, self.header_error = {}, False
        lines = self.source.split("\n")
        if lines[0] in ("---", "+++") and lines[0] in lines[1:]:
            end = lines.index(lines[0], 1)
            self._read_header(lines[0], "".join(f"{line}\n" for line in lines[1:end]))
            lines = lines[end + 1 :]
        self.content, self.comments = re.subn(
            "%%.*?%%", "", "\n".join(lines), flags=re.DOTALL
        )

    def _read_header(self, delimiter, text):
        try:
            if delimiter == "+++":
                self.header = tomllib.loads(text)
            elif yaml.compose(text) is not None:
                self.header = {**yaml.load(text, FrontMatterLoader)}
        except (yaml.YAMLError, ValueError, TypeError):
            self.header_error = True

    def value(self, *keys):
        return next(
            (self.header[key] for key in keys if self.header.get(key) is not None), None
        )

    def text(self, *keys):
        return as_text(self.value(*keys))

    def entries(self, *keys):
        value = self.value(*keys)
        if isinstance(value, list):
            return [
                str(item)
                for item in value
                if type(item) in (str, int, float) and item != ""
            ]
        return [trim(item) for item in (as_text(value) or "").split(",") if trim(item)]

    def is_set(self, key):
        return self.value(key) is True or self.value(key) == "true"

    @property
    def is_published(self):
        return self.is_note and not self.is_set("draft")

    @property
    def title(self):
        return self.text("title") or self.path.split("/")[-1].removesuffix(".md")

    @property
    def header_tags(self):
        return list(dict.fromkeys(map(slug_text, self.entries("tags", "tag"))))

    @property
    def aliases(self):
        return [
            *map(slug_text, self.entries("aliases", "alias")),
            *filter(None, [self.text("permalink")]),
        ]

    @property
    def header_dates(self):
        created = self.text("created", "date") or None
        modified = (
            self.text("modified", "lastmod", "updated", "last-modified") or created
        )
        return created, modified, self.text("published", "publishDate", "date") or None

    @cached_property
    def lines(self):
        return classify_lines(self.content)

    @property
    def text_lines(self):
        return [line if role == "text" else "" for line, role in self.lines]

    @cached_property
    def links(self):
        prose_spans = [
            span for line in self.text_lines for span in re.split("`[^`]+`", line)
        ]
        return [
            Link.parse(match[0])
            for span in prose_spans
            for match in LINK.finditer(span)
        ]

    @cached_property
    def text_tags(self):
        segment_pattern = r"(?:[\p{L}\p{M}0-9_-]|(?![#*])\p{Emoji})+"
        prose = [
            LINK.sub("]", re.sub("`[^`]+`", "]\n]", line)) for line in self.text_lines
        ]
        tags = [
            tag
            for line in prose
            for tag in regex.findall(
                f"(?<=^| )#({segment_pattern}(?:/{segment_pattern})*)", line
            )
        ]
        return {tag for tag in tags if tag.strip("0123456789/")}

    @property
    def tags(self):
        return set(self.header_tags) | self.text_tags

    def headings(self, max_level):
        """Return (line number, level, text, anchor) for each heading up to ``max_level``."""
        headings, used_anchors = [], set()
        for line_number, line in enumerate(self.text_lines):
            marker, space, raw_text = line.partition(" ")
            if space and set(marker) == {"#"} and len(marker) <= max_level:
                text = trim(raw_text.replace("*", "").replace("`", ""))
                candidates = (
                    slugify_heading(text) + (f"-{suffix}" if suffix else "")
                    for suffix in count()
                )
                anchor = next(
                    candidate
                    for candidate in candidates
                    if candidate not in used_anchors
                )
                used_anchors.add(anchor)
                headings.append((line_number, len(marker), text, anchor))
        return headings

    def section(self, target_anchor):
        headings = self.headings(6)
        for start, level, _, anchor in headings:
            if anchor == target_anchor:
                end = next(
                    (
                        i
                        for i, other_level, _, _ in headings
                        if i > start and other_level <= level
                    ),
                    None,
                )
                return trim("\n".join(self.content.split("\n")[start:end]))

    @cached_property
    def block_definitions(self):
        def get_block_key(numbered_line):
            line_number, line = numbered_line
            return (
                line_number
                if re.match(f"#{{1,6}} |{LIST_ITEM}", line)
                else "run" if trim(line) else "blank"
            )

        line_groups = groupby(enumerate(self.text_lines), get_block_key)
        blocks = [
            "\n".join(line for _, line in lines)
            for key, lines in line_groups
            if key != "blank"
        ]
        definitions = []
        for i, block in enumerate(blocks):
            text, caret, block_id = block.rstrip(" ").rpartition("^")
            if caret and re.fullmatch("[A-Za-z0-9_-]+", block_id) and (trim(text) or i):
                definitions.append((block_id, trim(text) or trim(blocks[i - 1])))
        return definitions

    @property
    def plain_text(self):
        renderers = {"text": _line_to_plain_text, "code": str}
        return escape_plain_text(
            "\n".join(
                renderers[role](line) for line, role in self.lines if role in renderers
            )
        )


def _line_to_plain_text(line):
    def get_display_text(match):
        link = Link.parse(match[0])
        return (
            link.label
            or link.anchor
            or ([""] + [part for part in link.target.split("/") if part])[-1]
        )

    def mask_code_span(match):
        code_spans.append(match[1])
        return chr(0xF0000 + len(code_spans) - 1)

    code_spans = []
    line = "" if line == "---" else re.sub("`([^`]+)`", mask_code_span, line)
    line = re.sub(r"^(> *)+(\[![^]]*\][+-]?)?", "", line)
    line = re.sub(rf"^(#{{1,6}} |{LIST_ITEM}(\[[ xX]\] )?)", "", line)
    line = re.sub(r"\^[A-Za-z0-9_-]+ *$", "", line)
    line = re.sub(f"!(?:{WIKI}|{INLINE})", "", line)
    for delimiter in map(re.escape, ("**", "__", "==", "~~", "*")):
        line = re.sub(f"{delimiter}(.+?){delimiter}", r"\1", line)
    return LINK.sub(get_display_text, line).translate(
        {0xF0000 + i: text for i, text in enumerate(code_spans)}
    )
