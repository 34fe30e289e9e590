"""Line-based reference parsers for raw HTML links, reference-style links, setext headings and media embeds."""

from __future__ import annotations

import re
from itertools import count

from tests.naive.markdown import LINK, File, Link, slugify_heading, classify_lines
from tests.naive.text import has_scheme, trim, words
from tests.naive.web_pages import DocumentParser


def prose_lines(content):
    """Split each line outside fenced code blocks into the segments between inline code spans."""
    return [
        re.split("`[^`]+`", line)
        for line, role in classify_lines(content)
        if role == "text"
    ]


def other_links(content):
    """Yield (syntax, is_embed, target) for each HTML or reference-style link, in document order."""
    targets, segments = {}, []
    for first_segment, *other_segments in prose_lines(content):
        if (definition := re.match(r"\[([^][]+)\]: *(?=\S)", first_segment)) and (
            rest := first_segment[definition.end() :]
        ):
            targets.setdefault(definition[1].lower(), words(rest)[0])
            first_segment = rest.removeprefix(words(rest)[0])
        segments += [first_segment, *other_segments]
    for segment in segments:
        for match in re.finditer(
            r"<\w+ [^<>]*>|(!?)\[([^][]*)\](?:\[([^][]*)\])?", LINK.sub("]", segment)
        ):
            if match[0].startswith("<"):
                yield from (
                    ("html", element != "a", target)
                    for element, target in DocumentParser(match[0]).links
                )
            elif target := targets.get((match[3] or "").lower()) or targets.get(
                match[2].lower()
            ):
                yield "reference", bool(match[1]), target


def resolved_other_links(vault, note, content):
    for position, (syntax, is_embed, target) in enumerate(other_links(content), 1):
        kind = (
            "external"
            if has_scheme(target)
            else "in_page" if target.startswith("#") else "internal"
        )
        slug = vault.resolve(
            Link(syntax, is_embed, target.partition("#")[0], None, None)
        )
        resolution = (
            (slug, slug in vault.catalog) if kind == "internal" else (None, None)
        )
        yield note.path, position, syntax, is_embed, target, kind, *resolution


def sections(content):
    lines, fence = [], None
    for line in content.split("\n"):
        fence_match = None if fence else re.match("`{3,}|~{3,}", line)
        lines.append(None if fence or fence_match else line)
        fence = (
            fence_match[0]
            if fence_match
            else None if fence and line.startswith(fence) else fence
        )
    parsed_sections = []
    for prev_line, line, next_line in zip(["", *lines], lines, [*lines[1:], None]):
        marker, separator, rest = (line or "").partition(" ")
        if separator and set(marker) == {"#"} and len(marker) <= 6:
            parsed_sections.append((len(marker), rest, []))
        elif (
            trim(line or "")
            and prev_line is not None
            and not trim(prev_line)
            and set(next_line or "") in ({"="}, {"-"})
        ):
            parsed_sections.append((1 if "=" in next_line else 2, line, []))
        if parsed_sections and line is not None:
            parsed_sections[-1][2].append(line)
    used_anchors = set()
    for position, (level, title, body) in enumerate(parsed_sections, 1):
        heading = trim(title.replace("*", "").replace("`", ""))
        candidates = (
            slugify_heading(heading) + (f"-{suffix}" if suffix else "")
            for suffix in count()
        )
        used_anchors.add(
            anchor := next(
                candidate for candidate in candidates if candidate not in used_anchors
            )
        )
        parent = max(
            (i for i in range(1, position) if parsed_sections[i - 1][0] < level),
            default=None,
        )
        section = File({"file_path": "section.md", "body": ""})
        section.content = "\n".join(body)
        yield position, level, heading, anchor, parent, len(section.links), sorted(
            section.text_tags
        )


def video_ids(target):
    markers = re.finditer(
        r"(?=(youtu\.be/|v/|embed/|watch\?v=|&v=|u/\w/))", target, re.ASCII
    )
    videos = [re.split("[#&?]", target[match.end(1) :])[0] for match in markers]
    playlists = [
        part[5:].partition("#")[0]
        for part in re.split("[?&]", target)[1:]
        if part.startswith("list=")
    ]
    return videos[-1] if videos and len(videos[-1]) == 11 else None, (
        playlists[0] or None if playlists else None
    )


def players(content):
    for segments in prose_lines(content):
        kind, _, target = trim(segments[0]).partition(": ")
        is_player = len(segments) == 1 and kind.lower() in (
            "{{[[video]]",
            "{{[[audio]]",
            "{{[[pdf]]",
        )
        is_url = target.startswith(("http://", "https://")) and len(words(target)) == 1
        if is_player and is_url and target.endswith("}}"):
            kind = kind.lower().strip("{[]")
            target = target[:-2]
            yield "outliner", kind, target, *(
                video_ids(target) if kind == "video" else (None, None)
            )
        for link in (
            Link.parse(match[0])
            for segment in segments
            for match in LINK.finditer(segment)
        ):
            if (
                link.is_embed
                and link.kind == "external"
                and any(video_ids(link.target))
            ):
                yield "embed", "video", link.target, *video_ids(link.target)
