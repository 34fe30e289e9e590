"""Pure-Python reference implementations of the content folder queries."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime
from types import SimpleNamespace

from dockmark.queries.clock import RUN_TIME
from tests.naive.markdown import (
    LINK,
    LIST_ITEM,
    File,
    Link,
    slugify_heading,
    rewrite_prose,
)
from tests.naive.syntaxes import resolved_other_links
from tests.naive.text import (
    href,
    is_index,
    prefixes,
    replace_delimited,
    simplify_slug,
    site_path,
    trim,
)
from tests.support import Tables, group

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def list_included_files(rows):
    def is_included(path):
        *folders, name = path.split("/")
        is_hidden = any(segment.startswith(".") for segment in (*folders, name))
        return (
            "." in name
            and not is_hidden
            and folders[:1] not in (["private"], ["templates"])
        )

    return [File(row) for row in rows if is_included(row["file_path"])]


def list_notes(tables):
    return [file for file in list_included_files(tables.vault_files) if file.is_note]


class Vault:
    def __init__(self, rows):
        self.files = sorted(list_included_files(rows), key=lambda file: file.path)
        self.published = [file for file in self.files if file.is_published]
        self.catalog = {
            entry for file in self.files for entry in (file.slug, *file.aliases)
        }
        self.by_last_segment = group(self.catalog, lambda entry: entry.split("/")[-1])
        self.pages = {note.slug: note for note in self.published}
        self.embeddable = {note.slug: note for note in reversed(self.published)}

    def resolve(self, link):
        matches = self.by_last_segment.get(link.name, [])
        return (
            matches[0]
            if len(matches) == 1 and ".." not in link.segments and link.name != "index"
            else link.name
        )

    def internal_links(self, notes):
        return [
            (note, pos, link)
            for note in notes
            for pos, link in enumerate(note.links, 1)
            if link.kind == "internal"
        ]

    def targets(self, note):
        links = [link for _, _, link in self.internal_links([note])]
        pages = {
            self.resolve(link)
            for link in links
            if not link.is_embed or link.media_type == "transclusion"
        }
        return sorted(
            {
                simplify_slug(slug)
                for slug in pages | {f"tags/{tag}" for tag in note.text_tags}
            }
        )

    def fragment(self, slug, link):
        """Resolve an embed on the page ``slug`` to its target's (slug, scope, key, text)."""
        slug = self.resolve(link) if link.target else slug
        note = self.embeddable.get(slug)
        if not link.anchor:
            return slug, "page", "", note and trim(note.content)
        if link.anchor.startswith("^"):
            key = link.anchor[1:].lower()
            return (
                slug,
                "block",
                key,
                note and dict(reversed(note.block_definitions)).get(key),
            )
        return (
            slug,
            "section",
            slugify_heading(link.anchor),
            note and note.section(slugify_heading(link.anchor)),
        )


def vault_scan(tables: Tables):
    return [
        (file.path, file.kind, file.source if file.is_note else None)
        for file in list_included_files(tables.vault_files)
    ]


def slug_catalog(tables: Tables):
    for slug, files in group(
        list_included_files(tables.vault_files), lambda file: file.slug
    ).items():
        is_valid = not slug.startswith((".", "/")) and not slug.endswith("/")
        yield from (
            (file.path, slug, simplify_slug(slug), is_valid, len(files))
            for file in files
        )


def note_metadata(tables: Tables):
    for note in list_notes(tables):
        list_fields = (
            note.header_tags,
            note.aliases,
            note.entries("cssclasses", "cssclass"),
        )
        text_fields = note.text("description"), note.text(
            "socialImage", "image", "cover"
        )
        yield note.path, note.title, *list_fields, *text_fields, *note.header_dates, note.header_error


def note_dates(tables: Tables):
    def parse_timestamp(value):
        if isinstance(value, str):
            match = re.fullmatch(
                r"(\d{4}-\d\d-\d\d)([T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?(Z|[+-]\d\d:\d\d)?",
                value,
            )
            value = None
            with suppress(ValueError, TypeError):
                value = datetime.fromisoformat(
                    match[1] + (match[2] or "T00:00") + (match[3] or "Z")
                )
        return RUN_TIME if value in (None, EPOCH) else value

    commits = group(tables.vault_commits, lambda commit: commit["file_path"])
    for note in list_notes(tables):
        created, modified, published = note.header_dates
        committed = max(
            (commit["committed_at"] for commit in commits.get(note.path, [])),
            default=EPOCH,
        )
        candidates = {
            "header": modified,
            "history": committed != EPOCH and committed,
            "file": note.row["saved_at"],
        }
        source = next((name for name, value in candidates.items() if value), None)
        yield note.path, parse_timestamp(
            created or note.row["born_at"]
        ), parse_timestamp(candidates.get(source)), parse_timestamp(published), source


def publish_filter(tables: Tables):
    flags = [
        (note.path, note.is_set("draft"), note.is_set("publish"))
        for note in list_notes(tables)
    ]
    return [
        (path, is_draft, opted_in, not is_draft, opted_in and not is_draft)
        for path, is_draft, opted_in in flags
    ]


def note_plain_text(tables: Tables):
    return [(note.path, note.plain_text) for note in list_notes(tables)]


def heading_outline(tables: Tables):
    for note in list_notes(tables):
        headings = note.headings(3)
        if len(headings) > 1 and note.value("enableToc") is not False:
            min_level = min(level for _, level, _, _ in headings)
            yield from (
                (note.path, pos, level - min_level, *fields)
                for pos, (_, level, *fields) in enumerate(headings, 1)
            )


def note_tags(tables: Tables):
    return [
        (n.path, tag, tag in n.header_tags, tag in n.text_tags)
        for n in list_notes(tables)
        for tag in n.tags
    ]


def note_callouts(tables: Tables):
    type_aliases = {
        "summary": "abstract",
        "tldr": "abstract",
        "hint": "tip",
        "important": "tip",
        "check": "success",
        "done": "success",
        "help": "question",
        "faq": "question",
        "attention": "warning",
        "caution": "warning",
        "missing": "failure",
        "fail": "failure",
        "error": "danger",
        "cite": "quote",
    }
    for note in list_notes(tables):
        pos = prev_depth = 0
        for line in note.text_lines:
            text = line.lstrip("> ") if line.startswith(">") else line
            depth = line[: len(line) - len(text)].count(">")
            match = re.fullmatch(
                r"\[!([A-Za-z0-9_-]+)(?:\|([^]]*))?\]([+-]?)(.*)", text
            )
            if match and depth > prev_depth:
                name, metadata, fold_marker, title = match.groups()
                pos += 1
                fold_state = {"-": "collapsed", "+": "expanded", "": "none"}[
                    fold_marker
                ]
                title = trim(title) or (name[0].upper() + name[1:]).replace("-", " ")
                yield note.path, pos, depth, type_aliases.get(
                    name.lower(), name.lower()
                ), metadata, fold_state, title
            prev_depth = depth


def block_references(tables: Tables):
    for note in list_notes(tables):
        for block_id, definitions in group(
            note.block_definitions, lambda definition: definition[0]
        ).items():
            yield note.path, block_id, definitions[0][1], len(definitions)


def tasks_and_diagrams(tables: Tables):
    for note in list_notes(tables):
        tasks = filter(
            None,
            (
                re.fullmatch(rf"{LIST_ITEM}\[([ xX])\] (.*)", line)
                for line in note.text_lines
            ),
        )
        yield from (
            (note.path, "task", pos, task[1] != " ", trim(task[2]))
            for pos, task in enumerate(tasks, 1)
        )
        code_blocks = []
        for line, role in note.lines:
            if role == "open":
                code_blocks.append((line, []))
            elif role == "code":
                code_blocks[-1][1].append(line)
        diagrams = [
            "\n".join(code)
            for opening_fence, code in code_blocks
            if opening_fence.rstrip(" ") == "```mermaid"
        ]
        yield from (
            (note.path, "diagram", pos, None, text)
            for pos, text in enumerate(diagrams, 1)
        )


def wiki_markup_cleanup(tables: Tables):
    def arrow_to_entity(match):
        return {"->": "&rarr;", "<-": "&larr;"}.get(match[0]) or (
            "&lArr;" if match[0][0] == "<" else "&rArr;"
        )

    def convert_markup(prose):
        prose = re.sub("==([^=]+)==", r'<span class="text-highlight">\1</span>', prose)
        return re.sub("--?>|==?>|<--?|<==?", arrow_to_entity, prose)

    return [
        (note.path, trim(rewrite_prose(note.content, convert_markup)), note.comments)
        for note in list_notes(tables)
    ]


def export_markup_cleanup(tables: Tables):
    def unwrap_shortcode(line):
        start, end = line.find("{{"), line.rfind("}}")
        return (
            line[:start] + line[start + 2 : end] + line[end + 2 :]
            if 0 <= start < end
            else line
        )

    def strip_last_anchor_id(line):
        start = line.rfind(" {#", 0, max(line.rfind("}"), 0))
        return line if start < 0 else line[:start] + line[line.index("}", start) + 1 :]

    def convert_figure(opener, body, closer):
        return None if '"' in body or "\n" in body else f"![]({body})"

    def convert_inline_math(opener, body, closer):
        return None if "\n" in body else f"${body}$"

    def unescape_underscores(opener, body, closer):
        return (
            None
            if opener == "$" and "\n" in body
            else opener + body.replace("\\_", "_") + closer
        )

    def unwrap_relrefs(text):
        parts = text.split('{{< relref "')
        result = parts[0]
        for part in parts[1:]:
            path, _, rest = part.partition('"')
            has_label = (
                result.endswith("](") and "[" in result[:-2].rpartition("]")[2][:-1]
            )
            result += (
                path + rest[4:]
                if has_label and path and rest.startswith(" >}})")
                else '{{< relref "' + part
            )
        return result

    display_math_delimiters = dict.fromkeys(
        ["\\begin{equation}", "\\\\(", "\\\\["], ["\\end{equation}", "\\\\)", "\\\\]"]
    )
    for note in list_notes(tables):
        text = "\n".join(
            unwrap_shortcode(strip_last_anchor_id(line))
            for line in unwrap_relrefs(note.source).split("\n")
        )
        text = replace_delimited(
            text,
            dict.fromkeys(['<figure src="', '< figure src="'], ['">', '" >']),
            convert_figure,
        )
        text = replace_delimited(
            text, {"\\\\(": ["\\\\)"]}, convert_inline_math, shortest=1
        )
        text = replace_delimited(
            text, display_math_delimiters, lambda opener, body, closer: f"$${body}$$"
        )
        text = replace_delimited(text, {"$$": ["$$"], "$": ["$"]}, unescape_underscores)
        yield note.path, text, text != note.source


def outliner_markup_cleanup(tables: Tables):
    def convert_task_marker(match):
        words = re.findall(r"\w+", match[0])
        checkbox = "[ ]" if "TODO" in words else "[x]" if "DONE" in words else None
        replacement_counts.append(checkbox is not None)
        return checkbox or match[0]

    def replace_and_count(pattern, replacement, prose):
        prose, count = re.subn(pattern, replacement, prose)
        replacement_counts.append(count)
        return prose

    def convert_markup(prose):
        prose = replace_and_count(
            r"\^\^(.+)\^\^", r"==\1==", replace_and_count("__(.+)__", r"*\1*", prose)
        )
        return replace_and_count(
            r"\[\[>\]\] *", "> ", re.sub(r"\{\{.*?\}\}", convert_task_marker, prose)
        )

    for note in list_notes(tables):
        replacement_counts = []
        yield note.path, trim(rewrite_prose(note.content, convert_markup)), sum(
            replacement_counts
        )


def note_links(tables: Tables):
    return [
        (
            note.path,
            pos,
            link.syntax,
            link.is_embed,
            link.target,
            link.anchor,
            link.label,
            link.kind,
        )
        for note in list_notes(tables)
        for pos, link in enumerate(note.links, 1)
    ]


def media_embeds(tables: Tables):
    for note in list_notes(tables):
        for pos, link in enumerate(note.links, 1):
            alt = link.label if link.media_type == "image" else None
            width = None
            height = None
            if alt and link.syntax == "wiki" and link.kind != "external":
                alt, width, height = re.fullmatch(
                    "(.*?)(?:([0-9]+)(?:x([0-9]+))?)?", alt
                ).groups()
                alt = alt.rstrip("| ") or None
            if link.is_embed:
                yield note.path, pos, link.target, link.media_type, alt, width, height


def resolve_links_shortest(tables: Tables):
    vault = Vault(tables.vault_files)
    for note, pos, link in vault.internal_links(vault.files):
        target = vault.resolve(link)
        yield note.path, pos, target, href(note.slug, target), target in vault.catalog


def resolve_links_by_path(tables: Tables):
    vault = Vault(tables.vault_files)
    for note, pos, link in vault.internal_links(vault.files):
        yield note.path, pos, "absolute", link.name, href(
            note.slug, link.name
        ), link.name in vault.catalog
        folders = note.slug.split("/")[:-1]
        target = "/".join(
            [*folders[: max(len(folders) - link.segments.count(".."), 0)], link.name]
        )
        relative_prefix = (
            "/".join(segment for segment in link.segments if segment in (".", ".."))
            or "."
        )
        yield note.path, pos, "relative", target, f"{relative_prefix}/{site_path(link.name)}", target in vault.catalog


def broken_links(tables: Tables):
    vault = Vault(tables.vault_files)
    link_counts = Counter(
        (note.path, vault.resolve(link))
        for note, _, link in vault.internal_links(vault.published)
    )
    linking_note_counts = Counter(target for _, target in link_counts)
    for (path, target), total in link_counts.items():
        if target not in vault.catalog:
            cause = (
                "ambiguous"
                if len(vault.by_last_segment.get(target, [])) > 1
                else "missing"
            )
            yield path, target, cause, total, linking_note_counts[target]


def unused_assets(tables: Tables):
    vault = Vault(tables.vault_files)
    refs_by_slug = group(
        vault.internal_links(vault.files), lambda ref: vault.resolve(ref[2])
    )
    for asset in vault.files:
        linking_notes = {note for note, _, _ in refs_by_slug.get(asset.slug, [])}
        if not asset.is_note and not any(note.is_published for note in linking_notes):
            yield asset.path, asset.slug, len(linking_notes)


def asset_usage(tables: Tables):
    vault = Vault(tables.vault_files)
    refs = {
        (note.path, link.syntax, vault.resolve(link))
        for note, _, link in vault.internal_links(vault.published)
    }
    other_links = (
        row
        for note in vault.published
        for row in resolved_other_links(vault, note, note.content)
    )
    refs |= {(path, syntax, slug) for path, _, syntax, *_, slug, _ in other_links}
    note_counts = Counter(ref[1:] for ref in refs)
    for asset in (file for file in vault.files if not file.is_note):
        counts = [
            note_counts[syntax, asset.slug]
            for syntax in ("wiki", "inline", "html", "reference")
        ]
        yield asset.path, asset.slug, *counts, any(counts)


def alias_redirects(tables: Tables):
    def resolve_alias(note, alias):
        if not alias.startswith(("./", "../")):
            return alias
        resolved = []
        for segment in note.slug.split("/")[
            : -2 if is_index(note.slug) else -1
        ] + alias.split("/"):
            resolved = (
                resolved[:-1]
                if segment == ".."
                else resolved if segment in ("", ".") else [*resolved, segment]
            )
        return "/".join(resolved)

    redirects = {
        (resolve_alias(note, alias), note)
        for note in Vault(tables.vault_files).published
        for alias in note.aliases
    }
    alias_counts = Counter(alias for alias, _ in redirects)
    return [
        (
            alias,
            note.path,
            simplify_slug(note.slug),
            href(alias, note.slug),
            alias_counts[alias],
        )
        for alias, note in redirects
    ]


def transclusions(tables: Tables):
    vault = Vault(tables.vault_files)
    for note in vault.published:
        for pos, link in enumerate(note.links, 1):
            if link.is_embed and link.media_type == "transclusion":
                slug, scope, _, text = vault.fragment(note.slug, link)
                yield note.path, pos, slug, scope, text


def broken_anchors(tables: Tables):
    vault = Vault(tables.vault_files)
    for note in vault.published:
        for pos, link in enumerate(note.links, 1):
            if link.anchor and link.kind != "external":
                slug, scope, _, text = vault.fragment(note.slug, link)
                if slug in vault.embeddable and text is None:
                    yield note.path, pos, slug, scope, link.anchor


def transclusion_reach(tables: Tables):
    notes = Vault(tables.vault_files).embeddable
    embeds = [
        row for row in transclusions(tables) if row[3] == "page" and row[4] is not None
    ]
    edges = {
        path: {notes[row[2]].path for row in rows}
        for path, rows in group(embeds, lambda row: row[0]).items()
    }
    distances = {}
    for start in edges:
        frontier, distance = {start}, 0
        while frontier:
            distance += 1
            frontier = {
                target
                for path in frontier
                for target in edges.get(path, ())
                if (start, target) not in distances
            }
            distances.update({(start, target): distance for target in frontier})
    return [
        (start, end, distance, (end, end) in distances)
        for (start, end), distance in distances.items()
    ]


def transclusion_expand(tables: Tables):
    vault = Vault(tables.vault_files)

    def rebase_link(link, target):
        url = href(host_note.slug, "index") + "#".join(
            filter(None, [target, link.anchor])
        )
        if link.syntax == "wiki":
            return (
                "!" * link.is_embed + f"[[{'|'.join(filter(None, [url, link.label]))}]]"
            )
        return (
            "!" * link.is_embed
            + f"[{link.label or ''}]({url.replace('(', '%28').replace(')', '%29')})"
        )

    def get_embedded_fragments(fragment):
        slug, _, _, text = fragment
        links = []
        rewrite_prose(
            text,
            lambda prose: links.extend(
                Link.parse(match[0]) for match in LINK.finditer(prose)
            )
            or prose,
        )
        embeds = (
            link
            for link in links
            if link.is_embed and link.media_type == "transclusion"
        )
        fragments = (vault.fragment(slug, link) for link in embeds)
        return {fragment for fragment in fragments if fragment[3] is not None}

    def find_reachable_fragments(start):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = set().union(*map(get_embedded_fragments, frontier)) - visited
        return visited

    def expand(fragment, depth):
        slug, _, _, text = fragment

        def replace_link(match):
            link = Link.parse(match[0])
            target = vault.fragment(slug, link)
            markup = (
                match[0]
                if depth == 1 or link.kind == "external"
                else rebase_link(link, target[0])
            )
            if (
                not link.is_embed
                or link.media_type != "transclusion"
                or target[3] is None
            ):
                return markup
            is_cycle = fragment in find_reachable_fragments(target)
            depths.append(None if is_cycle else depth)
            return markup[1:] if is_cycle else expand(target, depth + 1)

        return rewrite_prose(text, lambda prose: LINK.sub(replace_link, prose))

    for host_note in vault.published:
        depths = []
        text = expand(
            (
                host_note.slug,
                "page" if vault.embeddable[host_note.slug] is host_note else "twin",
                "",
                trim(host_note.content),
            ),
            1,
        )
        cycle_count = depths.count(None)
        yield host_note.path, text, len(depths) - cycle_count, cycle_count, max(
            filter(None, depths), default=0
        )


def content_index_build(tables: Tables):
    vault = Vault(tables.vault_files)
    return [
        (n.slug, n.path, n.title, sorted(n.tags), vault.targets(n), n.plain_text)
        for n in vault.pages.values()
    ]


def site_build(tables: Tables):
    vault = Vault(tables.vault_files)
    modified_by_path = {row[0]: row[2] for row in note_dates(tables)}
    paths = {slug: note.path for slug, note in vault.pages.items()}
    folders = {folder for slug in paths for folder in prefixes(slug)[:-1]} - {"tags"}
    tags = {
        prefix
        for note in vault.published
        for tag in note.tags
        for prefix in prefixes(tag)
    } | {"index"}
    slugs_by_kind = {
        "page": [
            slug
            for slug in paths
            if not slug.endswith("/index") and not slug.startswith("tags/")
        ],
        "folder": [f"{folder}/index" for folder in folders],
        "tag": [f"tags/{tag}" for tag in tags],
    }
    sources = {
        (kind, f"{slug}.html"): paths.get(slug)
        for kind, slugs in slugs_by_kind.items()
        for slug in slugs
    }
    sources |= {
        ("redirect", f"{alias}.html"): path
        for alias, path, *_ in sorted(alias_redirects(tables))
    }
    sources |= {
        ("asset", file.slug): file.path for file in vault.files if not file.is_note
    }
    return [
        (*output, path, modified_by_path.get(path)) for output, path in sources.items()
    ]


def vault_after_changes(tables):
    rows = {row["file_path"]: row for row in tables.vault_files}
    rows |= {
        event["file_path"]: event
        for event in sorted(tables.vault_changes, key=lambda e: e["change_seq"])
    }
    return Vault([row for row in rows.values() if row.get("change_type") != "delete"])


def watch_apply_changes(tables: Tables):
    for file in vault_after_changes(tables).files:
        metadata = (
            (file.title, file.is_set("draft"), len(file.source))
            if file.is_note
            else (None, None, None)
        )
        yield file.path, file.kind, file.slug, file.row.get("change_seq"), *metadata


def watch_refresh_tags(tables: Tables):
    notes = vault_after_changes(tables).published
    direct_counts = Counter(tag for note in notes for tag in note.tags)
    rollup_counts = Counter(
        prefix
        for note in notes
        for prefix in {prefix for tag in note.tags for prefix in prefixes(tag)}
    )
    return [(tag, total, direct_counts[tag]) for tag, total in rollup_counts.items()]


def watch_refresh_folders(tables: Tables):
    pages = vault_after_changes(tables).pages
    descendants = [
        (folder, slug[len(folder) + 1 :])
        for slug in pages
        for folder in prefixes(slug)[:-1]
    ]
    for folder, entries in group(descendants, lambda pair: pair[0]).items():
        relative_paths = [path for _, path in entries]
        direct_count = sum(
            "/" not in path and path != "index" for path in relative_paths
        )
        subfolders = {path.split("/")[0] for path in relative_paths if "/" in path}
        index_page = pages.get(f"{folder}/index")
        if folder != "tags":
            yield folder, direct_count, len(subfolders), len(
                relative_paths
            ), index_page and index_page.title


def watch_refresh_backlinks(tables: Tables):
    vault = vault_after_changes(tables)
    backlink_counts = Counter(
        target for note in vault.pages.values() for target in vault.targets(note)
    )
    return [(slug, backlink_counts[simplify_slug(slug)]) for slug in vault.pages]


def files_after_changes(tables):
    created_by_path = {row["file_path"]: row["born_at"] for row in tables.vault_files}
    rows = [file.row for file in vault_after_changes(tables).files]
    return [
        {
            "born_at": created_by_path.get(row["file_path"]),
            "saved_at": row.get("changed_at"),
        }
        | row
        for row in rows
    ]


def watch_site_build(tables: Tables):
    updated_tables = SimpleNamespace(
        vault_files=files_after_changes(tables), vault_commits=tables.vault_commits
    )
    initial_build, final_build = (
        {row[:2]: row[2:] for row in site_build(state)}
        for state in (tables, updated_tables)
    )
    changed_paths = {event["file_path"] for event in tables.vault_changes}
    for output, (path, modified) in (initial_build | final_build).items():
        if output not in initial_build or output not in final_build:
            status = "added" if output in final_build else "removed"
        else:
            status = (
                "source_changed"
                if path != initial_build[output][0] or path in changed_paths
                else "kept"
            )
        yield *output, status, path, modified
