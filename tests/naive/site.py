"""Loop- and set-based reference implementations of the site queries that have no SQL reference."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC
from email.utils import format_datetime
from urllib.parse import quote

from dockmark.queries.clock import RUN_TIME
from tests.naive.text import (
    SPACES,
    href,
    is_index,
    prefixes,
    short_url,
    simplify_slug,
    site_path,
    trim,
    words,
)
from tests.support import Tables, group


class Graph:
    def __init__(self, pages):
        self.slugs = {simplify_slug(page["slug"]): page["slug"] for page in pages}
        self.edges = set()
        for page in pages:
            node = simplify_slug(page["slug"])
            self.edges |= {
                (node, target, "link")
                for target in page["links"]
                if target in self.slugs
            }
            self.edges |= {
                (node, simplify_slug(f"tags/{tag}"), "tag")
                for tag in page["tags"]
                if tag is not None
            }
        self.leaving = group(self.edges, lambda edge: edge[0])
        self.neighbours = defaultdict(set)
        for src, dst, kind in self.edges:
            self.neighbours[src, kind].add(dst)
            self.neighbours[dst, kind].add(src)

    def around(self, start, max_hops, kinds=("link", "tag")):
        if max_hops < 0:
            return dict.fromkeys({*self.slugs, *(dst for _, dst, _ in self.edges)})
        hops, frontier, distance = {start: 0}, {start}, 0
        while frontier and distance < max_hops:
            distance += 1
            frontier = set().union(
                *(self.neighbours[node, kind] for node in frontier for kind in kinds)
            ) - set(hops)
            hops.update(dict.fromkeys(frontier, distance))
        return hops

    def edges_among(self, nodes):
        return [
            edge
            for node in nodes
            for edge in self.leaving.get(node, [])
            if edge[1] in nodes
        ]


def requested_neighbourhoods(tables, graph):
    for request in tables.graph_requests:
        if request["slug"] is not None:
            max_hops = 1 if request["max_hops"] is None else request["max_hops"]
            yield request["request_id"], graph.around(
                simplify_slug(request["slug"]), max_hops
            )


def graph_neighbourhood(tables: Tables):
    return [
        (request_id, *pair)
        for request_id, nodes in requested_neighbourhoods(
            tables, Graph(tables.site_pages)
        )
        for pair in nodes.items()
    ]


def graph_neighbourhood_edges(tables: Tables):
    graph = Graph(tables.site_pages)
    return [
        (request_id, *edge)
        for request_id, nodes in requested_neighbourhoods(tables, graph)
        for edge in graph.edges_among(nodes)
    ]


def local_graph_sizes(tables: Tables):
    graph = Graph(tables.site_pages)
    for node, slug in graph.slugs.items():
        nodes = graph.around(node, 1)
        yield slug, len(nodes), len(graph.edges_among(nodes))


def link_islands(tables: Tables):
    graph, visited = Graph(tables.site_pages), set()
    for node, slug in graph.slugs.items():
        if slug not in visited:
            component = {
                graph.slugs[member]
                for member in graph.around(node, len(graph.slugs), kinds=["link"])
            }
            visited |= component
            component_stats = min(component), len(component), "index" in component
            yield from ((member, *component_stats) for member in component)


def summary(page):
    if page["description"]:
        return "".join(map(short_url, re.split(f"([{SPACES}])", page["description"])))
    text = ""
    for sentence in re.sub(f"[{SPACES}]+", " ", page["page_text"]).split(". "):
        candidate = (
            (f"{text} " if text else "")
            + sentence
            + ("" if sentence.endswith(".") else ".")
        )
        if not sentence or (text and len(candidate) > 150):
            break
        text = candidate
    return text if len(text) <= 300 else text[:300] + "..."


def page_summaries(tables: Tables):
    return [
        (page["slug"], summary(page), bool(page["description"]))
        for page in tables.site_pages
    ]


def recency_sort_key(date, title):
    return (1, 0, title.lower()) if date is None else (0, -date.timestamp(), "")


def address(page):
    return "https://notes.example.org/" + quote(
        site_path(page["slug"]), safe="-_.!~*'();/?:@&=+$,#"
    )


def sitemap_export(tables: Tables):
    for page in tables.site_pages:
        modified_at = (page["modified_at"] or RUN_TIME).astimezone(UTC)
        yield address(page), modified_at.isoformat(timespec="milliseconds").replace(
            "+00:00", "Z"
        )


def feed_export(tables: Tables):
    pages = sorted(
        tables.site_pages,
        key=lambda p: (
            recency_sort_key(p["modified_at"], p["title"]),
            p["file_path"],
            p["slug"],
        ),
    )
    for position, page in enumerate(pages[:10], 1):
        modified_at = (page["modified_at"] or RUN_TIME).astimezone(UTC)
        yield position, page["title"], address(page), summary(page), format_datetime(
            modified_at, usegmt=True
        )


def breadcrumb_trail(slug):
    return list(
        dict.fromkeys(
            ["index", *(f"{folder}/index" for folder in prefixes(slug)[:-1]), slug]
        )
    )


def build_tree(pages):
    pages_by_slug = {page["slug"]: page for page in pages}
    pairs = [(node, page) for page in pages for node in breadcrumb_trail(page["slug"])]
    subtrees = {"index": []} | group(pairs, lambda pair: pair[0])
    nodes = {}
    for node, subtree in subtrees.items():
        page, depth = pages_by_slug.get(node), len(breadcrumb_trail(node)) - 1
        if page and page["title"] != "index":
            name = page["title"]
        elif depth and is_index(node):
            path_segments = max(
                descendant["file_path"] for _, descendant in subtree
            ).split("/")
            name = (
                "".join(path_segments[depth - 1 : depth]) or node.split("/")[depth - 1]
            )
        else:
            name = node.split("/")[-1] if depth else ""
        nodes[node] = {
            "node": node,
            "parent": breadcrumb_trail(node)[-2] if depth else None,
            "depth": depth,
        }
        nodes[node] |= {"name": name, "page": page}
    return nodes


def folder_tree(tables: Tables):
    nodes = build_tree(tables.site_pages).values()
    child_counts = Counter(node["parent"] for node in nodes)
    for node in nodes:
        slug = node["node"]
        file_path = node["page"] and node["page"]["file_path"]
        yield slug, node["parent"], node["depth"], is_index(slug), node[
            "name"
        ], file_path, child_counts[slug]


def folder_listing(tables: Tables):
    def to_listing_item(node):
        if node["page"]:
            return (
                node["node"],
                is_index(node["node"]),
                node["page"]["title"],
                node["page"]["modified_at"],
            )
        dates = [
            child["page"]["modified_at"]
            for child in children[node["node"]]
            if child["page"]
        ]
        return (
            node["node"],
            True,
            node["name"],
            max(filter(None, dates), default=RUN_TIME),
        )

    children = group(
        build_tree(tables.site_pages).values(), lambda node: node["parent"]
    )
    for folder in children.keys() - {None, "index", "tags/index"}:
        items = sorted(
            map(to_listing_item, children[folder]),
            key=lambda i: (not i[1], recency_sort_key(i[3], i[2]), i[0]),
        )
        yield from (
            (folder, position, *item, len(items))
            for position, item in enumerate(items, 1)
        )


def breadcrumbs(tables: Tables):
    nodes = build_tree(tables.site_pages)
    for slug in (page["slug"] for page in tables.site_pages):
        for depth, node in enumerate(breadcrumb_trail(slug)):
            label = nodes[node]["name"].replace("-", " ") if depth else "Home"
            yield slug, depth, node, label, "" if node == slug else href(slug, node)


def explorer_order(tables: Tables):
    def natural_sort_key(node):
        decomposed = unicodedata.normalize("NFD", node["name"].lower())
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
        return (
            not is_index(node["node"]),
            re.sub("[0-9]+", lambda match: match[0].zfill(100), unaccented),
            node["node"],
        )

    nodes = [
        node
        for slug, node in build_tree(tables.site_pages).items()
        if node["depth"] and "tags" not in slug.split("/")
    ]
    for parent, children in group(nodes, lambda node: node["parent"]).items():
        for position, node in enumerate(sorted(children, key=natural_sort_key), 1):
            yield node["node"], parent, position, is_index(node["node"]), node["name"]


def tokenise_pages(pages):
    for page in pages:
        tags = " ".join(tag for tag in page["tags"] if tag is not None)
        text_by_field = {
            "title": page["title"],
            "content": page["page_text"],
            "tags": tags,
        }
        yield page | {
            "tokens": {
                field: words(text.lower()) for field, text in text_by_field.items()
            }
        }


def search(pages, text, fields):
    terms, hits = tuple(words(text.lower())), {}
    for field in fields:
        matches = []
        for page in pages:
            matched_tokens = [
                (index, token)
                for index, token in enumerate(page["tokens"][field])
                if token.startswith(terms)
            ]
            if matched_tokens and all(
                any(token.startswith(term) for _, token in matched_tokens)
                for term in terms
            ):
                matches.append((matched_tokens[0][0], page["slug"]))
        for _, slug in sorted(matches)[:8]:
            hits.setdefault(slug, field)
    return [(position, *hit) for position, hit in enumerate(hits.items(), 1)]


def search_pages(tables: Tables):
    pages = list(tokenise_pages(tables.site_pages))
    for request in tables.search_requests:
        text = request["search_text"] or ""
        if not text.startswith("#"):
            yield from (
                (request["search_id"], *hit)
                for hit in search(pages, text, ["title", "content"])
            )


def search_by_tag(tables: Tables):
    pages = list(tokenise_pages(tables.site_pages))
    for request in tables.search_requests:
        if (request["search_text"] or "").startswith("#"):
            tag, separator, text = trim(request["search_text"][1:]).partition(" ")
            tagged_pages = [page for page in pages if tag in page["tags"]]
            hits = (
                search(tagged_pages, text, ["title", "content"])
                if separator
                else search(pages, tag, ["tags"])
            )
            yield from ((request["search_id"], *hit) for hit in hits)


def search_stored_index(tables: Tables):
    return [*search_pages(tables), *search_by_tag(tables)]


def search_snippets(tables: Tables):
    def highlight(word):
        term = max(
            (term for term in terms if term in word.lower()), key=len, default=None
        )
        return (
            re.sub(
                re.escape(term),
                r'<span class="highlight">\g<0></span>',
                word,
                flags=re.I,
            )
            if term
            else word
        )

    tokens_by_slug = {
        page["slug"]: words(page["page_text"]) for page in tables.site_pages
    }
    queries_by_id = {
        request["search_id"]: request["search_text"]
        for request in tables.search_requests
    }
    for search_id, _, slug, _ in search_pages(tables):
        terms, tokens = (
            tuple(words(queries_by_id[search_id].lower())),
            tokens_by_slug[slug],
        )
        hits = [word.lower().startswith(terms) for word in tokens]
        _, window_start = max(
            (
                (sum(hits[index : index + 30]), index)
                for index in range(len(tokens) - 30)
            ),
            default=(0, 0),
        )
        snippet_start = max(window_start - 30, 0)
        snippet = " ".join(map(highlight, tokens[snippet_start : snippet_start + 60]))
        yield search_id, slug, snippet_start, "..." * (
            snippet_start > 0
        ) + snippet + "..." * (snippet_start + 60 < len(tokens))
