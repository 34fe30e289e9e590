"""Resolve and expand transclusions: embeds of another note, or of one of its sections or blocks.

These operators take the included ``files`` with metadata and ``written_links``, and fetch text from
``contents`` (``file_path`` and ``content``) for the embedded notes only. The target of an embed is
a *fragment*, identified by its note's ``file_path``, its ``scope`` and its ``key`` (the anchor
of a section, the id of a block, or ``''`` for a whole page).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    lit,
    lower,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from dockmark.functions import links, markdown, slugs
from dockmark.functions.text import replace_each, trim
from dockmark.operators.graphs import find_cycle_edges, find_shortest_paths
from dockmark.operators.notes import linking
from dockmark.operators.notes.metadata import is_published
from dockmark.operators.relational import broadcast_if_small, skew_join, row_bytes
from dockmark.workspace import (
    checkpoint,
    checkpoint_and_count,
    save_with_metrics,
    save_table,
)

_TARGET_KEY = ["target_slug", "scope", "key"]
_EMBED_OPENING = "![["

# Number of hash buckets for requested fragments. Bounds the set per note, however many embeds reference it.
_FRAGMENT_HASHES = 1024


def resolve_transclusions(files: DataFrame, contents: DataFrame) -> DataFrame:
    """Return one row per transclusion in a published note, with ``embedded_path`` and ``embedded_text`` if resolved."""
    embeds = checkpoint(_extract_embeds(files))
    return skew_join(
        embeds, _extract_fragments(files, contents, embeds), _TARGET_KEY, "left"
    )


def find_broken_anchors(files: DataFrame, contents: DataFrame) -> DataFrame:
    """Find links and embeds between published notes that reference a missing heading or block."""
    candidates = linking.extract_links(files.where(is_published())).where(
        col("link").contains("#")
    )
    anchor_links = candidates.where(
        col("anchor").isNotNull() & (col("link_class") != "external")
    )
    references = checkpoint(
        _with_targets(anchor_links, files).select(
            "file_path", "position", "anchor", *_TARGET_KEY
        )
    )
    note_references = skew_join(references, _owners(files), ["target_slug"])
    missing = skew_join(
        note_references,
        _extract_fragments(files, contents, references),
        _TARGET_KEY,
        "left_anti",
    )
    return missing.select("file_path", "position", "target_slug", "scope", "anchor")


def find_transitive_embeds(files: DataFrame) -> DataFrame:
    """Compute the transitive closure of whole-page embeds, flagging embedded notes that are part of a cycle."""
    edges = skew_join(
        _extract_embeds(files).where(col("scope") == "page"),
        _owners(files),
        ["target_slug"],
    )
    paths = find_shortest_paths(
        edges.select("file_path", "embedded_path").toDF("src", "dst")
    )
    cycle_nodes = paths.where(col("src") == col("dst")).select(
        "dst", lit(True).alias("on_cycle")
    )
    return skew_join(paths, cycle_nodes, ["dst"], "left").select(
        col("src").alias("file_path"),
        col("dst").alias("embedded_path"),
        "hops",
        col("on_cycle").isNotNull().alias("on_cycle"),
    )


def expand_transclusions(files: DataFrame) -> DataFrame:
    """Return each published note's content with its embeds expanded recursively.

    Links in embedded text are rewritten to resolve to the same target from the embedding note.
    An embed with a missing target is not expanded. An embed that is part of a cycle (reachable from
    its own target) becomes a plain link and is counted in ``cycles_cut``. A fragment therefore
    expands the same way everywhere, and notes that all embed each other only link to each other.

    ``files`` must also include ``content``. Notes without embeds pass through without a shuffle.
    """
    published = files.where(is_published())
    has_embeds = col("content").contains(_EMBED_OPENING)
    notes_with_embeds = published.where(has_embeds)
    segments = _break_cycles(save_table(_split_at_links(files, notes_with_embeds)))
    note_segments = skew_join(
        _compute_placements(notes_with_embeds, segments), segments, ["fragment"]
    )
    depth = F.size("place")
    is_cyclic = col("is_cut")
    is_expanded = col("pulls_in").isNotNull()
    rebased_link = concat("link_head", slugs.path_to_root(col("slug")), "link_tail")
    link = coalesce(when(depth > 0, rebased_link), col("link"))
    rendered_link = (
        when(is_cyclic, substr(link, lit(2))).when(is_expanded, "").otherwise(link)
    )
    segment = struct(
        array_append("place", col("at")), concat("lead", rendered_link).alias("text")
    )
    expanded = note_segments.groupBy("file_path").agg(
        # The collected segments form a single output value.
        array_join(sort_array(collect_list(segment))["text"], "").alias(
            "expanded_text"
        ),
        count_if(is_expanded).alias("embeds_expanded"),
        count_if(is_cyclic).alias("cycles_cut"),
        F.max(depth).alias("max_depth"),
    )
    unchanged = published.where(~has_embeds).select(
        "file_path", trim(col("content")).alias("expanded_text")
    )
    return expanded.unionByName(unchanged, allowMissingColumns=True).fillna(0)


def _extract_embeds(files: DataFrame) -> DataFrame:
    # The second filter implies the first, but the prefix check avoids parsing most links.
    candidates = linking.extract_links(files.where(is_published())).where(
        col("link").startswith(_EMBED_OPENING)
    )
    return _with_targets(candidates.where(_is_transclusion()), files).select(
        "file_path", "position", *_TARGET_KEY
    )


def _is_transclusion() -> Column:
    return col("is_embed") & (
        links.media_type(col("syntax"), col("target")) == "transclusion"
    )


def _with_targets(parsed_links: DataFrame, files: DataFrame) -> DataFrame:
    anchor = col("anchor")
    name_lookup = linking.build_name_lookup(linking.build_catalog_entries(files))
    return linking.look_up_names(
        linking.with_link_names(parsed_links), name_lookup
    ).withColumns(
        {
            "target_slug": when(col("target") == "", col("slug")).otherwise(
                col("target_slug")
            ),
            "scope": when(anchor.isNull(), "page")
            .when(anchor.startswith("^"), "block")
            .otherwise("section"),
            "key": (
                when(anchor.isNull(), "")
                .when(anchor.startswith("^"), lower(substr(anchor, lit(2))))
                .otherwise(markdown.slugify_heading(anchor))
            ),
        }
    )


def _owners(files: DataFrame) -> DataFrame:
    """Map each slug to the published note that its embeds resolve to."""
    notes = files.where(is_published()).groupBy(col("slug").alias("target_slug"))
    return notes.agg(F.min("file_path").alias("embedded_path"))


def _extract_fragments(
    files: DataFrame, contents: DataFrame, embeds: DataFrame
) -> DataFrame:
    """Extract the fragments referenced by ``embeds``, plus any hash collisions. Each target note is parsed only once."""
    fragment_hash = pmod(F.hash("scope", "key"), lit(_FRAGMENT_HASHES))
    requested_hashes = embeds.groupBy("target_slug").agg(
        collect_set(fragment_hash).alias("hashes")
    )
    size = F.sum(row_bytes("target_slug", "embedded_path") + 4 * F.size("hashes"))
    target_notes, metrics = save_with_metrics(
        _owners(files).join(requested_hashes, "target_slug"), size=size
    )
    content = col("content")

    def build_fragment(scope: str, key: Column, text: Column) -> Column:
        return struct(
            lit(scope).alias("scope"), key.alias("key"), trim(text).alias("text")
        )

    fragments = concat(
        array(build_fragment("page", lit(""), content)),
        zip_with(
            "anchors",
            markdown.extract_sections(content),
            lambda anchor, text: build_fragment("section", anchor, text),
        ),
        transform(
            markdown.block_definitions(content),
            lambda block: build_fragment(
                "block", block["block_id"], block["block_text"]
            ),
        ),
    )
    return (
        contents.select(col("file_path").alias("embedded_path"), content)
        .join(broadcast_if_small(target_notes, metrics["size"]), "embedded_path")
        .withColumn(
            "anchors",
            markdown.build_unique_anchors(markdown.extract_heading_lines(content)),
        )
        .select(
            "target_slug",
            "embedded_path",
            "hashes",
            posexplode(fragments).alias("at", "found"),
        )
        .select("target_slug", "embedded_path", "hashes", "at", "found.*")
        .where(array_contains("hashes", fragment_hash))
        .groupBy(*_TARGET_KEY, "embedded_path")
        .agg(min_by("text", "at").alias("embedded_text"))
    )


def _fragment_id(file_path: Column, scope: Column, key: Column) -> Column:
    # Neither scope nor key can contain a slash, so fragment ids are unique.
    return concat(scope, lit("/"), key, lit("/"), file_path)


def _page_id() -> Column:
    return _fragment_id(col("file_path"), lit("page"), lit(""))


def _split_at_links(files: DataFrame, notes_with_embeds: DataFrame) -> DataFrame:
    """Split embedding notes and embedded fragments into segments: ``lead`` text, then at most one ``link``.

    ``pulls_in`` is the id of the fragment that the link embeds. ``link_head`` and ``link_tail`` surround
    the relative path to the root when rebasing the link for another page; they are null for external links.
    """
    fragment_id = _fragment_id(col("embedded_path"), col("scope"), col("key"))
    embeds = checkpoint(_extract_embeds(files).select(*_TARGET_KEY).distinct())
    fragments = _extract_fragments(files, files, embeds).join(
        embeds, _TARGET_KEY, "left_semi"
    )
    fragments = checkpoint(fragments.withColumn("pulls_in", fragment_id))
    is_page_with_embeds = (col("scope") == "page") & col("embedded_text").contains(
        _EMBED_OPENING
    )
    page_texts = notes_with_embeds.select(_page_id(), "slug", trim(col("content")))
    fragment_texts = fragments.where(~is_page_with_embeds).select(
        "pulls_in", "target_slug", "embedded_text"
    )
    texts = page_texts.union(fragment_texts).toDF("fragment", "slug", "text")
    exploded = texts.select(
        "fragment",
        "slug",
        posexplode(links.split_at_links(col("text"))).alias("at", "piece"),
    )
    segments = _with_targets(
        linking.with_link_parts(exploded.select("fragment", "slug", "at", "piece.*")),
        files,
    )
    segments = skew_join(
        segments, fragments.select(*_TARGET_KEY, "pulls_in"), _TARGET_KEY, "left"
    )
    is_local = (col("link") != "") & (col("link_class") != "external")
    head, tail = _rewrite_link()
    return segments.select(
        "fragment",
        "at",
        "lead",
        "link",
        when(_is_transclusion(), col("pulls_in")).alias("pulls_in"),
        when(is_local, head).alias("link_head"),
        when(is_local, tail).alias("link_tail"),
    )


def _rewrite_link() -> tuple[Column, Column]:
    is_wiki = col("syntax") == "wiki"
    destination = concat_ws("#", "target_slug", "anchor")
    prefix = when(is_wiki, "[[").otherwise(concat_ws("", lit("["), "label", lit("](")))
    wiki_tail = concat(concat_ws("|", destination, "label"), lit("]]"))
    inline_tail = concat(replace_each(destination, {"(": "%28", ")": "%29"}), lit(")"))
    return concat_ws("", when(col("is_embed"), "!"), prefix), when(
        is_wiki, wiki_tail
    ).otherwise(inline_tail)


def _break_cycles(segments: DataFrame) -> DataFrame:
    """Flag cyclic embeds with ``is_cut`` and set their ``pulls_in`` to null so they are not expanded."""
    edge_cols = ["fragment", "pulls_in"]
    cycle_edges = find_cycle_edges(
        segments.select(*edge_cols).dropna().toDF("src", "dst")
    ).toDF(*edge_cols)
    cycle_edges, metrics = save_with_metrics(
        cycle_edges.withColumn("is_cut", lit(True)), size=F.sum(row_bytes(*edge_cols))
    )
    flagged = segments.join(
        broadcast_if_small(cycle_edges, metrics["size"]), edge_cols, "left"
    ).fillna({"is_cut": False})
    return flagged.withColumn("pulls_in", when(~col("is_cut"), col("pulls_in")))


def _compute_placements(notes_with_embeds: DataFrame, segments: DataFrame) -> DataFrame:
    """Locate each fragment in each note; ``place`` lists the positions of the embeds on the path to it.

    No text is shuffled. Each iteration extends the longest known embed paths with all known paths,
    which doubles the depth and produces every path exactly once.
    """
    embeds = segments.where(col("pulls_in").isNotNull())
    paths = embeds.select("fragment", "pulls_in", array("at")).toDF(
        "top", "fragment", "place"
    )
    depth = 1
    while True:
        paths, frontier_count = checkpoint_and_count(paths, F.size("place") == depth)
        if not frontier_count:
            break
        frontier = paths.where(F.size("place") == depth)
        suffixes = paths.toDF("fragment", "end", "rest")
        extended_paths = skew_join(frontier, suffixes, ["fragment"]).select(
            "top", "end", concat("place", "rest")
        )
        paths = paths.union(extended_paths)
        depth = 2 * depth
    notes = notes_with_embeds.select("file_path", "slug", _page_id().alias("top"))
    root_placements = notes.withColumns(
        {"fragment": col("top"), "place": array().cast("array<int>")}
    )
    return root_placements.unionByName(skew_join(paths, notes, ["top"]))
