"""Extract externally hosted videos, playlists, audio and documents embedded in notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    struct,
    transform,
    when,
)

from dockmark.functions import links
from dockmark.functions.markdown import CODE, find_outside
from dockmark.functions.text import SPACE, null_if_empty
from dockmark.functions.urls import has_scheme

# Outliner player syntax, {{[[kind]]: url}}, which must be on its own line. Groups: kind, url.
_PADDING = rf"[{SPACE}&&[^\n]]*+"
_OUTLINER_PLAYER = rf"^{_PADDING}\{{\{{\[\[((?i:video|audio|pdf))\]\]: (https?://[^{SPACE}]*)\}}\}}{_PADDING}$"

# Patterns that extract IDs from full and shortened video URLs.
_VIDEO_ID = r"(?s)\A.*(?:youtu\.be/|v/|embed/|watch\?v=|&v=|u/\w/)([^#&?]*+)"
_PLAYLIST_ID = r"[?&]list=([^#&?]*+)"
_VIDEO_ID_LENGTH = 11


def extract_hosted_media(notes: DataFrame) -> DataFrame:
    """Return one row per outliner player and per embedded external URL that contains a video or playlist ID."""
    matches = find_outside(
        col("content"),
        CODE,
        f"({_OUTLINER_PLAYER}|{links.LINK})",
        starts_with=r"^|[`!\[]",
    )
    players = array_compact(transform(matches, _parse_player))
    players_df = notes.select("file_path", posexplode(players).alias("at", "player"))
    media_ids = {
        name: when(col("media_type") == "video", value)
        for name, value in _extract_media_ids(col("target")).items()
    }
    return players_df.select(
        "file_path", (col("at") + 1).alias("position"), "player.*"
    ).withColumns(media_ids)


def _parse_player(written: Column) -> Column:
    def build_player(syntax: str, media_type: Column, target: Column) -> Column:
        return struct(
            lit(syntax).alias("syntax"),
            media_type.alias("media_type"),
            target.alias("target"),
        )

    kind, url = (regexp_extract(written, _OUTLINER_PLAYER, group) for group in (1, 2))
    target = links.parse_link(written)["target"]
    is_video_embed = (
        written.startswith("!")
        & has_scheme(target)
        & coalesce(*_extract_media_ids(target).values()).isNotNull()
    )
    outliner_player = build_player("outliner", lower(kind), url)
    embed_player = build_player("embed", lit("video"), target)
    return when(kind != "", outliner_player).when(is_video_embed, embed_player)


def _extract_media_ids(target: Column) -> dict[str, Column]:
    video_id = regexp_extract(target, _VIDEO_ID, 1)
    return {
        "video_id": when(length(video_id) == _VIDEO_ID_LENGTH, video_id),
        "playlist_id": null_if_empty(regexp_extract(target, _PLAYLIST_ID, 1)),
    }
