"""Helpers for column names derived from data."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so Spark doesn't treat dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"
