"""Utilities for loading rank files, the format in which tiktoken vocabularies are published."""

from __future__ import annotations

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Cap the file size because vocabularies are broadcast. The largest published ones are a tenth of this limit.
_MAX_FILE_BYTES = 64 * 2**20


def get_default_path(name: str) -> Path:
    """Return the path of the vocabulary file ``name`` under ``TOKENIZER_DIR``."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"Pass the path of a rank file, or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a local file with one ``base64 rank`` pair per line."""
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    pairs = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in pairs}
