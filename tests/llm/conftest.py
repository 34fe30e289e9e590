from __future__ import annotations

import os

import pytest

from dockmark.llm.vocabulary import TOKENIZER_DIR_ENV_VAR


@pytest.fixture(scope="session")
def vocabularies() -> None:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(f"Set {TOKENIZER_DIR_ENV_VAR} to the folder of rank files")
