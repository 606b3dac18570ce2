"""Shared tokenizer fixture for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from gradelake.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def word_tokenizer() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
