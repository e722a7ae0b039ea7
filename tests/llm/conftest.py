import os

import pytest

from ledgerfold.llm import blocks
from ledgerfold.llm.tokenizer_files import TOKENIZER_DIR_ENV_VAR


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Reduce the block size so that a small corpus spans many blocks."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4000)


@pytest.fixture(scope="session")
def tokenizer_files():
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(
            f"{TOKENIZER_DIR_ENV_VAR} does not name the folder of the tokenizer files"
        )
