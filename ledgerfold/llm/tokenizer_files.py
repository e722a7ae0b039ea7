"""Locate and read tokenizer files on the driver. Executors do not need access to them."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def get_tokenizer_path(name: str) -> str:
    """Return the path of the named file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_tokenizer_file(path: str) -> bytes:
    """Return the file's contents after checking that it is small enough to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return Path(path).read_bytes()
