"""Vocabulary file loading. Files are read on the driver and serialized to executors with the tasks."""

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path to ``filename`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, raising ``ValueError`` if it is too large to send to every executor."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()
