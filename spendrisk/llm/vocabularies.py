"""Load vocabulary files for public tokenizers. They are read once and shipped to executors with the tasks."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str | None, default_filename: str) -> str:
    """Read the file at `path`, or `default_filename` in `$TOKENIZER_DIR` if no path is given."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of {default_filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_filename)
    ).read_text(encoding="utf-8")
