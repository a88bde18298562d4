"""Loading of public tokenizer vocabulary files. The files are needed only on the driver, not on executors."""

import os
from pathlib import Path


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read the file at ``path``, or ``default_name`` in the TOKENIZER_DIR directory if ``path`` is None."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give the path of {default_name}, or name its folder in TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    return Path(path).read_text("utf-8")
