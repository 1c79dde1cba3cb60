"""Where the delivered test tables lie."""

from __future__ import annotations

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(scale: str) -> str:
    """Folder of one scale of the delivered tables (e.g. ``sf0.01``) or of the ``odd`` copy."""
    return os.path.join(DATA_DIR, scale)
