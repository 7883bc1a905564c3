import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def data_dir():
    """Return the TEST_TABLES directory if set, else the corpus dataset with the most nulls."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return str(
        root
        / os.environ.get("TEST_TABLES", "odd" if (root / "odd").is_dir() else "sf0.01")
    )
