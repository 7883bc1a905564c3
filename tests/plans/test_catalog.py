import re
from pathlib import Path

from loadwright.plans import all_queries

CATALOG = Path(__file__).parents[2] / "docs" / "queries.md"


def test_catalog_lists_every_query_with_its_docstring_summary():
    rows = re.findall(
        r"^\| `(\w+)` \| (.*) \|$", CATALOG.read_text(encoding="utf-8"), re.MULTILINE
    )
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
    }
    assert summaries.items() <= set(rows)
