"""Check that QUERIES.md stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from tillbook.cli import discover_queries


def test_every_query_is_listed_with_its_module():
    markdown = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    listed = {
        name: f"tillbook.{module}"
        for name, module in re.findall(r"^\| `(\w+)` \| `([\w.]+)`", markdown, re.M)
    }
    assert listed == {
        name: query.__module__ for name, query in discover_queries().items()
    }
