"""Reference implementations of the plans in plain SQL.

A `<function>.sql` file next to a plan's module computes that function's result with its default
parameters. It uses the DuckDB dialect and favors clarity over scale. The tests compare the two.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements keyed by file stem, inlining `{{name}}` references as subqueries."""
    search_dirs = [Path(__file__).parent, *extra_dirs]
    templates = {
        path.stem: path.read_text("utf-8")
        for root in search_dirs
        for path in root.rglob("*.sql")
    }

    def render(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {name: render(name) for name in sorted(templates)}
