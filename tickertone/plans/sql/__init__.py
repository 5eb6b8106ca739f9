"""DuckDB SQL reference implementations of the reports, using the same table names.

The queries favor clarity over efficiency: metrics defined over (bar, post) pairs use an explicit
join to produce those pairs. The tests validate the Spark plans against these queries.
"""

from __future__ import annotations

import re
from pathlib import Path


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def load_statement(name: str) -> str:
    """Read ``<name>.sql`` and expand its subquery placeholders."""
    return expand_subqueries(
        Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
    )
