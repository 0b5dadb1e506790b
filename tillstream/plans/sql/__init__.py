"""DuckDB reference queries for the plans' exact results, over views named after the exported tables.

Each `<plan>.sql` is an independent implementation of the plan with that name, written for
clarity rather than scale. A `{{name}}` placeholder expands to the contents of `fragments/<name>.sql`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def expand_fragments(sql: str) -> str:
    """Recursively expand all fragment placeholders in `sql`."""

    def load_fragment(match: re.Match) -> str:
        return expand_fragments(
            (_SQL_DIR / "fragments" / f"{match[1]}.sql")
            .read_text(encoding="utf-8")
            .strip()
        )

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql)


def load_statements() -> dict[str, str]:
    """Return the expanded SQL statements keyed by plan name."""
    return {
        path.stem: expand_fragments(path.read_text(encoding="utf-8"))
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }
