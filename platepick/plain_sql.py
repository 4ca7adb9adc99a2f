"""Reference implementations of the exact (non-approximate) jobs in plain DuckDB SQL.

Each ``<job>.sql`` file is stored next to its job and favours readability over performance. It references the
tables by name and uses the shared definitions in ``plans/shared_terms.sql``. Tests compare job output against it.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_TERMS_PATH = _PACKAGE_DIR / "plans" / "shared_terms.sql"


def with_shared_terms(query: str) -> str:
    """Prepend the shared SQL definitions to make a query self-contained."""
    return (
        f"{_SHARED_TERMS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
    )


def plain_sql() -> dict[str, str]:
    """Return the self-contained reference queries, keyed by job name."""
    paths = [
        path
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _SHARED_TERMS_PATH
    ]
    return {
        path.stem: with_shared_terms(path.read_text(encoding="utf-8")) for path in paths
    }
