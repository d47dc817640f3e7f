"""DuckDB reference queries for cross-checking job results against a second engine.

A job's query is stored in ``sql/<job>.sql`` in its package. A ``{{name}}`` placeholder expands
to the shared fragment ``sql/<name>.sql``, which can be in any package.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def get_sql_path(job: Callable) -> Path:
    """Return the path of the job's reference query. The file may not exist."""
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def load_sql(job: Callable) -> str:
    """Load the job's reference query, which expects views named after the warehouse tables."""
    return _expand_sql_template(get_sql_path(job))


def _expand_sql_template(path: Path) -> str:
    def load_fragment(match: re.Match[str]) -> str:
        (fragment_path,) = _PACKAGE_DIR.glob(f"*/sql/{match[1]}.sql")
        return _expand_sql_template(fragment_path)

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, path.read_text(encoding="utf-8"))
