"""DuckDB statements that state what a job returns, for testing the jobs.

Each statement runs over views named after the input tables (movies, akas,
ratings, profiles, actors) and is kept as a ``.sql`` file beside the module
that implements the job. The statements are written independently of the
Spark plans — brute force where the Spark job prunes — so that comparing the
two tests the pruning.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _files() -> dict[str, Path]:
    found = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        found[path.stem] = path
    return found


def duckdb_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {name: path.read_text() for name, path in _files().items()}


def statement(name: str) -> str:
    return _files()[name].read_text()
