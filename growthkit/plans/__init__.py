"""Runnable jobs: each takes a session and a data location and returns a DataFrame.

``jobs`` holds the analyses over the stored tables; ``loaders`` the load,
validate and write jobs; ``suites`` the refresh jobs that write many results.
"""

from importlib import resources


def sql_statements() -> dict[str, str]:
    """DuckDB statements of what some jobs in this package return, keyed by job name."""
    root = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in root.iterdir() if p.name.endswith(".sql")}
