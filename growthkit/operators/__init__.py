"""The analyses: DataFrame-to-DataFrame functions that trigger no Spark action."""

from importlib import resources


def sql_statements() -> dict[str, str]:
    """DuckDB statements of what some analyses return, keyed by analysis name.

    Each ``<name>.sql`` file beside the operator modules reads the input tables
    by their names (accounts, user_sessions, event_log, plan_changes, ...) and
    is used to test the Spark operator of the same name.
    """
    root = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in root.iterdir() if p.name.endswith(".sql")}
