"""DuckDB SQL equivalents of the purely relational jobs, used to cross-check their results."""

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return SQL statements by job name. Input tables must be registered under their own names."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file.read_text() for file in sql_files}
