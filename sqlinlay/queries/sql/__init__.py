"""DuckDB SQL equivalents of selected queries, over views named after the input tables."""

from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Return the SQL statement for the named query."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
