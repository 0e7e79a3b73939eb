"""Reference queries in DuckDB SQL for independently validating job output.

Each package stores its queries in a ``sql`` directory. They may use the views in ``shared_views.sql``.
"""

from importlib.resources import files


def load_statement(package: str, name: str) -> str:
    """Load a package's query ``name`` as a self-contained statement over the tables in ``ovenbook.schemas``."""
    views = files("ovenbook").joinpath("shared_views.sql").read_text(encoding="utf-8")
    query = files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{query})"
