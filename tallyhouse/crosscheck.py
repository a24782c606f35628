"""DuckDB reference SQL for cross-checking query results on a second engine.

Each statement is stored in the ``sql`` folder next to its query and uses the shared CTEs in
``crosscheck.sql``. The statements favour readability over scalability.
"""

from importlib.resources import files


def with_subqueries(query: str) -> str:
    """Prepend the shared CTEs to a query. Expects views named after the warehouse tables."""
    shared_ctes = files(__package__).joinpath("crosscheck.sql").read_text("utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{query})"


def get_statement(package: str, name: str) -> str:
    """Return the complete reference SQL for the named query in ``package``."""
    return with_subqueries((files(package) / "sql" / f"{name}.sql").read_text("utf-8"))


def get_statements(package: str) -> dict[str, str]:
    """Return all reference SQL statements in ``package``, keyed by query name."""
    names = (
        file.name.removesuffix(".sql")
        for file in files(package).joinpath("sql").iterdir()
    )
    return {name: get_statement(package, name) for name in sorted(names)}
