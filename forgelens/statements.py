"""Load SQL statements from a package's ``sql`` directory."""

from importlib import resources

# CTEs that a statement may use besides the tables: CTE name -> (SQL definition name, source table).
_CHECKED_RELATIONS = {
    "checked_archive_lines": ("checked_lines", "archive_lines"),
    "checked_refetched_lines": ("checked_lines", "refetched_lines"),
    "checked_fetched_events": ("checked_events", "fetched_events"),
}


def sql_text(package: str, name: str) -> str:
    """Read the statement in the package's ``sql/<name>.sql`` file."""
    return (
        resources.files(package)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def statement_names(package: str) -> list[str]:
    """Return the sorted names of all SQL statements in the package."""
    sql_dir = resources.files(package).joinpath("sql")
    files = sql_dir.iterdir() if sql_dir.is_dir() else []
    return sorted(file.name.removesuffix(".sql") for file in files)


def standalone_sql(package: str, name: str) -> str:
    """Build a DuckDB statement that depends only on the tables in a data directory."""
    statement = sql_text(package, name)
    ctes = [
        f"{cte_name} AS (WITH source AS (FROM {table}) "
        f"FROM (\n{sql_text('forgelens.operators', definition_name)}))"
        for cte_name, (definition_name, table) in _CHECKED_RELATIONS.items()
        if cte_name in statement
    ]
    return f"WITH {', '.join(ctes)} FROM (\n{statement})" if ctes else statement
