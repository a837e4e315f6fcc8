"""Reference DuckDB SQL queries for the jobs, using their default options.

The queries favor clarity over speed and share no code with the Spark jobs, which are tested
against them. A leading `-- uses: a, b` line declares a query's dependencies on other queries.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def list_sql_jobs() -> list[str]:
    """List the jobs that have a reference query for their exact result."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def build_sql(name: str) -> str:
    """Build a self-contained query for a job or shared part, with its dependencies as CTEs."""
    parts: dict[str, str] = {}
    _collect_sql_parts(name, parts)
    ctes = ",\n".join(f"{cte_name} AS (\n{query})" for cte_name, query in parts.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_sql_parts(name: str, parts: dict[str, str]) -> None:
    sql_file = files(__name__) / f"{name}.sql"
    if not sql_file.is_file():
        sql_file = files(__name__) / "parts" / f"{name}.sql"
    query = sql_file.read_text(encoding="utf-8")
    if query.startswith(_USES_DIRECTIVE):
        for dependency in (
            query.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
        ):
            _collect_sql_parts(dependency.strip(), parts)
    parts.setdefault(name, query)
