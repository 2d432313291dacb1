"""The analyses, data-quality checks, summaries and the batch report."""

from importlib import resources


def sql_definition(name: str) -> str:
    """The SQL statement, kept beside the plans, that defines the result of query `name`.

    Each statement reads the crash tables as views of the same names and is
    used by the test suite to check the Spark plans against an independent
    SQL engine.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def sql_definition_names() -> list[str]:
    """Names of the queries that have an SQL definition."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
