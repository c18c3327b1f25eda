"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

These statements favor clear correctness over performance: they sort entire series and join
entire tables. ``_inputs.sql`` defines the cleaned inputs that they share.
"""

from importlib.resources import files


def statement_names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name[:-4] for name in filenames if name.endswith(".sql") and name[0] != "_"
    )


def statement(name: str) -> str:
    """Load a query's reference SQL, ready to run against views named after the input tables."""
    return prepend_shared_inputs(files(__name__).joinpath(f"{name}.sql").read_text())


def prepend_shared_inputs(query: str) -> str:
    """Prepend the shared input definitions to ``query``."""
    inputs_sql = files(__name__).joinpath("_inputs.sql").read_text()
    return f"{inputs_sql}SELECT * FROM (\n{query})"
