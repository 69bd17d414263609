"""Reference implementations of each query in plain SQL for DuckDB.

The statements live in each package's ``sql`` folder and read the input tables by name. They favor
clarity over performance, and the tests compare every query with its reference statement. Shared
CTEs are in the ``_definitions.sql`` files.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each query name."""
    files = sorted(_PACKAGE_DIR.glob("*/sql/[!_]*.sql"))
    return {file.stem: with_shared_ctes(file.read_text("utf-8")) for file in files}


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``lines`` and ``products``, to a query."""
    for file in sorted(_PACKAGE_DIR.glob("*/sql/_definitions.sql")):
        query = f"{file.read_text('utf-8')}SELECT * FROM (\n{query}\n)"
    return query
