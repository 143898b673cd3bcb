"""Reference SQL statements that define the expected result of each query.

The ``sql`` folder of each package holds one DuckDB statement per query. They are written for clarity,
not for scale, and the tests compare every query with its statement. A header line such as
``-- uses: timed_events`` declares dependencies on other statements, which are inlined as CTEs.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query, with its dependencies inlined as CTEs."""
    text = statement_files()[name].read_text(encoding="utf-8")
    header, _, body = text.partition("\n")
    if not header.startswith(_USES_PREFIX):
        return text
    dependencies = [
        part.strip() for part in header.removeprefix(_USES_PREFIX).split(",")
    ]
    ctes = ",\n".join(
        f"{table} AS (\n{load_statement(table)})" for table in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
