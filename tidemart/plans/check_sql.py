"""DuckDB reference queries that the tests use to validate job output.

Each query is in the `sql` directory next to its job and builds on the parsed inputs in `parsed_inputs.sql`.
The queries are written to be easy to verify and run on a single machine; they are not designed to scale.
"""

from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def build_query_with_inputs(query: str) -> str:
    """Combine the parsed-input CTEs and `query` into a complete statement over views named after the input tables."""
    return f"{(_PLANS_DIR / 'parsed_inputs.sql').read_text('utf-8')}SELECT * FROM (\n{query})"


def load_check_queries() -> dict[str, str]:
    """Load all reference queries as complete SQL statements, keyed by job name."""
    return {
        file.stem: build_query_with_inputs(file.read_text("utf-8"))
        for file in sorted(_PLANS_DIR.glob("*/sql/*.sql"))
    }
