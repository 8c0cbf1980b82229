"""Expected-result statements of the jobs, written as DuckDB SQL.

Each ``<job>.sql`` file beside this module states the result of the job of
the same name over the tables registered as views under their own names
(``purchase_events``, ``geo_block_lines`` ...). They use plain range joins
and window functions, independent of the bucketed joins the jobs use, and
serve as the tests' second opinion.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """Job name to DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
