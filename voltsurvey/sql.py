"""Helpers for writing reference SQL (DuckDB dialect) next to each query.

Each report module states what its query returns as SQL over the raw tables,
registered as views under the table names.  Tests run that SQL in DuckDB and
compare it with the Spark job.  Shared steps are written once as named
common table expressions and joined into a ``WITH`` clause.
"""

from __future__ import annotations


def with_ctes(*parts: str) -> str:
    """``WITH a AS (...), b AS (...) <final select>``: every part but the
    last is a ``name AS (...)`` fragment; the last is the final query."""
    *ctes, final = parts
    if not ctes:
        return final
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + final.strip()


def clean_text_sql(col: str) -> str:
    return f"CASE WHEN trim({col}) IN ('', 'N/A') THEN NULL ELSE trim({col}) END"


def whole_number_sql(col: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({col} AS DOUBLE)) AS INTEGER)"


def snake_case_sql(col: str) -> str:
    inner = f"regexp_replace(regexp_replace(lower({col}), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')"
    return f"nullif({inner}, '')"
