"""SQL fragments shared by the DuckDB reference queries."""

# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\s\x0b\x85\p{Z}"


def strip_whitespace_sql(expr: str) -> str:
    """Return a SQL expression that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"
