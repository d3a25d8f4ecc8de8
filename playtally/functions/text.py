"""String helpers for building SQL expressions."""


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
