"""DuckDB reference implementations of the queries, written for clarity rather than scale.

The tests compare each Spark query with the SQL file of the same name. The statements expect the input
tables as views and a UTC time zone, and omit processing-time columns.
"""

import re
from importlib.resources import files


def load_sql_statement(name: str) -> str:
    """Load `<name>.sql`, expanding each `$other` placeholder into a subquery from `other.sql`."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_sql_statement(match[1])})", sql
    )
