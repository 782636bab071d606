"""Load the reference SQL statements stored alongside each package's queries.

Each statement defines a query's expected result in DuckDB's dialect and is not optimized for scale.
The tests run both implementations and compare the rows.
"""

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\{\{ (\w+/\w+) \}\}")


def load_sql(name: str) -> str:
    """Load the SQL for ``package/statement``, expanding ``{{ package/statement }}`` includes."""
    package, statement = name.split("/")
    sql = (
        files("tillbook")
        .joinpath(package, "sql", f"{statement}.sql")
        .read_text("utf-8")
    )
    return _INCLUDE.sub(lambda match: load_sql(match.group(1)), sql).strip()
