"""Names for helper columns beside those of a given table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(table: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until the table has no such column; case does not count."""
    taken = {column.lower() for column in table.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
