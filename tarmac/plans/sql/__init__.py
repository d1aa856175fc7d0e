"""DuckDB SQL that states what a query returns, one file per query.

The statements read the raw tables as views named after them and serve as
an independent check of the Spark jobs on small deliveries.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Query names that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL statement of one query. ``{{other}}`` stands for the statement
    of query ``other``, as a subquery."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for other in names():
        marker = "{{" + other + "}}"
        if marker in text:
            text = text.replace(marker, "(" + statement(other) + ")")
    return text


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
