"""DuckDB statements that state what the named queries return.

Each ``<name>.sql`` file holds the final part of one query's statement; the
shared staging rules (distinct valid rows, rounded rates, converted
transactions, parsed extract lines) are common table expressions in
``staging_rules.sql``.  :func:`statement` joins the two into one statement
over views named after the input tables.  They serve as independent
specifications in tests: same inputs, a different engine, the same rows.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "staging_rules.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of the queries that have a statement."""
    out = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and entry.name != PRELUDE:
            out.append(entry.name[: -len(".sql")])
    return sorted(out)


def compose(body: str) -> str:
    """Prefix a query body with the shared staging-rule CTEs."""
    prelude = "\n".join(line for line in _read(PRELUDE).splitlines() if not line.startswith("--"))
    body = body.strip()
    joiner = "\n" if body[:6].upper() == "SELECT" else ",\n"
    return "WITH " + prelude.strip() + joiner + body


def statement(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    return compose(_read(f"{name}.sql"))
