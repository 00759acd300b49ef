"""Reference DuckDB SQL that defines each query's expected result. Not designed to scale.

The statements in ``sql/`` document the results and serve as test oracles for the queries. Each
reads the input tables by name and declares the statements it depends on in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the names of all statements, including shared dependencies."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def load_statement(name: str) -> str:
    """Load a statement as runnable SQL, with its transitive dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
