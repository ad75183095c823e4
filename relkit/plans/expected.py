"""DuckDB SQL stating what each query returns, for checking the Spark jobs.

The SQL files beside this module are written for DuckDB over the stored
tables registered as views under their own names. Zoo queries read the zoo
tables through the derivations in ``zoo_tables.sql``, which are prepended as
common table expressions.
"""

from __future__ import annotations

from importlib import resources

_ZOO_PREFIX_FILE = "zoo_tables.sql"


def _sql_files() -> dict[str, str]:
    folder = resources.files("relkit.plans") / "sql"
    return {
        f.name[: -len(".sql")]: f.read_text()
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def with_zoo_tables(sql: str) -> str:
    """Prefix DuckDB SQL with the zoo table derivations as common table expressions."""
    zoo_ctes = _strip_comments(_sql_files()[_ZOO_PREFIX_FILE[: -len(".sql")]]).strip()
    body = _strip_comments(sql).strip().rstrip(";")
    if body.upper().startswith("WITH "):
        return f"WITH {zoo_ctes},\n{body[len('WITH '):]}"
    return f"WITH {zoo_ctes}\n{body}"


def expected_sql() -> dict[str, str]:
    """Query name -> self-contained DuckDB SQL."""
    files = _sql_files()
    files.pop(_ZOO_PREFIX_FILE[: -len(".sql")])
    out = {}
    for name, text in files.items():
        body = _strip_comments(text).strip().rstrip(";")
        out[name] = with_zoo_tables(body) if name.startswith("zoo_") else body
    return out
