"""DuckDB SQL stating what several queries return.

Each ``<name>.sql`` file computes the result of the query of that name over
the input tables registered as views (``trips_2010``, ``trips_2014``,
``trips_2019``, ``zones``, ``feed_lines``), by a different method than the
Spark job: brute force where the job uses an index, one plain statement
where the job uses staged aggregation.  Fragments named ``{fragment}`` are
shared definitions spliced in before use.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _fragment(name: str) -> str:
    text = (_HERE / "fragments" / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def load(name: str) -> str:
    """The SQL of query ``name`` with its shared fragments spliced in."""
    return splice((_HERE / f"{name}.sql").read_text())


def splice(sql: str) -> str:
    """``sql`` with every ``{fragment}`` replaced by its definition."""
    frags = {p.stem: _fragment(p.stem) for p in (_HERE / "fragments").glob("*.sql")}
    before = None
    while before != sql:
        before = sql
        for frag, text in frags.items():
            sql = sql.replace("{" + frag + "}", text)
    return sql


def oracle_queries() -> dict[str, str]:
    """Every query name with DuckDB SQL, mapped to that SQL."""
    return {p.stem: load(p.stem) for p in sorted(_HERE.glob("*.sql"))}
