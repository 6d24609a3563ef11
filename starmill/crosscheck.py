"""DuckDB reference queries for cross-checking the jobs on data that fits on one machine.

Each ``sql/<name>.sql`` file next to the code contains one query over the input tables. A
``-- uses: a, b as c`` line includes other files as CTEs, and ``@helper(column)`` expands to one
of the macros below. Surrogate keys are omitted because their values are arbitrary.
"""

from __future__ import annotations

import re
from pathlib import Path

_DECIMAL_SYNTAX = "[-+]?[0-9]+([.][0-9]+)?"
_TIME_SYNTAX = "[1-9][0-9]{3}(-[0-9]{1,2}){2}( [0-9]{1,2}(:[0-9]{1,2}){0,2})?"
_TIME_FORMATS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d %H", "%Y-%m-%d"]


def _if_matches(text: str, pattern: str, value: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *{pattern} *') THEN {value} END"


def _is_blank(text: str) -> str:
    return f"(coalesce(trim({text}, ' '), '') = '')"


def _normalize_text(text: str) -> str:
    accented = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
    plain = "aaaaaaceeeeiiiinooooouuuuyy"
    return f"nullif(translate(rtrim(lower({text}), ' '), '{accented}', '{plain}'), '')"


def _parse_timestamp(text: str) -> str:
    return _if_matches(
        text, _TIME_SYNTAX, f"try_strptime(trim({text}), {_TIME_FORMATS})"
    )


def _parse_integer(text: str) -> str:
    return _if_matches(text, "[-+]?[0-9]+", f"try_cast({text} AS INTEGER)")


def _parse_amount(text: str) -> str:
    return _if_matches(text, _DECIMAL_SYNTAX, f"try_cast({text} AS DECIMAL(12, 2))")


def _parse_measure(text: str) -> str:
    rounded = f"try_cast(try_cast({text} AS DECIMAL(18, 0)) AS INTEGER)"
    return _if_matches(text, _DECIMAL_SYNTAX, rounded)


def _ratio(top: str, bottom: str, places: int = 2) -> str:
    """Build SQL for ``top / bottom`` rounded half away from zero, using integer math on cents."""
    dividend, divisor = (
        f"(({operand})::DECIMAL(30, 2) * 100)::HUGEINT" for operand in (top, bottom)
    )
    magnitude = f"(2 * {10**places} * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    unscaled = f"sign({dividend}) * sign({divisor}) * ({magnitude})"
    return f"(({unscaled})::DECIMAL(30, 0) * {10**-places})::DECIMAL(18, {places})"


_SQL_MACROS = {
    "blank": _is_blank,
    "folded": _normalize_text,
    "time": _parse_timestamp,
    "integer": _parse_integer,
    "amount": _parse_amount,
    "measure": _parse_measure,
    "ratio": _ratio,
    "ratio_to_tenths": lambda top, bottom: _ratio(top, bottom, places=1),
    "growth": lambda value, base: _ratio(f"100 * ({value} - {base})", base),
}
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_query(name: str) -> str:
    """Render the named query as one statement, with dependencies as CTEs and macros expanded."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str | None = None) -> None:
        text = _SQL_FILES[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", text, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(*dependency.split(" as "))
        ctes.setdefault(alias or query_name, text)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{text})" for cte_name, text in ctes.items())
    return re.sub(
        r"@(\w+)\(([^()]*)\)",
        lambda match: _SQL_MACROS[match[1]](*match[2].split(", ")),
        f"WITH {cte_sql}\nSELECT * FROM {name}",
    )
