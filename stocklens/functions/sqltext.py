"""Building blocks for the DuckDB statements that state what a job returns.

Each operator module keeps, beside its code, a SQL constant over the raw
tables (registered as views under their own names). The statements use the
same exact rounding rules as the DataFrame code so that tests can compare
the two results value for value.
"""

from __future__ import annotations

from stocklens.sources.tables import DECLARED_TYPES

_DUCK = {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "date": "DATE"}

# Short names of the typed tables inside the statements.
TYPED_NAMES = {
    "categories": "c",
    "suppliers": "su",
    "warehouses": "w",
    "products": "p",
    "purchase_orders": "po",
    "sales_orders": "so",
    "supplier_invoices": "si",
}


def typed_cte(*tables: str) -> str:
    """A ``WITH`` clause defining the typed version of each table."""
    parts = []
    for t in tables:
        cols = []
        for name, typ in DECLARED_TYPES[t]:
            if typ == "timestamp":
                cols.append(name)
            else:
                cols.append(f"TRY_CAST({name} AS {_DUCK.get(typ, typ.upper())}) AS {name}")
        parts.append(f"{TYPED_NAMES[t]} AS (SELECT {', '.join(cols)} FROM {t})")
    return "WITH " + ",\n".join(parts)


def ratio(n: str, d: str, places: int, out: str, num_scale: int = 0) -> str:
    """round(n / d, places) half away from zero, exactly, as ``out``."""
    nm = 10 ** max(0, places - num_scale)
    dm = 10 ** max(0, num_scale - places)
    nn = f"(({n})::HUGEINT * {nm})"
    dd = f"(({d})::HUGEINT * {dm})"
    q = f"((2 * abs({nn}) + abs({dd})) // (2 * abs({dd})))"
    signed = f"(CASE WHEN ({nn} < 0) <> ({dd} < 0) THEN -{q} ELSE {q} END)"
    value = f"({signed}::DOUBLE / {10 ** places})"
    return f"CAST(CASE WHEN {dd} <> 0 THEN {value} END AS {out})"


def stddev(n: str, s: str, ss: str) -> str:
    """Sample deviation from count, sum and sum of squares; null below two."""
    return (
        f"(CASE WHEN {n} >= 2 THEN sqrt(greatest(({n}::HUGEINT * {ss}::HUGEINT - {s}::HUGEINT * {s}::HUGEINT)::DOUBLE"
        f" / ({n}::HUGEINT * ({n} - 1))::DOUBLE, 0)) END)"
    )


def cents(col: str, scale: int = 2) -> str:
    return f"(({col}) * {10 ** scale})::HUGEINT"
