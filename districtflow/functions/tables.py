"""Small fixed parameter tables built from literals.

Lookup tables such as sector lists or catalogue sizes are parameters of fixed,
known size. They are written as an inline ``VALUES`` table, which Spark plans
as a local relation inside the JVM (no Python worker deserializes them) and
which is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def _fields(ddl: str) -> list[tuple[str, str]]:
    out = []
    for part in ddl.split(","):
        name, dtype = part.strip().split(None, 1)
        out.append((name, dtype.strip()))
    return out


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(float(value)) if isinstance(value, float) else str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def parameter_table(spark: SparkSession, rows, ddl: str) -> DataFrame:
    """A DataFrame of the given rows with schema ``ddl`` ('name type, ...')."""
    fields = _fields(ddl)
    cols = [f"c{i}" for i in range(len(fields))]
    values = ", ".join("(" + ", ".join(_literal(v) for v in row) + ")" for row in rows)
    select = ", ".join(f"CAST({c} AS {dtype}) AS `{name}`" for c, (name, dtype) in zip(cols, fields))
    return spark.sql(f"SELECT {select} FROM VALUES {values} AS t({', '.join(cols)})")


def literal_rows(rows, ddl: str) -> Column:
    """A generator column yielding the given fixed rows for every input row: ``df.select("*", literal_rows(..))``.

    Multiplies each row by a short, fixed list (years, orientations, topologies)
    inside the same task, with no join and no shuffle.
    """
    fields = _fields(ddl)
    structs = [F.struct(*[F.lit(v).cast(dtype).alias(name) for v, (name, dtype) in zip(row, fields)])
               for row in rows]
    return F.inline(F.array(*structs))


def hour_axis(hours: int = 8760, name: str = "hour_idx") -> Column:
    """A generator column yielding hour indexes 0..hours-1 for every input row."""
    return F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias(name)
