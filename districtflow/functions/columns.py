"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Year a horizon label stands for: the status quo is dated 2025, other horizons
# are years written as text.
STATUS_QUO = "statusquo"
STATUS_QUO_YEAR = 2025


def horizon_year(horizon: Column) -> Column:
    """2025 for 'statusquo', else the horizon read as an integer (null if not a number)."""
    return F.when(horizon == F.lit(STATUS_QUO), F.lit(STATUS_QUO_YEAR)).otherwise(
        F.when(horizon.rlike(r"^[0-9]+$"), horizon.try_cast("int")))


def year_start(year: Column) -> Column:
    """1 January 00:00 of ``year`` as a zone-less timestamp."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(year, F.lit(1), F.lit(1), zero, zero, zero)


def hour_of_year(year: Column, hour_idx: Column) -> Column:
    """1 January of ``year`` plus ``hour_idx`` hours (always 8760 per year, no leap day shift)."""
    return F.timestamp_add("HOUR", hour_idx, year_start(year))


def hour_floor(ts: Column) -> Column:
    """The full hour of a zone-less timestamp, whatever the session's time zone."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def null_if_any_null_sum(value: Column) -> Column:
    """Sum that is null as soon as one input is null, as element-wise array addition would be."""
    return F.when(F.count_if(value.isNull()) > 0, F.lit(None).cast("double")).otherwise(F.sum(value))


def safe_share(value: Column, total: Column) -> Column:
    """value / total, null when the total is 0 or null."""
    return F.when(total != 0, value / total)


def kelvin(celsius: Column) -> Column:
    return celsius + F.lit(273.15)


def carnot_cop(source_c: Column, sink_c: float, grade: float = 0.4) -> Column:
    """Heat-pump COP as a grade of the Carnot value, temperatures in degrees Celsius.

    ``grade * T_sink / (T_sink - T_source)`` in kelvin, without clipping; null when
    the source temperature is null or equals the sink.
    """
    t_sink = F.lit(sink_c + 273.15)
    t_source = kelvin(source_c)
    return F.when(t_sink != t_source, F.lit(grade) * t_sink / (t_sink - t_source))


def plain_decimal(text: Column) -> Column:
    """A string that is exactly an optionally signed decimal number, as double; null otherwise."""
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), text.try_cast("double"))


def german_catalog_number(text: Column) -> Column:
    """Catalogue number text: every '.' is a thousands mark, ',' the decimal mark.

    '1.234,5' is 1234.5 and '0.5' becomes 5, because every dot is dropped.
    Anything that is not a plain decimal afterwards ('k.A.', '-', 'n/a', 'nan') is null.
    """
    return plain_decimal(F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))


def decimal_comma_number(text: Column) -> Column:
    """Trimmed text with ',' as decimal mark and no thousands mark; a '.', '---', empty or other text is null."""
    return F.when(~F.contains(text, F.lit(".")), plain_decimal(F.replace(F.trim(text), F.lit(","), F.lit("."))))


def either_decimal_mark(text: Column) -> Column:
    """A number written with ',' or '.' as decimal mark."""
    return plain_decimal(F.replace(F.trim(text), F.lit(","), F.lit(".")))
