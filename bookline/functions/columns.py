"""Column expressions shared by the operators.

All of them are built from `pyspark.sql.functions`, so they run in the JVM and
keep whole-stage code generation intact; none depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time layouts: "2026-03-02 08:00:00.000000" and "2026-03-02T08:00:00.000000Z".
_PLAIN_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"


def event_time(col: Column) -> Column:
    """Parse a feed `time` string as a UTC instant; null when it is in neither accepted form.

    Both forms are given an explicit `Z` before the cast, so the result does not
    depend on `spark.sql.session.timeZone`.
    """
    text = F.when(col.rlike(_PLAIN_TIME), F.concat(col, F.lit("Z"))).when(col.rlike(_ISO_TIME), col)
    return text.try_cast("timestamp")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch as a double, with microsecond precision."""
    return F.unix_micros(ts).cast("double") / F.lit(1_000_000.0)


def minute_of(ts: Column) -> Column:
    """Truncate an instant to its UTC minute, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * F.lit(60_000_000))


def is_finite(col: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return (
        col.isNotNull()
        & ~F.isnan(col)
        & (col != F.lit(float("inf")))
        & (col != F.lit(float("-inf")))
    )


def off_grid(value: Column, step: Column, tolerance: float = 1e-6) -> Column:
    """True when value / step is more than `tolerance` away from a whole number."""
    ratio = value / step
    return F.abs(ratio - F.round(ratio)) > F.lit(tolerance)


def event_time_sql(expr: str) -> str:
    """Reference SQL (DuckDB) for `event_time`: the UTC timestamp of a time string, or NULL."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{6}}') "
        f"THEN TRY_CAST({expr} AS TIMESTAMP) "
        f"WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z') "
        f"THEN TRY_CAST(replace(replace({expr}, 'T', ' '), 'Z', '') AS TIMESTAMP) END)"
    )
