"""Display helpers for metrics: quality bands, rounding, labels and formatting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    lit,
    try_element_at,
    when,
)

# Quality band thresholds, in percent and in seconds. A value equal to a threshold gets the better band.
SLA_GOOD, SLA_FAIR = 80, 60
ABANDONMENT_GOOD, ABANDONMENT_FAIR = 5, 10
GOOD_WAIT_SECONDS = 20

MISSING_TEXT = "\N{EM DASH}"
STATUS_LABELS = {
    "completed": "Completed",
    "abandoned": "Abandoned",
    "transferred": "Transferred",
    "voicemail": "Voicemail",
}


def sla_band(column: str) -> Column:
    """Classify a service level percentage as 'good', 'fair' or 'poor'."""
    level = col(column)
    return (
        when(level >= SLA_GOOD, "good")
        .when(level >= SLA_FAIR, "fair")
        .otherwise("poor")
    )


def abandonment_band(column: str) -> Column:
    """Classify an abandonment percentage as 'good', 'fair' or 'poor'."""
    rate = col(column)
    return (
        when(rate <= ABANDONMENT_GOOD, "good")
        .when(rate <= ABANDONMENT_FAIR, "fair")
        .otherwise("poor")
    )


def wait_band(column: str) -> Column:
    """Classify an average wait in seconds as 'good' or 'fair'."""
    return when(col(column) > GOOD_WAIT_SECONDS, "fair").otherwise("good")


def map_to_label(column: str, labels: Mapping[str, str]) -> Column:
    """Map each value to its label, falling back to the original value."""
    label_map = create_map(*[lit(item) for pair in labels.items() for item in pair])
    return (
        coalesce(try_element_at(label_map, column), column) if labels else col(column)
    )


def round_half_up(column: str, decimals: int) -> Column:
    """Round a double to a decimal, with ties toward positive infinity (-2.5 becomes -2)."""
    half = f"0.{'0' * decimals}5"
    return expr(f"floor(try_cast({column} AS decimal(36, 18)) + {half}, {decimals})")


def _format_decimal(column: str, decimals: int) -> Column:
    """Format a double from its exact value, rounding ties away from zero and preserving a negative sign."""
    abs_value = F.abs(column)
    # format_number uses the exact value but rounds half to even. Only these multiples are exact ties.
    is_tie = abs_value * 2 ** (decimals + 1) % 2 == 1
    adjusted = when(is_tie, F.round(abs_value, decimals)).otherwise(abs_value)
    digits = call_function("format_number", adjusted, lit("0." + "0" * decimals))
    return concat(when(col(column) < 0, "-").otherwise(""), digits)


def format_metric(name_column: str, value_column: str) -> Column:
    """Format a metric value, choosing the precision and unit from the metric name."""
    name = col(name_column)

    def format_value(decimals: int, unit: str = "") -> Column:
        integer_str = round_half_up(value_column, 0).cast("string")
        return concat(
            _format_decimal(value_column, decimals) if decimals else integer_str,
            lit(unit),
        )

    formatted = (
        when(name.rlike("percent|rate"), format_value(1, "%"))
        .when(name == "avg_sentiment", format_value(2))
        .when(name == "avg_customer_rating", format_value(1, " of 5"))
        .when(name.rlike("seconds|time"), format_value(0, " s"))
        .otherwise(format_value(0))
    )
    return coalesce(formatted, lit(MISSING_TEXT))
