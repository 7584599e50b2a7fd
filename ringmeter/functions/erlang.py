"""Erlang C staffing as a column expression that stays accurate for any offered load."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def required_agents(load: str, target_wait: str, target_level: float) -> Column:
    """Return a struct with the minimum ``agents`` above ``load`` whose service ``level`` reaches ``target_level``.

    ``load`` (in erlangs) and ``target_wait`` (target answer time / average handle time) are SQL expressions.

    The inverse Erlang B probability follows the recurrence inverse(n) = 1 + inverse(n - 1) * n / load, which
    avoids factorials. Starting 10 * sqrt(load) below the load makes the initial value's effect negligible, and
    the solution lies within the same margin above it, so the cost is O(sqrt(load)).
    """
    if not 0 < target_level < 1:
        raise ValueError("the service target must lie strictly between 0 and 1")
    search_margin = f"(10 * sqrt({load}) + 20)"
    inverse_erlang_b = f"(1 + so_far.inverse * n / {load})"
    wait_probability = f"n / ({inverse_erlang_b} * (n - {load}) + {load})"
    service_level = f"if(n > {load}, 1 - {wait_probability} * exp(({load} - n) * ({target_wait})), 0D)"
    return expr(f"""aggregate(
            sequence(greatest(1, int({load} - {search_margin})), int({load} + {search_margin})),
            struct(0 AS agents, 0D AS level, 1D AS inverse),
            (so_far, n) -> if(
                so_far.level >= {target_level!r}D,
                so_far,
                struct(n AS agents, {service_level} AS level, {inverse_erlang_b} AS inverse)
            )
        )""")
