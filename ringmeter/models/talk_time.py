"""Talk time prediction at the moment an agent answers a call.

Log talk time is modelled as an intercept plus additive effects for the queue, the call type and the agent.
The log scale makes the estimate robust to outliers, such as calls left open for hours. Agent cardinality can
be high, so the model is a table of effects that is joined to calls rather than an in-memory coefficient vector.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, log

from ringmeter.operators.keyed import left_join_null_safe
from ringmeter.schemas import DOUBLE, STRING, schema
from ringmeter.sources.scratch import materialize_checkpoint

IS_CONVERSATION = "status = 'completed' AND talk_seconds > 0"
DEFAULT_TALK_SECONDS = 180

# Factor -> (SQL expression for its level, shrinkage: the call count at which a level's effect is halved).
_FACTORS = {
    "base": ("''", 0),
    "queue": ("queue_id", 3),
    "call_type": ("call_type", 3),
    "agent": ("agent_id", 3),
}
EFFECTS_SCHEMA = schema(factor=STRING, level=STRING, effect=DOUBLE)


def _add_effect(df: DataFrame, model: DataFrame, factor: str) -> DataFrame:
    effects = model.filter(col("factor") == factor).select("level", "effect")
    joined = left_join_null_safe(
        df.withColumn("level", expr(_FACTORS[factor][0])), effects, ["level"]
    )
    fitted = expr("coalesce(fitted + effect, fitted, effect)")
    return joined.withColumn("fitted", fitted).drop("level", "effect")


def fit(calls: DataFrame) -> DataFrame:
    """Fit each factor's effects to the residuals of the preceding factors. Scans ``calls`` once."""
    group_stats = materialize_checkpoint(
        calls.filter(IS_CONVERSATION)
        .groupBy("queue_id", "call_type", "agent_id")
        .agg(count("*").alias("calls"), avg(log("talk_seconds")).alias("mean"))
        .withColumn("fitted", lit(0.0))
    )
    effect_dfs = []
    for factor, (level_expr, shrinkage) in _FACTORS.items():
        effects = group_stats.groupBy(
            lit(factor).alias("factor"), expr(f"{level_expr} AS level")
        ).agg(
            expr(f"sum(calls * (mean - fitted)) / (sum(calls) + {shrinkage}) AS effect")
        )
        effect_dfs.append(materialize_checkpoint(effects))
        group_stats = _add_effect(group_stats, effect_dfs[-1], factor)
    return reduce(DataFrame.union, effect_dfs)


def score(model: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each call's actual and predicted talk time. Unseen queues and agents contribute no effect."""
    initial = calls.withColumn("fitted", lit(None).cast("double"))
    scored = reduce(
        lambda df, factor: _add_effect(df, model, factor), _FACTORS, initial
    )
    prediction_expr = (
        f"coalesce(exp(fitted), {DEFAULT_TALK_SECONDS}) AS predicted_talk_seconds"
    )
    return scored.selectExpr("call_id", "talk_seconds", prediction_expr)
