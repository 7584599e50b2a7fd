"""Tests that estimates, samples and models meet their documented accuracy bounds."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, unix_date

from ringmeter.functions.erlang import required_agents
from ringmeter.models import abandonment, agent_styles, forecast, rating, talk_time
from ringmeter.plans import experience, workforce
from ringmeter.queries.catalogue import QUERIES
from ringmeter.sources.inputs import Inputs
from tests.compare import assert_same_rows, records, run_sql, collect_tuples
from tests.rows import at, call, make_df

BEFORE_CUTOFF_FILTER = (
    "started_at < (SELECT max(created_at) - INTERVAL 48 HOURS FROM calls)"
)


@pytest.fixture
def result(spark, sample_dir):
    return lambda name: QUERIES[name](spark, sample_dir).toArrow().to_pandas()


@pytest.fixture
def fact(sample_dir):
    return lambda sql: run_sql(sql, sample_dir)[0][0].as_py()


def test_distinct_caller_estimates_are_within_five_percent(spark):
    days = [0, 1, 6, 7, 20]
    day_phone_pairs = [
        (day, phone) for day in days for phone in range(1000 * day, 1000 * day + 20_000)
    ]
    calls_df = (
        spark.range(20_000)
        .selectExpr("id", f"explode(array{tuple(days)}) AS day")
        .selectExpr(
            "timestamp_seconds(day * 86400) AS ended_at",
            "if((id + 1000 * day) % 500 = 0, 'small', 'large') AS queue_id",
            "string(id + 1000 * day) AS customer_phone",
        )
    )
    estimates = records(
        experience.distinct_callers(calls_df.union(calls_df)).withColumn(
            "day", unix_date("day")
        )
    )
    assert len(estimates) == 3 * len(days)
    for row in estimates:
        queue_calls = [
            (day, phone)
            for day, phone in day_phone_pairs
            if row["queue_id"] in (None, "large" if phone % 500 else "small")
        ]
        for column, lookback_days in (("day_callers", 0), ("week_callers", 6)):
            exact = len(
                {
                    phone
                    for day, phone in queue_calls
                    if row["day"] - lookback_days <= day <= row["day"]
                }
            )
            assert row[column] == pytest.approx(exact, rel=0.05, abs=2)
        assert row["calls_count"] == 2 * sum(
            day == row["day"] for day, _ in queue_calls
        )


def test_frequent_callers_have_full_recall_and_bounded_count_error(spark, sample_dir):
    counts = Counter(
        filter(
            None,
            run_sql("SELECT customer_phone FROM call_events", sample_dir)[
                0
            ].to_pylist(),
        )
    )
    total = counts.total()
    estimates = collect_tuples(QUERIES["approx_frequent_callers"](spark, sample_dir))
    assert {phone for phone, _, _ in estimates} >= {
        phone for phone in counts if counts[phone] >= total / 1000
    }
    for phone, estimate, reported_total in estimates:
        assert reported_total == total
        assert abs(estimate - counts[phone]) <= total / 2000 <= counts[phone]


def test_review_sample_is_unbiased_weighted_and_deterministic(spark, sample_dir):
    eligible_sql = """
        SELECT call_id, agent_id, ended_at::DATE AS day, count(*) OVER own AS population,
            row_number() OVER (own ORDER BY ended_at, call_id) AS place
        FROM calls WHERE agent_id IS NOT NULL AND status IN ('completed', 'transferred')
        WINDOW own AS (PARTITION BY agent_id, ended_at::DATE)"""
    eligible = {
        row["call_id"]: row for row in records(run_sql(eligible_sql, sample_dir))
    }
    sample = QUERIES["quality_review_sample"](spark, sample_dir).toArrow()
    sampled_rows = records(sample)

    expected_sizes = {
        (row["agent_id"], row["day"]): min(row["population"], 2)
        for row in eligible.values()
    }
    assert (
        Counter((row["agent_id"], row["day"]) for row in sampled_rows) == expected_sizes
    )
    assert len({row["call_id"] for row in sampled_rows}) == len(sampled_rows)
    assert all(
        row[name] == eligible[row["call_id"]][name]
        for row in sampled_rows
        for name in ("agent_id", "day", "population")
    )
    assert sum(row["weight"] for row in sampled_rows) == pytest.approx(len(eligible))
    mean_relative_rank = np.mean(
        [
            (eligible[row["call_id"]]["place"] - 0.5) / row["population"]
            for row in sampled_rows
        ]
    )
    assert abs(mean_relative_rank - 0.5) <= 1.5 / math.sqrt(len(sampled_rows))
    assert_same_rows(
        workforce.review_sample(Inputs(spark, sample_dir).read("calls").repartition(5)),
        sample,
    )


@pytest.mark.parametrize("patience", [0.0, 0.1, 5.0])
def test_erlang_staffing_matches_full_recurrence_across_loads(spark, patience):
    loads_df = spark.range(1).select(
        explode(lit([0.001, 0.9, 1.0, 7.0, 150.5, 5000.0, 400_000.25])).alias("load")
    )
    staffing_df = loads_df.withColumn(
        "staff", required_agents("load", str(patience), 0.8)
    )
    for load, agents, level in collect_tuples(
        staffing_df, "load", "staff.agents", "staff.level"
    ):
        n_agents = 0
        blocking_prob = 1.0
        service_level = 0.0
        while service_level < 0.8:
            n_agents += 1
            blocking_prob = load * blocking_prob / (n_agents + load * blocking_prob)
            if n_agents > load:
                wait_prob = (
                    n_agents * blocking_prob / (n_agents - load * (1 - blocking_prob))
                )
                service_level = 1 - wait_prob * math.exp((load - n_agents) * patience)
        assert (agents, level) == (n_agents, pytest.approx(service_level, rel=1e-9))


def test_abandonment_risk_ranks_held_out_calls(result, fact):
    scored = result("abandonment_risk_model")
    assert len(scored) == fact(
        f"SELECT count(*) FROM calls WHERE call_type = 'inbound' AND NOT {BEFORE_CUTOFF_FILTER}"
    )
    assert scored.risk.between(0, 1).all()
    n_abandoned = scored.abandoned.sum()
    area_under_curve = (
        scored.risk.rank()[scored.abandoned].mean() - (n_abandoned + 1) / 2
    ) / (len(scored) - n_abandoned)
    assert area_under_curve >= 0.62
    assert abs(scored.risk.mean() - scored.abandoned.mean()) <= 0.06


def test_abandonment_risk_has_no_target_leakage(spark, awkward_tables):
    history_df = make_df(spark, "calls", awkward_tables["calls"])
    model = abandonment.fit(history_df)

    def score_risk(status):
        edge_case_df = make_df(
            spark,
            "calls",
            [
                call(
                    "new",
                    queue_id="unseen",
                    started_at=at(10),
                    ended_at=at(5),
                    status=status,
                )
            ],
        )
        return collect_tuples(
            abandonment.score(model, edge_case_df, history_df.union(edge_case_df)),
            "risk",
        )[0][0]

    assert 0 < score_risk("completed") == score_risk("abandoned") < 1


def test_predicted_ratings_beat_mean_baseline(result, fact):
    scored = result("customer_rating_model")
    assert len(scored) == fact(
        f"SELECT count(*) FROM calls WHERE status = 'completed' AND NOT {BEFORE_CUTOFF_FILTER}"
    )
    assert scored.predicted_rating.between(1, 5).all()
    mean = fact(
        f"SELECT avg(customer_rating) FROM calls WHERE status = 'completed' AND {BEFORE_CUTOFF_FILTER}"
    )
    errors = [
        math.sqrt(((scored.customer_rating - prediction) ** 2).mean())
        for prediction in (scored.predicted_rating, mean)
    ]
    assert errors[0] <= 0.85 * errors[1]


def test_predicted_talk_times_beat_median_baseline(result, fact):
    scored = result("talk_time_model")
    assert len(scored) == fact(
        f"SELECT count(*) FROM calls WHERE {talk_time.IS_CONVERSATION} AND NOT {BEFORE_CUTOFF_FILTER}"
    )
    assert scored.predicted_talk_seconds.between(1, 10**5).all()
    median = fact(
        f"SELECT median(talk_seconds) FROM calls WHERE {talk_time.IS_CONVERSATION} AND {BEFORE_CUTOFF_FILTER}"
    )
    errors = [
        (scored.talk_seconds - prediction).abs().mean()
        for prediction in (scored.predicted_talk_seconds, median)
    ]
    assert errors[0] <= 0.9 * errors[1]


@pytest.mark.parametrize(
    "history", [[], [call("a", customer_rating=5)]], ids=["no calls", "one call"]
)
def test_models_trained_on_minimal_history_score_edge_case_calls(spark, history):
    history_df = make_df(spark, "calls", history)
    edge_case_df = make_df(
        spark, "calls", [call("b", agent_id=None, queue_id="unseen", wait_seconds=-5)]
    )
    assert (
        0
        < records(
            abandonment.score(abandonment.fit(history_df), edge_case_df, history_df)
        )[0]["risk"]
        < 1
    )
    assert (
        1
        <= records(rating.score(rating.fit(history_df), edge_case_df))[0][
            "predicted_rating"
        ]
        <= 5
    )
    assert (
        50
        < records(talk_time.score(talk_time.fit(history_df), edge_case_df))[0][
            "predicted_talk_seconds"
        ]
        < 200
    )


def test_forecast_beats_constant_rate_baseline(result, sample_dir):
    hourly_forecast = result("call_volume_forecast")
    midnight = f"TIMESTAMPTZ '{hourly_forecast.hour_start.min()}'"
    baseline_sql = f"""
        WITH inbound AS (SELECT *, started_at < {midnight} AS is_past FROM calls
                         WHERE call_type = 'inbound' AND started_at < {midnight} + INTERVAL 24 HOURS)
        SELECT queue_id, count(*) FILTER (NOT is_past) AS came, count(*) FILTER (is_past) / 24
            / (SELECT count(DISTINCT started_at::DATE) FROM inbound WHERE is_past) AS flat
        FROM inbound GROUP BY 1 HAVING flat > 0"""
    queue_stats = run_sql(baseline_sql, sample_dir).to_pandas().set_index("queue_id")
    assert (
        len(hourly_forecast) == 24 * len(queue_stats)
        and (hourly_forecast.forecast_calls >= 0).all()
    )
    assert (
        hourly_forecast.groupby("queue_id").actual_calls.sum().to_dict()
        == queue_stats.came.to_dict()
    )
    errors = [
        (hourly_forecast.actual_calls - prediction).abs().sum()
        for prediction in (
            hourly_forecast.forecast_calls,
            hourly_forecast.queue_id.map(queue_stats.flat),
        )
    ]
    assert errors[0] <= 0.92 * errors[1]


def test_forecast_has_no_leakage_from_target_day(spark, awkward_tables):
    calls_df = make_df(spark, "calls", awkward_tables["calls"])
    midnight = at() + timedelta(hours=12)
    history_only_forecast_df = forecast.forecast_day_ahead(
        calls_df.where(col("started_at") < midnight), midnight
    )
    assert_same_rows(
        forecast.forecast_day_ahead(calls_df, midnight).drop("actual_calls"),
        history_only_forecast_df.drop("actual_calls"),
    )


def test_agent_style_clusters_are_compact(result):
    agents = result("agent_profile_clusters")
    features = agents[["avg_talk_seconds", "avg_hold_seconds", "avg_sentiment"]]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(agents.cluster).mean()
    distances = ((z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3] and agents.calls_count.min() >= 10
    assert (
        distances[np.arange(len(agents)), agents.cluster].sum()
        <= 0.5 * (z_scores**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == agents.cluster).mean() >= 0.95


@pytest.mark.parametrize("calls", [9, 10])
def test_clustering_handles_zero_or_one_eligible_agent(spark, calls):
    clusters_df = agent_styles.cluster_agents(
        make_df(spark, "calls", [call(str(i)) for i in range(calls)])
    )
    assert collect_tuples(clusters_df) == [("ann", 10, 80, 0, 0, 0)][: calls - 9]
