"""Tests that models beat their baselines on holdout data, avoid leakage and can be reloaded."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstar import StagedStar, Warehouse
from orderstar.catalog import QUERIES
from orderstar.forecasting import demand, jobs, lateness, segments
from orderstar.forecasting.queries import DELIVERY_HOLDOUT_START, HOLDOUT_QUARTER
from orderstar.forecasting.results import load_model
from orderstar.functions.dates import parse_day
from tests.odd_inputs import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    staged,
    write_inputs,
)

# Prediction name -> (job, training cutoff, maximum ratio of model MSE to baseline MSE).
JOBS = {
    "sales_forecast": (jobs.forecast_sales, HOLDOUT_QUARTER, 0.8),
    "demand_prediction": (jobs.predict_demand, HOLDOUT_QUARTER.start, 0.7),
    "late_delivery_prediction": (jobs.predict_lateness, DELIVERY_HOLDOUT_START, 0.87),
}
# Reference SQL for each prediction table, omitting the predicted value. The baseline comes last.
KNOWN_COLUMNS = {
    "sales_forecast": """
        SELECT market, full_date, (
            SELECT coalesce(sum(sales), 0) FROM lines
            WHERE lines.market = past.market AND order_day = full_date
        ), baseline
        FROM (
            SELECT market, DATE '2017-11-01' + unnest(range(92))::INT AS full_date,
                coalesce(sum(sales), 0)::DOUBLE / 1035 AS baseline
            FROM lines WHERE order_day < '2017-11-01' GROUP BY market
        ) AS past""",
    "demand_prediction": """
        SELECT product_card_id, year_month, coalesce(sum(order_item_quantity), 0), baseline
        FROM (
            SELECT product_card_id, unnest(['2017-11', '2017-12', '2018-01']) AS year_month,
                coalesce(sum(order_item_quantity), 0)::DOUBLE / 34 AS baseline
            FROM lines WHERE order_day < '2017-11-01' GROUP BY product_card_id
        )
        LEFT JOIN lines USING (product_card_id, year_month)
        GROUP BY ALL""",
    "late_delivery_prediction": """
        WITH flagged AS (FROM lines WHERE late_delivery_risk IN (0, 1))
        SELECT order_item_id, late_delivery_risk,
            (SELECT avg(late_delivery_risk) FROM flagged WHERE order_day < '2017-08-01')
        FROM flagged WHERE order_day >= '2017-08-01'""",
}
RECENT = {"order_date": "12/1/2017 9:00", "shipping_date": "12/2/2017 9:00"}
SPARSE_INPUTS = {
    "odd": generate_edge_case_tables(seed=6)["staging_orders"],
    "empty": [],
    "no history": [staged(1, **RECENT)],
    "one late-October line": [
        staged(1, order_date="10/31/2017 9:00"),
        staged(2, **RECENT),
    ],
    "only returns and nulls": [
        staged(1, sales="-5", order_item_quantity=-1),
        staged(
            2, sales=None, order_item_quantity=None, market="Other", product_card_id=2
        ),
        staged(3, **RECENT),
    ],
    "two customers": [staged(1), staged(2, customer_id=2, **RECENT)],
}


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return StagedStar.read(spark, str(data_dir / "sf0.1"))


def run(name, star):
    job, cutoff, _ = JOBS[name]
    with Warehouse.scratch(star.staging.sparkSession).update() as update:
        job(update, star, cutoff)
    return update


@pytest.fixture(scope="module")
def trained(star):
    return {name: run(name, star) for name in JOBS}


def assert_complete(name, snapshot, input_dir):
    """Assert one row per expected key, with the correct actual and baseline and a valid prediction."""
    rows = collect_sorted_rows(snapshot.read(name))
    rows_without_prediction = [(*row[:-2], row[-1]) for row in rows]
    assert_same_rows(
        rows_without_prediction, sorted(fetch_sql_rows(input_dir, KNOWN_COLUMNS[name]))
    )
    upper_bound = 1 if name == "late_delivery_prediction" else math.inf
    assert all(math.isfinite(row[-2]) and 0 <= row[-2] <= upper_bound for row in rows)
    return rows


@pytest.mark.parametrize("name", JOBS)
def test_holdout_error_is_reported_and_beats_baseline(trained, data_dir, name):
    rows = assert_complete(name, trained[name], data_dir / "sf0.1")
    actual, predicted, baseline = np.array([row[-3:] for row in rows], dtype=float).T
    errors = np.mean((predicted - actual) ** 2), np.mean((baseline - actual) ** 2)
    assert errors[0] <= JOBS[name][2] * errors[1]
    reported_metrics = collect_rows(trained[name].read(f"{name}_error"))
    assert_same_rows(reported_metrics, [(len(rows), *errors, errors[0] / errors[1])])


@pytest.mark.parametrize("name", JOBS)
def test_holdout_outcomes_do_not_leak_into_predictions(trained, star, name):
    is_holdout = parse_day("order_date") >= HOLDOUT_QUARTER.start
    if name == "late_delivery_prediction":
        is_holdout = parse_day("order_date") >= DELIVERY_HOLDOUT_START
    outcomes = {
        "sales": -F.col("sales"),
        "order_item_quantity": F.lit(500),
        "late_delivery_risk": (1 - F.col("late_delivery_risk")).cast("tinyint"),
        "days_for_shipping_real": F.lit(99),
        "delivery_status": F.lit("Lost"),
    }
    perturbed_columns = {
        column: F.when(is_holdout, value).otherwise(F.col(column))
        for column, value in outcomes.items()
    }
    retrained = run(name, StagedStar(star.staging.withColumns(perturbed_columns)))
    before, after = (
        [row[-2] for row in collect_sorted_rows(s.read(name))]
        for s in (trained[name], retrained)
    )
    assert after == pytest.approx(before, rel=1e-5, abs=1e-8)


@pytest.mark.parametrize("case", SPARSE_INPUTS)
def test_models_handle_sparse_and_edge_case_inputs(spark, tmp_path, case):
    input_dir = write_inputs(tmp_path, staging_orders=SPARSE_INPUTS[case])
    for name in JOBS:
        assert_complete(name, run(name, StagedStar.read(spark, input_dir)), input_dir)
    clusters = collect_sorted_rows(QUERIES["customer_clusters"](spark, input_dir))
    rfm_sql = """
        SELECT customer_id, DATE '2018-03-01' - max(order_day), count(DISTINCT order_id),
            coalesce(sum(sales), 0)
        FROM lines GROUP BY 1"""
    assert [row[:-1] for row in clusters] == sorted(fetch_sql_rows(input_dir, rfm_sql))
    assert {row[-1] for row in clusters} <= set(range(5))


@pytest.mark.parametrize("name", JOBS)
def test_catalog_query_matches_job_predictions(spark, tmp_path, name):
    input_dir = write_inputs(tmp_path, staging_orders=SPARSE_INPUTS["odd"])
    stored_df = run(name, StagedStar.read(spark, input_dir)).read(name).drop("baseline")
    assert_same_rows(
        collect_sorted_rows(QUERIES[name](spark, input_dir)),
        collect_sorted_rows(stored_df),
    )


def test_saved_demand_model_reproduces_predictions(trained, star):
    snapshot = trained["demand_prediction"]
    history = demand.DemandHistory.before(star, HOLDOUT_QUARTER.start)
    predictions_df = demand.predict_demand(
        load_model(snapshot, "demand_prediction"), history
    )
    assert_same_rows(
        collect_sorted_rows(predictions_df),
        collect_sorted_rows(snapshot.read("demand_prediction")),
    )


def test_saved_lateness_model_scores_null_and_unseen_values(spark, trained):
    model = load_model(trained["late_delivery_prediction"], "late_delivery_prediction")
    lines_df = spark.sql(
        """VALUES ('ground', 4, 'norvalia', 'inland norvalia', DATE '2019-03-05'),
                  ('express', 1, 'norvalia', 'inland norvalia', DATE '2019-03-05'),
                  ('EXPRESS', 1, 'Norvalia', 'Inland Norvalia', DATE '2019-03-05'),
                  ('balloon', NULL, NULL, 'nowhere', NULL)"""
    ).toDF(*lateness.ORDER_TIME_COLUMNS)
    ground, express, case_variant, unseen = [
        row.late_probability
        for row in lateness.score_lateness(model, lines_df).collect()
    ]
    assert 0 < ground < express == case_variant < 1
    assert 0 < unseen < 1


def test_clusters_are_compact_and_saved_model_reproduces_assignments(star, warehouse):
    with warehouse.update() as update:
        jobs.cluster_customers(update, star)
    stored_df = warehouse.read("customer_clusters")
    _, recency, order_counts, spend, cluster_ids = np.array(
        collect_rows(stored_df), dtype=float
    ).T
    features = np.column_stack(
        [recency, np.log1p(order_counts), np.log1p(spend.clip(0))]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(0) for cluster_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert np.mean(distances.argmin(1) == cluster_ids) >= 0.97
    assert ((features - centroids[cluster_ids.astype(int)]) ** 2).sum() <= 0.32 * (
        features**2
    ).sum()

    model = load_model(warehouse.snapshot(), "customer_clusters")
    assignments_df = segments.assign_segments(model, stored_df.drop("cluster_id"))
    assert collect_sorted_rows(assignments_df) == collect_sorted_rows(stored_df)
