"""Tests for the failure risk model, evaluated on held-out close attempts."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from closeout import Tables
from closeout.operators.risk import extract_attempt_features, fit, score
from closeout.plans.reports import score_failure_risk
from closeout.queries.audits import SCORE_FROM, close_failure_risk
from tests.support import NOW, collect_multiset, make_df, query_duckdb, master, values

ATTEMPTS_SQL = "FROM close_audit WHERE action_type LIKE 'CLOSE%' AND status_flag IN ('SUCCESS', 'FAIL')"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_model_outperforms_baseline_on_holdout_attempts(spark, samples, scale):
    data_dir = samples / scale
    scores = close_failure_risk(spark, str(data_dir)).toArrow()
    holdout_sql = f"SELECT audit_id, acct_number, status_flag = 'FAIL' {ATTEMPTS_SQL} AND run_dt >= '{SCORE_FROM}'"
    assert collect_multiset(
        scores, "audit_id", "acct_number", "failed"
    ) == collect_multiset(query_duckdb(data_dir, holdout_sql))

    baseline_sql = f"SELECT avg((status_flag = 'FAIL')::INT) {ATTEMPTS_SQL} AND run_dt < '{SCORE_FROM}'"
    baseline_rate = query_duckdb(data_dir, baseline_sql)[0][0].as_py()
    failed = scores["failed"].to_numpy()
    risk = scores["risk"].to_numpy()
    assert ((risk - failed) ** 2).mean() < 0.97 * ((baseline_rate - failed) ** 2).mean()


def test_scores_are_independent_of_partitioning_and_holdout_labels(
    spark, samples, run, warehouse
):
    audit, accounts = (
        Tables(spark, samples / "sf0.01").read(name)
        for name in ("close_audit", "accounts")
    )
    scores = collect_multiset(
        score_failure_risk(run, audit, accounts, SCORE_FROM).table("risk_scores"),
        "audit_id",
        "risk",
    )
    errors = warehouse.read("risk_errors").first()
    assert errors.model_error < errors.baseline_error

    relabeled_status = expr(
        f"IF(run_dt >= '{SCORE_FROM}' AND status_flag = 'SUCCESS', 'FAIL', status_flag)"
    )
    relabeled_result = score_failure_risk(
        replace(run, id=2),
        audit.withColumn("status_flag", relabeled_status).repartition(7),
        accounts,
        SCORE_FROM,
    )
    assert (
        collect_multiset(relabeled_result.table("risk_scores"), "audit_id", "risk")
        == scores
    )

    holdout_df = audit.filter(f"run_dt >= '{SCORE_FROM}'")
    pretrained_result = score_failure_risk(
        replace(run, id=3),
        holdout_df,
        accounts,
        SCORE_FROM,
        warehouse.read("risk_model"),
    )
    assert (
        collect_multiset(pretrained_result.table("risk_scores"), "audit_id", "risk")
        == scores
    )


@pytest.mark.parametrize(
    ("history", "risk"),
    [([], 0.5), (["FAIL"] * 3, 1), (["SUCCESS"], 0), (["FAIL", "SUCCESS"], 0.5)],
)
def test_small_or_single_class_history_yields_valid_probability(
    spark, run, history, risk
):
    attempts = [(datetime(2023, 12, 1), flag) for flag in history] + [(NOW, "FAIL")]
    audit_rows = [
        {
            "audit_id": audit_id,
            "run_dt": run_dt,
            "action_type": "CLOSE",
            "status_flag": flag,
        }
        for audit_id, (run_dt, flag) in enumerate(attempts)
    ]
    result = score_failure_risk(
        run, make_df(spark, "close_audit", audit_rows), master(spark), SCORE_FROM
    )
    assert values(result.table("risk_scores"), "risk") == [
        pytest.approx(risk, abs=0.01 if history else 0)
    ]


def test_large_history_recovers_extreme_failure_rates_per_category(spark):
    # Sub-accounts make up 1% of attempts and fail 90% of the time; other attempts fail 0.1% of the time.
    audit = spark.range(1_000_000).selectExpr(
        "id AS audit_id",
        "string(NULL) AS acct_number",
        f"TIMESTAMP_NTZ '{NOW}' AS run_dt",
        "'CLOSE' AS action_type",
        "IF(id < 10000, 2, 1) AS acct_type",
        "IF(id < 9000 OR id > 999009, 'FAIL', 'SUCCESS') AS status_flag",
    )
    features = extract_attempt_features(audit, master(spark))
    risks = dict(
        score(features.filter("audit_id IN (0, 10000)"), fit(features))
        .select("audit_id", "risk")
        .collect()
    )
    assert risks == pytest.approx({0: 0.9, 10_000: 0.001}, rel=0.01)
