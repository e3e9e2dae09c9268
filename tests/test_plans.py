"""Physical plans keep the shapes the jobs rely on at scale."""

from tabstat.plans import payments, prospects


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_payments_limits_before_shuffle(spark, data_dir):
    df = payments.current(spark, f"{data_dir}/sf0.001").select("transaction_id", "product_cd")
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "ReadSchema: struct<transaction_id:bigint,received_at:timestamp_ntz,product_cd:string>" in plan


def test_grouped_reports_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (
        payments.fraud_rate_by_product(spark, root),
        payments.email_domain_share(spark, root),
        payments.late_arrivals_by_day(spark, root),
        prospects.prospect_describe(spark, root),
    ):
        assert "EvalPython" not in _plan(df)


def test_share_of_total_uses_a_scalar_subquery(spark, data_dir):
    plan = _plan(payments.transaction_v338_share(spark, f"{data_dir}/sf0.001"))
    assert "Subquery" in plan and "Window" not in plan
