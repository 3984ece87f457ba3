"""The approximate jobs stay within their stated bounds of the exact ones."""

from panelhouse.operators.ranking import GRADE_QUANTILES, approx_quantiles
from panelhouse.plans import intake, scoring


def test_approx_profile_within_five_percent(spark, small_tables):
    exact = intake.profile_sources_job(spark, small_tables).first().asDict()
    approx = intake.approx_profile_sources_job(spark, small_tables).first().asDict()
    for key, value in exact.items():
        if key in ("n_areas", "n_indicators"):
            assert abs(approx[key] - value) <= 0.05 * value
        else:
            assert approx[key] == value


def test_approx_positions_within_one_point(spark, small_tables):
    exact = scoring.indicator_percent_position_job(spark, small_tables)
    approx = scoring.approx_percent_position_job(spark, small_tables)
    assert exact.count() == approx.count()
    e = {(r["indicator_code"], r["value"]): r["q_position"] for r in exact.collect()}
    for r in approx.collect():
        want = e[(r["indicator_code"], r["value"])]
        assert (want is None) == (r["q_position"] is None)
        if want is not None:
            assert abs(want - r["q_position"]) <= 1.0


def test_approximate_quantiles_hold_their_rank_error_at_every_size(spark):
    sizes = (1, 2, 59, 1000, 60_000)
    rows = None
    for n in sizes:
        for ties in (1, 7):
            part = spark.range(n).selectExpr(f"'{n}-{ties}' as g", f"cast(floor(id / {ties}) as double) as value")
            rows = part if rows is None else rows.union(part)
    for r in approx_quantiles(rows, ["g"]).collect():
        n, ties = map(int, r["g"].split("-"))
        for name, p in GRADE_QUANTILES:
            place = p * (n - 1)
            assert place - 0.01 * n - ties <= r[name] * ties <= place + 0.01 * n + ties
