"""Property tests of the series breakout against a brute-force version on random small inputs."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricframe.operators.measures import count_distinct
from metricframe.operators.series import breakout_top_n

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.sampled_from(["u1", "u2", "u3", None]),
                          st.integers(min_value=0, max_value=50)), min_size=1, max_size=40)


def brute_force(rows, n):
    score = defaultdict(int)
    for k, _, v in rows:
        score[k] += v
    order = sorted(score, key=lambda k: (-score[k], k is None, k or ""))
    kept = set(order[:n])
    out = defaultdict(lambda: [0, set()])
    for k, u, v in rows:
        key = (k, False) if k in kept else ("Other", True)
        out[key][0] += v
        if u is not None:
            out[key][1].add(u)
    return {key: (total, len(users)) for key, (total, users) in out.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, n=st.integers(min_value=1, max_value=4))
def test_top_n_with_other_matches_brute_force(spark, rows, n):
    df = spark.createDataFrame(rows, "k string, u string, v long")
    got = breakout_top_n(df, "k", F.sum("v"), n).groupBy("series", "is_other").agg(
        F.sum("v").alias("v"), count_distinct("u").alias("users")).collect()
    assert {(r["series"], r["is_other"]): (r["v"], r["users"]) for r in got} == brute_force(rows, n)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False, allow_infinity=False),
                       min_size=1, max_size=30),
       width=st.sampled_from(["0.1", "0.25", "2.5", "5", "7.5"]))
def test_bins_match_exact_decimal_arithmetic(spark, values, width):
    import decimal

    from metricframe.functions import numeric_bin

    w = decimal.Decimal(width)
    df = spark.createDataFrame([(float(v),) for v in values], "p double")
    got = [r[0] for r in df.select(numeric_bin("p", width)).collect()]
    want = [((decimal.Decimal(repr(float(v))) / w).to_integral_value(rounding=decimal.ROUND_FLOOR) * w)
            .quantize(decimal.Decimal("0.001")) for v in values]
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=st.lists(st.tuples(st.decimals(min_value=-124, max_value=-66, places=4),
                                 st.decimals(min_value=25, max_value=49, places=4)), min_size=1, max_size=30))
def test_grid_cells_match_exact_decimal_arithmetic(spark, points):
    import decimal

    from metricframe.operators.joins import grid_cell

    df = spark.createDataFrame([(float(x), float(y)) for x, y in points], "long double, lat double")
    row, col = grid_cell("long", "lat", x0=-125.0, y0=50.0, dx=0.01, dy=0.01)
    got = [(r[0], r[1]) for r in df.select(row, col).collect()]
    step = decimal.Decimal("0.01")
    want = [(int(((50 - decimal.Decimal(repr(float(y)))) / step).to_integral_value(rounding=decimal.ROUND_FLOOR)),
             int(((decimal.Decimal(repr(float(x))) + 125) / step).to_integral_value(rounding=decimal.ROUND_FLOOR)))
            for x, y in points]
    assert got == want


def _mrr_brute_force(amounts_by_customer):
    out = {}
    for cust, amounts in amounts_by_customer.items():
        active = [i for i, a in enumerate(amounts) if a > 0]
        if not active:
            continue
        prev = None
        for i in range(active[0], active[-1] + 2):
            mrr = amounts[i] if i < len(amounts) else 0
            if prev is None:
                cat = "new"
            elif prev > 0 and mrr == 0:
                cat = "churn"
            elif prev == 0 and mrr > 0:
                cat = "reactivation"
            elif mrr > prev:
                cat = "upgrade"
            elif mrr < prev:
                cat = "downgrade"
            else:
                cat = None
            out[(cust, i)] = (mrr, prev, cat, None if prev is None else min(mrr, prev))
            prev = mrr
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(amounts=st.dictionaries(st.sampled_from(["c1", "c2", "c3"]),
                               st.lists(st.sampled_from([0, 0, 5, 10, 15]), min_size=1, max_size=8), min_size=1))
def test_mrr_movements_match_brute_force(spark, amounts):
    import datetime as dt

    from metricframe.plans.subscriptions import mrr_movements

    rows = [(c, dt.datetime(2024 + i // 12, i % 12 + 1, 15), float(a))
            for c, seq in amounts.items() for i, a in enumerate(seq) if a > 0]
    want = _mrr_brute_force(amounts)
    if not rows:
        assert want == {}
        return
    lines = spark.createDataFrame(rows, "customer_id string, timestamp timestamp, item_price double")
    got = {}
    for r in mrr_movements(lines).collect():
        i = (r["date_month"].year - 2024) * 12 + r["date_month"].month - 1
        prev = None if r["previous_mrr"] is None else float(r["previous_mrr"])
        renew = None if r["renewal_amount"] is None else float(r["renewal_amount"])
        got[(r["customer_id"], i)] = (float(r["mrr"]), prev, r["change_category"], renew)
    assert got == {k: (float(v[0]), None if v[1] is None else float(v[1]), v[2], None if v[3] is None else float(v[3]))
                   for k, v in want.items()}
