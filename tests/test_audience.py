"""Active users from summaries, growth from stored state, visits, the event store and attribution by journeys."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from metricframe.functions import time_bucket
from metricframe.plans import audience, grocery, marketing, reference_sql, retail
from metricframe.sources import current_build
from metricframe.streaming import store
from tests.oracle import assert_same

JOBS = [audience.active_user_stickiness, audience.activity_sessions, retail.customer_value_by_cohort, grocery.grocery_bought_together]
SCHEMA = "id bigint, user_id string, `timestamp` timestamp_ntz, type string"


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_matches_reference_sql(spark, sf, duck, job):
    assert_same(job(spark, sf), duck, reference_sql(job.__name__))


@pytest.fixture(scope="module")
def log(spark):
    """Made-up events of 40 users over 14 months, some without a user."""
    rng = random.Random(7)
    rows = [(i, rng.choice([None, *(f"u{k}" for k in range(40))]), dt.datetime(2023, 11, 1) + dt.timedelta(days=rng.randrange(420), minutes=rng.randrange(1440)), "comment")
            for i in range(300)]
    return spark.createDataFrame(rows, SCHEMA)


def test_distinct_users_of_any_range(spark, log):
    summaries = audience.daily_summaries(log, audience.numbered_users(log))
    exact = log.groupBy(time_bucket("timestamp", "month").alias("month")).agg(F.count_distinct("user_id").alias("users"))
    assert sorted(audience.distinct_users(summaries, [time_bucket("day", "month").alias("month")]).collect()) == sorted(exact.collect())


def test_visits_example(spark):
    times = ["2024-05-01 10:00", "2024-05-01 10:30", "2024-05-01 11:01", "2024-05-01 23:50", "2024-05-02 00:10"]
    rows = [(i, "u", dt.datetime.fromisoformat(t), "story") for i, t in enumerate(times)]
    out = audience.sessions(spark.createDataFrame(rows, SCHEMA)).orderBy("session_start").collect()
    assert [(r["events"], r["stories"]) for r in out] == [(2, 2), (1, 1), (2, 2)]
    assert [r["hours_since_previous"] for r in out] == [None, pytest.approx(31 / 60), pytest.approx(12 + 49 / 60)]


def test_visits_equal_a_walk_over_events(spark):
    # Made-up events of three users, some at the same time and some around midnight.
    rng = random.Random(3)
    rows = [(i, f"u{i % 3}", dt.datetime(2024, 5, 1, 20) + dt.timedelta(minutes=5 * rng.randrange(300)), rng.choice(["comment", "story", "poll", None])) for i in range(150)]
    expected = []
    for user in ("u0", "u1", "u2"):
        visits = []
        for _, _, time, kind in sorted((r for r in rows if r[1] == user), key=lambda r: r[2]):
            if not visits or time > visits[-1][2] + dt.timedelta(minutes=30):
                visits.append([user, time, time, 0, 0, 0, (time - visits[-1][2]).total_seconds() / 3600 if visits else None])
            visits[-1][2:6] = [time, visits[-1][3] + 1, visits[-1][4] + (kind == "comment"), visits[-1][5] + (kind == "story")]
        expected += map(tuple, visits)
    assert sorted(map(tuple, audience.sessions(spark.createDataFrame(rows, SCHEMA)).collect())) == expected


def test_visits_sort_once_and_gather_no_groups(spark, log):
    plan = audience.sessions(log)._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("Sort "), plan.count("Aggregate")) == (2, 2, 0)


def test_event_store_survives_stops(spark, log, tmp_path, monkeypatch):
    path, halves = str(tmp_path), (log.filter("id % 3 > 0"), log.filter("id % 3 < 2"))
    store.add_events(halves[0], path, 0)

    def stop(*_):
        raise RuntimeError("stopped here")

    for step in (lambda: store.add_events(halves[1], path, 1), lambda: store.compact(spark, path)):
        with monkeypatch.context() as m:  # files are written, but the run ends before they count
            m.setattr(store, "publish", stop)
            before = store.read_store(spark, path).count()
            with pytest.raises(RuntimeError, match="stopped here"):
                step()
            assert store.read_store(spark, path).count() == before
        step()
    store.add_events(halves[1], path, 1)  # replayed after a restart
    assert sorted(store.read_store(spark, path).collect()) == sorted(log.collect())
    assert all(len(p) == 1 for p in current_build(spark, path).paths.values())


def test_journeys_example(spark):
    """Sources A, A-B end in an order, B ends without one."""
    day = [dt.datetime(2024, 5, d) for d in range(1, 9)]
    touches = spark.createDataFrame([("t1", "x", "A", day[0]), ("t2", "x", "A", day[2]), ("t3", "x", "B", day[3]), ("t4", "y", "B", day[0]), ("t5", None, "C", day[0])],
                                    "touchpoint_id string, customer_id string, source string, interaction_timestamp timestamp_ntz")
    orders = spark.createDataFrame([(1, "x", day[0], 10.0), (2, "x", day[4], 30.0), (3, "x", day[5], 99.0), (4, None, day[5], 1.0)],
                                   "id long, customer_id string, timestamp timestamp_ntz, total_order_value double")
    out = {r["source"]: tuple(r)[1:] for r in marketing.attribute_journeys(orders, touches).collect()}
    assert out == {"A": (2, pytest.approx(0.75), pytest.approx(0.6), pytest.approx(24.0)), "B": (2, pytest.approx(0.5), pytest.approx(0.4), pytest.approx(16.0))}
    assert marketing.attribute_journeys(orders.limit(0), touches).filter("share is not null").count() == 0


def test_removal_effects_equal_walking_the_chain():
    rng = random.Random(2)
    names = ["a", "b", "c"]
    steps = {(x, y, o): rng.randint(1, 9) for x in [None, *names] for y, o in [*((n, False) for n in names), (None, True), (None, False)] if x or y}

    def reach(gone=None):
        """Chance of an order after 500 steps."""
        out, mass = 0.0, {None: 1.0}
        for _ in range(500):
            new = dict.fromkeys(names, 0.0)
            for at, p in mass.items():
                total = sum(n for (x, _, _), n in steps.items() if x == at)
                for (x, y, o), n in steps.items():
                    if x == at and y is not None and y != gone:
                        new[y] += p * n / total
                    elif x == at and y is None and o:
                        out += p * n / total
            mass = new
        return out

    effects = marketing.removal_effects(steps, names)
    assert effects == {n: pytest.approx(1 - reach(n) / reach()) for n in names}
