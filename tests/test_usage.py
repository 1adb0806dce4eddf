import pytest
from pyspark.sql import functions as F

from mirante.plans import usage as u
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("as_of", ["2024-06-28 10:00:00", "2024-06-28 22:10:00", "2024-06-30 16:55:45.024969"])
def test_usage_matches_sql(spark, tables_dir, as_of):
    ev = u.usage_events(spark, tables_dir)
    assert_same(u.usage_counts(ev, as_of), tables_dir, u.usage_counts_sql(as_of))
    assert_same(u.usage_vs_baseline(ev, as_of), tables_dir, u.usage_vs_baseline_sql(as_of))
    assert_same(u.active_users(ev, as_of), tables_dir, u.active_users_sql(as_of))
    assert_same(u.usage_monitor_alerts(ev, as_of), tables_dir, u.usage_monitor_alerts_sql(as_of))
    assert_same(u.usage_monitor_alerts(ev, as_of, "dev"), tables_dir, u.usage_monitor_alerts_sql(as_of, "dev"))


def test_window_rule():
    assert u.window_for("2024-01-01 07:45:00") == (30, 126)
    assert u.window_for("2024-01-01 19:15:00") == (30, 126)
    assert u.window_for("2024-01-01 19:15:01") == (60, 63)
    assert u.window_for("2024-01-01 07:44:59") == (60, 63)


def test_daily_estimate_accuracy(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    got = {r.day: (r.events, r.users_estimate) for r in u.active_users_approx_job(spark, tables_dir).collect()}
    con = duck(tables_dir)
    exact = con.execute(
        "SELECT CAST(created_at AS DATE), count(*), count(DISTINCT autor_cpf) FROM usage_events GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    within = 0
    for day, events, users in exact:
        ev, est = got[day]
        assert ev == events
        if users <= 100:
            assert est == users
        err = abs(est - users) / max(users, 1)
        assert err <= 0.10
        within += err <= 0.05
    assert within >= 0.95 * len(exact)


def test_page_number(spark):
    df = spark.createDataFrame(
        [('{"params": [{"page": 2}]}',), ("{}",), (None,), ("not json",), ('{"params": []}',), ('{"params": [{"page": "x"}]}',)],
        "p string",
    )
    assert [r.n for r in df.select(u.page_number(F.col("p")).alias("n")).collect()] == [2, None, None, None, None, None]


def test_user_sessions(spark, tables_dir):
    assert_same(u.user_sessions_job(spark, tables_dir), tables_dir, u.USER_SESSIONS_SQL)


def test_thirty_minutes_continue_a_session(spark):
    """Made-up events: exactly half an hour apart, and a microsecond more."""
    times = ["2024-01-01 23:45:00", "2024-01-02 00:15:00", "2024-01-02 00:45:00.000001"]
    events = spark.createDataFrame([("1", t, "Consulta", "200") for t in times] + [(" ", times[0], "Login", "500")], "autor_cpf string, t string, tipo_evento string, resultado string")
    rows = u.user_sessions(events.withColumn("created_at", F.col("t").cast("timestamp_ntz"))).orderBy("started_at").collect()
    assert [(r.events, r.lookups, r.errors) for r in rows] == [(2, 2, 0), (1, 1, 0)]
