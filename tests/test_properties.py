"""Results do not depend on row order, partitioning or how series are mixed."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ticklens import api, schemas

prices_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "B", "c "]),
        st.integers(min_value=0, max_value=40),
        st.one_of(st.none(), st.floats(min_value=0.5, max_value=50, allow_nan=False).map(lambda v: round(v, 1))),
    ),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


def frame(spark, rows, partitions):
    data = [(c, dt.date(2024, 1, 1) + dt.timedelta(days=d), p, None, i) for i, (c, d, p) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.PRICES).repartition(partitions)


def _round(v):
    return float(f"{v:.9g}") if isinstance(v, float) else v


def rows_of(df):
    # Sums taken in a different order may differ in the last bits.
    return sorted(tuple(_round(v) for v in r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=prices_strategy, partitions=st.integers(min_value=1, max_value=5))
def test_reports_ignore_order_and_partitioning(spark, rows, partitions):
    one = frame(spark, rows, 1)
    many = frame(spark, list(reversed(rows)), partitions)
    for op in (api.rebound_events, api.monthly_average, api.gap_report, api.date_steps, api.year_overlay):
        assert rows_of(op(one)) == rows_of(op(many))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=prices_strategy)
def test_series_do_not_affect_each_other(spark, rows):
    whole = frame(spark, rows, 3)
    together = rows_of(api.rebound_summary(whole))
    apart = []
    for coin in {r[0] for r in rows}:
        apart += rows_of(api.rebound_summary(whole.where(whole.coin_id == coin)))
    assert together == sorted(apart)
