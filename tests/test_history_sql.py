"""History and customer jobs equal their reference SQL over the same tables."""

import pytest

from staylake.plans import customers, history, reference_sql as ref
from staylake.streaming import alerts
from tests.compare import assert_same, duck

CASES = [
    (history.booking_history, ref.BOOKING_HISTORY_SQL),
    (history.bronze_late_versions, ref.BRONZE_LATE_VERSIONS_SQL),
    (history.kpi_restatements, ref.KPI_RESTATEMENTS_SQL),
    (history.silver_disagreements, ref.SILVER_DISAGREEMENTS_SQL),
    (history.silver_as_booked, ref.SILVER_AS_BOOKED_SQL),
    (history.cancellation_curve, ref.CANCELLATION_CURVE_SQL),
    (history.booking_fate, ref.BOOKING_FATE_SQL),
    (customers.customer_cohorts, ref.CUSTOMER_COHORTS_SQL),
    (customers.erase_customers, ref.ERASE_CUSTOMERS_SQL),
    (customers.also_booked, ref.ALSO_BOOKED_SQL),
    (alerts.unconfirmed_alerts, ref.UNCONFIRMED_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), duck(root), sql)
