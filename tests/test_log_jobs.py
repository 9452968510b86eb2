import pytest

from rill.plans import counters, logs
from tests.conftest import data_root
from tests.oracle import compare, duck

CASES = [
    (logs.log_stats, logs.LOG_STATS_SQL),
    (logs.log_parse_typed, logs.LOG_PARSE_TYPED_SQL),
    (logs.log_status_by_hour, logs.LOG_STATUS_BY_HOUR_SQL),
    (counters.keyed_counter_totals, counters.KEYED_COUNTER_TOTALS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert compare(job(spark, root), duck(root), sql) is None


def test_requests_per_client(spark, root):
    assert compare(logs.requests_per_client(spark, root), duck(root), logs.REQUESTS_PER_CLIENT_SQL) is None


def test_parse_and_quarantine_cover_every_line(spark, root, tmp_dir):
    out = f"{tmp_dir}/parsed"
    typed = logs.log_parse_typed(spark, root, out)
    quarantined = logs.quarantined_log_lines(spark, out)
    total = spark.read.parquet(f"{root}/access_log.parquet").count()
    assert typed.count() + quarantined.count() == total
    assert quarantined.where("line IS NULL").count() == 0
