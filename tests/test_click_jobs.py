import pytest

from rill.plans import clicks
from tests.conftest import data_root
from tests.oracle import compare, duck

NAMES = ["click_parse", "click_page_counts", "click_sliding_page_counts", "click_error_rate",
         "click_active_users", "click_known_users", "click_user_sessions", "zip_top_urls", "user_url_mode"]
CASES = [(getattr(clicks, n), getattr(clicks, n.upper() + "_SQL")) for n in NAMES]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=NAMES)
def test_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert compare(job(spark, root), duck(root), sql) is None


def test_member_views(spark, root):
    assert compare(clicks.member_views(spark, root), duck(root), clicks.MEMBER_VIEWS_SQL) is None


def test_click_quarantine_holds_the_malformed_lines(spark, root, tmp_dir):
    out = f"{tmp_dir}/views"
    typed = clicks.click_parse(spark, root, out)
    bad = clicks.quarantined_views(spark, out)
    distinct = spark.read.parquet(f"{root}/page_views.parquet").select("view_id").distinct().count()
    assert typed.count() + bad.count() == distinct and bad.count() > 0
