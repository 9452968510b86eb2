import pytest

from rill.plans import cells
from tests.conftest import data_root
from tests.oracle import compare, duck

NAMES = ["apply_mutations", "latest", "to_rows", "column_mean", "get_rows", "scan_range", "versions",
         "filter_value", "filter_column_value", "filter_column_exclude", "filter_prefixes",
         "filter_timestamps", "delete_rows", "delete_newest_age", "range_layout", "import", "copy"]
CASES = [(getattr(cells, f"cells_{n}"), getattr(cells, f"CELLS_{n.upper()}_SQL")) for n in NAMES]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=NAMES)
def test_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert compare(job(spark, root), duck(root), sql) is None
