import pytest

from rill.plans import streams
from tests.conftest import data_root
from tests.oracle import compare, duck

NAMES = ["stream_tumbling_word_count", "stream_sliding_word_count", "stream_window_line_count",
         "stream_window_concat", "stream_hot_terms", "stream_running_word_total", "stream_seeded_word_total",
         "stream_map_with_state", "stream_word_sessions", "stream_blocklist_filter", "stream_stopword_count",
         "stream_dropped_count", "stream_union_grep", "kafka_word_count", "stream_click_parse"]
CASES = [(getattr(streams, n), getattr(streams, n.upper() + "_SQL")) for n in NAMES]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=NAMES)
def test_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert compare(job(spark, root), duck(root), sql) is None
