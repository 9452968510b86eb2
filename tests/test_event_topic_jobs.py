import pytest

from rill.plans import events, topics
from tests.conftest import data_root
from tests.oracle import compare, duck

CASES = [
    (events.event_classify, events.EVENT_CLASSIFY_SQL),
    (events.event_route, events.EVENT_ROUTE_SQL),
    (events.event_wrap, events.EVENT_WRAP_SQL),
    (events.ingest_to_topics, events.INGEST_TO_TOPICS_SQL),
    (events.event_outcome_counts, events.EVENT_OUTCOME_COUNTS_SQL),
    (topics.topic_offset_progress, topics.TOPIC_OFFSET_PROGRESS_SQL),
    (topics.topic_offset_range, topics.TOPIC_OFFSET_RANGE_SQL),
    (topics.topic_decode, topics.TOPIC_DECODE_SQL),
    (topics.event_stamp, topics.EVENT_STAMP_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert compare(job(spark, root), duck(root), sql) is None


def test_rerun_replaces_published_topics(spark, root):
    first = events.ingest_to_topics(spark, root, table="ingest_rerun_case").count()
    second = events.ingest_to_topics(spark, root, table="ingest_rerun_case").count()
    assert first == second


def test_partition_assignment_spreads_keyless_records(spark, root):
    out = topics.event_assign_partition(spark, root, 4)
    rows = out.where("key IS NULL").groupBy("target_partition").count().collect()
    counts = sorted(r["count"] for r in rows)
    assert len(counts) == 4 and counts[0] > 0.5 * counts[-1]
    from pyspark.sql import functions as F

    keyed = out.where("key IS NOT NULL").groupBy("key").agg(F.countDistinct("target_partition")).collect()
    assert all(r[1] == 1 for r in keyed)
