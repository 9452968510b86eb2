import pytest

from rill.plans import text
from tests.conftest import data_root
from tests.oracle import compare, duck

CASES = [
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_export, text.WORD_COUNT_EXPORT_SQL),
    (text.token_reconcile, text.TOKEN_RECONCILE_SQL),
    (text.top_words_per_channel, text.TOP_WORDS_PER_CHANNEL_SQL),
    (text.term_line_filter, text.TERM_LINE_FILTER_SQL),
    (text.line_char_lengths, text.LINE_CHAR_LENGTHS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert compare(job(spark, root), duck(root), sql) is None
