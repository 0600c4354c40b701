"""Jobs that promise an order return their rows in it, with the stated columns."""

import pytest

from nightlog.plans import log, log_sql, sky, sky_sql, text, text_sql
from tests.conftest import _norm, duck

CASES = {
    "seeing_by_hour": (log.seeing_by_hour, log_sql.SEEING_BY_HOUR, 0),
    "preview": (sky.preview, sky_sql.PREVIEW, None),
    "top_speakers_table": (text.top_speakers_table, text_sql.TOP_SPEAKERS_TABLE, None),
}


@pytest.mark.parametrize("name", CASES)
def test_rows_come_in_the_stated_order(spark, small_dir, name):
    job, sql, by = CASES[name]
    expected = duck(small_dir).execute(sql)
    names = [column[0] for column in expected.description]
    rows = [tuple(_norm(v, 6) for v in r) for r in expected.fetchall()]
    got = job(spark, small_dir)
    assert got.columns == names
    found = [tuple(_norm(v, 6) for v in r) for r in got.collect()]
    assert found == (rows if by is None else sorted(rows, key=lambda r: (r[by] is not None, r[by])))
    assert [list(map(type, r)) for r in found] == [list(map(type, r)) for r in (rows if by is None else sorted(rows, key=lambda r: (r[by] is not None, r[by])))]
