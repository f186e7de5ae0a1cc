from __future__ import annotations

import pytest
from comparing import assert_same_rows, duck
from quayside.jobs import publishing

ORACLES = [
    (publishing.export_named_files, publishing.EXPORT_NAMED_FILES_SQL),
    (publishing.publish_to_lake, publishing.PUBLISH_TO_LAKE_SQL),
    (publishing.full_refresh, publishing.FULL_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_processing_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01).collect(), duck(sf01).sql(sql).fetchall())
