"""Queries against their plain SQL statements run in DuckDB on the same tables."""

import os

import duckdb
import pytest

from funnelspark.operators import reference_sql as R
from funnelspark.plans import queries as q

TABLES = ["crm_events", "crm_leads", "crm_pipelines", "intake_files"]
CASES = [
    (q.stage_catalog, R.STAGE_CATALOG_SQL),
    (q.funnel_events, R.FUNNEL_EVENTS_SQL),
    (q.orphan_events, R.ORPHAN_EVENTS_SQL),
    (q.intake_file_reject, R.INTAKE_FILE_REJECT_SQL),
]


def _norm(rows):
    return sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES)
def test_query_matches_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    want = _norm(con.execute(sql).fetchall())
    df = query(spark, root)
    got = _norm(tuple(r) for r in df.collect())
    assert got == want
