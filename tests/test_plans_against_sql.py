"""Each job with a DuckDB statement of its result is compared with it on the
small data folder and on the folder of odd rows (nulls, repeats, repeated keys)."""

import collections
import datetime as dt
import math

import duckdb
import pytest

from kinword.plans import events, files, graph, invites, streams, words
from kinword.plans.sql import oracle_queries

MODULES = [words, files, graph, events, invites, streams]
TABLES = ["corpus_lines", "source_files", "adjacency_lines", "adjacency_lines_clean", "friend_lists", "friend_lists_previous", "friendship_events", "lookup_requests", "invite_outcomes"]


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, data_dir, sub, name):
    folder = f"{data_dir}/{sub}"
    got = collections.Counter(_norm(tuple(r)) for r in _job(name)(spark, folder).collect())
    want = collections.Counter(_norm(r) for r in _duck(folder).execute(oracle_queries()[name]).fetchall())
    assert got == want
