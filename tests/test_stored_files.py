"""No raw identifier is left in the work folder by jobs that store parts of their work."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq

from safemart import session
from safemart.plans import served_members
from safemart.sources import read_sources
from tests.conftest import data_dir


def test_no_raw_identifier_is_stored_with_loads(spark):
    root = session.work_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/**/*", recursive=True))
    tables = read_sources(spark, data_dir("sf0.001"), ["members", "pharmacy_claims"])
    recent = tables["pharmacy_claims"].where("received_at >= '2026-06-01'")
    folder = session.new_run_dir(spark, "stored-files-test")
    assert served_members.fold_in_loads(recent, tables["members"], "test-salt", folder).count() > 0
    members = pq.read_table(f"{data_dir('sf0.001')}/members.parquet").to_pydict()
    raw = {v.strip() for c in ("member_id", "ssn", "email") for v in members[c] if len(v.strip()) > 8}
    new = [f for f in set(glob.glob(f"{root}/**/*", recursive=True)) - before if os.path.isfile(f)]
    assert new
    for path in new:
        if path.endswith(".parquet"):
            texts = [c.to_pylist() for c in pq.read_table(path).columns]
            assert not raw & {v for column in texts for v in column if isinstance(v, str)}, path
        else:
            stored = open(path, "rb").read()
            assert not any(v.encode() in stored for v in list(raw)[:300]), path
