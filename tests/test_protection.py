"""Hidden cells against linear algebra: what the published figures determine, and whether a hidden row is needed."""

from __future__ import annotations

import random

import numpy as np
import pytest

from safemart.operators.protection import rows_to_hide
from safemart.plans import jobs
from tests.conftest import data_dir, duck, duck_rows, rows_of

K = 11


def _equations(members):
    """Each total equals the sum of its parts, one equation a row; absent cells are zero."""
    place = {e: i for i, e in enumerate(members)}
    equations = []
    for side in (0, 1):
        for name in {e[side] for e in members}:
            row = np.zeros(len(members))
            for edge, i in place.items():
                if edge[side] == name:
                    row[i] = -1 if edge[1 - side] is None else 1
            equations.append(row)
    return place, np.array(equations)


def _safe(members, hidden):
    place, equations = _equations(members)
    columns = [place[e] for e in hidden]
    rank = np.linalg.matrix_rank(equations[:, columns]) if columns else 0
    for i in range(len(columns)):
        unit = np.eye(len(columns))[i]
        if np.linalg.matrix_rank(np.vstack([equations[:, columns], unit])) == rank:
            return False
    for side in (0, 1):
        for name in {e[side] for e in members}:
            total = (name, None) if side == 0 else (None, name)
            parts = [members[e] for e in hidden if e[side] == name and e[1 - side] is not None]
            if total not in hidden and parts and sum(parts) < K:
                return False
    return True


@pytest.mark.parametrize("seed", range(60))
def test_hidden_rows_protect_and_are_all_needed(seed):
    draw = random.Random(seed)
    cells = {(f"r{r}", f"c{c}"): draw.choice([1, 4, 10, 11, 30, 200]) if draw.random() < 0.5 else draw.randint(50, 900)
             for r in range(draw.randint(1, 6)) for c in range(draw.randint(1, 5)) if draw.random() < 0.85}
    members = dict(cells)
    for (r, c), n in cells.items():
        for total in ((r, None), (None, c), (None, None)):
            members[total] = members.get(total, 0) + n
    small = {e for e, n in members.items() if n < K}
    protecting = rows_to_hide(members, K)
    assert not protecting & small and _safe(members, small | protecting)
    assert not any(_safe(members, (small | protecting) - {e}) for e in protecting)


def test_report_publishes_exact_figures(spark):
    folder = data_dir("sf0.001")
    report = jobs.protected_spend_report(spark, folder)
    from safemart.plans import reference_sql as R

    want = duck_rows(duck(folder), R._with(R.SAFE_CTES, """
        SELECT county, age_group, count(DISTINCT member_token), count(*), CAST(sum(paid_amount) AS DECIMAL(38,2))
        FROM c_mem GROUP BY CUBE (county, age_group)"""))
    want = {r[:2]: r[2:] for r in want}
    rows = rows_of(report)
    assert {r[:2] for r in rows} == set(want) and len(rows) == len(want)
    for row in rows:
        published = row[5] == "Published"
        assert row[2:5] == (want[row[:2]] if published else (None,) * 3)
        assert (row[5] == "Small") == (want[row[:2]][0] < K)
    hidden = {r[:2] for r in rows if r[5] != "Published"}
    assert _safe({e: n[0] for e, n in want.items()}, hidden)
