"""Complementary suppression: totals are published, yet no hidden figure can be worked out.

The cells of a table, its row and column totals and the overall total are the edges of a
graph between rows and columns, with one more row and column for the totals. The published
figures determine a hidden one exactly when no circle of hidden edges runs through it. So
every small cell needs a circle, and the cheapest one by members hides the least.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Edge = tuple[str | None, str | None]


def _nodes(edge: Edge) -> tuple[tuple, tuple]:
    return ("row", edge[0]), ("column", edge[1])


def _neighbours(edges) -> dict[tuple, list[tuple[tuple, Edge]]]:
    found = defaultdict(list)
    for edge in edges:
        a, b = _nodes(edge)
        found[a].append((b, edge))
        found[b].append((a, edge))
    return found


def derivable(hidden: set[Edge]) -> set[Edge]:
    """The hidden figures that follow from the published ones: the edges that lie on no circle."""
    near, order, low, bridges = _neighbours(hidden), {}, {}, set()
    for root in near:
        if root in order:
            continue
        order[root] = low[root] = len(order)
        path = [(root, None, iter(near[root]))]
        while path:
            node, came_by, rest = path[-1]
            for other, edge in rest:
                if edge == came_by:
                    continue
                if other in order:
                    low[node] = min(low[node], order[other])
                else:
                    order[other] = low[other] = len(order)
                    path.append((other, edge, iter(near[other])))
                    break
            else:
                path.pop()
                if path:
                    before = path[-1][0]
                    low[before] = min(low[before], low[node])
                    if low[node] > order[before]:
                        bridges.add(came_by)
    return bridges


def _cheapest_circle(edge: Edge, near, members: dict[Edge, int], hidden: set[Edge]) -> set[Edge]:
    """The other edges of the circle through ``edge`` that hides the fewest further members."""
    start, goal = _nodes(edge)
    queue, came, number = [(0, 0, start, None)], {}, 0
    while queue:
        cost, _, node, by = heapq.heappop(queue)
        if node in came:
            continue
        came[node] = by
        if node == goal:
            break
        for other, step in near[node]:
            if step != edge and other not in came:
                number += 1
                heapq.heappush(queue, (cost + (0 if step in hidden else members[step] + 1), number, other, (node, step)))
    found = set()
    node = goal
    while came[node]:
        node, step = came[node]
        found.add(step)
    return found


def _parts(members: dict[Edge, int]) -> list[tuple[Edge, list[Edge]]]:
    """Every total with its parts; the overall total has two sets of them."""
    rows, columns = defaultdict(list), defaultdict(list)
    for row, column in members:
        if column is not None:
            rows[row].append((row, column))
        if row is not None:
            columns[column].append((row, column))
    return [((row, None), parts) for row, parts in rows.items()] + [((None, column), parts) for column, parts in columns.items()]


def _exposed(total: Edge, parts: list[Edge], members: dict[Edge, int], hidden: set[Edge], k: int) -> bool:
    """Whether a published total has hidden parts of fewer than k members together."""
    inside = [members[p] for p in parts if p in hidden]
    return total not in hidden and bool(inside) and sum(inside) < k


def rows_to_hide(members: dict[Edge, int], k: int) -> set[Edge]:
    """The rows to hide besides those of fewer than k members.

    ``members`` has the number of members of every cell (row, column), with None for a total. No
    hidden figure follows from the published ones, the hidden parts of a published total have at
    least k members together, and no single row could be published without breaking that.
    """
    small = {e for e, n in members.items() if n < k}
    hidden, near, totals = set(small), _neighbours(members), _parts(members)
    of_row = defaultdict(list)
    for total, parts in totals:
        for row in (total, *parts):
            of_row[row].append((total, parts))
    while True:
        before = len(hidden)
        for edge in sorted(derivable(hidden), key=repr):
            hidden |= _cheapest_circle(edge, near, members, hidden)
        for total, parts in totals:
            while _exposed(total, parts, members, hidden, k):
                others = [p for p in parts if p not in hidden]
                hidden.add(min(others, key=lambda p: (members[p], repr(p))) if others else total)
        if len(hidden) == before:
            break
    needless = True
    while needless:
        needless = False
        for row in sorted(hidden - small, key=lambda e: (-members[e], repr(e))):
            rest = hidden - {row}
            if not any(_exposed(*t, members, rest, k) for t in of_row[row]) and not derivable(rest):
                hidden, needless = rest, True
    return hidden - small


def protected_report(claims_with_members: DataFrame, row: str, column: str, k: int) -> DataFrame:
    """Members, claims and spend by two attributes, with totals, safe against subtraction.

    Spark reduces the claims to one line for each member and cell, and then to the report. The
    choice of rows to hide needs only the report's member counts; there are as many as
    combinations of the two attributes, however many claims there are.
    """
    per_member = claims_with_members.groupBy(row, column, "member_token").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("paid_amount").cast("decimal(38,2)").alias("spend"))
    cells = per_member.cube(row, column).agg(
        F.count_distinct("member_token").alias("member_count"), F.sum("claims").alias("claim_count"),
        F.sum("spend").cast("decimal(38,2)").alias("total_rx_spend")).checkpoint()
    members = {(r[row], r[column]): r.member_count for r in cells.select(row, column, "member_count").collect()}
    protecting = cells.sparkSession.createDataFrame([(*e, True) for e in rows_to_hide(members, k)], "r string, c string, protects boolean")
    marked = cells.join(F.broadcast(protecting), cells[row].eqNullSafe(F.col("r")) & cells[column].eqNullSafe(F.col("c")), "left")
    status = F.when(F.col("member_count") < k, "Small").when(F.col("protects"), "Protecting").otherwise("Published")
    figures = ["member_count", "claim_count", "total_rx_spend"]
    return marked.withColumn("status", status).select(
        row, column, *(F.when(F.col("status") == "Published", F.col(f)).alias(f) for f in figures), "status")
