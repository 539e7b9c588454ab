"""Co-trading components against a brute-force count and union-find."""

import itertools
from collections import Counter

import pytest

from tests.oracle import duck_rows
from tradelake.operators.cotrading import broker_cotrading_components, cotrading_links
from tradelake.operators.totals import broker_totals
from tradelake.sources import tables

NET_BUYS = """
SELECT stock_id, trade_date, broker_id FROM (
    SELECT stock_id, trade_date, broker_id, sum(buy_qty) - sum(sell_qty) AS net
    FROM broker_trades GROUP BY ALL) t
WHERE net > 0"""


def _brute(folder, k):
    _, rows = duck_rows(folder, NET_BUYS)
    events = {}
    for s, d, b in rows:
        events.setdefault((s, d), set()).add(b)
    shared = Counter()
    for members in events.values():
        for a, b in itertools.combinations(sorted(members), 2):
            shared[(a, b)] += 1
    links = {p: n for p, n in shared.items() if n >= k}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    components = {x: (min(m), len(m)) for m in members.values() for x in m}
    return links, components


@pytest.mark.parametrize("folder,k", [("sf", 3), ("odd", 8), ("sf01", 20)])
def test_links_and_components_match_brute_force(spark, request, folder, k):
    path = request.getfixturevalue(folder)
    links, components = _brute(path, k)
    totals = broker_totals(tables.trades(spark, path))
    got_links = {(r.broker_a, r.broker_b): r.shared_days for r in cotrading_links(totals, k).collect()}
    assert got_links == links
    got = {r.broker_id: (r.component, r.component_size) for r in broker_cotrading_components(totals, k).collect()}
    assert got == components
    assert links, "the case should have links"
