"""Identity stitching against a brute-force union-find over the same pairs."""

from __future__ import annotations

import random

from tidemark.operators import components, identity


def _brute_force(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for anon, user in pairs:
        find(("a", anon))
        if user is not None:
            parent[find(("a", anon))] = find(("u", user))
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), set()).add(node)
    out = {}
    for members in comps.values():
        users = sorted(v for k, v in members if k == "u")
        for k, v in members:
            if k == "a":
                out[v] = (users[0] if users else None, len(users))
    return out


def test_matches_union_find_on_random_chains(spark):
    rng = random.Random(5)
    pairs = []
    for i in range(60):
        anon = f"d{rng.randrange(40)}"
        user = rng.choice([None, rng.randrange(30)])
        pairs.append((anon, user))
    # A long chain: d100 - u100 - d101 - u101 - ... so labels need many rounds.
    for i in range(12):
        pairs += [(f"d{100 + i}", 100 + i), (f"d{101 + i}", 100 + i)]
    tracks = spark.createDataFrame([(a, u) for a, u in pairs[::2]], "anonymous_id string, user_id long")
    identifies = spark.createDataFrame([(a, u) for a, u in pairs[1::2]], "anonymous_id string, user_id long")
    got = {r.anonymous_id: (r.resolved_user_id, r.component_users) for r in identity.identity_stitching(tracks, identifies).collect()}
    assert got == _brute_force(pairs)


def test_long_chain_takes_few_rounds(spark):
    # The smallest node sits at the far end of a path of 800 nodes.
    n = 800
    path = [(n + i, n + i + 1) for i in range(n - 1)] + [(2 * n - 1, 0)]
    stars, rounds = components.contract(spark.createDataFrame(path, "src long, dst long"))
    assert {tuple(r) for r in stars.collect()} == {(n + i, 0) for i in range(n)}
    assert rounds <= 12


def test_labels_of_odd_edges(spark):
    edges = [(1, 1), (2, 3), (3, 2), (3, 3), (2, 3), (None, 4), (5, None)]
    labels = components.connected_labels(spark.createDataFrame(edges, "src long, dst long"))
    assert sorted(map(tuple, labels.filter("node is not null").collect())) == [(1, 1), (2, 2), (3, 2)]
    assert components.connected_labels(spark.createDataFrame([], "src long, dst long")).count() == 0
