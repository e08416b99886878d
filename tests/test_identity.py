"""Connected member clusters against union-find, and identity keys."""

import random

from starforge.operators.graph import connected_components
from starforge.operators.keys import assign_identity
from starforge.plans.identity import member_identity_clusters
from starforge.sources.schemas import SOURCE_SCHEMAS
from tests.hand_data import frame


def _union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for field in (1, 2):
        first = {}
        for r in rows:
            v = r[field]
            v = v.strip(" ").casefold() if v is not None else None
            if not v:
                continue
            if v in first:
                a, b = find(first[v]), find(r[0])
                parent[max(a, b)] = min(a, b)
            else:
                first[v] = r[0]
    return {r[0]: find(r[0]) for r in rows}


def test_clusters_follow_chains_through_both_columns(spark):
    # Made-up accounts: a long chain alternating shared usernames and shared emails.
    rows = []
    for i in range(1, 41):
        user = f"u{(i + 1) // 2}" if i % 2 else f"x{i}"
        mail = f"m{i // 2}@example.com" if i % 2 == 0 else f"solo{i}@example.com"
        rows.append((i, user, mail))
    rows += [(100, " U1 ", None), (101, None, ""), (102, "", None)]
    rng = random.Random(3)
    rows += [(200 + k, f"r{rng.randint(0, 9)}", f"E{rng.randint(0, 9)}@X") for k in range(40)]
    df = frame(spark, "members", ["user_id", "username", "email"], rows)
    want = _union_find(rows)
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in member_identity_clusters(df).collect()}
    sizes = {}
    for v in want.values():
        sizes[v] = sizes.get(v, 0) + 1
    assert got == {u: (c, sizes[c]) for u, c in want.items()}


def test_a_long_chain_in_the_worst_order_is_one_component(spark):
    # Made-up links 1 - 200 - 199 - ... - 2: the smallest label would need a step per node.
    order = [1, *range(200, 1, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src bigint, dst bigint")
    nodes = spark.createDataFrame([(n,) for n in [*order, 500]], "node bigint")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {n: 1 for n in order} | {500: 500}


def test_identity_keys_are_new_and_unique(spark):
    rows = [(5, 1), (None, 2), (None, 2), (9, 3), (None, 4)] + [(None, 7)] * 30
    df = spark.createDataFrame(rows, "subscription_id bigint, user_id bigint")
    out = assign_identity(df, "subscription_id", buckets=4)
    ids = [r.subscription_id for r in out.collect()]
    assert len(ids) == len(rows) and len(set(ids)) == len(ids)
    assert sorted(i for i in ids if i not in (5, 9)) == list(range(10, 10 + 33))
    again = assign_identity(out, "subscription_id")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())
    assert SOURCE_SCHEMAS["subscriptions"]["subscription_id"].dataType.simpleString() == "bigint"
