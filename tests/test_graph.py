"""Connected components against a union-find over the same edges."""

import random

from changeflow.operators import graph


def union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def run(spark, edges, isolated=()):
    df = spark.createDataFrame(edges, "u long, v long")
    extra = spark.createDataFrame([(n,) for n in isolated], "node long") if isolated else None
    return {r.node: r.component for r in graph.connected_components(df, extra).collect()}


def test_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    edges = chain + star + [(2000, 2000)]
    nodes = {n for e in edges for n in e} | {3000}
    assert run(spark, edges, [3000]) == union_find(edges, nodes)


def test_random_graphs(spark):
    rng = random.Random(5)
    for _ in range(3):
        n = rng.randint(20, 120)
        edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randint(5, 2 * n))]
        nodes = {x for e in edges for x in e}
        assert run(spark, edges) == union_find(edges, nodes)


def test_edges_kept_in_given_parts(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(70)]
    df = spark.createDataFrame(edges, "u long, v long")
    found = {r.node: r.component for r in graph.connected_components(df, parts=2).collect()}
    assert found == union_find(edges, {x for e in edges for x in e})


def test_co_edit_and_revision_chains_on_landed_tables(spark, data_dir):
    import os
    from changeflow.operators import refine
    from changeflow.plans import activity
    from changeflow.sources import tables
    folder = os.path.join(data_dir, "odd")
    records = tables.broker_records(spark, folder)
    edits = (refine.silver_rows(records, ["server_name", "article_title", "editor_name"])
             .where("server_name IS NOT NULL AND article_title IS NOT NULL AND editor_name IS NOT NULL")
             .select("server_name", "article_title", "editor_name").distinct().collect())
    pages = {}
    for r in edits:
        pages.setdefault((r.server_name, r.article_title), []).append(r.editor_name)
    pairs = [(names[0], n) for names in pages.values() for n in names]
    editors = {r.editor_name for r in edits}
    truth = union_find(pairs, editors)
    got = {r.editor_name: (r.component, r.component_size) for r in activity.co_edit_components(spark, folder).collect()}
    sizes = {}
    for n, c in truth.items():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in truth.items()}

    revs = (refine.event_rows(records, ["server_name", "article_title", "revision_before", "revision_after"])
            .where("server_name IS NOT NULL AND article_title IS NOT NULL")
            .select("server_name", "article_title", "revision_before", "revision_after").distinct().collect())
    nodes, links = set(), []
    for r in revs:
        page = (r.server_name, r.article_title)
        ids = [x for x in (r.revision_before, r.revision_after) if x is not None]
        nodes |= {(page, x) for x in ids}
        if len(ids) == 2:
            links.append(((page, ids[0]), (page, ids[1])))
    comp = union_find(links, nodes)
    chains = {}
    for node, root in comp.items():
        chains.setdefault(root, []).append(node[1])
    expected = sorted((root[0][0], root[0][1], min(v), max(v), len(v)) for root, v in chains.items())
    got = sorted(tuple(r) for r in activity.revision_chains(spark, folder).collect())
    assert got == expected
