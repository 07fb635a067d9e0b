"""Connected components on made-up graphs: long chains, stars and isolated
nodes, compared with a plain union-find."""

import random

from quire.operators.clusters import connected_components


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for n, link in pairs:
        find(n)
        if link in by_link:
            a, b = find(by_link[link]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_link[link] = n
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {(n, min(g), len(g)) for g in groups.values() for n in g}


def test_chains_stars_and_singletons(spark):
    rng = random.Random(7)
    pairs = []
    # A chain of 300 nodes in shuffled label order: node i shares a link with i+1.
    names = [f"w{n:05d}" for n in rng.sample(range(100000), 300)]
    for i in range(299):
        pairs += [(names[i], f"chain{i}"), (names[i + 1], f"chain{i}")]
    # A star: 50 nodes on one hot link.
    pairs += [(f"s{i:03d}", "hot") for i in range(50)]
    # Singletons and random sparse links.
    pairs += [(f"x{i:03d}", f"solo{i}") for i in range(20)]
    pairs += [(f"r{rng.randrange(200):03d}", f"rl{rng.randrange(150)}") for _ in range(300)]
    df = spark.createDataFrame(pairs, "node string, link string")
    got = {tuple(r) for r in connected_components(df, "node", "link").collect()}
    assert got == _union_find(pairs)
