"""Connected components, establishment clusters, link closure and near-copy groups."""

import datetime as dt
import random

from regwatch.operators.clusters import connected_components, establishment_clusters
from regwatch.operators.crawl import link_closure
from regwatch.operators.similarity import near_copy_groups


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (min(m for m in nodes if comp[m] == comp[n]), sizes[comp[n]]) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = list(range(1, 201))
    # a long chain plus random keys: exercises many propagation rounds
    edges = [(i, f"c{i}") for i in range(1, 60)] + [(i + 1, f"c{i}") for i in range(1, 60)]
    edges += [(rnd.choice(nodes), f"k{rnd.randint(1, 40)}") for _ in range(120)]
    got = {r.node: (r.component, r.size) for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node bigint"),
        spark.createDataFrame(edges, "node bigint, key string")).collect()}
    assert got == _union_find(nodes, edges)


def test_establishment_clusters(spark):
    # made-up establishments for the test
    rows = [
        (1, "Acme  Corp", "OR", "1 Elm St", "Salem", "97301"),
        (2, "acme corp ", " or", "9 Other Rd", "Bend", "97701"),    # same name and state as 1
        (3, "Beta LLC", " OR", "9 Other Rd", "Bend", "97701.0"),   # same address as 2
        (4, "Gamma", "WA", "5 Pine", "Spokane", "99201"),
        (5, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "activity_nr bigint, estab_name string, site_state string, site_address string, "
                                     "site_city string, site_zip string")
    got = {r.activity_nr: (r.cluster, r.size) for r in establishment_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_link_closure_depths(spark):
    t = dt.datetime(2021, 1, 1)
    pages = spark.createDataFrame([
        ("https://a.org/start", t, '<a href="/p1">1</a><a href="/p2#frag">2</a>'),
        ("https://a.org/p1", t, '<a href="/p3">3</a><a href="/start">back</a>'),
        ("https://a.org/p3", t, '<a href="https://b.org/out">out</a>'),
    ], "url string, fetched_at timestamp, html string")
    got = {r.url: (r.depth, r.stored) for r in link_closure(pages, "https://a.org/start").collect()}
    assert got == {
        "https://a.org/start": (0, True), "https://a.org/p1": (1, True), "https://a.org/p2": (1, False),
        "https://a.org/p3": (2, True), "https://b.org/out": (3, False),
    }


def test_near_copies_grouped_and_distinct_texts_not(spark):
    # made-up narratives for the test
    base = ("employees were exposed to a trench without a protective system while working alone "
            "in the cooler and the employer did not provide training in a language the crew understood")
    other = ("forklift traffic in a narrow aisle created a struck by hazard for pedestrians near the "
             "loading dock during the night shift changeover at the plant")
    texts = [(1, base), (2, base.replace("cooler", "freezer")), (3, base.upper()), (4, other), (5, "short")]
    df = spark.createDataFrame(texts, "id bigint, text string")
    rows = near_copy_groups(df, ["id"], "text").collect()
    assert {r.id: (r.group_id, r.group_size) for r in rows} == {1: (1, 3), 2: (1, 3), 3: (1, 3)}
    sim = {r.id: r.similarity for r in rows}
    assert sim[1] == 1.0 and sim[3] == 1.0 and 0.5 <= sim[2] < 1.0


def test_copies_are_found_among_unlike_texts_with_a_smaller_key(spark):
    # 60 texts share a passage long enough to meet in many bands, and have too little else in common; each has a copy
    shared = " ".join(f"s{i}" for i in range(60))
    texts = [(i, shared + " " + " ".join(f"t{i % 60}x{j}" for j in range(40))) for i in range(120)]
    texts += [(120 + i, t.replace("x39", "x40")) for i, t in texts[:60]]
    rows = near_copy_groups(spark.createDataFrame(texts, "id bigint, text string"), ["id"], "text").collect()
    assert sorted(r.id for r in rows) == list(range(180))
    sets = {i: {tuple(t.split()[k:k + 3]) for k in range(98)} for i, t in texts}
    assert all(len(sets[r.id] & sets[r.group_id]) > 0.4 * len(sets[r.id] | sets[r.group_id]) for r in rows)
    assert all(r.group_id <= r.id and (r.similarity == 1.0 or r.id != r.group_id) for r in rows)


def test_short_exact_copies_are_found_and_blank_texts_not(spark):
    texts = [(1, "Guard missing"), (2, "guard  missing."), (3, "No guard"), (4, ""), (5, ""), (6, None), (7, None)]
    rows = near_copy_groups(spark.createDataFrame(texts, "id bigint, text string"), ["id"], "text").collect()
    assert {r.id: (r.group_id, r.group_size, r.similarity) for r in rows} == {1: (1, 2, 1.0), 2: (1, 2, 1.0)}


def test_chains_of_near_copies_are_not_one_group(spark):
    # each text differs from the one before in two more words, so the ends have little in common
    words, texts = [f"w{i}" for i in range(60)], []
    for step in range(12):
        texts.append((step, " ".join(words)))
        words[5 * step % 60] = f"x{step}"
        words[(5 * step + 30) % 60] = f"y{step}"
    sets = {i: {tuple(t.split()[k:k + 3]) for k in range(58)} for i, t in texts}
    rows = near_copy_groups(spark.createDataFrame(texts, "id bigint, text string"), ["id"], "text").collect()
    assert len({r.group_id for r in rows}) > 1
    for r in rows:
        a, b = sets[r.id], sets[r.group_id]
        assert len(a & b) / len(a | b) > 0.5
