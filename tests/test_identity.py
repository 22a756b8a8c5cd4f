"""Patient clusters against a union-find over the same bookings."""

from __future__ import annotations

import re

from farebox.plans import identity, invoice


def _union_find(rows):
    parent = {r["ID"]: r["ID"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for r in rows:
        keys = []
        csn = r["CSN_MRN"].strip(" ")
        if csn:
            keys.append(("r", csn))
        name = re.sub(r"\s+", " ", r["Patient_Name"].strip()).lower()
        if name and r["dob_value"]:
            keys.append(("p", name, r["dob_value"]))
        for k in keys:
            if k in by_key:
                a, b = find(by_key[k]), find(r["ID"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = r["ID"]
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_clusters_match_union_find(spark, odd_dir):
    patients = invoice.run_patient_fields(spark, odd_dir).collect()
    want = _union_find(patients)
    got = {r["ID"]: (r["cluster_id"], r["cluster_size"]) for r in identity.run_patient_identity_clusters(spark, odd_dir).collect()}
    assert got == want


def test_chains_join_one_cluster(spark, tmp_path):
    nodes = spark.createDataFrame([(1,), (2,), (3,), (4,)], "ID long")
    edges = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b")], "ID long, key string")
    labels = {r["ID"]: r["label"] for r in identity.connected_components(nodes, edges, str(tmp_path)).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 4}


def test_long_chain_settles_in_few_rounds(spark, tmp_path):
    import random

    ids = list(range(1, 201))
    random.Random(7).shuffle(ids)
    nodes = spark.createDataFrame([(i,) for i in ids], "ID long")
    links = [(a, f"k{n}") for n, a in enumerate(ids[:-1])] + [(b, f"k{n}") for n, b in enumerate(ids[1:])]
    edges = spark.createDataFrame(links, "ID long, key string")
    labels = {r["ID"]: r["label"] for r in identity.connected_components(nodes, edges, str(tmp_path)).collect()}
    assert labels == {i: 1 for i in ids}
    rounds = [p for p in tmp_path.iterdir() if p.name.startswith("round-")]
    assert len(rounds) <= 20
