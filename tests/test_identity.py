"""Identity clusters equal the connected components found by a brute-force union-find."""

from __future__ import annotations

import re
from collections import defaultdict

from kestrel.operators import identity
from kestrel.operators.identity import applicant_identity_clusters

COLS = "name string, email string, date_of_birth string, mobile_no string, filename string, run_id string"


def brute_force(rows):
    """Union-find over normalised applicants, linking shared contact emails and phones."""
    def norm(name, email, dob, mobile):
        n = re.sub(r"\s+", " ", name).strip().lower() if name else None
        e = email.strip().lower() if email else None
        p = re.sub(r"[^0-9]", "", mobile) if mobile else None
        return (n or None, e or None, dob, p or None)

    apps = sorted({norm(*r[:4]) for r in rows}, key=str)
    parent = {a: a for a in apps}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    owners = defaultdict(list)
    for a in apps:
        if a[1] and re.fullmatch(r"[^@\s]+@[^@\s]+", a[1]):
            owners["e:" + a[1]].append(a)
        p = a[3]
        if p and len(p) == 10 and p.startswith("65"):
            p = p[2:]
        if p and re.fullmatch(r"[0-9]{8}", p):
            owners["p:" + p].append(a)
    for group in owners.values():
        for other in group[1:]:
            parent[find(other)] = find(group[0])
    comps = defaultdict(list)
    for a in apps:
        comps[find(a)].append(a)
    return {frozenset(c) for c in comps.values()}


def test_clusters_match_union_find(spark):
    # applicants are made up for the test: a chain a-b-c through email then phone, a hub
    # phone shared by many, a +65 prefix, and loners with broken contacts
    rows = [
        ("Ann Lee", "ann@x.com", "1990-01-02", "91234567"),
        ("ANN  LEE", " ann@x.com ", "1990-01-02", "6581112222"),
        ("Bo Tan", "bo@x.com", "1991-01-01", "8111 2222"),
        ("Cy", "not-an-email", None, "123"),
        ("Di", None, None, None),
    ] + [(f"Hub {i}", f"h{i}@x.com", None, "99990000") for i in range(6)]
    df = spark.createDataFrame([r + ("f", "r") for r in rows], COLS)
    out = applicant_identity_clusters(df).collect()
    got = defaultdict(set)
    for r in out:
        got[r.cluster_key].add((r.name_norm, r.email_norm, r.dob.isoformat() if r.dob else None, r.mobile_norm))
    assert {frozenset(v) for v in got.values()} == brute_force(
        [(n, e, "1990-01-02" if d == "1990-01-02" else ("1991-01-01" if d == "1991-01-01" else None), m) for n, e, d, m in rows]
    )
    for r in out:
        assert r.cluster_size == len(got[r.cluster_key])
        assert r.cluster_key == min(
            "|".join(x or "" for x in a) for a in got[r.cluster_key]
        )


def test_long_chain_is_one_cluster(spark):
    # made-up applicants linked in a chain: i shares an email with i+1 when i is even, a phone when odd
    rows = []
    for i in range(40):
        email = f"c{i // 2}@x.com" if i % 2 == 0 else f"c{(i - 1) // 2}@x.com"
        phone = f"8{((i + 1) // 2):07d}" if i % 2 == 0 else f"8{((i + 1) // 2):07d}"
        rows.append((f"Person {i:02d}", email, None, phone, "f", "r"))
    df = spark.createDataFrame(rows, COLS)
    out = applicant_identity_clusters(df).collect()
    assert {r.cluster_size for r in out} == {40}
    assert {r.cluster_key for r in out} == {min("|".join([f"person {i:02d}", e, "", p]) for i, (_, e, _, p, _, _) in enumerate(rows))}


def test_only_links_of_shared_contacts_are_searched(spark, monkeypatch):
    # made-up applicants: two share a phone, the others share nothing
    rows = [(f"Solo {i}", f"s{i}@x.com", None, f"8000000{i}", "f", "r") for i in range(5)] + [("Ann", None, None, "80000001", "f", "r")]
    seen = []

    def noted(links, *more):
        seen.append((links.count(), dict(links.dtypes)))
        return search(links, *more)

    search = identity.connected_labels
    monkeypatch.setattr(identity, "connected_labels", noted)
    out = identity.applicant_identity_clusters(spark.createDataFrame(rows, COLS)).collect()
    assert seen == [(1, {"node": "bigint", "other": "bigint"})]
    assert sorted(r.cluster_size for r in out) == [1, 1, 1, 1, 2, 2]
