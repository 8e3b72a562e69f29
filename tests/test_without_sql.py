"""Jobs whose result SQL cannot state, checked against brute force or error bounds."""

from __future__ import annotations

import itertools
import os
import unicodedata
from collections import Counter
from fractions import Fraction

import duckdb
import pytest

from tillroll.functions.text import normalize_text
from tillroll.plans import approx, quality, search


def _holdings(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT trans_id, item_id FROM read_parquet('{folder}/trans.parquet') "
        "WHERE trans_id IS NOT NULL AND item_id IS NOT NULL"
    ).fetchall()
    n = con.execute(
        f"SELECT count(DISTINCT trans_id) FROM read_parquet('{folder}/trans.parquet')"
    ).fetchall()[0][0]
    catalog = {r[0] for r in con.execute(
        f"SELECT DISTINCT item_id FROM read_parquet('{folder}/item_catalog.parquet')"
    ).fetchall()}
    baskets = {}
    for t, i in rows:
        baskets.setdefault(t, set()).add(i)
    return baskets, n, catalog


def _apriori(baskets, n, s, max_size=None):
    """Plain Apriori over Python sets: exact, slow, obviously right."""
    need = Fraction(str(s)) * n / 100
    counts = Counter(i for b in baskets.values() for i in b)
    level = {(i,): c for i, c in counts.items() if c >= need}
    out = dict(level)
    k = 2
    while level and (max_size is None or k <= max_size):
        items = sorted({i for s_ in level for i in s_})
        frequent_prev = set(level)
        cands = set()
        for a in level:
            for i in items:
                if i > a[-1]:
                    c = a + (i,)
                    if all(sub in frequent_prev for sub in itertools.combinations(c, k - 1)):
                        cands.add(c)
        tally = Counter()
        for b in baskets.values():
            for c in cands:
                if set(c) <= b:
                    tally[c] += 1
        level = {c: v for c, v in tally.items() if v >= need}
        out.update(level)
        k += 1
    return out


def test_unbounded_search_matches_apriori(spark, sf001):
    baskets, n, catalog = _holdings(sf001)
    baskets = {t: b & catalog for t, b in baskets.items()}
    expected = _apriori(baskets, n, 0.3)
    got = {tuple(r["items"]): r["support_count"]
           for r in search.frequent_itemsets_unbounded(spark, sf001).collect()}
    assert got == expected


def test_level_summary_matches_generate_prune_count(spark, sf001):
    baskets, n, catalog = _holdings(sf001)
    baskets = {t: b & catalog for t, b in baskets.items()}
    frequent = _apriori(baskets, n, 1)
    rows = {r["k"]: (r["n_generated"], r["n_kept"], r["n_frequent"])
            for r in search.candidate_level_summary(spark, sf001).collect()}
    for k, (generated, kept, found) in rows.items():
        smaller = [set(s) for s in frequent if len(s) < k]
        unions = set()
        for a, b in itertools.combinations(smaller, 2):
            u = a | b
            if len(u) == k:
                unions.add(tuple(sorted(u)))
        previous = {s for s in frequent if len(s) == k - 1}
        kept_sets = {u for u in unions
                     if all(sub in previous for sub in itertools.combinations(u, k - 1))}
        assert generated == len(unions)
        assert kept == len(kept_sets)
        assert found == len([u for u in kept_sets if u in frequent])
    assert rows[max(rows)][1] == 0


def test_sampled_itemsets_are_exact_below_the_sampling_size(spark, sf001):
    sampled = {tuple(r["items"]): r["est_support_pct"]
               for r in approx.sampled_frequent_itemsets(spark, sf001).collect()}
    exact = {tuple(r["items"]): r["support_pct"]
             for r in search.frequent_itemsets(spark, sf001, s=1, K=3).collect()}
    assert sampled == exact


def test_sampled_itemsets_within_bounds_when_sampling(spark):
    """At 0.1 scale (over 100,000 transactions) the job samples 10 percent."""
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.1")
    found = {tuple(r["items"]): r["est_support_pct"]
             for r in approx.sampled_frequent_itemsets(spark, folder).collect()}
    exact = {tuple(r["items"]): r["support_pct"]
             for r in search.frequent_itemsets(spark, folder, s=0.5, K=3).collect()}
    for items, pct in exact.items():
        if pct >= 1.5:
            assert items in found
    for items, est in found.items():
        assert items in exact and abs(est - exact[items]) <= 0.5 + 1e-9


def test_approx_counts_within_bounds(spark, sf001):
    baskets, n, _ = _holdings(sf001)
    est_n = approx.approx_transaction_count(spark, sf001).first()["est_transactions"]
    assert abs(est_n - n) <= 0.02 * n
    per_item = Counter(i for b in baskets.values() for i in b)
    est = {r["item_id"]: r["est_transactions"]
           for r in approx.approx_item_support(spark, sf001).collect()}
    assert set(est) == set(per_item)
    misses = sum(1 for i, c in per_item.items() if abs(est[i] - c) > 0.05 * c)
    assert misses <= len(per_item) / 100
    assert min(est.values()) >= 1


def test_top_pairs_from_a_sample_within_bounds(spark, sf001, monkeypatch):
    """A wide error bound makes the job count on a sample, even of few transactions."""
    baskets, _, _ = _holdings(sf001)
    pairs = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    shares = []
    sample = approx.sample_transactions
    monkeypatch.setattr(approx, "sample_transactions", lambda tx, share: shares.append(share) or sample(tx, share))
    got = approx.approx_top_pairs(spark, sf001, k=20, relative_error=0.4, pilot=0.3).collect()
    assert len(shares) == 2 and shares[1] < 1
    t = sorted(pairs.values(), reverse=True)[19]
    assert len(got) == 20
    for r in got:
        exact = pairs[(r["item_a"], r["item_b"])]
        assert exact >= 0.6 * t and abs(r["est_count"] - exact) <= 0.4 * exact


def test_approx_top_pairs_within_bounds(spark, sf001):
    baskets, _, _ = _holdings(sf001)
    pairs = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    ordered = sorted(pairs.values(), reverse=True)
    t = ordered[99]
    got = approx.approx_top_pairs(spark, sf001).collect()
    assert len(got) == 100
    returned = {(r["item_a"], r["item_b"]): r["est_count"] for r in got}
    for pair, est in returned.items():
        assert pairs[pair] >= 0.9 * t
        assert abs(est - pairs[pair]) <= 0.02 * pairs[pair]
    for pair, c in pairs.items():
        if c > 1.1 * t:
            assert pair in returned
    assert [r["rank"] for r in got] == list(range(1, 101))


def test_shared_names_match_python_normalisation(spark, sf001):
    con = duckdb.connect()
    rows = con.execute(
        "SELECT item_id, item_name FROM (SELECT item_id, item_name, row_number() OVER "
        "(PARTITION BY item_id ORDER BY updated_at DESC) rn "
        f"FROM read_parquet('{sf001}/item_catalog.parquet')) WHERE rn = 1 AND item_name IS NOT NULL"
    ).fetchall()
    groups = {}
    for item_id, name in rows:
        groups.setdefault(normalize_text(name), set()).add(item_id)
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r["normalized_name"]: list(r["item_ids"])
           for r in quality.shared_item_names(spark, sf001).collect()}
    assert got == expected


def test_normalisation_rules():
    decomposed = unicodedata.normalize("NFD", "  Crème   BRÛLÉE ")
    assert normalize_text(decomposed) == "crème brûlée"
    assert normalize_text("STRASSE") == normalize_text("straße")


def test_dirty_tables_run(spark):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty tables")
    assert search.frequent_itemsets_unbounded(spark, folder).count() > 0
    assert search.candidate_level_summary(spark, folder).count() >= 1


def test_fpgrowth_equals_levelwise_on_catalogued_sales(spark, sf001):
    from tillroll.operators import mining
    from tillroll.plans.common import Inputs

    inp = Inputs(spark, sf001)
    level = {tuple(r["items"]): r["support_count"]
             for r in mining.frequent_itemsets(inp.tx, 0.3, None, catalog=inp.catalog).collect()}
    fp = {tuple(r["items"]): r["support_count"]
          for r in mining.frequent_itemsets(inp.tx, 0.3, None, catalog=inp.catalog,
                                            method="fpgrowth").collect()}
    assert fp == level
