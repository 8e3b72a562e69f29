"""Counts beyond what test tables reach, and counts that a stream keeps; all rows are made up."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from tillroll.functions.values import square_order
from tillroll.operators.rules import telling_rules
from tillroll.plans import quality
from tillroll.plans.approx import sample_transactions
from tillroll.sinks.increments import Increments
from tillroll.streaming import jobs as streaming

TERA = 10**12


def test_squares_over_counts_are_ordered_exactly(spark):
    draw = random.Random(5)
    rows = [(n := draw.randint(1, 5 * TERA), n + draw.randint(0, 3)) for _ in range(200)] + [(TERA, TERA), (TERA - 1, TERA), (3, 9), (2, 4)]
    ordered = spark.createDataFrame(rows, "a long, b long").orderBy(*square_order("a", "b"), "a").collect()
    assert [tuple(x) for x in ordered] == sorted(rows, key=lambda x: (Fraction(x[0] ** 2, x[1]), x[0]))


def test_lift_of_huge_counts(spark):
    rules = spark.createDataFrame(
        [([1], 2, 2 * TERA, 4 * TERA, 20.0, 50.0)],
        "antecedent array<long>, consequent long, support_count long, antecedent_count long, support_pct double, confidence_pct double",
    )
    itemsets = spark.createDataFrame([([2], 1, 3 * TERA)], "items array<long>, set_size long, support_count long")
    assert telling_rules(rules, itemsets, 10 * TERA).first()["lift"] == pytest.approx(5 / 3)


def test_tiny_samples_have_the_share_asked_for(spark):
    tx = spark.range(3_000_000).withColumnRenamed("id", "trans_id")
    assert sample_transactions(tx, 2.5e-5).count() == pytest.approx(75, abs=35)


def test_increments_add_up_and_count_a_replayed_batch_once(spark, scratch, monkeypatch):
    monkeypatch.setattr("tillroll.sinks.increments._TOGETHER", 2)
    counts = Increments(spark, scratch, ["k"], ["n"])
    assert counts.totals() is None
    for batch in range(7):
        for _ in range(2):
            counts.add(spark.createDataFrame([("a", 1), ("b", batch), ("a", 1)], "k string, n long"), batch)
        assert {x["k"]: x["n"] for x in counts.totals().collect()} == {"a": 2 * (batch + 1), "b": batch * (batch + 1) // 2}
    assert sorted(os.listdir(os.path.join(scratch, "level-2"))) == ["0"]


def test_day_counts_over_many_batches(spark, scratch):
    """Lines of a receipt, and exact copies, that come in different batches, with a stop in between."""
    schema = "trans_id bigint, item_id bigint, store_id int, sold_at timestamp, loaded_at timestamp"
    draw = random.Random(9)
    folder, store = os.path.join(scratch, "trans.parquet"), os.path.join(scratch, "store")
    pairs, lines = defaultdict(set), defaultdict(set)
    for _ in range(4):
        for _ in range(2):
            rows = [
                (draw.choice([None, 1, 2, 3]), draw.choice([None, 7, 8]), draw.choice([None, 1]), f"2026-01-0{draw.randint(1, 2)}", f"2026-01-1{draw.randint(1, 2)}")
                for _ in range(25)
            ]
            for row in rows:
                if row[0] is not None and row[1] is not None:
                    pairs[row[3], row[1]].add(row[0])
                    lines[row[3], row[1]].add(row)
            made = spark.createDataFrame(rows, "trans_id bigint, item_id bigint, store_id int, sold_at string, loaded_at string")
            typed = made.selectExpr(*[f"cast({x.split()[0]} as {x.split()[1]}) as {x.split()[0]}" for x in schema.split(", ")])
            typed.coalesce(1).write.mode("append").parquet(folder)
        found = streaming.streaming_item_support(spark, scratch, store=store, max_files_per_trigger=1).collect()
        assert {(str(x["sale_date"]), x["item_id"]): (x["support_count"], x["n_lines"]) for x in found} == {
            key: (len(held), len(lines[key])) for key, held in pairs.items()
        }


def test_basket_sizes_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "_LINES_IN_TASK", 10)
    lines = [(t, x) for t in range(40) for x in range(t % 5)] * 2 + [(t, None) for t in range(40)] + [(None, 1)]
    rows = spark.createDataFrame(lines, "trans_id long, item_id long").selectExpr(
        "*", "1 store_id", "timestamp'2026-01-01' sold_at", "timestamp'2026-01-01' loaded_at"
    )
    rows.write.parquet(f"{tmp_path}/trans.parquet")
    found = quality.basket_size_histogram(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(size, 8) for size in range(5)]
    # 200 lines with a receipt; they are exchanged once
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning(trans_id") == 1 and re.search(r"hashpartitioning\(trans_id#\d+L, 20\)", plan)


def test_a_stream_keeps_only_the_facts_it_counts(spark, tmp_path, monkeypatch):
    """Lines are told apart where they are counted, not where only transactions are."""
    rows = spark.createDataFrame([(1, 5, 1), (1, 5, 1), (1, 5, 2), (2, 5, 1)], "trans_id long, item_id long, hour int").selectExpr(
        "trans_id", "item_id", "1 store_id", "timestamp'2026-01-01' sold_at", "timestamp'2026-01-01' + make_interval(0, 0, 0, 0, hour) loaded_at"
    )
    rows.write.parquet(f"{tmp_path}/trans.parquet")
    kept, add = [], Increments.add

    def added(self, batch, number):
        kept.append(batch.count())
        add(self, batch, number)

    monkeypatch.setattr(Increments, "add", added)
    windowed = streaming.streaming_windowed_item_support(spark, str(tmp_path), store=f"{tmp_path}/windowed")
    assert [x["support_count"] for x in windowed.collect()] == [2] and sum(kept) == 2
    kept.clear()
    whole = streaming.streaming_item_support(spark, str(tmp_path), store=f"{tmp_path}/whole")
    assert [(x["support_count"], x["n_lines"]) for x in whole.collect()] == [(2, 3)] and sum(kept) == 5


def test_the_state_of_a_stream_is_not_counted_key_by_key(spark, tmp_path, monkeypatch):
    key, seen, run = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", [], streaming._run
    monkeypatch.setattr(streaming, "_run", lambda *args: (seen.append(spark.conf.get(key)), run(*args)))
    before = spark.conf.get(key, None)
    rows = spark.createDataFrame([(1, 5)], "trans_id long, item_id long").selectExpr("*", "1 store_id", "timestamp'2026-01-01' sold_at", "timestamp'2026-01-01' loaded_at")
    rows.write.parquet(f"{tmp_path}/trans.parquet")
    assert streaming.streaming_item_support(spark, str(tmp_path), store=f"{tmp_path}/store").count() == 1
    assert seen == ["false"] and spark.conf.get(key, None) == before
