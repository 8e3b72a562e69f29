"""Stores replace whole runs, survive failures, and merge batches exactly once."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tillroll.plans import incremental, stores, tasks
from tillroll.plans.incremental import item_counter, merge_load_days
from tillroll.sinks.history import read_history, upsert_by_date
from tillroll.sinks.store import committed_versions, publish, read_published, replace_table
from tillroll.streaming import jobs as streaming


def test_replace_keeps_one_run(spark, scratch):
    target = os.path.join(scratch, "store")
    first = spark.createDataFrame([(1,), (2,)], "x long")
    second = spark.createDataFrame([(3,)], "x long")
    replace_table(first, target)
    assert sorted(r.x for r in replace_table(second, target).collect()) == [3]
    assert sorted(r.x for r in replace_table(second, target).collect()) == [3]


def test_failed_run_leaves_previous_content(spark, scratch):
    target = os.path.join(scratch, "store")
    replace_table(spark.createDataFrame([(1,)], "x long"), target)
    broken = spark.range(5).select(F.raise_error(F.lit("stopped on purpose")).alias("x"))
    with pytest.raises(Exception):
        replace_table(broken, target)
    assert [r.x for r in read_published(spark, target, "data").collect()] == [1]


def test_tables_of_one_version_are_replaced_together(spark, scratch):
    target = os.path.join(scratch, "store")
    publish({"a": spark.createDataFrame([(1,)], "x long"),
             "b": spark.createDataFrame([(1,)], "x long")}, target)
    broken = spark.range(3).select(F.raise_error(F.lit("stopped on purpose")).alias("x"))
    with pytest.raises(Exception):
        publish({"a": spark.createDataFrame([(2,)], "x long"), "b": broken}, target)
    assert [r.x for r in read_published(spark, target, "a").collect()] == [1]
    assert len(committed_versions(spark, target)) == 1


def test_history_replaces_only_its_date(spark, scratch):
    path = os.path.join(scratch, "history")
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    schema = "as_of date, x long"
    upsert_by_date(spark.createDataFrame([(d1, 1), (d1, 2)], schema), path)
    upsert_by_date(spark.createDataFrame([(d2, 5)], schema), path)
    upsert_by_date(spark.createDataFrame([(d1, 3)], schema), path)
    assert sorted(r.x for r in read_history(spark, path, date=d1).collect()) == [3]
    assert sorted(r.x for r in read_history(spark, path, date=d2).collect()) == [5]


def test_task_store_and_rerun(spark, sf0001, scratch):
    first = tasks.task_association_rules(spark, sf0001, store=scratch)
    again = tasks.task_association_rules(spark, sf0001, store=scratch)
    assert spark_rows(first) == spark_rows(again)


def test_run_task_checks_arguments_first(spark):
    with pytest.raises(ValueError):
        tasks.run_task(spark, "/no/such/folder", task=5)
    with pytest.raises(ValueError):
        tasks.run_task(spark, "/no/such/folder", task=4, s=0)
    with pytest.raises(ValueError):
        tasks.run_task(spark, "/no/such/folder", task=4, c=101)


def test_refresh_twice_equals_once(spark, sf0001, scratch):
    once = spark_rows(stores.refresh_result_store(spark, sf0001, target=scratch))
    twice = spark_rows(stores.refresh_result_store(spark, sf0001, target=scratch))
    assert once == twice


def _first_load_days(lines, days):
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    first = lines.agg(F.min(day)).first()[0]
    return lines.where(day < F.lit(first + dt.timedelta(days=days)))


def test_daily_merges_equal_one_catch_up(spark, sf0001, scratch):
    lines = _first_load_days(spark.read.parquet(os.path.join(sf0001, "trans.parquet")), 5)
    daily = merge_load_days(spark, lines, os.path.join(scratch, "daily"), one_day_at_a_time=True)
    catch_up = merge_load_days(spark, lines, os.path.join(scratch, "once"))
    assert spark_rows(daily.counts()) == spark_rows(catch_up.counts())
    before = spark_rows(daily.counts())
    merge_load_days(spark, lines, os.path.join(scratch, "daily"), one_day_at_a_time=True)
    assert spark_rows(daily.counts()) == before


def test_incremental_resumes_after_partial_load(spark, sf0001, scratch):
    lines = spark.read.parquet(os.path.join(sf0001, "trans.parquet"))
    root = os.path.join(scratch, "resume")
    early = _first_load_days(lines, 90)
    merge_load_days(spark, early, root)
    resumed = merge_load_days(spark, lines, root)
    fresh = merge_load_days(spark, lines, os.path.join(scratch, "fresh"))
    assert spark_rows(resumed.counts()) == spark_rows(fresh.counts())


def test_incremental_job_is_idempotent(spark, sf0001, scratch):
    once = spark_rows(incremental.incremental_item_counts(spark, sf0001, store=scratch))
    assert spark_rows(incremental.incremental_item_counts(spark, sf0001, store=scratch)) == once


def test_streaming_restart_gives_same_rows(spark, sf0001, scratch):
    first = spark_rows(streaming.streaming_item_support(spark, sf0001, store=scratch))
    assert spark_rows(streaming.streaming_item_support(spark, sf0001, store=scratch)) == first
    pairs = spark_rows(streaming.streaming_pair_counts(spark, sf0001, store=scratch + "-p"))
    assert spark_rows(streaming.streaming_pair_counts(spark, sf0001, store=scratch + "-p")) == pairs


def test_pair_counter_over_split_receipts(spark, scratch):
    """Lines of one receipt arriving in different batches count each pair once."""
    counter = streaming.PairCounter(spark, scratch)
    schema = "trans_id bigint, item_id bigint"
    counter.merge(spark.createDataFrame([(1, 10), (1, 11), (2, 10)], schema), 0)
    counter.merge(spark.createDataFrame([(1, 12), (1, 10), (2, 11), (3, None)], schema), 1)
    counter.merge(spark.createDataFrame([(1, 12)], schema), 1)
    got = {(r.item_a, r.item_b): r.support_count for r in counter.frequent(1).collect()}
    assert got == {(10, 11): 2, (10, 12): 1, (11, 12): 1}
    log = read_published(spark, f"{scratch}/pairs", "total").first()
    assert log["n_transactions"] == 3


def test_flat_layout_regroups_to_nested(spark, sf0001, scratch):
    from tillroll.operators import mining, rules
    from tillroll.plans.common import Inputs
    from tillroll.sinks.results import write_itemsets, write_rules

    inp = Inputs(spark, sf0001)
    sets = mining.frequent_itemsets(inp.tx, 1, 2)
    flat = write_itemsets(sets, os.path.join(scratch, "flat"), layout="flat")
    regrouped = flat.groupBy("set_id").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    assert sorted(tuple(r["items"]) for r in regrouped.collect()) == sorted(
        tuple(r["items"]) for r in sets.collect()
    )
    assert sorted(r["set_id"] for r in regrouped.collect()) == list(range(1, sets.count() + 1))
    found = rules.association_rules(inp.tx, 1, 1, 30)
    flat_rules = write_rules(found, os.path.join(scratch, "rules"), layout="flat", itemsets=sets)
    assert flat_rules.count() == found.count()
    stored_sets = read_published(spark, os.path.join(scratch, "rules"), "itemsets")
    ids = {r["set_id"] for r in stored_sets.collect()}
    assert {r["set_id"] for r in flat_rules.collect()} <= ids


def test_read_items_with_other_column_names(spark):
    from tillroll.sources.tables import read_items

    catalog = spark.createDataFrame(
        [(1, "old", dt.datetime(2026, 1, 1)), (1, None, dt.datetime(2026, 2, 1)), (2, "b", dt.datetime(2026, 1, 1))],
        "sku bigint, label string, changed timestamp",
    )
    names = {r["item_id"]: r["item_name"] for r in read_items(catalog, "sku", "label", "changed").collect()}
    assert names == {1: None, 2: "b"}


TRANS = "trans_id long, item_id long, store_id int, sold_at timestamp, loaded_at timestamp"


def _line(trans, item, day, store=1, hour=1):
    return (trans, item, store, dt.datetime(2026, 1, day), dt.datetime(2026, 1, day, hour))


def _totals(counter):
    return {r["item_id"]: (r["support_count"], r["n_lines"]) for r in counter.counts().collect()}


def test_merge_stopped_before_its_commit_loses_nothing(spark, scratch, monkeypatch):
    """A run stops after it wrote its state; another day arrives before the rerun."""
    from tillroll.sinks import incremental as sink

    first = [_line(1, 10, 1), _line(2, 10, 1)]

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(sink, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_load_days(spark, spark.createDataFrame(first, TRANS), scratch)
    lines = spark.createDataFrame([*first, _line(3, 10, 2)], TRANS)
    assert _totals(merge_load_days(spark, lines, scratch)) == {10: (3, 3)}


def test_later_lines_of_a_merged_day_count(spark, scratch):
    lines = [_line(1, 10, 1)]
    merge_load_days(spark, spark.createDataFrame(lines, TRANS), scratch)
    lines += [_line(2, 10, 1, hour=9), _line(1, 10, 1, hour=9)]
    assert _totals(merge_load_days(spark, spark.createDataFrame(lines, TRANS), scratch)) == {10: (2, 3)}


def test_copy_without_a_store_in_a_later_batch_counts_once(spark, scratch):
    counter = item_counter(spark, scratch)
    line = spark.createDataFrame([_line(1, 10, 1, store=None)], TRANS)
    counter.merge(line, 0)
    counter.merge(line, 1)
    assert _totals(counter) == {10: (1, 1)}


def test_stream_reads_part_files_and_later_ones(spark, scratch):
    """Two part files, then a third after the first run; the first batch has no usable line."""
    folder = os.path.join(scratch, "trans.parquet")

    def add(rows):
        spark.createDataFrame(rows, TRANS).coalesce(1).write.mode("append").parquet(folder)

    add([_line(None, 10, 1)])
    store = os.path.join(scratch, "store")
    assert streaming.streaming_pair_counts(spark, scratch, s=1, store=store).count() == 0
    add([_line(1, 10, 1), _line(1, 11, 1)])
    add([_line(2, 10, 2), _line(2, 11, 2), _line(3, 11, 2)])
    found = streaming.streaming_pair_counts(spark, scratch, s=1, store=store)
    assert spark_rows(found) == spark_rows(
        streaming.streaming_pair_counts(spark, scratch, s=1, store=os.path.join(scratch, "clean"))
    )
    assert [r["support_count"] for r in found.collect()] == [2]


def test_rules_from_batches_equal_rules_from_all_lines(spark, scratch):
    """Receipts are split over three batches, and sets become frequent and rare again on the way."""
    from tillroll.operators import mining, rules

    rng = random.Random(5)
    lines = [(t, i) for t in range(120) for i in range(7) if rng.random() < (0.8 if i < 4 or t > 80 else 0.2)]
    batches = [[], [], []]
    for line in lines:
        rng.choice(batches).append(line)
    batches[1] += batches[0][:40]
    schema = "trans_id long, item_id long"
    counter = streaming.RuleCounter(spark, scratch, 30, 4)
    for k, rows in enumerate(batches):
        counter.merge(spark.createDataFrame(rows, schema), k)
        so_far = spark.createDataFrame([x for batch in batches[: k + 1] for x in batch], schema)
        catalog = spark.createDataFrame([(i,) for i in range(6)], "item_id long")
        itemsets, found = counter.itemsets_and_rules(60, catalog)
        assert spark_rows(itemsets) == spark_rows(mining.frequent_itemsets(so_far, 30, 4, catalog=catalog))
        assert spark_rows(found) == spark_rows(rules.association_rules(so_far, 30, 3, 60, catalog=catalog))
    assert itemsets.where("set_size = 4").count() > 0


def test_carts_follow_changed_rules(spark, scratch):
    catalog = spark.createDataFrame([(10,), (11,), (12,)], "item_id long")
    sales = streaming.RuleCounter(spark, os.path.join(scratch, "sales"), 1)
    sales.merge(spark.createDataFrame([(1, 10), (1, 11)], "trans_id long, item_id long"), 0)
    carts = streaming.CartRecommender(spark, scratch, sales, 30, catalog)
    carts.merge(spark.createDataFrame([(7, 10)], "cart_id long, item_id long"), 0)
    assert [r["item_id"] for r in carts.current().collect()] == [11]
    more = [(k, item) for k in range(2, 9) for item in (10, 12)]
    sales.merge(spark.createDataFrame(more, "trans_id long, item_id long"), 1)
    carts.refresh()
    assert [r["item_id"] for r in carts.current().collect()] == [12]


def test_history_rerun_without_rows_clears_the_date(spark, scratch):
    path = os.path.join(scratch, "history")
    rows = spark.createDataFrame([(dt.date(2026, 1, d), [1], d) for d in (1, 2)], "as_of date, items array<long>, n int")
    for day in (1, 2):
        upsert_by_date(rows.where(F.col("n") == day), path, dt.date(2026, 1, day))
    upsert_by_date(rows.limit(0), path, dt.date(2026, 1, 2))
    assert [r["n"] for r in read_history(spark, path).collect()] == [1]


def test_exported_name_with_a_line_break_stays_on_one_line(spark, scratch):
    from tillroll.sinks.text import export_lines

    lines = spark.createDataFrame([("{ red\r\nwine } -> { cheese }",)], "line string")
    assert [r["line"] for r in export_lines(lines, scratch).collect()] == ["{ red wine } -> { cheese }"]


def test_tables_of_one_version_belong_together(spark, scratch):
    from tillroll.sinks.store import Published, publish

    publish({"a": spark.range(1), "b": spark.range(1)}, scratch)
    opened = Published(spark, scratch)
    publish({"a": spark.range(5), "b": spark.range(5)}, scratch)
    assert (opened.table("a").count(), opened.table("b").count()) == (1, 1)


def test_support_above_100_finds_nothing(spark):
    from tillroll.operators import mining, rules

    sold = spark.createDataFrame([(1, 10), (1, 11)], "trans_id long, item_id long")
    assert mining.frequent_itemsets(sold, 101, 3).count() == 0
    assert rules.association_rules(sold, 101, 2, 0).count() == 0


def test_named_report_replaces_its_tables(spark, sf0001):
    first = spark_rows(stores.named_table_report(spark, sf0001))
    rows = [r["line_no"] for r in stores.named_table_report(spark, sf0001).collect() if r["section"] == "rules"]
    assert rows == list(range(1, len(rows) + 1)) and len(rows) == spark.table("mined_rules").count()
    assert spark_rows(stores.named_table_report(spark, sf0001)) == first
