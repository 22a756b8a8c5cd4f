"""Physical plan shape of the core jobs: pushdown, single scans, no Python in the hot path."""

from __future__ import annotations

import re

from farebox.plans import invoice, quality, reports


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_extract_reads_attributes_once_with_pushed_key_filter(spark, sf001):
    plan = _formatted(spark, invoice.run_invoice_extract(spark, sf001))
    scans = re.findall(r"Scan parquet [^\n]*", plan)
    meta_scans = [s for s in re.findall(r"\(\d+\) Scan parquet[^\n]*\n(?:[^\n]+\n)*?Location[^\n]*", plan) if "postmeta" in s]
    assert len(meta_scans) == 1, scans
    assert re.search(r"PushedFilters: \[In\(meta_key, \[chbs_base_location_distance", plan)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(post_type,chbs_booking\)", plan)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_extract_prunes_unused_columns(spark, sf001):
    plan = _formatted(spark, invoice.run_order_pricing(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert any(s == "struct<post_id:bigint,meta_key:string,meta_value:string>" for s in schemas)
    assert all("post_title" not in s and "post_name" not in s for s in schemas)


def test_period_filter_reaches_the_posts_scan(spark, sf001):
    plan = _formatted(spark, reports.run_period_totals_from_extract(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(post_date,", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(post_date,", plan)


def test_numbered_users_join_the_offsets_of_their_partitions(spark, sf001):
    from farebox.plans.users import global_sequence, run_users_by_signup

    assert "map(" not in run_users_by_signup(spark, sf001)._jdf.queryExecution().toString()
    rows = spark.range(1000, numPartitions=7).where("id % 7 < 3 or id > 900").orderBy("id")
    got = global_sequence(rows).collect()
    assert sorted((r.id, r.seq) for r in got) == [(r.id, n) for n, r in enumerate(rows.collect(), 1)]
    assert global_sequence(rows.limit(0)).count() == 0


def test_period_ids_are_sent_once_to_the_attributes(spark, sf001):
    df = invoice.run_invoice_extract_period(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert re.search(r"BroadcastHashJoin \[post_id#\d+L\], \[post_id#\d+L\], LeftSemi", final) and "Generate explode" not in final


def test_attribute_rows_are_dealt_out_before_they_are_sorted(spark, sf001):
    for run in (quality.run_attribute_max_text, quality.run_booking_attribute_map):
        first = run(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().rsplit("Aggregate", 1)[1]
        assert "RepartitionByExpression [meta_id" in first
