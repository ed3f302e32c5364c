"""Physical plans: pushdown, pruning, join strategies and pre-shuffle reductions."""

import re


from tablewright.operators import joins
from tablewright.plans import estimates, events, orders, sales, skew
from tablewright.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


def test_country_filter_reaches_the_scan(spark, sf):
    plan = _plan(orders.country_orders(spark, sf))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,IN)]" in plan
    assert "ReadSchema: struct<order_id:bigint,customer_id:string,country:string,amount:double>" in plan


def test_region_totals_reduce_before_the_join(spark, sf):
    plan = _final_plan(sales.sales_by_region(spark, sf))
    assert plan.count("HashAggregate") >= 4
    assert "ReadSchema: struct<customer_id:string,amount:bigint>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_broadcast_only_behind_the_size_check(spark, sf):
    small = _plan(skew.broadcast_customer_join(spark, sf))
    assert "BroadcastHashJoin" in small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = _plan(skew.broadcast_customer_join(spark, sf))
        assert "BroadcastHashJoin" not in big and "SortMergeJoin" in big
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dedup_limits_groups_before_the_shuffle(spark, sf):
    plan = _plan(sales.dedup_daily_sales(spark, sf))
    assert "WindowGroupLimit" in plan
    assert plan.index("WindowGroupLimit") < plan.rindex("Exchange") or "Partial" in plan


def test_adaptive_skew_join_splits_the_hot_partition(spark, sf):
    keys = ("spark.sql.adaptive.skewJoin.skewedPartitionFactor",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        sales_df = tables.daily_sales(spark, sf).repartition(8)
        joined = joins.adaptive_skew_join(sales_df, tables.customer_dim(spark, sf), "customer_id",
                                          skewed_partition_factor=2.0,
                                          skewed_partition_bytes="16KB",
                                          advisory_partition_bytes="16KB")
        plan = _final_plan(joined)
        assert "SortMergeJoin" in plan and "skew=true" in plan
    finally:
        for k in keys:
            spark.conf.unset(k)
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_quantiles_and_hot_keys_use_bounded_aggregates(spark, sf):
    assert "percentile_approx" in _plan(estimates.approx_order_amount_quantiles(spark, sf))
    plan = _plan(estimates.approx_hot_customers(spark, sf))
    assert re.search(r"customer_id#\d+ IN \(", plan)


def test_event_parsing_stays_in_the_jvm(spark, sf):
    plan = _plan(events.event_amount_by_city(spark, sf))
    assert "from_json" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_balanced_windows_shuffle_the_rows_once(spark, sf):
    plan = _final_plan(sales.sale_changes(spark, sf))
    ranges = [line for line in plan.splitlines()
              if "Exchange rangepartitioning(_tw_key_hash" in line and "ReusedExchange" not in line]
    assert len(ranges) == 1
    assert "ReusedExchange" in plan
    assert "Exchange hashpartitioning(customer_id" not in plan


def test_top_customers_rank_before_the_region_shuffle(spark, sf):
    plan = _plan(sales.top_customers_by_region(spark, sf))
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines)
               if "WindowGroupLimit [region" in line and line.rstrip().endswith("Partial")]
    shuffle = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(region" in line]
    assert partial and shuffle and partial[0] > shuffle[0]
    assert "partial_sum(amount" in plan


def test_best_sale_per_day_needs_no_window(spark, sf):
    assert "Window" not in _plan(sales.dedup_sales_by_region(spark, sf))


def test_tag_totals_parse_each_document_once(spark, sf):
    plan = events.event_tag_totals(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(customer_id") == 1
