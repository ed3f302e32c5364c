"""Each job with an exact answer against its expected-result SQL, run by DuckDB on the same
tables, at sf0.01 and on the table copies with NULLs, repeats and dirty keys."""

import pytest

from tablewright.plans import baskets, customers, employees, events, orders, sales, skew
from tablewright.streaming import events as stream_events
from tablewright.streaming import sales as stream_sales

from .conftest import bag, duck

JOBS = [
    (sales.sales_by_region, sales.SALES_BY_REGION_SQL),
    (sales.customers_with_sales, sales.CUSTOMERS_WITH_SALES_SQL),
    (sales.customers_without_sales, sales.CUSTOMERS_WITHOUT_SALES_SQL),
    (sales.sale_changes, sales.SALE_CHANGES_SQL),
    (sales.dedup_daily_sales, sales.DEDUP_DAILY_SALES_SQL),
    (sales.number_daily_sales, sales.NUMBER_DAILY_SALES_SQL),
    (sales.sales_by_customer, sales.SALES_BY_CUSTOMER_SQL),
    (sales.count_sales_rows, sales.COUNT_SALES_ROWS_SQL),
    (sales.top_sales, sales.TOP_SALES_SQL),
    (sales.daily_region_sales, sales.DAILY_REGION_SALES_SQL),
    (sales.dedup_sales_by_region, sales.DEDUP_SALES_BY_REGION_SQL),
    (sales.inactive_customers_by_region, sales.INACTIVE_CUSTOMERS_BY_REGION_SQL),
    (skew.broadcast_customer_join, skew.SALES_JOIN_CUSTOMERS_SQL),
    (skew.adaptive_skew_join, skew.SALES_JOIN_CUSTOMERS_SQL),
    (skew.salted_join, skew.SALES_LEFT_JOIN_CUSTOMERS_SQL),
    (skew.hot_customer_profile, skew.HOT_CUSTOMER_PROFILE_SQL),
    (orders.country_orders, orders.COUNTRY_ORDERS_SQL),
    (orders.order_size_bands, orders.ORDER_SIZE_BANDS_SQL),
    (orders.high_value_orders, orders.HIGH_VALUE_ORDERS_SQL),
    (orders.orders_by_amount, orders.ORDERS_BY_AMOUNT_SQL),
    (orders.country_name_lookup, orders.COUNTRY_NAME_LOOKUP_SQL),
    (orders.order_validation, orders.ORDER_VALIDATION_SQL),
    (orders.country_band_summary, orders.COUNTRY_BAND_SUMMARY_SQL),
    (orders.orders_with_region, orders.ORDERS_WITH_REGION_SQL),
    (orders.high_value_orders_by_region, orders.HIGH_VALUE_ORDERS_BY_REGION_SQL),
    (employees.clean_employees, employees.CLEAN_EMPLOYEES_SQL),
    (employees.employee_addresses, employees.EMPLOYEE_ADDRESSES_SQL),
    (employees.employee_skills, employees.EMPLOYEE_SKILLS_SQL),
    (employees.department_payroll, employees.DEPARTMENT_PAYROLL_SQL),
    (employees.city_payroll, employees.CITY_PAYROLL_SQL),
    (employees.skill_directory, employees.SKILL_DIRECTORY_SQL),
    (events.normalize_events, events.NORMALIZE_EVENTS_SQL),
    (events.event_tags_outer, events.EVENT_TAGS_OUTER_SQL),
    (events.event_parse_check, events.EVENT_PARSE_CHECK_SQL),
    (events.event_amount_by_city, events.EVENT_AMOUNT_BY_CITY_SQL),
    (events.event_tag_totals, events.EVENT_TAG_TOTALS_SQL),
    (events.events_by_region, events.EVENTS_BY_REGION_SQL),
    (events.dedup_feed_documents, events.DEDUP_FEED_DOCUMENTS_SQL),
    (orders.load_web_orders, orders.LOAD_WEB_ORDERS_SQL),
    (customers.customer_overview, customers.CUSTOMER_OVERVIEW_SQL),
    (customers.customer_city_history, customers.CUSTOMER_CITY_HISTORY_SQL),
    (customers.sales_by_city, customers.SALES_BY_CITY_SQL),
    (customers.unknown_customers, customers.UNKNOWN_CUSTOMERS_SQL),
    (customers.city_residents, customers.CITY_RESIDENTS_SQL),
    (sales.recent_customer_sales, sales.RECENT_CUSTOMER_SALES_SQL),
    (sales.customer_retention, sales.CUSTOMER_RETENTION_SQL),
    (sales.region_growth, sales.REGION_GROWTH_SQL),
    (sales.monthly_region_sales, sales.MONTHLY_REGION_SALES_SQL),
    (sales.weekly_region_sales, sales.WEEKLY_REGION_SALES_SQL),
    (sales.returning_customers, sales.RETURNING_CUSTOMERS_SQL),
    (sales.customer_lifetime, sales.CUSTOMER_LIFETIME_SQL),
    (sales.top_customers_by_region, sales.TOP_CUSTOMERS_BY_REGION_SQL),
    (orders.order_rejections_by_country, orders.ORDER_REJECTIONS_BY_COUNTRY_SQL),
    (baskets.parts_ordered_together, baskets.PARTS_ORDERED_TOGETHER_SQL),
]

STREAM_JOBS = [
    (stream_events.stream_normalize_events, stream_events.STREAM_NORMALIZE_EVENTS_SQL),
    (stream_events.stream_event_city_windows, stream_events.STREAM_EVENT_CITY_WINDOWS_SQL),
    (stream_events.stream_late_event_split, stream_events.STREAM_LATE_EVENT_SPLIT_SQL),
    (stream_events.stream_feed_dedup, stream_events.STREAM_FEED_DEDUP_SQL),
    (stream_sales.stream_sales_ingest, stream_sales.STREAM_SALES_INGEST_SQL),
    (stream_sales.stream_region_totals, stream_sales.STREAM_REGION_TOTALS_SQL),
]

# Jobs whose row order is part of the result, with the column that carries it.
ORDERED = {"top_sales": 0, "orders_by_amount": 0, "country_orders": 2}


def _check(spark, base_dir, job, sql):
    got = [tuple(r) for r in job(spark, base_dir).collect()]
    want = duck(base_dir).execute(sql).fetchall()
    assert bag(got) == bag(want)
    col = ORDERED.get(job.__name__)
    if col is not None:
        assert [r[col] for r in got] == [r[col] for r in want]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, sf, job, sql):
    _check(spark, sf, job, sql)


@pytest.mark.parametrize("job,sql", JOBS + STREAM_JOBS,
                         ids=[j.__name__ for j, _ in JOBS + STREAM_JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    _check(spark, odd, job, sql)


def test_result_columns(spark, sf):
    assert sales.sale_changes(spark, sf).dtypes == [
        ("sale_id", "bigint"), ("customer_id", "string"), ("sale_date", "string"),
        ("amount", "bigint"), ("previous_amount", "bigint"), ("day_over_day_change", "bigint")]
    assert sales.number_daily_sales(spark, sf).dtypes[-1] == ("row_number", "int")
    assert events.normalize_events(spark, sf).dtypes == [
        ("feed_id", "bigint"), ("customer_id", "string"), ("city", "string"), ("age", "int"),
        ("amount", "double"), ("tags", "array<string>")]
    assert skew.hot_customer_profile(spark, sf).dtypes == [
        ("customer_id", "string"), ("rows", "bigint"), ("share", "double"), ("is_hot", "boolean")]
