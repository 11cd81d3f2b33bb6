"""Reports and batch reports against their DuckDB statements, on three datasets."""

import pytest

from carechain import jobs
from carechain.operators import reports as R

from .helpers import diff, duck_rows, same_rows, spark_rows

CASES = [
    ("hospital_total_expenditure", R.HOSPITAL_TOTAL_EXPENDITURE_SQL),
    ("hospital_transactions_report", R.HOSPITAL_TRANSACTIONS_REPORT_SQL),
    ("num_of_admin_list", R.NUM_OF_ADMIN_LIST_SQL),
    ("product_usage_list", R.PRODUCT_USAGE_LIST_SQL),
    ("manufacturer_catalog_report", R.MANUFACTURER_CATALOG_REPORT_SQL),
    ("doctor_subordinate_usage_log_report", R.DOCTOR_SUBORDINATE_USAGE_LOG_REPORT_SQL),
    ("explore_product", R.EXPLORE_PRODUCT_SQL),
    ("show_product_usage", R.SHOW_PRODUCT_USAGE_SQL),
    ("show_hospital_aggregate_usage", R.SHOW_HOSPITAL_AGGREGATE_USAGE_SQL),
    ("business_search", R.BUSINESS_SEARCH_SQL),
    ("manufacturer_transaction_report", R.MANUFACTURER_TRANSACTION_REPORT_SQL),
    ("get_user_types", R.GET_USER_TYPES_SQL),
    ("priced_purchase_lines", R.PRICED_PURCHASE_LINES_SQL),
    ("all_hospital_transactions", R.ALL_HOSPITAL_TRANSACTIONS_SQL),
    ("all_manufacturer_catalogs", R.ALL_MANUFACTURER_CATALOGS_SQL),
    ("all_manager_subordinate_usage", R.ALL_MANAGER_SUBORDINATE_USAGE_SQL),
    ("all_product_offers", R.ALL_PRODUCT_OFFERS_SQL),
    ("all_manufacturer_transactions", R.ALL_MANUFACTURER_TRANSACTIONS_SQL),
    ("spend_by_hospital_and_manufacturer", R.SPEND_BY_HOSPITAL_AND_MANUFACTURER_SQL),
    ("revenue_by_manufacturer", R.REVENUE_BY_MANUFACTURER_SQL),
    ("usage_by_hospital_and_product", R.USAGE_BY_HOSPITAL_AND_PRODUCT_SQL),
    ("business_search_batch", R.BUSINESS_SEARCH_BATCH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "medium_dir"])
def test_report_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(folder, sql)
    assert same_rows(got, want), diff(got, want)
