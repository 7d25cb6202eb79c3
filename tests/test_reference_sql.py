"""Every job with reference SQL returns the same rows as the SQL in DuckDB."""

import pytest

from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tillscope.plans import jobs
from tillscope.plans import reference_sql as sql

CASES = {
    "conform_shoppers": (jobs.conform_shoppers_job, sql.CONFORMED_SHOPPERS_SQL),
    "conform_purchases": (jobs.conform_purchases_job, sql.CONFORMED_PURCHASES_SQL),
    "date_purchases": (jobs.date_purchases_job, sql.DATED_PURCHASES_SQL),
    "mask_postcode": (jobs.mask_postcode_job, sql.POSTCODE_MASK_BY_TEXT_LENGTH_SQL),
    "age_bands": (jobs.age_bands_job, sql.CODED_AGE_BANDS_SQL),
    "age_bands_complete": (jobs.age_bands_complete_job, sql.COMPLETE_AGE_BANDS_SQL),
    "customers_under_age": (jobs.customers_under_age_job, sql.SHOPPERS_UNDER_20_SQL),
    "exclude_under_age": (jobs.exclude_under_age_job, sql.SHOPPERS_20_AND_OVER_SQL),
    "cell_sizes": (jobs.cell_sizes_job, sql.CELL_SIZES_SQL),
    "mask_by_cell_size": (jobs.mask_by_cell_size_job, sql.POSTCODE_MASK_LARGE_CELLS_SQL),
    "mask_small_cells": (jobs.mask_small_cells_job, sql.POSTCODE_MASK_SMALL_CELLS_SQL),
    "age_band_counts_by_state": (jobs.age_band_counts_by_state_job, sql.AGE_BAND_COUNTS_BY_STATE_SQL),
    "preview_shoppers": (jobs.preview_shoppers_job, sql.FIRST_50_SHOPPERS_SQL),
    "join_shoppers_purchases": (jobs.join_shoppers_purchases_job, sql.SHOPPER_PURCHASE_PAIRS_SQL),
    "orphan_purchases": (jobs.orphan_purchases_job, sql.ORPHAN_PURCHASES_SQL),
    "known_purchases": (jobs.known_purchases_job, sql.KNOWN_PURCHASES_SQL),
    "active_customers": (jobs.active_customers_job, sql.ACTIVE_SHOPPERS_SQL),
    "inactive_customers": (jobs.inactive_customers_job, sql.INACTIVE_SHOPPERS_SQL),
    "spend_by_weekday": (jobs.spend_by_weekday_job, sql.SPEND_BY_WEEKDAY_SQL),
    "weekday_spend_share": (jobs.weekday_spend_share_job, sql.WEEKDAY_SPEND_SHARE_SQL),
    "capped_spend_by_weekday": (jobs.capped_spend_by_weekday_job, sql.CAPPED_SPEND_BY_WEEKDAY_SQL),
    "spend_by_weekday_month_first": (
        jobs.spend_by_weekday_month_first_job,
        sql.MONTH_FIRST_SPEND_BY_WEEKDAY_SQL,
    ),
    "spend_by_weekday_and_state": (jobs.spend_by_weekday_and_state_job, sql.SPEND_BY_WEEKDAY_AND_STATE_SQL),
    "spend_by_weekday_and_age_band": (
        jobs.spend_by_weekday_and_age_band_job,
        sql.SPEND_BY_WEEKDAY_AND_AGE_BAND_SQL,
    ),
    "spend_by_account_type": (jobs.spend_by_account_type_job, sql.SPEND_BY_ACCOUNT_TYPE_SQL),
    "spend_rollup_state_gender": (jobs.spend_rollup_state_gender_job, sql.SPEND_ROLLUP_STATE_GENDER_SQL),
    "cap_weekday_total": (jobs.cap_weekday_total_job, sql.WEDNESDAY_CAP_ROWS_SQL),
    "flag_loyalty": (jobs.flag_loyalty_job, sql.LOYALTY_FLAG_ROWS_SQL),
    "monthly_spend": (jobs.monthly_spend_job, sql.MONTHLY_SPEND_SQL),
    "daily_spend": (jobs.daily_spend_job, sql.DAILY_SPEND_SQL),
    "spend_by_hour": (jobs.spend_by_hour_job, sql.SPEND_BY_HOUR_SQL),
    "payment_mix_by_weekday": (jobs.payment_mix_by_weekday_job, sql.PAYMENT_MIX_BY_WEEKDAY_SQL),
    "product_line_spend": (jobs.product_line_spend_job, sql.PRODUCT_LINE_SPEND_SQL),
    "rating_by_product_line": (jobs.rating_by_product_line_job, sql.RATING_BY_PRODUCT_LINE_SQL),
    "spend_per_customer": (jobs.spend_per_customer_job, sql.SPEND_PER_CUSTOMER_SQL),
    "loyalty_by_customer": (jobs.loyalty_by_customer_job, sql.LOYALTY_BY_CUSTOMER_SQL),
    "customer_rfm": (jobs.customer_rfm_job, sql.CUSTOMER_RFM_SQL),
    "enrich_shoppers": (jobs.enrich_shoppers_job, sql.ENRICHED_SHOPPERS_SQL),
    "purchase_count_histogram": (jobs.purchase_count_histogram_job, sql.PURCHASE_COUNT_HISTOGRAM_SQL),
    "top_customers_by_spend": (jobs.top_customers_by_spend_job, sql.TOP_10_CUSTOMERS_BY_SPEND_SQL),
    "weekday_spend_pivot": (jobs.weekday_spend_pivot_job, sql.WEEKDAY_SPEND_PIVOT_SQL),
    "duplicate_person_ids": (jobs.duplicate_person_ids_job, sql.DUPLICATE_PERSON_IDS_SQL),
    "dedupe_purchases": (jobs.dedupe_purchases_job, sql.DISTINCT_PURCHASES_SQL),
    "redelivered_invoices": (jobs.redelivered_invoices_job, sql.REDELIVERED_INVOICES_SQL),
    "null_profile": (jobs.null_profile_job, sql.NULL_PROFILE_SQL),
    "date_shape_counts": (jobs.date_shape_counts_job, sql.DATE_SHAPE_COUNTS_SQL),
    "amount_mismatches": (jobs.amount_mismatches_job, sql.AMOUNT_MISMATCHES_SQL),
    "late_purchases": (jobs.late_purchases_job, sql.LATE_PURCHASES_SQL),
    "orphan_counts_by_date": (jobs.orphan_counts_by_date_job, sql.ORPHAN_COUNTS_BY_DATE_SQL),
    "inactive_rate_by_state": (jobs.inactive_rate_by_state_job, sql.INACTIVE_RATE_BY_STATE_SQL),
    "cohort_retention": (jobs.cohort_retention_job, sql.COHORT_RETENTION_SQL),
    "product_line_pairs": (jobs.product_line_pairs_job, sql.PRODUCT_LINE_PAIRS_SQL),
    "orphan_id_matches": (jobs.orphan_id_matches_job, sql.ORPHAN_ID_MATCHES_SQL),
    "customer_report": (jobs.customer_report_job, sql.CUSTOMER_REPORT_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder_name):
    folder = request.getfixturevalue(folder_name)
    job, reference = CASES[name]
    df = job(spark, folder)
    expected = rows_of_sql(duck(folder), reference)
    assert_same_rows(rows_of_spark(df), expected)


@pytest.mark.parametrize("name", sorted(CASES))
def test_columns_match_reference_sql(spark, sf0001, name):
    job, reference = CASES[name]
    df = job(spark, sf0001)
    con = duck(sf0001)
    names = [d[0] for d in con.execute(f"SELECT * FROM ({reference}) LIMIT 0").description]
    assert df.columns == names
