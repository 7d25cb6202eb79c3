"""One function per named job over a folder of Parquet tables.

Each job reads the raw tables it needs, conforms them the way the customer
job does, and returns the operator's lazy result.  The folder layout is
described in :mod:`tillscope.sources.tables`.
"""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import baskets, customers, joins, ledger, profiles, quality, spend
from tillscope.operators.conform import conform_purchases, conform_shoppers
from tillscope.sources import feeds
from tillscope.sources.shared import delivered, shared_folder
from tillscope.sources.tables import read_purchases, read_resent_lines, read_shoppers


def _shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return conform_shoppers(read_shoppers(spark, folder))


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    return conform_purchases(read_purchases(spark, folder))


# Cleaning -------------------------------------------------------------------


def conform_shoppers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers with fixed types and the missing-value defaults."""
    return _shoppers(spark, folder)


def conform_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with fixed types, defaults and placeholder dates blanked."""
    return _purchases(spark, folder)


def date_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with the day-first sale date parsed and its weekday added."""
    return spend.date_purchases(_purchases(spark, folder))


# Shopper-only operators -------------------------------------------------------


def mask_postcode_job(spark: SparkSession, folder: str) -> DataFrame:
    """The customer job's postcode masking by cell-text length."""
    return customers.mask_postcode(_shoppers(spark, folder))


def age_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers in the five coded age bands."""
    return customers.age_bands(_shoppers(spark, folder))


def age_bands_complete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every shopper with a five-year age band."""
    return customers.age_bands_complete(_shoppers(spark, folder))


def customers_under_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers younger than 20 (missing age counts as 0)."""
    return customers.customers_under_age(_shoppers(spark, folder))


def exclude_under_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers aged 20 or more."""
    return customers.exclude_under_age(_shoppers(spark, folder))


def cell_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and people per state-gender-age cell."""
    return customers.cell_sizes(_shoppers(spark, folder))


def mask_by_cell_size_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mask postcodes in cells of more than five rows."""
    return customers.mask_by_cell_size(_shoppers(spark, folder))


def mask_small_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mask postcodes in cells of five rows or fewer."""
    return customers.mask_small_cells(_shoppers(spark, folder))


def age_band_counts_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper rows per state and coded age band."""
    return customers.age_band_counts_by_state(_shoppers(spark, folder))


def preview_shoppers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 50 conformed shoppers in id order (a repeatable preview)."""
    from tillscope.operators.report import preview

    return preview(_shoppers(spark, folder), 50)


# Joins ----------------------------------------------------------------------


def join_shoppers_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every (shopper row, purchase row) pair with the same exact id."""
    return joins.join_shoppers_purchases(_shoppers(spark, folder), _purchases(spark, folder))


def not_equal_pair_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per shopper row, the purchases with a different, known customer id."""
    return joins.not_equal_pair_count(_shoppers(spark, folder), _purchases(spark, folder))


def join_not_equal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper row once per purchase with a different non-null id."""
    return joins.join_not_equal(_shoppers(spark, folder), _purchases(spark, folder))


def orphan_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose customer id matches no shopper."""
    return joins.orphan_purchases(_purchases(spark, folder), _shoppers(spark, folder))


def known_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose customer id matches a shopper."""
    return joins.known_purchases(_purchases(spark, folder), _shoppers(spark, folder))


def active_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper rows with at least one purchase."""
    return joins.active_customers(_shoppers(spark, folder), _purchases(spark, folder))


def inactive_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper rows with no purchase."""
    return joins.inactive_customers(_shoppers(spark, folder), _purchases(spark, folder))


# Spend reports ----------------------------------------------------------------


def spend_by_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matched, dated spend per weekday: the flagship report."""
    return spend.spend_by_weekday(_shoppers(spark, folder), _purchases(spark, folder))


def weekday_spend_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per weekday with its share of the week."""
    return spend.weekday_spend_share(_shoppers(spark, folder), _purchases(spark, folder))


def capped_spend_by_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per weekday with Wednesday totals of 100 or more counted as 99."""
    return spend.capped_spend_by_weekday(_shoppers(spark, folder), _purchases(spark, folder))


def spend_by_weekday_month_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per weekday with dates read month first."""
    return spend.spend_by_weekday_month_first(_shoppers(spark, folder), _purchases(spark, folder))


def spend_by_weekday_and_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per weekday and state."""
    return spend.spend_by_weekday_and_state(_shoppers(spark, folder), _purchases(spark, folder))


def spend_by_weekday_and_age_band_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per weekday and coded age band."""
    return spend.spend_by_weekday_and_age_band(_shoppers(spark, folder), _purchases(spark, folder))


def spend_by_account_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matched count and spend per account type."""
    return spend.spend_by_account_type(_shoppers(spark, folder), _purchases(spark, folder))


def spend_rollup_state_gender_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matched spend per state and gender with subtotals."""
    return spend.spend_rollup_state_gender(_shoppers(spark, folder), _purchases(spark, folder))


def cap_weekday_total_job(spark: SparkSession, folder: str) -> DataFrame:
    """The customer job's Wednesday cap rows."""
    return spend.cap_weekday_total(_shoppers(spark, folder), _purchases(spark, folder))


def flag_loyalty_job(spark: SparkSession, folder: str) -> DataFrame:
    """The per-purchase loyalty flag over the join."""
    return spend.flag_loyalty(_shoppers(spark, folder), _purchases(spark, folder))


def monthly_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store count and spend per month."""
    return spend.monthly_spend(_purchases(spark, folder))


def daily_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store count and spend per sale date."""
    return spend.daily_spend(_purchases(spark, folder))


def spend_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store count and spend per hour of day."""
    return spend.spend_by_hour(_purchases(spark, folder))


def payment_mix_by_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday spend split by payment method."""
    return spend.payment_mix_by_weekday(_purchases(spark, folder))


def product_line_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows, units and spend per product line."""
    return spend.product_line_spend(_purchases(spark, folder))


def rating_by_product_line_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per product line, missing ratings ignored."""
    return spend.rating_by_product_line(read_purchases(spark, folder))


# Customer profiles ------------------------------------------------------------


def spend_per_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, spend and first and last sale date per shopper id."""
    return profiles.spend_per_customer(_shoppers(spark, folder), _purchases(spark, folder))


def loyalty_by_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases above, below and at 1000 per shopper id."""
    return profiles.loyalty_by_customer(_shoppers(spark, folder), _purchases(spark, folder))


def customer_rfm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per shopper id."""
    return profiles.customer_rfm(_shoppers(spark, folder), _purchases(spark, folder))


def enrich_shoppers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The customer profile table: every shopper with band and totals."""
    return profiles.enrich_shoppers(_shoppers(spark, folder), _purchases(spark, folder))


def purchase_count_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper ids per purchase count, zero included."""
    return profiles.purchase_count_histogram(_shoppers(spark, folder), _purchases(spark, folder))


def top_customers_by_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten biggest spenders."""
    return profiles.top_customers_by_spend(_shoppers(spark, folder), _purchases(spark, folder))


def weekday_spend_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per shopper id, spend on each weekday as a column."""
    return profiles.weekday_spend_pivot(_shoppers(spark, folder), _purchases(spark, folder))


# Data quality -------------------------------------------------------------------


def duplicate_person_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """person_ids delivered more than once."""
    return quality.duplicate_person_ids(read_shoppers(spark, folder))


def dedupe_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases without exact repeats."""
    return quality.dedupe_purchases(read_purchases(spark, folder))


def redelivered_invoices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices that arrived in more than one row."""
    return quality.redelivered_invoices(read_purchases(spark, folder))


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of both raw tables."""
    return quality.null_profile(read_shoppers(spark, folder), read_purchases(spark, folder))


def date_shape_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows per date-text shape."""
    return quality.date_shape_counts(read_purchases(spark, folder))


def amount_mismatches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose amounts break the arithmetic."""
    return quality.amount_mismatches(read_purchases(spark, folder))


def late_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases that arrived more than 48 hours after the sale."""
    return quality.late_purchases(read_purchases(spark, folder))


def orphan_counts_by_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan purchase rows and spend per sale date."""
    orphans = joins.orphan_purchases(_purchases(spark, folder), _shoppers(spark, folder))
    return quality.orphan_counts_by_date(orphans)


def inactive_rate_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of shopper rows per state without purchases."""
    return quality.inactive_rate_by_state(read_shoppers(spark, folder), read_purchases(spark, folder))


# The whole customer job -------------------------------------------------------


def customer_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the customer job's results to a shared folder and count what each holds.

    The not-equal join is counted without its quadratic rows.
    """
    from tillscope.operators.report import customer_report, report_results, write_report

    shoppers, purchases, out = _shoppers(spark, folder), _purchases(spark, folder), shared_folder(spark)
    write_report(report_results(shoppers, purchases), out)
    return customer_report(shoppers, purchases, delivered=out)


# Delivered CSV feeds ------------------------------------------------------------


def _feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    from tillscope.sources.tables import read_feed_lines

    return read_feed_lines(spark, folder)


def load_shoppers_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper CSV files, bound by their own headers, written as the conformed table."""
    from tillscope.sources.feeds import load_shoppers_csv

    return delivered(load_shoppers_csv(_feed_lines(spark, folder)), shared_folder(spark))


def load_purchases_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase CSV files, bound by their own headers, written as the conformed table."""
    from tillscope.sources.feeds import load_purchases_csv

    return delivered(load_purchases_csv(_feed_lines(spark, folder)), shared_folder(spark))


def quarantine_feed_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected CSV data line with the reason, written to a quarantine of its own."""
    from tillscope.sources.feeds import quarantine_feed_lines

    return delivered(quarantine_feed_lines(_feed_lines(spark, folder)), shared_folder(spark))


def csv_scan_inferred_job(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered CSV files read by header with guessed column types."""
    from tillscope.sources.feeds import csv_scan_inferred

    return csv_scan_inferred(_feed_lines(spark, folder))


def feed_shopper_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent shopper records that are new or differ from the shopper table."""
    from tillscope.operators.quality import feed_shopper_changes
    from tillscope.sources.feeds import load_shoppers_csv

    return feed_shopper_changes(load_shoppers_csv(_feed_lines(spark, folder)), _shoppers(spark, folder))


# Ordered per-customer operators -------------------------------------------------


def purchase_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's dated purchases numbered in sale order."""
    from tillscope.operators.ordering import purchase_sequence

    return purchase_sequence(read_purchases(spark, folder))


def running_spend_per_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's cumulative spend after every dated purchase."""
    from tillscope.operators.ordering import running_spend_per_customer

    return running_spend_per_customer(conform_purchases(read_purchases(spark, folder), keep=("invoice_id", "received_at")))


def days_between_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: distinct sale dates, mean and longest gap between them."""
    from tillscope.operators.ordering import days_between_purchases

    return days_between_purchases(read_purchases(spark, folder))


# Approximate reports --------------------------------------------------------------


def approx_distinct_customers_by_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct matched shoppers per weekday."""
    from tillscope.operators.approx import approx_distinct_customers_by_weekday

    return approx_distinct_customers_by_weekday(_shoppers(spark, folder), _purchases(spark, folder))


def approx_distinct_customers_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customer ids per month."""
    from tillscope.operators.approx import approx_distinct_customers_by_month

    return approx_distinct_customers_by_month(read_purchases(spark, folder))


def approx_total_quantiles_by_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of totals per weekday."""
    from tillscope.operators.approx import approx_total_quantiles_by_weekday

    return approx_total_quantiles_by_weekday(read_purchases(spark, folder))


def approx_heavy_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids holding at least 1% of purchase rows."""
    from tillscope.operators.approx import approx_heavy_customers

    return approx_heavy_customers(read_purchases(spark, folder))


# Models ------------------------------------------------------------------------------


def customer_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Buying shoppers in four k-means segments of purchase frequency and spend."""
    from tillscope.operators.models import customer_segments

    return customer_segments(read_shoppers(spark, folder), _purchases(spark, folder))


def predict_loyalty_job(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold loyalty probability for every distinct shopper id."""
    from tillscope.operators.models import predict_loyalty

    return predict_loyalty(read_shoppers(spark, folder), _purchases(spark, folder))


def customer_segments_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size and means of each customer segment."""
    from tillscope.operators.models import buyer_totals, customer_segments_profile

    totals = buyer_totals(read_shoppers(spark, folder), _purchases(spark, folder))
    return customer_segments_profile(customer_segments_job(spark, folder), totals)


def forecast_daily_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each product line's expected spend for the next 28 days, and a test on the latest 28."""
    from tillscope.operators.forecasts import forecast_daily_spend

    return forecast_daily_spend(purchase_ledger_job(spark, folder))


def predict_repurchase_job(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each customer buys again within 90 days, and a test on the latest 90."""
    from tillscope.operators.forecasts import predict_repurchase

    return predict_repurchase(read_shoppers(spark, folder), read_purchases(spark, folder))


def loyalty_calibration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed loyalty rate per tenth of the labelled shoppers."""
    from tillscope.operators.models import loyalty_calibration

    return loyalty_calibration(read_shoppers(spark, folder), predict_loyalty_job(spark, folder))


# Bringing the tables up to date ---------------------------------------------------


def purchase_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per invoice, corrections applied, written as a table; rejected lines go to a quarantine."""
    feed, resent = _feed_lines(spark, folder), read_resent_lines(spark, folder)
    delivered(feeds.quarantine_invoices(feed.unionByName(resent)), shared_folder(spark))
    current = ledger.purchase_ledger(read_purchases(spark, folder), feeds.load_invoices(feed), feeds.load_invoices(resent))
    return delivered(current, shared_folder(spark))


def shopper_master_job(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per person id, written as a table; rejected lines go to a quarantine."""
    feed = _feed_lines(spark, folder)
    delivered(feeds.quarantine_shoppers(feed), shared_folder(spark))
    rows = feeds.load_shoppers_csv(feed, keep=("file_name", "line_no"))
    return delivered(ledger.shopper_master(_shoppers(spark, folder), rows), shared_folder(spark))


def feed_purchase_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered invoices that are new or differ from the purchase table."""
    lines = _feed_lines(spark, folder).unionByName(read_resent_lines(spark, folder))
    known = conform_purchases(read_purchases(spark, folder), keep=("invoice_id",))
    return ledger.feed_purchase_changes(feeds.load_invoices(lines), known)


def refresh_customer_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both tables updated, spend per weekday recomputed, and every purchase row received accounted for."""
    from tillscope.plans.refresh import refresh_customer_data

    return refresh_customer_data(spark, folder, shared_folder(spark))


def shareable_shoppers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current shoppers without ids, masked until more than five people share every combination."""
    from tillscope.operators.sharing import shareable_shoppers

    return shareable_shoppers(shopper_master_job(spark, folder))


def refund_origins_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each refund with the sale that it most likely takes back."""
    from tillscope.operators.refunds import refund_origins

    return refund_origins(purchase_ledger_job(spark, folder))


# Customers over time and baskets ---------------------------------------------------


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many shoppers of each first-purchase month come back in each later month."""
    return profiles.cohort_retention(_shoppers(spark, folder), _purchases(spark, folder))


def product_line_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product lines that the same customers buy, and how much more often than by chance."""
    return baskets.product_line_pairs(read_purchases(spark, folder))


def orphan_id_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan customer ids traced to the shopper they were miswritten for."""
    return quality.orphan_id_matches(_purchases(spark, folder), _shoppers(spark, folder))


def unusual_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current purchases far above what the same customer usually spends."""
    from tillscope.operators.ordering import unusual_purchases

    return unusual_purchases(purchase_ledger_job(spark, folder))
