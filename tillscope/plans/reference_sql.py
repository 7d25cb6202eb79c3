r"""Reference SQL for the named jobs, written for DuckDB.

Each constant states, in plain SQL over views named ``shoppers``,
``purchases`` and ``feed_lines``, what one job returns.  The SQL is written
independently of the Spark operators - straight joins, ``UNION ALL`` of
filters, window counts - so comparing the two checks the operators' rewrites
(pre-aggregation, single-pass labels, count-based theta join).

Money is summed as ``DECIMAL(38,12)`` and turned back into a double, the
same exact, order-free sum the operators use.
"""

# --- shared fragments ------------------------------------------------------

_SHOPPERS_C = """
SELECT person_id, postcode, state, gender,
       coalesce(age, 0)::INTEGER AS age, account_type,
       coalesce(loyal_customer, false) AS loyal_customer
FROM shoppers"""

_PURCHASE_COLS = """customer_id, product_line, unit_price, quantity, tax_5pct, total,
       date, time, payment, cogs, gross_margin_pct, gross_income, rating"""

_PURCHASES_C = """
SELECT customer_id, product_line,
       coalesce(unit_price, 0.0) AS unit_price, coalesce(quantity, 0)::INTEGER AS quantity,
       coalesce(tax_5pct, 0.0) AS tax_5pct, coalesce(total, 0.0) AS total,
       CASE WHEN contains(date, '#') THEN NULL ELSE date END AS date,
       time, payment, coalesce(cogs, 0.0) AS cogs,
       coalesce(gross_margin_pct, 0.0) AS gross_margin_pct,
       coalesce(gross_income, 0.0) AS gross_income, coalesce(rating, 0.0) AS rating
FROM purchases"""

_DATE_TEXT = r"regexp_extract({c}, '^[ \t]*(\d{{1,2}}/\d{{1,2}}/\d{{4}})', 1)"


def _day_first(c: str) -> str:
    return f"try_strptime({_DATE_TEXT.format(c=c)}, '%d/%m/%Y')::DATE"


def _month_first(c: str) -> str:
    return f"try_strptime({_DATE_TEXT.format(c=c)}, '%m/%d/%Y')::DATE"


def _sum(c: str) -> str:
    return f"sum(({c})::DECIMAL(38,12))::DOUBLE"


_TIME_RE = r"'^[ \t]*(?:(\d{1,2}):(\d{2})|(\d{2}):(\d{2}):(\d{2}))[ \t]*$'"


def _time_group(c: str, i: int) -> str:
    return f"TRY_CAST(nullif(regexp_extract({c}, {_TIME_RE}, {i}), '') AS INTEGER)"


def _hour(c: str) -> str:
    h = f"coalesce({_time_group(c, 1)}, {_time_group(c, 3)})"
    m = f"coalesce({_time_group(c, 2)}, {_time_group(c, 4)})"
    s = f"coalesce({_time_group(c, 5)}, 0)"
    return (
        f"CASE WHEN regexp_matches({c}, {_TIME_RE}) AND {h} BETWEEN 0 AND 23 "
        f"AND {m} BETWEEN 0 AND 59 AND {s} BETWEEN 0 AND 59 THEN {h} END"
    )


def _minute(c: str) -> str:
    return f"CASE WHEN ({_hour(c)}) IS NOT NULL THEN coalesce({_time_group(c, 2)}, {_time_group(c, 4)}) END"


def _second(c: str) -> str:
    return f"CASE WHEN ({_hour(c)}) IS NOT NULL THEN coalesce({_time_group(c, 5)}, 0) END"


_C = f"c AS ({_SHOPPERS_C})"
_P = f"p AS ({_PURCHASES_C})"
_J = f"j AS (SELECT c.*, {', '.join('p.' + x.strip() for x in _PURCHASE_COLS.split(','))} FROM c JOIN p ON c.person_id = p.customer_id)"
_D = f"d AS (SELECT *, {_day_first('date')} AS sale_date, strftime({_day_first('date')}, '%a') AS days_of_week FROM j)"

# --- cleaning ---------------------------------------------------------------

CONFORMED_SHOPPERS_SQL = _SHOPPERS_C

CONFORMED_PURCHASES_SQL = _PURCHASES_C

DATED_PURCHASES_SQL = f"""
WITH {_P}
SELECT customer_id, product_line, unit_price, quantity, tax_5pct, total, time, payment,
       cogs, gross_margin_pct, gross_income, rating,
       {_day_first('date')} AS date, strftime({_day_first('date')}, '%a') AS days_of_week
FROM p"""

# --- shoppers alone -----------------------------------------------------------

POSTCODE_MASK_BY_TEXT_LENGTH_SQL = f"""
WITH {_C}
SELECT person_id, '******' AS postcode, state, gender, CAST(age AS VARCHAR) AS age,
       account_type, loyal_customer
FROM c WHERE length(state || gender || CAST(age AS VARCHAR)) > 5"""

CODED_AGE_BANDS_SQL = f"""
WITH {_C}
SELECT *, '[15-19]' AS age_range FROM c WHERE age >= 15 AND age <= 19
UNION ALL SELECT *, '[20-24]' FROM c WHERE age >= 20 AND age <= 24
UNION ALL SELECT *, '[30-34]' FROM c WHERE age >= 30 AND age <= 34
UNION ALL SELECT *, '[40-44]' FROM c WHERE age >= 40 AND age <= 44
UNION ALL SELECT *, '[50-54]' FROM c WHERE age >= 50 AND age <= 54"""

COMPLETE_AGE_BANDS_SQL = f"""
WITH {_C}
SELECT *, '[' || CAST(floor(age / 5) * 5 AS BIGINT) || '-' || CAST(floor(age / 5) * 5 + 4 AS BIGINT) || ']' AS age_range
FROM c"""

SHOPPERS_UNDER_20_SQL = f"WITH {_C} SELECT * FROM c WHERE age < 20"

SHOPPERS_20_AND_OVER_SQL = f"WITH {_C} SELECT * FROM c WHERE age >= 20"

CELL_SIZES_SQL = f"""
WITH {_C}
SELECT state, gender, age, count(*) AS n_rows, count(DISTINCT person_id) AS n_people
FROM c GROUP BY state, gender, age"""

_CELL_WINDOW = "count(*) OVER (PARTITION BY state, gender, age)"

POSTCODE_MASK_LARGE_CELLS_SQL = f"""
WITH {_C}
SELECT person_id, CASE WHEN {_CELL_WINDOW} > 5 THEN '******' ELSE postcode END AS postcode,
       state, gender, age, account_type, loyal_customer
FROM c"""

POSTCODE_MASK_SMALL_CELLS_SQL = f"""
WITH {_C}
SELECT person_id, CASE WHEN {_CELL_WINDOW} <= 5 THEN '******' ELSE postcode END AS postcode,
       state, gender, age, account_type, loyal_customer
FROM c"""

AGE_BAND_COUNTS_BY_STATE_SQL = f"""
WITH b AS ({CODED_AGE_BANDS_SQL})
SELECT state, age_range, count(*) AS n_rows FROM b GROUP BY state, age_range"""

FIRST_50_SHOPPERS_SQL = f"""
WITH {_C}
SELECT * FROM c
ORDER BY person_id NULLS FIRST, postcode NULLS FIRST, state NULLS FIRST, gender NULLS FIRST,
         age NULLS FIRST, account_type NULLS FIRST, loyal_customer NULLS FIRST
LIMIT 50"""

# --- joins --------------------------------------------------------------------

SHOPPER_PURCHASE_PAIRS_SQL = f"WITH {_C}, {_P}, {_J} SELECT * FROM j"

NOT_EQUAL_PAIRS_SQL = f"""
WITH {_C}, {_P}
SELECT c.* FROM c JOIN p ON p.customer_id IS NOT NULL AND c.person_id <> p.customer_id"""

ORPHAN_PURCHASES_SQL = f"""
WITH {_C}, {_P}
SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.person_id = p.customer_id)"""

KNOWN_PURCHASES_SQL = f"""
WITH {_C}, {_P}
SELECT * FROM p WHERE EXISTS (SELECT 1 FROM c WHERE c.person_id = p.customer_id)"""

ACTIVE_SHOPPERS_SQL = f"""
WITH {_C}, {_P}
SELECT * FROM c WHERE EXISTS (SELECT 1 FROM p WHERE c.person_id = p.customer_id)"""

INACTIVE_SHOPPERS_SQL = f"""
WITH {_C}, {_P}
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM p WHERE c.person_id = p.customer_id)"""

# --- spend reports --------------------------------------------------------------

SPEND_BY_WEEKDAY_SQL = f"""
WITH {_C}, {_P}, {_J}, {_D}
SELECT days_of_week, {_sum('total')} AS total_spend
FROM d WHERE days_of_week IS NOT NULL GROUP BY days_of_week"""

WEEKDAY_SPEND_SHARE_SQL = f"""
WITH w AS ({SPEND_BY_WEEKDAY_SQL})
SELECT days_of_week, total_spend,
       CASE WHEN sum(total_spend) OVER () <> 0 THEN total_spend / sum(total_spend) OVER () END AS spend_share
FROM w"""

CAPPED_SPEND_BY_WEEKDAY_SQL = f"""
WITH {_C}, {_P}, {_J}, {_D}
SELECT days_of_week,
       {_sum("CASE WHEN days_of_week = 'Wed' AND total >= 100 THEN 99.0 ELSE total END")} AS total_spend
FROM d WHERE days_of_week IS NOT NULL GROUP BY days_of_week"""

MONTH_FIRST_SPEND_BY_WEEKDAY_SQL = f"""
WITH {_C}, {_P}, {_J}
SELECT strftime({_month_first('date')}, '%a') AS days_of_week, {_sum('total')} AS total_spend
FROM j WHERE {_month_first('date')} IS NOT NULL GROUP BY 1"""

SPEND_BY_WEEKDAY_AND_STATE_SQL = f"""
WITH {_C}, {_P}, {_J}, {_D}
SELECT days_of_week, state, count(*) AS n_rows, {_sum('total')} AS total_spend
FROM d WHERE days_of_week IS NOT NULL GROUP BY days_of_week, state"""

SPEND_BY_WEEKDAY_AND_AGE_BAND_SQL = f"""
WITH {_C}, {_P}, {_J}, {_D},
b AS (
  SELECT *, '[15-19]' AS age_range FROM d WHERE age BETWEEN 15 AND 19
  UNION ALL SELECT *, '[20-24]' FROM d WHERE age BETWEEN 20 AND 24
  UNION ALL SELECT *, '[30-34]' FROM d WHERE age BETWEEN 30 AND 34
  UNION ALL SELECT *, '[40-44]' FROM d WHERE age BETWEEN 40 AND 44
  UNION ALL SELECT *, '[50-54]' FROM d WHERE age BETWEEN 50 AND 54)
SELECT days_of_week, age_range, count(*) AS n_rows, {_sum('total')} AS total_spend
FROM b WHERE days_of_week IS NOT NULL GROUP BY days_of_week, age_range"""

SPEND_BY_ACCOUNT_TYPE_SQL = f"""
WITH {_C}, {_P}, {_J}
SELECT account_type, count(*) AS n_rows, {_sum('total')} AS total_spend FROM j GROUP BY account_type"""

SPEND_ROLLUP_STATE_GENDER_SQL = f"""
WITH {_C}, {_P}, {_J}
SELECT CASE grouping(state, gender) WHEN 0 THEN 'state_gender' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, gender, count(*) AS n_rows, {_sum('total')} AS total_spend
FROM j GROUP BY ROLLUP (state, gender)"""

WEDNESDAY_CAP_ROWS_SQL = f"""
WITH {_C}, {_P}, {_J}, {_D}
SELECT person_id, postcode, state, gender, age, account_type, loyal_customer, customer_id,
       product_line, unit_price, quantity, tax_5pct, 99 AS total, sale_date AS date, time, payment,
       cogs, gross_margin_pct, gross_income, rating, days_of_week, total AS cap_total
FROM d WHERE days_of_week = 'Wed' AND total >= 100"""

LOYALTY_FLAG_ROWS_SQL = f"""
WITH {_C}, {_P}, {_J}
SELECT * REPLACE (true AS loyal_customer) FROM j WHERE total > 1000
UNION ALL
SELECT * REPLACE (false AS loyal_customer) FROM j WHERE total < 1000"""

MONTHLY_SPEND_SQL = f"""
WITH {_P}
SELECT strftime({_day_first('date')}, '%Y-%m') AS month, count(*) AS n_rows, {_sum('total')} AS total_spend
FROM p WHERE {_day_first('date')} IS NOT NULL GROUP BY 1"""

DAILY_SPEND_SQL = f"""
WITH {_P}
SELECT {_day_first('date')} AS sale_date, count(*) AS n_rows, {_sum('total')} AS total_spend
FROM p WHERE {_day_first('date')} IS NOT NULL GROUP BY 1"""

SPEND_BY_HOUR_SQL = f"""
WITH {_P}
SELECT {_hour('time')} AS hour, count(*) AS n_rows, {_sum('total')} AS total_spend
FROM p WHERE {_hour('time')} IS NOT NULL GROUP BY 1"""

PAYMENT_MIX_BY_WEEKDAY_SQL = f"""
WITH {_P},
a AS (SELECT strftime({_day_first('date')}, '%a') AS days_of_week, payment, count(*) AS n_rows,
             {_sum('total')} AS total_spend
      FROM p WHERE {_day_first('date')} IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN sum(total_spend) OVER (PARTITION BY days_of_week) <> 0
               THEN total_spend / sum(total_spend) OVER (PARTITION BY days_of_week) END AS spend_share
FROM a"""

PRODUCT_LINE_SPEND_SQL = f"""
WITH {_P}
SELECT product_line, count(*) AS n_rows, sum(quantity)::BIGINT AS total_quantity, {_sum('total')} AS total_spend
FROM p GROUP BY product_line"""

RATING_BY_PRODUCT_LINE_SQL = f"""
SELECT product_line, count(rating) AS n_rated,
       CASE WHEN count(rating) > 0 THEN sum(rating::DECIMAL(38,12))::DOUBLE / count(rating) END AS avg_rating
FROM purchases GROUP BY product_line"""

# --- customer profiles -------------------------------------------------------------

_MINE = f"m AS (SELECT p.* FROM p WHERE p.customer_id IN (SELECT person_id FROM c))"

SPEND_PER_CUSTOMER_SQL = f"""
WITH {_C}, {_P}, {_MINE}
SELECT customer_id AS person_id, count(*) AS n_purchases, {_sum('total')} AS total_spend,
       min({_day_first('date')}) AS first_date, max({_day_first('date')}) AS last_date
FROM m GROUP BY customer_id"""

LOYALTY_BY_CUSTOMER_SQL = f"""
WITH {_C}, {_P}, {_MINE}
SELECT customer_id AS person_id, count(*) FILTER (WHERE total > 1000) AS n_above,
       count(*) FILTER (WHERE total < 1000) AS n_below, count(*) FILTER (WHERE total = 1000) AS n_exact,
       count(*) FILTER (WHERE total > 1000) > 0 AS loyal_any
FROM m GROUP BY customer_id"""

CUSTOMER_RFM_SQL = f"""
WITH {_C}, {_P}, {_MINE},
latest AS (SELECT max({_day_first('date')}) AS d FROM p)
SELECT customer_id AS person_id, max({_day_first('date')}) AS last_date,
       (SELECT d FROM latest) - max({_day_first('date')}) AS recency_days,
       count(*) AS frequency, {_sum('total')} AS monetary
FROM m WHERE {_day_first('date')} IS NOT NULL GROUP BY customer_id"""

ENRICHED_SHOPPERS_SQL = f"""
WITH {_C}, {_P},
t AS (SELECT customer_id, count(*) AS n, {_sum('total')} AS s FROM p GROUP BY customer_id)
SELECT c.*, '[' || CAST(floor(age / 5) * 5 AS BIGINT) || '-' || CAST(floor(age / 5) * 5 + 4 AS BIGINT) || ']' AS age_range,
       coalesce(t.n, 0) AS n_purchases, coalesce(t.s, 0.0) AS total_spend, coalesce(t.n, 0) > 0 AS active
FROM c LEFT JOIN t ON c.person_id = t.customer_id"""

PURCHASE_COUNT_HISTOGRAM_SQL = f"""
WITH {_C}, {_P},
ids AS (SELECT DISTINCT person_id FROM c),
n AS (SELECT ids.person_id, (SELECT count(*) FROM p WHERE p.customer_id = ids.person_id) AS n_purchases FROM ids)
SELECT n_purchases, count(*) AS n_customers FROM n GROUP BY n_purchases"""

TOP_10_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {_C}, {_P}, {_MINE},
s AS (SELECT customer_id AS person_id, {_sum('total')} AS total_spend FROM m GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, person_id) AS INTEGER) AS rank, person_id, total_spend
FROM s ORDER BY total_spend DESC, person_id LIMIT 10"""

WEEKDAY_SPEND_PIVOT_SQL = f"""
WITH {_C}, {_P}, {_MINE},
w AS (SELECT customer_id, strftime({_day_first('date')}, '%a') AS dow, total FROM m
      WHERE {_day_first('date')} IS NOT NULL)
SELECT customer_id AS person_id,
       coalesce({_sum("CASE WHEN dow = 'Mon' THEN total END")}, 0.0) AS mon,
       coalesce({_sum("CASE WHEN dow = 'Tue' THEN total END")}, 0.0) AS tue,
       coalesce({_sum("CASE WHEN dow = 'Wed' THEN total END")}, 0.0) AS wed,
       coalesce({_sum("CASE WHEN dow = 'Thu' THEN total END")}, 0.0) AS thu,
       coalesce({_sum("CASE WHEN dow = 'Fri' THEN total END")}, 0.0) AS fri,
       coalesce({_sum("CASE WHEN dow = 'Sat' THEN total END")}, 0.0) AS sat,
       coalesce({_sum("CASE WHEN dow = 'Sun' THEN total END")}, 0.0) AS sun
FROM w GROUP BY customer_id"""

# --- data quality ---------------------------------------------------------------------

DUPLICATE_PERSON_IDS_SQL = """
SELECT person_id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers s2 WHERE s2.person_id = s.person_id)) AS n_versions
FROM shoppers s GROUP BY person_id HAVING count(*) > 1"""

DISTINCT_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"

REDELIVERED_INVOICES_SQL = """
WITH v AS (SELECT DISTINCT * EXCLUDE (received_at) FROM purchases)
SELECT invoice_id, count(*) AS n_rows,
       (SELECT count(*) FROM v WHERE v.invoice_id = p.invoice_id) AS n_versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM purchases p GROUP BY invoice_id HAVING count(*) > 1"""

_SHOPPER_NULLS = " UNION ALL ".join(
    f"SELECT 'shoppers' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_nulls FROM shoppers"
    for c in ["person_id", "postcode", "state", "gender", "age", "account_type", "loyal_customer"]
)
_PURCHASE_NULLS = " UNION ALL ".join(
    f"SELECT 'purchases', '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL) FROM purchases"
    for c in [
        "invoice_id", "customer_id", "product_line", "unit_price", "quantity", "tax_5pct", "total",
        "date", "time", "payment", "cogs", "gross_margin_pct", "gross_income", "rating", "received_at",
    ]
)
NULL_PROFILE_SQL = f"{_SHOPPER_NULLS} UNION ALL {_PURCHASE_NULLS}"

_A = r"TRY_CAST(nullif(regexp_extract(date, '^[ \t]*(\d{1,2})/(\d{1,2})/(\d{4})', 1), '') AS INTEGER)"
_B = r"TRY_CAST(nullif(regexp_extract(date, '^[ \t]*(\d{1,2})/(\d{1,2})/(\d{4})', 2), '') AS INTEGER)"
DATE_SHAPE_COUNTS_SQL = rf"""
WITH s AS (
  SELECT date, {_A} AS a, {_B} AS b,
         {_day_first('date')} IS NOT NULL AS d_ok, {_month_first('date')} IS NOT NULL AS m_ok
  FROM purchases)
SELECT CASE WHEN date IS NULL THEN 'missing'
            WHEN contains(date, '#') THEN 'placeholder'
            WHEN NOT regexp_matches(date, '^[ \t]*\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN 'other'
            WHEN d_ok AND (NOT m_ok OR a = b) THEN 'day_first'
            WHEN d_ok AND m_ok THEN 'ambiguous'
            WHEN m_ok THEN 'month_first'
            ELSE 'invalid' END AS shape,
       count(*) AS n_rows
FROM s GROUP BY 1""".replace("{{", "{").replace("}}", "}")

AMOUNT_MISMATCHES_SQL = """
SELECT invoice_id, received_at,
       coalesce(abs(unit_price * quantity - cogs) > 0.005, false) AS cogs_off,
       coalesce(abs(0.05 * cogs - tax_5pct) > 0.005, false) AS tax_off,
       coalesce(abs(cogs + tax_5pct - total) > 0.005, false) AS total_off
FROM purchases
WHERE coalesce(abs(unit_price * quantity - cogs) > 0.005, false)
   OR coalesce(abs(0.05 * cogs - tax_5pct) > 0.005, false)
   OR coalesce(abs(cogs + tax_5pct - total) > 0.005, false)"""

_SALE_AT = (
    f"make_timestamp(year({_day_first('date')}), month({_day_first('date')}), day({_day_first('date')}), "
    f"{_hour('time')}, {_minute('time')}, {_second('time')})"
)

LATE_PURCHASES_SQL = f"""
WITH s AS (SELECT invoice_id, customer_id, {_SALE_AT} AS sale_at, received_at FROM purchases),
t AS (SELECT *, (epoch_us(received_at) - epoch_us(sale_at AT TIME ZONE 'UTC')) / 3600000000.0 AS delay_hours
      FROM s WHERE sale_at IS NOT NULL)
SELECT invoice_id, customer_id, sale_at AT TIME ZONE 'UTC' AS sale_at, received_at, delay_hours
FROM t WHERE delay_hours > 48"""

ORPHAN_COUNTS_BY_DATE_SQL = f"""
WITH o AS ({ORPHAN_PURCHASES_SQL})
SELECT {_day_first('date')} AS sale_date, count(*) AS n_rows, {_sum('total')} AS total_spend
FROM o GROUP BY 1"""

INACTIVE_RATE_BY_STATE_SQL = """
WITH f AS (SELECT s.state, NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = s.person_id) AS inactive
           FROM shoppers s)
SELECT state, count(*) AS n_rows, count(*) FILTER (WHERE inactive) AS n_inactive,
       count(*) FILTER (WHERE inactive) / count(*) AS inactive_share
FROM f GROUP BY state"""

# --- the whole customer job -----------------------------------------------------------

CUSTOMER_REPORT_COUNTS_SQL = f"""
SELECT 'mask_postcode' AS result, (SELECT count(*) FROM ({POSTCODE_MASK_BY_TEXT_LENGTH_SQL})) AS n_rows
UNION ALL SELECT 'age_bands', (SELECT count(*) FROM ({CODED_AGE_BANDS_SQL}))
UNION ALL SELECT 'customers_under_age', (SELECT count(*) FROM ({SHOPPERS_UNDER_20_SQL}))
UNION ALL SELECT 'flag_loyalty', (SELECT count(*) FROM ({LOYALTY_FLAG_ROWS_SQL}))
UNION ALL SELECT 'cap_weekday_total', (SELECT count(*) FROM ({WEDNESDAY_CAP_ROWS_SQL}))
UNION ALL SELECT 'spend_by_weekday', (SELECT count(*) FROM ({SPEND_BY_WEEKDAY_SQL}))
UNION ALL SELECT 'join_not_equal', (SELECT count(*) FROM ({NOT_EQUAL_PAIRS_SQL}))
UNION ALL SELECT 'orphan_purchases', (SELECT count(*) FROM ({ORPHAN_PURCHASES_SQL}))"""

# --- ordered per-customer operators ---------------------------------------------------

_SALE_AT_MIDNIGHT = (
    f"make_timestamp(year({_day_first('date')}), month({_day_first('date')}), day({_day_first('date')}), "
    f"coalesce({_hour('time')}, 0), coalesce({_minute('time')}, 0), coalesce({_second('time')}, 0))"
)

_NUMBERED = f"""
n AS (SELECT invoice_id, customer_id, received_at, {_SALE_AT_MIDNIGHT} AS sale_at,
             coalesce(total, 0.0) AS total
      FROM purchases WHERE customer_id IS NOT NULL AND {_day_first('date')} IS NOT NULL)"""

# Places of fully equal rows are interchangeable, so any tie order gives the same rows.
PURCHASE_SEQUENCE_SQL = f"""
WITH {_NUMBERED}
SELECT invoice_id, customer_id, received_at, sale_at AT TIME ZONE 'UTC' AS sale_at,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY sale_at, invoice_id, received_at) AS INTEGER) AS seq
FROM n"""

DAYS_BETWEEN_PURCHASES_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, {_day_first('date')} AS d FROM purchases
           WHERE customer_id IS NOT NULL AND {_day_first('date')} IS NOT NULL),
g AS (SELECT customer_id, d, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap FROM d)
SELECT customer_id, count(*) AS n_dates, (max(d) - min(d)) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2"""

# --- customers over time and baskets ------------------------------------------

COHORT_RETENTION_SQL = f"""
WITH {_C}, {_P},
m AS (SELECT DISTINCT customer_id, date_trunc('month', {_day_first('date')})::DATE AS month FROM p
      WHERE {_day_first('date')} IS NOT NULL AND customer_id IN (SELECT person_id FROM c)),
f AS (SELECT customer_id, min(month) AS first FROM m GROUP BY customer_id),
s AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort_month, date_diff('month', first, month)::INTEGER AS months_since,
       count(*) AS n_customers, cohort_size, count(*) / cohort_size AS retention
FROM m JOIN f USING (customer_id) JOIN s USING (first) GROUP BY first, month, cohort_size"""

_PLAIN = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

PRODUCT_LINE_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, {_PLAIN.format('product_line')} AS line FROM purchases
           WHERE customer_id IS NOT NULL AND product_line IS NOT NULL),
n AS (SELECT line, count(*) AS n FROM b GROUP BY line),
pairs AS (SELECT x.line AS line_a, y.line AS line_b, count(*) AS n_both
          FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.line < y.line GROUP BY x.line, y.line)
SELECT line_a, line_b, a.n AS n_a, z.n AS n_b, n_both,
       n_both::DOUBLE * (SELECT count(DISTINCT customer_id) FROM b) / (a.n::DOUBLE * z.n) AS lift
FROM pairs JOIN n a ON a.line = line_a JOIN n z ON z.line = line_b"""

ORPHAN_ID_MATCHES_SQL = f"""
WITH {_C}, {_P},
o AS (SELECT customer_id, count(*) AS n_rows, {_sum('total')} AS total_spend FROM p
      WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT person_id FROM c) GROUP BY customer_id),
k AS (SELECT DISTINCT person_id, {_PLAIN.format('person_id')} AS plain FROM c)
SELECT customer_id, n_rows, total_spend, count(person_id) AS n_matches,
       CASE WHEN count(person_id) = 1 THEN min(person_id) END AS person_id
FROM o LEFT JOIN k ON plain = {_PLAIN.format('customer_id')} GROUP BY customer_id, n_rows, total_spend"""
