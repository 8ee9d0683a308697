"""DuckDB SQL that states what each query returns, for testing the Spark queries.

Each ``*_SQL`` constant is one statement over views named after the input
tables (sales_log, sales_raw, fx_rates, weather, currencies, locations).  The
SQL takes its own route where it can: RE2 named-group extraction for the
grammar, ``strptime`` behind a shape check for sale times, ``strip_accents``
for city keys, and DISTINCT-based key checks for the dimensions.
"""

from __future__ import annotations

from brewline.config import RECORD_PATTERN

# Any character but a line break, as '.' means in the record grammar.
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"

# Whole-text white space: space separators except no-break spaces, the line and
# paragraph separators, tab, LF, VT, FF, CR and U+001C to U+001F.
_BLANK = r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*"

_FIELD_LIST = "['uuid', 'timestamp', 'type', 'size', 'price', 'offer', 'discount', 'user_id', 'country', 'city']"


def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# The record pattern has no literal dots: every '.' in it is a wildcard.
_GRAMMAR = _sql_text(RECORD_PATTERN.replace(".", _DOT))
_GRAMMAR_ANCHORED = _sql_text("^" + RECORD_PATTERN.replace(".", _DOT) + "$")

_TIME_SHAPES = {
    "UK": r"[0-9]{1,2}(st|nd|rd|th)? (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Sept|Oct|Nov|Dec) [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "ITALY": r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "JAPAN": r"[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日 [0-9]{2}時[0-9]{2}分[0-9]{2}秒",
    "CANADA": r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

_UK_TEXT = (
    "replace(regexp_replace(timestamp, '^([0-9]{1,2})(st|nd|rd|th)? ', '\\1 '), ' Sept ', ' Sep ')"
)

_PARSED_TIME = f"""CASE
      WHEN country = 'UK' AND regexp_full_match(timestamp, {_sql_text(_TIME_SHAPES['UK'])})
        THEN try_strptime({_UK_TEXT}, '%d %b %Y %H:%M:%S')
      WHEN country = 'ITALY' AND regexp_full_match(timestamp, {_sql_text(_TIME_SHAPES['ITALY'])})
        THEN try_strptime(timestamp, '%d/%m/%Y %H:%M:%S')
      WHEN country = 'JAPAN' AND regexp_full_match(timestamp, {_sql_text(_TIME_SHAPES['JAPAN'])})
        THEN try_strptime(timestamp, '%Y年%m月%d日 %H時%M分%S秒')
      WHEN country = 'CANADA' AND regexp_full_match(timestamp, {_sql_text(_TIME_SHAPES['CANADA'])})
        THEN try_strptime(timestamp, '%m/%d/%Y %H:%M:%S')
    END"""

_LOCAL_TS = f"""(CASE WHEN ({_PARSED_TIME}) >= TIMESTAMP '0001-01-01' THEN ({_PARSED_TIME}) END)"""

_AMOUNT = r"""TRY_CAST(CASE country
      WHEN 'UK' THEN regexp_extract(price, '^£([0-9]+\.[0-9]{2})$', 1)
      WHEN 'ITALY' THEN regexp_extract(price, '^€([0-9]+(\.[0-9]{1,2})?)$', 1)
      WHEN 'JAPAN' THEN regexp_extract(price, '^¥([0-9]+)$', 1)
      WHEN 'CANADA' THEN regexp_extract(price, '^CAD\$([0-9]+\.[0-9]{2})$', 1)
    END AS DECIMAL(19,2))"""

_TYPE_SLOT = """CASE type
      WHEN 'italian' THEN 0 WHEN 'espresso' THEN 0 WHEN 'イタリア' THEN 0
      WHEN 'brazilian' THEN 1 WHEN 'ブラジル' THEN 1
      WHEN 'colombian' THEN 2 WHEN 'コロンビア' THEN 2
      WHEN 'blend' THEN 3 WHEN 'ブレンド' THEN 3
    END"""

_SIZE_SLOT = """CASE size
      WHEN 'GG' THEN 0 WHEN 'XL' THEN 0 WHEN '超大' THEN 0
      WHEN 'G' THEN 1 WHEN 'L' THEN 1 WHEN '大' THEN 1
      WHEN 'M' THEN 2 WHEN '中' THEN 2
      WHEN 'P' THEN 3 WHEN 'S' THEN 3 WHEN '小' THEN 3
    END"""


def _vector(slot: str) -> str:
    cells = ", ".join(f"CAST(({slot}) = {k} AS INTEGER)" for k in range(4))
    return f"CASE WHEN ({slot}) IS NOT NULL THEN [{cells}] END"


def _missing(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR regexp_full_match({col}, {_sql_text(_BLANK)}) "
        f"OR {col} = 'null' THEN NULL ELSE {col} END"
    )


_USER_NUMBER = "CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END"

# Grammar-valid log lines split into fields (before normalization).
_LOG_FIELDS_CTE = f"""log_parsed AS (
  SELECT file_name, line_no, value,
         regexp_full_match(value, {_GRAMMAR}) AS grammar_ok,
         regexp_extract(value, {_GRAMMAR_ANCHORED}, {_FIELD_LIST}) AS f
  FROM sales_log
),
log_fields AS (
  SELECT file_name, line_no, f.uuid AS uuid, f.timestamp AS timestamp, f.type AS type,
         f.size AS size, f.price AS price, f.offer AS offer, f.discount AS discount,
         f.user_id AS user_id, f.country AS country, f.city AS city
  FROM log_parsed WHERE grammar_ok
)"""


def _normalized_cte(name: str, source: str, keys: str) -> str:
    return f"""{name} AS (
  SELECT {keys}uuid, timestamp, type, size, price,
         {_missing('offer')} AS offer, {_missing('discount')} AS discount,
         user_id, country, city
  FROM {source}
)"""


def _promo_cte(name: str, source: str) -> str:
    return f"""{name} AS (
  SELECT *,
         (offer IS NOT NULL OR discount IS NOT NULL) AS promo,
         {_USER_NUMBER} AS user_number
  FROM {source}
)"""


_DIMS_CTE = """fx_loaded AS (
  SELECT date, currency, min(rate) AS rate
  FROM (SELECT DISTINCT date, currency, rate FROM fx_rates WHERE rate IS NOT NULL)
  GROUP BY date, currency HAVING count(*) = 1
),
fx_days AS (SELECT DISTINCT date FROM fx_loaded),
wx_loaded AS (
  SELECT date, location, min(temperature) AS temperature,
         min(precipitation) AS precipitation, min(pressure) AS pressure
  FROM (SELECT DISTINCT date, location, temperature, precipitation, pressure FROM weather)
  GROUP BY date, location HAVING count(*) = 1
),
wx_days AS (SELECT DISTINCT date FROM wx_loaded),
bounds AS (
  SELECT coalesce(min(temperature), -75.0) AS lo, coalesce(max(temperature), 75.0) AS hi
  FROM wx_loaded
)"""


def _classified_cte(source: str) -> str:
    """Every row of ``source`` (normalized fields with promo and user_number) looked up and checked."""
    return f"""std AS (
  SELECT *,
         {_LOCAL_TS} AS local_ts,
         {_AMOUNT} AS amount,
         strip_accents(upper(city)) AS city_key,
         {_vector(_TYPE_SLOT)} AS type_vector,
         {_vector(_SIZE_SLOT)} AS size_vector
  FROM {source}
),
looked AS (
  SELECT s.*, CAST(s.local_ts AS DATE) AS sale_date,
         c.currency AS currency, c.currency_name AS currency_name,
         c.currency_name || ' - ' || c.currency AS currency_label,
         fx.rate AS fx_rate_row, fd.date IS NOT NULL AS fx_day_known,
         CASE WHEN c.currency = 'GBP' THEN CAST(1 AS DECIMAL(18,8)) ELSE fx.rate END AS rate,
         l.location AS location, l.station_code AS station_code,
         w.temperature AS temperature, wd.date IS NOT NULL AS wx_day_known
  FROM std s
  LEFT JOIN currencies c ON c.country = s.country
  LEFT JOIN fx_loaded fx ON fx.date = CAST(s.local_ts AS DATE) AND fx.currency = c.currency
  LEFT JOIN fx_days fd ON fd.date = CAST(s.local_ts AS DATE)
  LEFT JOIN locations l ON l.city_key = s.city_key
  LEFT JOIN wx_loaded w ON w.date = CAST(s.local_ts AS DATE) AND w.location = l.location
  LEFT JOIN wx_days wd ON wd.date = CAST(s.local_ts AS DATE)
),
classified AS (
  SELECT *,
    CAST(amount * rate AS DECIMAL(38,10)) AS price_base,
    CASE WHEN (SELECT hi FROM bounds) <> (SELECT lo FROM bounds)
         THEN (temperature - (SELECT lo FROM bounds)) / ((SELECT hi FROM bounds) - (SELECT lo FROM bounds))
    END AS temperature_scaled,
    CASE
      WHEN promo AND user_number IS NULL THEN 'invalid_user_id'
      WHEN country IS NULL OR country NOT IN ('UK', 'ITALY', 'JAPAN', 'CANADA') THEN 'unknown_country'
      WHEN local_ts IS NULL THEN 'invalid_timestamp'
      WHEN country <> 'UK' AND NOT fx_day_known THEN 'missing_fx_day'
      WHEN country <> 'UK' AND fx_rate_row IS NULL THEN 'missing_fx_currency'
      WHEN amount IS NULL THEN 'invalid_price'
      WHEN location IS NULL THEN 'unknown_city'
      WHEN NOT wx_day_known THEN 'missing_weather_day'
      WHEN temperature IS NULL THEN 'missing_weather_location'
      WHEN type_vector IS NULL THEN 'invalid_type'
      WHEN size_vector IS NULL THEN 'invalid_size'
    END AS reject_reason,
    promo AND coalesce(user_number <= 0, false) AS promo_drop
  FROM looked
)"""


_LOG_CLASSIFIED = (
    "WITH "
    + _LOG_FIELDS_CTE
    + ",\n"
    + _normalized_cte("log_norm", "log_fields", "file_name, line_no, ")
    + ",\n"
    + _promo_cte("log_promo", "log_norm")
    + ",\n"
    + _DIMS_CTE
    + ",\n"
    + _classified_cte("log_promo")
    + "\n"
)

_RAW_CLASSIFIED = (
    "WITH "
    + _normalized_cte("raw_norm", "sales_raw", "")
    + ",\n"
    + _promo_cte("raw_promo", "raw_norm")
    + ",\n"
    + _DIMS_CTE
    + ",\n"
    + _classified_cte("raw_promo")
    + "\n"
)

# Same, over the cleaned field feed (promotion rule applied first).
_RAW_CLEAN_CLASSIFIED = (
    "WITH "
    + _normalized_cte("raw_norm", "sales_raw", "")
    + ",\n"
    + _promo_cte("raw_promo_all", "raw_norm")
    + ",\nraw_promo AS (SELECT * FROM raw_promo_all WHERE NOT (promo AND coalesce(user_number <= 0, false)))"
    + ",\n"
    + _DIMS_CTE
    + ",\n"
    + _classified_cte("raw_promo")
    + "\n"
)

_FEATURE_SELECT = """SELECT uuid, local_ts AS timestamp, type_vector AS type, size_vector AS size,
       price, price_base, offer, discount, user_id, country, city, temperature, temperature_scaled
FROM classified WHERE reject_reason IS NULL AND NOT promo_drop"""

_RECORD_SELECT = """SELECT '{' || concat_ws(', ',
         'uuid=' || uuid,
         'timestamp=' || strftime(local_ts, '%Y-%m-%dT%H:%M:%S'),
         'type=' || CAST(type_vector AS VARCHAR),
         'size=' || CAST(size_vector AS VARCHAR),
         'price=' || price,
         'offer=' || offer,
         'discount=' || discount,
         'userId=' || user_id,
         'country=' || country,
         'city=' || city,
         'temperature=' || CAST(temperature AS VARCHAR)) || '}' AS {column}
FROM classified WHERE reject_reason IS NULL AND NOT promo_drop"""

SCAN_TEXT_LINES_SQL = "SELECT file_name, line_no, landed_at, value FROM sales_log"

FILTER_REGEX_MATCH_SQL = (
    f"SELECT file_name, line_no, landed_at, value FROM sales_log WHERE regexp_full_match(value, {_GRAMMAR})"
)

UNPARSED_LOG_LINES_SQL = (
    "SELECT file_name, line_no, landed_at, value FROM sales_log "
    f"WHERE NOT coalesce(regexp_full_match(value, {_GRAMMAR}), false)"
)

EXTRACT_NAMED_FIELDS_SQL = "WITH " + _LOG_FIELDS_CTE + "\nSELECT * FROM log_fields"

CLEAN_SALES_SQL = (
    "WITH "
    + _LOG_FIELDS_CTE
    + ",\n"
    + _normalized_cte("log_norm", "log_fields", "file_name, line_no, ")
    + ",\n"
    + _promo_cte("log_promo", "log_norm")
    + """
SELECT file_name, line_no, uuid, timestamp, type, size, price, offer, discount, user_id, country, city
FROM log_promo WHERE NOT (promo AND coalesce(user_number <= 0, false))"""
)

LOCAL_SALE_TIMES_SQL = (
    "WITH "
    + _LOG_FIELDS_CTE
    + ",\n"
    + _normalized_cte("log_norm", "log_fields", "file_name, line_no, ")
    + ",\n"
    + _promo_cte("log_promo", "log_norm")
    + f""",
timed AS (SELECT *, {_LOCAL_TS} AS local_ts FROM log_promo
          WHERE NOT (promo AND coalesce(user_number <= 0, false)))
SELECT file_name, line_no, uuid, country, local_ts, strftime(local_ts, '%Y-%m-%dT%H:%M:%S') AS iso_timestamp
FROM timed
WHERE NOT (promo AND user_number IS NULL)
  AND country IN ('UK', 'ITALY', 'JAPAN', 'CANADA')
  AND local_ts IS NOT NULL"""
)

NORMALIZE_NULLS_SQL = "WITH " + _normalized_cte("raw_norm", "sales_raw", "") + "\nSELECT * FROM raw_norm"

FILTER_PROMO_REQUIRES_USER_SQL = (
    "WITH "
    + _normalized_cte("raw_norm", "sales_raw", "")
    + ",\n"
    + _promo_cte("raw_promo", "raw_norm")
    + """
SELECT uuid, timestamp, type, size, price, offer, discount, user_id, country, city
FROM raw_promo WHERE NOT (promo AND coalesce(user_number <= 0, false))"""
)

PARSE_LOCAL_TIMESTAMP_SQL = f"SELECT uuid, country, timestamp, {_LOCAL_TS} AS local_ts FROM sales_raw"

FORMAT_ISO_TIMESTAMP_SQL = (
    f"SELECT uuid, country, timestamp, strftime({_LOCAL_TS}, '%Y-%m-%dT%H:%M:%S') AS iso_timestamp "
    "FROM sales_raw"
)

EXTRACT_DATE_KEY_SQL = (
    f"SELECT uuid, country, {_LOCAL_TS} AS local_ts, CAST({_LOCAL_TS} AS DATE) AS sale_date FROM sales_raw"
)

PARSE_LOCAL_PRICE_SQL = f"SELECT uuid, country, price, {_AMOUNT} AS amount FROM sales_raw"

FOLD_CITY_NAME_SQL = "SELECT uuid, city, strip_accents(upper(city)) AS city_key FROM sales_raw"

ONE_HOT_TYPE_SQL = (
    f"SELECT uuid, type, {_vector(_TYPE_SLOT)} AS type_vector, "
    f"CAST({_vector(_TYPE_SLOT)} AS VARCHAR) AS type_text FROM sales_raw"
)

ONE_HOT_SIZE_SQL = (
    f"SELECT uuid, size, {_vector(_SIZE_SLOT)} AS size_vector, "
    f"CAST({_vector(_SIZE_SLOT)} AS VARCHAR) AS size_text FROM sales_raw"
)

FORMAT_SALE_RECORD_SQL = """SELECT uuid,
  'SaleTransaction{uuid=''' || coalesce(uuid, 'null') || ''',timestamp=''' || coalesce(timestamp, 'null')
  || ''',type=''' || coalesce(type, 'null') || ''',size=''' || coalesce(size, 'null')
  || ''',price=''' || coalesce(price, 'null') || ''',offer=''' || coalesce(offer, 'null')
  || ''',discount=''' || coalesce(discount, 'null') || ''',userId=' || coalesce(user_id, 'null')
  || ',country=''' || coalesce(country, 'null') || ''',city=' || coalesce(city, 'null') || '}' AS line
FROM sales_raw"""

LOOKUP_CURRENCY_SQL = """SELECT s.uuid, s.country, c.currency, c.currency_name,
       c.currency_name || ' - ' || c.currency AS currency_label
FROM sales_raw s LEFT JOIN currencies c ON c.country = s.country"""

LOOKUP_LOCATION_SQL = """SELECT s.uuid, s.city, strip_accents(upper(s.city)) AS city_key, l.location, l.station_code
FROM sales_raw s LEFT JOIN locations l ON l.city_key = strip_accents(upper(s.city))"""

JOIN_FX_RATE_SQL = (
    _RAW_CLEAN_CLASSIFIED
    + """SELECT uuid, country, sale_date, currency, rate FROM classified
WHERE currency IS NOT NULL AND local_ts IS NOT NULL"""
)

CONVERT_PRICE_SQL = (
    _RAW_CLEAN_CLASSIFIED
    + """SELECT uuid, country, price, amount, rate, price_base FROM classified
WHERE currency IS NOT NULL AND local_ts IS NOT NULL"""
)

SALES_IN_BASE_CURRENCY_SQL = (
    _RAW_CLEAN_CLASSIFIED
    + """SELECT uuid, country, currency_label, sale_date, amount, rate, price_base FROM classified
WHERE reject_reason IS NULL OR reject_reason IN ('unknown_city', 'missing_weather_day',
      'missing_weather_location', 'invalid_type', 'invalid_size')"""
)

JOIN_WEATHER_SQL = (
    _RAW_CLASSIFIED
    + """SELECT uuid, sale_date, location, temperature FROM classified
WHERE local_ts IS NOT NULL AND location IS NOT NULL"""
)

SCALE_MIN_MAX_SQL = (
    _RAW_CLASSIFIED
    + """SELECT uuid, temperature, temperature_scaled FROM classified
WHERE local_ts IS NOT NULL AND location IS NOT NULL AND temperature IS NOT NULL"""
)

SALES_WITH_WEATHER_SQL = (
    _RAW_CLEAN_CLASSIFIED
    + """SELECT uuid, city, location, station_code, sale_date, temperature, temperature_scaled
FROM classified
WHERE NOT (promo AND user_number IS NULL)
  AND country IN ('UK', 'ITALY', 'JAPAN', 'CANADA')
  AND local_ts IS NOT NULL
  AND location IS NOT NULL AND wx_day_known AND temperature IS NOT NULL"""
)

VALIDATE_ROWS_SQL = (
    _RAW_CLEAN_CLASSIFIED
    + """SELECT uuid, timestamp, type, size, price, offer, discount, user_id, country, city, reject_reason
FROM classified WHERE reject_reason IS NOT NULL"""
)

TO_TYPED_SALES_SQL = (
    _RAW_CLASSIFIED
    + """SELECT uuid, local_ts AS timestamp, type_vector AS type, size_vector AS size,
       CAST(price_base AS DOUBLE) AS price, offer, discount, country, city, user_number AS user_id
FROM classified WHERE reject_reason IS NULL AND NOT promo_drop"""
)

LOAD_FX_RATES_SQL = "WITH " + _DIMS_CTE + "\nSELECT date, currency, rate FROM fx_loaded"

LOAD_WEATHER_SQL = (
    "WITH " + _DIMS_CTE + "\nSELECT date, location, temperature, precipitation, pressure FROM wx_loaded"
)

AGG_TEMPERATURE_BOUNDS_SQL = (
    "WITH "
    + _DIMS_CTE
    + "\nSELECT lo AS min_temperature, hi AS max_temperature, hi - lo AS span FROM bounds"
)

DIMENSION_KEY_CHECK_SQL = (
    "WITH "
    + _DIMS_CTE
    + """,
fx_keys AS (
  SELECT date, currency AS code, count(*) AS row_count,
         count(DISTINCT (rate,)) AS distinct_rows, bool_or(rate IS NULL) AS has_null
  FROM fx_rates GROUP BY date, currency
),
wx_keys AS (
  SELECT date, location AS code, count(*) AS row_count,
         count(DISTINCT (temperature, precipitation, pressure)) AS distinct_rows
  FROM weather GROUP BY date, location
)
SELECT 'fx_rates' AS table_name, k.date, k.code, k.row_count, k.distinct_rows,
       EXISTS (SELECT 1 FROM fx_loaded f WHERE f.date = k.date AND f.currency = k.code) AS kept
FROM fx_keys k WHERE k.row_count > 1 OR k.has_null
UNION ALL
SELECT 'weather', k.date, k.code, k.row_count, k.distinct_rows,
       EXISTS (SELECT 1 FROM wx_loaded w WHERE w.date = k.date AND w.location = k.code)
FROM wx_keys k WHERE k.row_count > 1"""
)

SALES_FEATURES_SQL = _LOG_CLASSIFIED + _FEATURE_SELECT

SALES_REJECTS_SQL = (
    _LOG_CLASSIFIED
    + """SELECT file_name, line_no, uuid, timestamp, type, size, price, offer, discount, user_id,
       country, city, reject_reason
FROM classified WHERE reject_reason IS NOT NULL AND NOT promo_drop"""
)

LOST_LOG_LINES_SQL = (
    _LOG_CLASSIFIED
    + """SELECT file_name, line_no, value, 'dropped_grammar' AS reason FROM log_parsed WHERE NOT coalesce(grammar_ok, false)
UNION ALL
SELECT c.file_name, c.line_no, l.value, CASE WHEN c.promo_drop THEN 'dropped_promotion' ELSE c.reject_reason END
FROM classified c JOIN (SELECT DISTINCT file_name, line_no, value FROM log_parsed) l USING (file_name, line_no)
WHERE c.promo_drop OR c.reject_reason IS NOT NULL"""
)

SALES_FEATURES_FROM_FIELDS_SQL = _RAW_CLASSIFIED + _FEATURE_SELECT

MONTHLY_SALES_FEATURES_SQL = SALES_FEATURES_SQL.replace(
    "FROM fx_rates WHERE rate IS NOT NULL",
    "FROM fx_rates WHERE rate IS NOT NULL AND date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'",
).replace(
    "FROM weather)",
    "FROM weather WHERE date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30')",
)

SALES_STAGE_COUNTS_SQL = (
    "WITH "
    + _LOG_FIELDS_CTE
    + ",\n"
    + _normalized_cte("log_norm", "log_fields", "file_name, line_no, ")
    + ",\n"
    + _promo_cte("log_promo", "log_norm")
    + ",\n"
    + _DIMS_CTE
    + ",\n"
    + _classified_cte("log_promo")
    + """,
reasons(reason) AS (VALUES ('invalid_user_id'), ('unknown_country'), ('invalid_timestamp'),
  ('missing_fx_day'), ('missing_fx_currency'), ('invalid_price'), ('unknown_city'),
  ('missing_weather_day'), ('missing_weather_location'), ('invalid_type'), ('invalid_size'))
SELECT 'input' AS stage, '' AS reason, (SELECT count(*) FROM sales_log) AS rows
UNION ALL SELECT 'dropped_grammar', '', (SELECT count(*) FROM log_parsed WHERE NOT coalesce(grammar_ok, false))
UNION ALL SELECT 'dropped_promotion', '', (SELECT count(*) FROM classified WHERE promo_drop)
UNION ALL SELECT 'rejected', r.reason,
  (SELECT count(*) FROM classified c WHERE NOT c.promo_drop AND c.reject_reason = r.reason) FROM reasons r
UNION ALL SELECT 'output', '', (SELECT count(*) FROM classified WHERE NOT promo_drop AND reject_reason IS NULL)"""
)


def _gap_sql(code: str, day_known: str, missing: str, day_reason: str, key_reason: str) -> str:
    return (
        _LOG_CLASSIFIED
        + f"""SELECT sale_date, {code},
       CASE WHEN bool_or({day_known}) THEN '{key_reason}' ELSE '{day_reason}' END AS reason,
       count(*) AS sales
FROM classified
WHERE NOT promo_drop AND NOT (promo AND user_number IS NULL)
  AND country IN ('UK', 'ITALY', 'JAPAN', 'CANADA') AND local_ts IS NOT NULL
  AND {missing}
GROUP BY sale_date, {code}"""
    )


FX_RATE_GAPS_SQL = _gap_sql(
    "currency", "fx_day_known", "country <> 'UK' AND fx_rate_row IS NULL", "missing_fx_day", "missing_fx_currency"
)

WEATHER_GAPS_SQL = _gap_sql(
    "location",
    "wx_day_known",
    "location IS NOT NULL AND temperature IS NULL",
    "missing_weather_day",
    "missing_weather_location",
)

FORMAT_RECORD_MAP_SQL = _LOG_CLASSIFIED + _RECORD_SELECT.replace("{column}", "record")

TEXT_RECORD_LINES_SQL = _LOG_CLASSIFIED + _RECORD_SELECT.replace("{column}", "value")


# One feature row per uuid, from the line that landed first.
_SOLD_ONCE = (
    _LOG_CLASSIFIED.rstrip()
    + """,
landed AS (SELECT DISTINCT file_name, line_no, landed_at FROM sales_log),
sold AS (SELECT c.* FROM classified c JOIN landed USING (file_name, line_no)
  WHERE reject_reason IS NULL AND NOT promo_drop
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY landed_at, file_name, line_no) = 1)
"""
)

INCREMENTAL_SALES_LOAD_SQL = _SOLD_ONCE + """SELECT file_name, line_no, uuid, local_ts AS timestamp, type_vector AS type,
       size_vector AS size, price, price_base, offer, discount, user_id, country, city, temperature,
       temperature_scaled FROM sold"""

DAILY_SALES_REPORT_SQL = _SOLD_ONCE + """SELECT CAST(local_ts AS DATE) AS sale_date, country,
       CAST(list_position(type_vector, 1) - 1 AS INTEGER) AS type_slot,
       CAST(list_position(size_vector, 1) - 1 AS INTEGER) AS size_slot,
       count(*) AS sales, sum(price_base) AS revenue_base FROM sold GROUP BY ALL"""

DAILY_DEMAND_BY_TEMPERATURE_SQL = _SOLD_ONCE + """, days AS (
  SELECT location, sale_date, count(*) AS n, min(temperature) AS t FROM sold GROUP BY ALL)
SELECT location, count(*) AS days, CAST(sum(n) AS BIGINT) AS sales,
       CASE WHEN min(t) < max(t) THEN regr_slope(n, t) END AS slope,
       CASE WHEN min(t) < max(t) THEN regr_intercept(n, t) END AS intercept,
       CASE WHEN min(t) < max(t) AND min(n) < max(n) THEN corr(n, t) END AS correlation
FROM days GROUP BY location"""

_KNOWN_CUSTOMERS = _SOLD_ONCE + """, known AS (
  SELECT *, CAST(local_ts AS DATE) AS day, TRY_CAST(user_id AS BIGINT) AS customer_id FROM sold
  WHERE regexp_full_match(user_id, '[0-9]+') AND TRY_CAST(user_id AS BIGINT) > 0)
"""

ACTIVE_CUSTOMERS_EXACT_SQL = _KNOWN_CUSTOMERS + """
SELECT d.day AS sale_date,
       count(DISTINCT customer_id) FILTER (WHERE k.day = d.day) AS customers_1d,
       count(DISTINCT customer_id) FILTER (WHERE k.day > d.day - 7) AS customers_7d,
       count(DISTINCT customer_id) AS customers_30d
FROM (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM known) d
LEFT JOIN known k ON k.day BETWEEN d.day - 29 AND d.day GROUP BY d.day"""

BOUGHT_TOGETHER_SQL = _KNOWN_CUSTOMERS + """, bits AS (
  SELECT customer_id, day, 4 * (list_position(type_vector, 1) - 1) + list_position(size_vector, 1) - 1 AS bit FROM known),
baskets AS (SELECT mask, count(*) AS n FROM (
  SELECT customer_id, day, bit_or(1 << CAST(bit AS INTEGER)) AS mask FROM bits GROUP BY ALL) GROUP BY mask),
total AS (SELECT sum(n) AS n FROM baskets),
sets AS (SELECT s.mask, sum(b.n) AS n FROM range(1, 65536) s(mask) JOIN baskets b ON b.mask & s.mask = s.mask
  GROUP BY s.mask HAVING 1000 * sum(b.n) >= (SELECT n FROM total))
SELECT string_agg(printf('%d-%d', i.bit // 4, i.bit % 4), ',' ORDER BY i.bit) AS products, CAST(s.n AS BIGINT) AS baskets,
       s.n / t.n AS share, (s.n / t.n) / product(one.n / t.n) AS lift
FROM sets s, total t, range(16) i(bit), sets one
WHERE bit_count(s.mask) > 1 AND s.mask & (1 << CAST(i.bit AS INTEGER)) > 0 AND one.mask = 1 << CAST(i.bit AS INTEGER)
GROUP BY s.mask, s.n, t.n"""

DAILY_SALES_BY_LOCATION_SQL = _SOLD_ONCE + """, days AS (SELECT location, sale_date, count(*) AS n FROM sold GROUP BY ALL),
wanted AS (SELECT location, CAST(last - i AS DATE) AS sale_date
  FROM (SELECT DISTINCT location FROM days), (SELECT max(sale_date) AS last FROM days), (SELECT CAST(range AS INTEGER) AS i FROM range(84)))
SELECT w.location, w.sale_date, coalesce(a.n, 0) AS sales, coalesce(b.n, 0) AS last_week_sales FROM wanted w
LEFT JOIN days a ON a.location = w.location AND a.sale_date = w.sale_date
LEFT JOIN days b ON b.location = w.location AND b.sale_date = w.sale_date - 7"""

REPAIR_REJECTED_SALES_SQL = _LOG_CLASSIFIED.rstrip() + """,
late AS (SELECT c.* EXCLUDE (temperature, temperature_scaled, price_base), f.rate AS last_rate, f.date AS rate_date,
    w.temperature AS temperature, w.date AS weather_date
  FROM (SELECT * FROM classified WHERE NOT promo_drop AND reject_reason IN
    ('missing_fx_day', 'missing_fx_currency', 'missing_weather_day', 'missing_weather_location')) c
  ASOF LEFT JOIN fx_loaded f ON c.currency = f.currency AND c.sale_date >= f.date
  ASOF LEFT JOIN wx_loaded w ON c.location = w.location AND c.sale_date >= w.date)
SELECT file_name, line_no, uuid, local_ts AS timestamp, type_vector AS type, size_vector AS size, price,
       CAST(amount * CASE WHEN country = 'UK' THEN 1 ELSE last_rate END AS DECIMAL(38, 10)) AS price_base,
       offer, discount, user_id, country, city, temperature,
       (temperature - (SELECT min(temperature) FROM wx_loaded))
         / (SELECT max(temperature) - min(temperature) FROM wx_loaded) AS temperature_scaled,
       CASE WHEN country <> 'UK' THEN rate_date END AS rate_date, weather_date
FROM late WHERE (country = 'UK' OR last_rate IS NOT NULL) AND temperature IS NOT NULL
  AND amount IS NOT NULL AND type_vector IS NOT NULL AND size_vector IS NOT NULL"""


SALES_FEATURE_JOB_OUTPUT_SQL = f"""SELECT output, file_name, line_no, uuid, timestamp, type, size, price, price_base,
       offer, discount, user_id, country, city, temperature, temperature_scaled, raw_timestamp, raw_type, raw_size,
       reject_reason, table_name, date, code, row_count, distinct_rows, kept
FROM (SELECT 'features' AS output, * FROM ({SALES_FEATURES_SQL})
  UNION ALL BY NAME
  SELECT 'rejects' AS output, * EXCLUDE (timestamp, type, size), timestamp AS raw_timestamp, type AS raw_type,
         size AS raw_size FROM ({SALES_REJECTS_SQL})
  UNION ALL BY NAME
  SELECT 'dimension_keys' AS output, * FROM ({DIMENSION_KEY_CHECK_SQL}))"""
