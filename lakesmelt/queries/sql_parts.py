"""DuckDB expressions and CTEs shared by the ``_SQL`` statements."""

from collections.abc import Sequence
from datetime import date


def number(text: str) -> str:
    """Return SQL that parses a string as a finite double, or yields null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def parse_integer_part(text: str) -> str:
    """Return SQL that truncates a numeric string to a 32-bit integer, or yields null if invalid or out of range."""
    return f"TRY_CAST(trunc({number(text)}) AS INTEGER)"


def parse_iso_date(text: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string as a date, or yields null if it is invalid."""
    format_check = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"(CASE WHEN {format_check} THEN TRY_CAST({text} AS DATE) END)"


def parse_compact_time(text: str) -> str:
    """Return SQL that parses a yyyyMMddHHmm string as a timestamp, or yields null if it is invalid."""
    format_check = f"regexp_full_match({text}, '[0-9]{{12}}') AND {text} >= '0001' AND substr({text}, 9, 2) < '24'"
    return f"(CASE WHEN {format_check} THEN try_strptime({text}, '%Y%m%d%H%M') END)"


def is_finite(value: str) -> str:
    """Return a predicate that checks whether a double is finite. Null evaluates to false."""
    return f"coalesce(isfinite({value}), false)"


def without_nan(value: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({value}) THEN {value} END)"


def through_latin1_csv(text: str) -> str:
    """Return SQL that simulates a string's round trip through a Latin-1 CSV file."""
    return (
        f"(CASE WHEN {text} NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') "
        rf"THEN regexp_replace({text}, '[^\x00-\xFF]', '?', 'g') END)"
    )


def point_keys_match(left: str, right: str) -> str:
    """Return a null-safe join condition on the point keys."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}"
        for key in ("point_id", "point_type_id")
    )


def date_list(dates: Sequence[date]) -> str:
    """Format dates as a DuckDB list literal."""
    return "[" + ", ".join(f"DATE '{day}'" for day in dates) + "]"


def expected_files(issue_days: Sequence[date]) -> str:
    """Return the ``expected`` CTE, which lists one file per parameter and issue day."""
    return f"""expected AS (
    SELECT DISTINCT parameter_code AS parameter, issue_day,
           strftime(issue_day, '%Y%m%d/locfc.demo.%Y%m%d1000.') || parameter_code || '.csv' AS source_file
    FROM forecast_parameters, unnest({date_list(issue_days)}) AS days(issue_day)
    WHERE parameter_code IS NOT NULL)"""


def typed_customers(table: str) -> str:
    """Return a query that casts a customer export to its target types without filtering rows."""
    return f"""
    SELECT * REPLACE (
               {parse_integer_part("age")} AS age, nullif(country, '') AS country, {number("revenue")} AS revenue,
               nullif(signup_date, '') AS signup_date),
           year({parse_iso_date("signup_date")})::INTEGER AS signup_year,
           month({parse_iso_date("signup_date")})::INTEGER AS signup_month
    FROM {table}"""


def cleaned_customers(table: str) -> str:
    """Return a query that cleans a customer export for the silver layer."""
    return f"""
    SELECT * REPLACE (lower(trim(email, ' ')) AS email, coalesce(revenue, 0) AS revenue)
    FROM ({typed_customers(table)})
    WHERE id IS NOT NULL AND name <> '' AND email <> ''"""


SILVER_CUSTOMERS = f"silver AS ({cleaned_customers('raw_customers')})"

REVENUE_SUMMARY = """
    country, signup_year, count(id) AS customer_count, coalesce(sum(revenue), 0) AS total_revenue,
    avg(revenue) AS avg_revenue, avg(age) AS avg_age, max(revenue) AS max_revenue, min(revenue) AS min_revenue"""

POINTS = f"""points AS (
    SELECT *, point_coordinates_lv95_east AS east, point_coordinates_lv95_north AS north,
           point_coordinates_wgs84_lon AS lon, point_coordinates_wgs84_lat AS lat, point_height_masl AS height,
           {is_finite("east")} AND {is_finite("north")} AS is_located,
           CASE WHEN is_located
                THEN hex(st_aswkb(('POINT(' || east || ' ' || north || ')')::GEOMETRY)) END AS geometry_hex
    FROM raw_points)"""

LOCATIONS = f"""{POINTS}, locations AS (
    SELECT point_id, point_type_id, east, north FROM points
    WHERE point_id IS NOT NULL AND point_type_id IS NOT NULL AND is_located
    QUALIFY row_number() OVER (PARTITION BY point_id, point_type_id ORDER BY east, north) = 1)"""

PLACES = """place_texts AS (
    SELECT place_id, place_name,
           CASE WHEN regexp_full_match(hex(geometry_wkb), '(0101000000|0000000001).{32}')
                THEN regexp_extract_all(st_astext(st_geomfromwkb(geometry_wkb)), '[^ ()]+') END AS words
    FROM stored_places
), places AS (
    SELECT place_id, TRY_CAST(words[2] AS DOUBLE) AS east, TRY_CAST(words[3] AS DOUBLE) AS north
    FROM place_texts WHERE isfinite(east) AND isfinite(north))"""

_FILE_NAME = r"^[0-9]{8}/locfc\.demo\.([0-9]{12})\.([a-z0-9_]+)\.csv$"

FEED = f"""feed AS (
    SELECT *, regexp_extract(source_file, '{_FILE_NAME}', 1) AS issue_text,
           {parse_compact_time("issue_text")} AS issued_at,
           CASE WHEN issued_at IS NOT NULL THEN regexp_extract(source_file, '{_FILE_NAME}', 2) END AS parameter,
           {parse_compact_time("date_text")} AS date,
           point_id IS NOT NULL AND point_type_id IS NOT NULL AS has_keys,
           has_keys AND date IS NOT NULL AND {is_finite("forecast_value")} AS is_sound
    FROM raw_forecasts)"""

CURRENT_VALUES = f"""{FEED}, current_values AS (
    SELECT * FROM feed WHERE is_sound AND parameter IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY point_id, point_type_id, parameter, date
        ORDER BY issued_at DESC, landed_at DESC, forecast_value DESC) = 1)"""

ISSUED_VALUES = f"""{FEED}, issued_values AS (
    SELECT * FROM feed WHERE is_sound AND parameter IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY point_id, point_type_id, parameter, date, issued_at
        ORDER BY landed_at DESC, forecast_value DESC) = 1)"""

ORDERS = """objects AS (
    SELECT * FROM order_payloads WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), entries AS (
    SELECT payload_id, e.id AS place, e.key AS order_id,
           CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(e.value AS DOUBLE) END AS amount
    FROM objects, json_each(CASE WHEN json_valid(payload) THEN payload END) AS e
), sound_payloads AS (
    SELECT * FROM objects
    WHERE payload_id NOT IN (SELECT payload_id FROM entries WHERE NOT coalesce(isfinite(amount), false))
), order_rows AS (
    SELECT payload_id, order_id, arg_max(amount, place) AS amount, customer_id, received_at
    FROM sound_payloads JOIN entries USING (payload_id) GROUP BY ALL
), payload_totals AS (
    SELECT payload_id, count(order_id) AS order_count, coalesce(sum(amount), 0) AS total_order_value
    FROM sound_payloads LEFT JOIN order_rows USING (payload_id) GROUP BY ALL)"""

EXPECTED_COMPLETIONS = """successes AS (
    SELECT * REPLACE (replace(
               strftime(coalesce(logical_date, data_interval_start), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
               '.000000', '') AS logical_date),
           'PIPELINE_COMPLETE' AS event, run_state AS status
    FROM flow_runs WHERE run_state = 'success'
), announcements AS (
    SELECT dag_id, run_id, dag_id AS msg_key,
           json_object(
               'event', event, 'dag_id', dag_id, 'run_id', run_id, 'logical_date', logical_date,
               'tables', json_object('bronze', bronze_table, 'silver', silver_table, 'gold', gold_table),
               'status', status)::VARCHAR AS msg_value,
           event, logical_date, bronze_table, silver_table, gold_table, status
    FROM successes)"""


def _json_string(path: str) -> str:
    return f"CASE WHEN json_type(body, '$.{path}') = 'VARCHAR' THEN body ->> '$.{path}' END"


COMPLETIONS = f"""completions AS (
    SELECT msg_partition, msg_offset, msg_time,
           {_json_string("dag_id")} AS dag_id, {_json_string("run_id")} AS run_id,
           {_json_string("logical_date")} AS logical_text, {_json_string("status")} AS status,
           {_json_string("tables.bronze")} AS bronze_table, {_json_string("tables.silver")} AS silver_table,
           {_json_string("tables.gold")} AS gold_table
    FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS body FROM topic_messages)
    WHERE ({_json_string("event")}) = 'PIPELINE_COMPLETE' AND dag_id IS NOT NULL AND run_id IS NOT NULL)"""
