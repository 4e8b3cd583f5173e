"""Reference SQL (DuckDB dialect) stating what the main booking queries return.

NaN is tested through its text form, since DuckDB's ``isnan`` misses some NaN bit
patterns read from Parquet.

Each constant is one self-contained query over the stored tables registered as
views under their names. The tests run it next to the Spark job and compare the
results; the SQL favours obviousness over speed. Job-clock columns come out as
``current_timestamp`` and are not compared.
"""

from __future__ import annotations


def _ts(field: str) -> str:
    """Payload time text → naive UTC timestamp; text without a zone is UTC."""
    s = f"json_extract_string(vj, '$.{field}')"
    return (f"(TRY_CAST(CASE WHEN regexp_matches({s}, '(Z|[+-][0-9][0-9]:[0-9][0-9])$') "
            f"THEN {s} ELSE {s} || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC')")


def _str(field: str) -> str:
    return f"json_extract_string(vj, '$.{field}')"


def _decoded(table: str, fields: str) -> str:
    """Every distinct message of ``table`` with its payload fields and a decoded flag."""
    return f"""
    SELECT decode(key) AS key, {fields},
           topic, "partition", "offset", "timestamp" AS kafka_timestamp, v,
           (v IS NOT NULL AND ltrim(v) LIKE '{{%' AND coalesce(json_valid(v), false)) AS decoded
    FROM (SELECT *, CASE WHEN coalesce(json_valid(v), false) THEN v END AS vj
          FROM (SELECT *, decode(value) AS v,
                       row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp")
                           AS copy_no
                FROM {table}) m0
          WHERE copy_no = 1) m"""


_BOOKING_FIELDS = (f"{_str('booking_id')} AS booking_id, {_str('user_id')} AS user_id, "
                   f"{_str('hotel_id')} AS hotel_id, {_str('status')} AS status, "
                   f"TRY_CAST({_str('price')} AS DECIMAL(10,2)) AS price, "
                   f"{_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at")
_EVENT_FIELDS = (f"{_str('booking_id')} AS booking_id, {_str('event_type')} AS event_type, "
                 f"{_ts('event_ts')} AS event_ts, {_str('event_id')} AS event_id, "
                 f"{_str('metadata')} AS metadata")
_HOTEL_FIELDS = (f"{_str('hotel_id')} AS hotel_id, {_str('city')} AS city, "
                 f"TRY_CAST({_str('star_rating')} AS INTEGER) AS star_rating, "
                 f"{_str('name')} AS name, {_ts('updated_at')} AS updated_at")

BOOKING_GATE = ("decoded AND booking_id IS NOT NULL AND user_id IS NOT NULL "
                "AND hotel_id IS NOT NULL AND price > 0")
EVENT_GATE = "decoded AND booking_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL"
HOTEL_GATE = "decoded AND hotel_id IS NOT NULL AND city IS NOT NULL AND star_rating BETWEEN 1 AND 5"

_BRONZE = f"""
dm_b AS ({_decoded('booking_messages', _BOOKING_FIELDS)}),
dm_e AS ({_decoded('booking_event_messages', _EVENT_FIELDS)}),
dm_h AS ({_decoded('hotel_messages', _HOTEL_FIELDS)}),
bronze_bookings AS (
    SELECT key, booking_id, user_id, hotel_id, status, price, created_at, updated_at,
           topic, "partition", "offset", kafka_timestamp, current_timestamp AS processing_ts
    FROM dm_b WHERE {BOOKING_GATE}),
bronze_events AS (
    SELECT key, booking_id, event_type, event_ts, event_id, metadata,
           topic, "partition", "offset", kafka_timestamp, current_timestamp AS processing_ts
    FROM dm_e WHERE {EVENT_GATE}),
bronze_hotels AS (
    SELECT key, hotel_id, city, star_rating, name, updated_at,
           topic, "partition", "offset", kafka_timestamp, current_timestamp AS processing_ts
    FROM dm_h WHERE {HOTEL_GATE})"""

_ARRIVAL_DESC = 'kafka_timestamp DESC, "partition" DESC, "offset" DESC'

_SILVER = _BRONZE + f""",
latest_booking AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id
                   ORDER BY updated_at DESC NULLS LAST, {_ARRIVAL_DESC}) AS rn FROM bronze_bookings)
    WHERE rn = 1),
latest_event AS (
    SELECT booking_id, event_type AS e_type, event_ts AS e_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id
               ORDER BY event_ts DESC NULLS LAST, {_ARRIVAL_DESC}, event_type) AS rn
        FROM bronze_events)
    WHERE rn = 1),
hotel_current AS (
    SELECT hotel_id, city, star_rating, name, updated_at, kafka_timestamp FROM (
        SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY {_ARRIVAL_DESC}) AS rn
        FROM bronze_hotels)
    WHERE rn = 1),
resolved AS (
    SELECT b.*, e.e_type, e.e_ts, coalesce(e.e_ts > b.updated_at, false) AS newer
    FROM latest_booking b LEFT JOIN latest_event e ON b.booking_id = e.booking_id),
silver_reconciled AS (
    SELECT r.booking_id, r.user_id, r.hotel_id,
           CASE WHEN newer THEN e_type ELSE status END AS status, r.price, r.created_at,
           CASE WHEN newer THEN e_ts ELSE r.updated_at END AS last_updated_ts,
           current_timestamp AS processing_ts,
           CASE WHEN newer THEN 'events_raw' WHEN e_ts IS NULL THEN 'bookings_raw'
                ELSE 'reconciled' END AS data_source,
           h.city, h.star_rating
    FROM resolved r LEFT JOIN hotel_current h ON r.hotel_id = h.hotel_id
    WHERE r.price > 0
      AND (CASE WHEN newer THEN e_type ELSE status END) IN ('created', 'confirmed', 'cancelled')
      AND r.created_at <= r.updated_at),
silver_snapshot AS (
    SELECT b.booking_id, b.user_id, b.hotel_id, b.status, b.price, b.created_at, b.updated_at,
           m.city, m.star_rating, b.kafka_timestamp AS bronze_processing_ts,
           current_timestamp AS last_updated_ts
    FROM latest_booking b LEFT JOIN hotel_master m ON b.hotel_id = m.hotel_id
    WHERE b.price > 0 AND b.status IN ('created', 'confirmed', 'cancelled')
      AND b.created_at <= b.updated_at)"""


def _half_up(num: str, den: str, places: int) -> str:
    """Exact half-up rounding of num/den (both non-negative) to ``places`` decimals."""
    unit = 10 ** places
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST((2 * CAST(({num}) * {unit} AS HUGEINT) + ({den})) // (2 * ({den})) AS DECIMAL(38,0))"
            f" / {unit} END)")


def _kpi_v2(source: str) -> str:
    conf = "CASE WHEN status = 'confirmed' THEN price END"
    return f"""
SELECT booking_date, city, total_bookings, confirmed_bookings, cancelled_bookings, pending_bookings,
       CAST({_half_up('100 * cancelled_bookings', 'total_bookings', 2)} AS DOUBLE) AS cancellation_rate,
       CAST(coalesce(rev, 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST({_half_up('rev', 'n_conf', 2)} AS DECIMAL(11,2)) AS avg_confirmed_price,
       CAST({_half_up('sum_price', 'n_price', 2)} AS DECIMAL(11,2)) AS avg_booking_price,
       min_price, max_price,
       CAST({_half_up('stars', 'n_stars', 2)} AS DOUBLE) AS avg_star_rating,
       unique_customers, last_updated, current_timestamp AS refreshed_at
FROM (
    SELECT CAST(created_at AS DATE) AS booking_date, city,
           count(DISTINCT booking_id) AS total_bookings,
           count(DISTINCT CASE WHEN status = 'confirmed' THEN booking_id END) AS confirmed_bookings,
           count(DISTINCT CASE WHEN status = 'cancelled' THEN booking_id END) AS cancelled_bookings,
           count(DISTINCT CASE WHEN status = 'created' THEN booking_id END) AS pending_bookings,
           sum({conf}) AS rev, count({conf}) AS n_conf, sum(price) AS sum_price, count(price) AS n_price,
           min(price) AS min_price, max(price) AS max_price,
           sum(star_rating) AS stars, count(star_rating) AS n_stars,
           count(DISTINCT user_id) AS unique_customers, max(last_updated_ts) AS last_updated
    FROM {source} WHERE city IS NOT NULL GROUP BY 1, 2) g"""


INGEST_BOOKINGS_SQL = f"WITH {_BRONZE} SELECT * FROM bronze_bookings"
INGEST_EVENTS_SQL = f"WITH {_BRONZE} SELECT * FROM bronze_events"
INGEST_HOTELS_SQL = f"WITH {_BRONZE} SELECT * FROM bronze_hotels"
HOTEL_CURRENT_SQL = f"WITH {_SILVER} SELECT * FROM hotel_current"
SILVER_RECONCILED_SQL = f"WITH {_SILVER} SELECT * FROM silver_reconciled"
SILVER_SNAPSHOT_SQL = f"WITH {_SILVER} SELECT * FROM silver_snapshot"
DAILY_KPIS_V2_SQL = f"WITH {_SILVER} {_kpi_v2('silver_snapshot')}"
DAILY_KPIS_V2_RECONCILED_SQL = f"WITH {_SILVER} {_kpi_v2('silver_reconciled')}"

DAILY_KPIS_V1_SQL = f"""WITH {_SILVER}
SELECT booking_date, city, total_bookings, confirmed_bookings, cancelled_bookings, pending_bookings,
       CAST({_half_up('100 * cancelled_bookings', 'total_bookings', 2)} AS DECIMAL(27,2)) AS cancellation_rate,
       CAST(coalesce(rev, 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST({_half_up('sum_price', 'n_price', 6)} AS DECIMAL(14,6)) AS avg_booking_price,
       CAST({_half_up('rev', 'n_conf', 6)} AS DECIMAL(14,6)) AS avg_confirmed_price,
       avg_star_rating, last_updated, current_timestamp AS refreshed_at
FROM (
    SELECT CAST(created_at AS DATE) AS booking_date, city,
           count(DISTINCT booking_id) AS total_bookings,
           count(DISTINCT CASE WHEN status = 'confirmed' THEN booking_id END) AS confirmed_bookings,
           count(DISTINCT CASE WHEN status = 'cancelled' THEN booking_id END) AS cancelled_bookings,
           count(DISTINCT CASE WHEN status = 'created' THEN booking_id END) AS pending_bookings,
           sum(CASE WHEN status = 'confirmed' THEN price END) AS rev,
           count(CASE WHEN status = 'confirmed' THEN price END) AS n_conf,
           sum(price) AS sum_price, count(price) AS n_price,
           avg(CAST(star_rating AS DOUBLE)) AS avg_star_rating, max(processing_ts) AS last_updated
    FROM silver_reconciled WHERE city IS NOT NULL GROUP BY 1, 2) g"""

DAILY_KPIS_CORE_SQL = f"""WITH {_SILVER}
SELECT booking_date, city, total_bookings, confirmed_bookings, cancelled_bookings,
       CAST(coalesce(rev, 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST({_half_up('100 * cancelled_bookings', 'total_bookings', 2)} AS DOUBLE) AS cancellation_rate,
       CAST({_half_up('sum_price', 'total_bookings', 2)} AS DECIMAL(21,2)) AS avg_booking_price
FROM (
    SELECT date_trunc('day', created_at) AS booking_date, city,
           count(DISTINCT booking_id) AS total_bookings,
           count(CASE WHEN status = 'confirmed' THEN 1 END) AS confirmed_bookings,
           count(CASE WHEN status = 'cancelled' THEN 1 END) AS cancelled_bookings,
           sum(CASE WHEN status = 'confirmed' THEN price END) AS rev, sum(price) AS sum_price
    FROM silver_reconciled GROUP BY 1, 2) g"""


def _city_monthly(partition: str) -> str:
    return f"""WITH {_SILVER},
monthly AS (
    SELECT city, date_trunc('month', created_at) AS metric_date,
           count(DISTINCT booking_id) AS total_bookings_month,
           CAST(coalesce(sum(CASE WHEN status = 'confirmed' THEN price END), 0) AS DECIMAL(22,2))
               AS total_revenue_month,
           avg(CAST(star_rating AS DOUBLE)) AS avg_star_rating
    FROM silver_reconciled WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT city, metric_date, total_bookings_month, total_revenue_month, avg_star_rating,
       sum(total_bookings_month) OVER w AS total_bookings_ytd,
       CAST(sum(total_revenue_month) OVER w AS DECIMAL(32,2)) AS total_revenue_ytd,
       current_timestamp AS last_updated
FROM monthly
WINDOW w AS (PARTITION BY {partition} ORDER BY metric_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


CITY_MONTHLY_METRICS_SQL = _city_monthly("city")
CITY_MONTHLY_METRICS_YEARLY_SQL = _city_monthly("city, year(metric_date)")

CITY_HOTEL_COUNTS_SQL = f"""WITH {_SILVER}
SELECT city, count(DISTINCT hotel_id) AS total_hotels FROM hotel_current GROUP BY city"""

BUSINESS_RULE_REJECTS_SQL = f"""WITH {_SILVER},
assessed AS (
    SELECT booking_id, CASE WHEN newer THEN e_type ELSE status END AS status, price, created_at,
           updated_at,
           list_sort(list_filter([
               CASE WHEN created_at IS NULL OR updated_at IS NULL OR created_at > updated_at
                    THEN 'created_after_update' END,
               CASE WHEN price IS NULL OR price <= 0 THEN 'price_not_positive' END,
               CASE WHEN (CASE WHEN newer THEN e_type ELSE status END) IS NULL
                      OR (CASE WHEN newer THEN e_type ELSE status END)
                         NOT IN ('created', 'confirmed', 'cancelled') THEN 'unknown_status' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM resolved)
SELECT * FROM assessed WHERE len(reasons) > 0"""


def _quarantine(dm: str, gate: str, reasons: str) -> str:
    return f"""SELECT topic, "partition", "offset", kafka_timestamp, v AS raw_value,
       CASE WHEN NOT decoded THEN ['unparseable']
            ELSE list_sort(list_filter([{reasons}], lambda x: x IS NOT NULL)) END AS reasons
FROM {dm} WHERE NOT coalesce({gate}, false)"""


def _null(field: str) -> str:
    return f"CASE WHEN {field} IS NULL THEN 'null:{field}' END"


PARSE_QUARANTINE_SQL = f"""WITH {_BRONZE}
{_quarantine('dm_b', BOOKING_GATE, ', '.join([_null('booking_id'), _null('user_id'), _null('hotel_id'), _null('price'), "CASE WHEN price <= 0 THEN 'price_not_positive' END"]))}
UNION ALL
{_quarantine('dm_e', EVENT_GATE, ', '.join([_null('booking_id'), _null('event_type'), _null('event_ts')]))}
UNION ALL
{_quarantine('dm_h', HOTEL_GATE, ', '.join([_null('hotel_id'), _null('city'), _null('star_rating'), "CASE WHEN star_rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END"]))}"""

LAYER_COUNTS_SQL = f"""WITH {_SILVER}
SELECT 'source' AS layer, 'bookings_raw' AS table_name, (SELECT count(*) FROM dm_b) AS row_count
UNION ALL SELECT 'source', 'booking_events_raw', (SELECT count(*) FROM dm_e)
UNION ALL SELECT 'source', 'hotels_raw', (SELECT count(*) FROM dm_h)
UNION ALL SELECT 'bronze', 'bookings', (SELECT count(*) FROM bronze_bookings)
UNION ALL SELECT 'bronze', 'events', (SELECT count(*) FROM bronze_events)
UNION ALL SELECT 'bronze', 'hotels', (SELECT count(*) FROM bronze_hotels)
UNION ALL SELECT 'silver', 'bookings', (SELECT count(*) FROM silver_reconciled)
UNION ALL SELECT 'gold', 'daily_kpis',
    (SELECT count(*) FROM (SELECT DISTINCT CAST(created_at AS DATE), city
                           FROM silver_reconciled WHERE city IS NOT NULL))"""

CHECK_ACCEPTED_VALUES_SQL = f"""WITH {_BRONZE}
SELECT status, count(*) AS rows FROM bronze_bookings
WHERE status IS NOT NULL AND status NOT IN ('created', 'confirmed', 'cancelled') GROUP BY status"""

CHECK_RELATIONSHIP_SQL = f"""WITH {_SILVER}
SELECT hotel_id, count(*) AS bookings FROM silver_snapshot s
WHERE hotel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotel_master m WHERE m.hotel_id = s.hotel_id)
GROUP BY hotel_id"""

LATE_ARRIVALS_SQL = f"""WITH {_BRONZE}
SELECT "partition", "offset", booking_id, event_id, event_type, event_ts, kafka_timestamp,
       (epoch_us(kafka_timestamp) - epoch_us(event_ts)) / 1e6 AS lateness_seconds,
       (epoch_us(kafka_timestamp) - epoch_us(event_ts)) / 1e6 > 3600 AS is_late
FROM bronze_events"""

FAILURE_RATES_SQL = """
SELECT cluster, time_bucket(INTERVAL 5 MINUTE, coalesce(ended_at, started_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       error_kind, count(*) AS failures
FROM (SELECT DISTINCT * FROM job_runs) r
WHERE status IN ('failed', 'timeout')
GROUP BY ALL"""

RUN_DURATIONS_SQL = """
WITH runs AS (
    SELECT layer, job, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS d
    FROM (SELECT DISTINCT * FROM job_runs) r
    WHERE started_at IS NOT NULL AND ended_at IS NOT NULL),
bounds AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5,
                          10.0, 'inf'::DOUBLE]) AS le)
SELECT layer, job, le, count(*) FILTER (WHERE d <= le) AS bucket_count,
       (SELECT count(*) FROM runs r2 WHERE r2.layer = r.layer AND r2.job = r.job) AS runs,
       (SELECT sum(d) FROM runs r2 WHERE r2.layer = r.layer AND r2.job = r.job) AS sum_seconds
FROM runs r, bounds GROUP BY layer, job, le"""

_CLASSIFIED = f"""
classified AS (
    SELECT topic, kafka_timestamp, coalesce({BOOKING_GATE}, false) AS accepted FROM dm_b
    UNION ALL SELECT topic, kafka_timestamp, coalesce({EVENT_GATE}, false) FROM dm_e
    UNION ALL SELECT topic, kafka_timestamp, coalesce({HOTEL_GATE}, false) FROM dm_h)"""

_EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"


def _naive(col: str) -> str:
    return f"(({col}) AT TIME ZONE 'UTC')"


REJECTION_RATE_SQL = f"""WITH {_BRONZE}, {_CLASSIFIED}
SELECT topic, window_start, accepted, rejected,
       CASE WHEN accepted = 0 THEN NULL ELSE rejected / accepted END AS rejection_rate,
       rejected > 0.05 * accepted AS breach
FROM (SELECT topic, time_bucket(INTERVAL 5 MINUTE, {_naive('kafka_timestamp')}, {_EPOCH}) AS window_start,
             count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE NOT accepted) AS rejected
      FROM classified GROUP BY ALL) g"""

LOW_VOLUME_SQL = f"""WITH {_BRONZE}, {_CLASSIFIED},
hourly AS (SELECT topic, date_trunc('hour', {_naive('kafka_timestamp')}) AS hour_start, count(*) AS n
           FROM classified WHERE accepted GROUP BY ALL),
spine AS (SELECT topic, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
          FROM hourly GROUP BY topic)
SELECT s.topic, s.hour_start, coalesce(h.n, 0) AS accepted, coalesce(h.n, 0) < 100 AS low
FROM spine s LEFT JOIN hourly h ON s.topic = h.topic AND s.hour_start = h.hour_start"""

ROW_COUNT_ANOMALY_SQL = f"""WITH {_BRONZE}, {_CLASSIFIED},
daily AS (SELECT topic, CAST({_naive('kafka_timestamp')} AS DATE) AS day, count(*) AS rows
          FROM classified WHERE accepted GROUP BY ALL)
SELECT d.topic, d.day, d.rows, coalesce(p.rows, 0) AS prev_rows,
       abs(d.rows - coalesce(p.rows, 0)) / d.rows AS change_ratio,
       abs(d.rows - coalesce(p.rows, 0)) / d.rows > 0.5 AS anomaly
FROM daily d LEFT JOIN daily p ON p.topic = d.topic AND p.day = d.day - INTERVAL 1 DAY"""

DUPLICATE_VOLUME_SQL = f"""WITH {_BRONZE},
counts AS (
    SELECT 'bookings' AS table_name, (SELECT count(*) FROM bronze_bookings) AS rows,
           (SELECT count(*) FROM (SELECT DISTINCT booking_id, updated_at FROM bronze_bookings)) AS distinct_keys
    UNION ALL SELECT 'events', (SELECT count(*) FROM bronze_events),
           (SELECT count(*) FROM (SELECT DISTINCT booking_id, event_type, event_ts FROM bronze_events))
    UNION ALL SELECT 'hotels', (SELECT count(*) FROM bronze_hotels),
           (SELECT count(*) FROM (SELECT DISTINCT hotel_id, updated_at FROM bronze_hotels)))
SELECT table_name, rows, distinct_keys, rows - distinct_keys AS duplicates,
       rows - distinct_keys > 100 AS breach FROM counts"""

REJECTIONS_BY_REASON_SQL = f"""WITH quarantine AS ({PARSE_QUARANTINE_SQL}),
rejects AS ({BUSINESS_RULE_REJECTS_SQL})
SELECT 'bronze' AS layer, topic AS source, reason, count(*) AS rejected
FROM (SELECT topic, unnest(reasons) AS reason FROM quarantine) GROUP BY ALL
UNION ALL
SELECT 'silver', 'bookings', reason, count(*) FROM (SELECT unnest(reasons) AS reason FROM rejects)
GROUP BY ALL"""

CHECK_NOT_NULL_SQL = f"""WITH {_SILVER}
SELECT column_name, null_rows, (SELECT count(*) FROM silver_snapshot) AS total_rows, null_rows = 0 AS passed
FROM (UNPIVOT (SELECT count(*) FILTER (WHERE booking_id IS NULL) AS booking_id,
                      count(*) FILTER (WHERE user_id IS NULL) AS user_id,
                      count(*) FILTER (WHERE hotel_id IS NULL) AS hotel_id,
                      count(*) FILTER (WHERE status IS NULL) AS status,
                      count(*) FILTER (WHERE price IS NULL) AS price,
                      count(*) FILTER (WHERE created_at IS NULL) AS created_at,
                      count(*) FILTER (WHERE updated_at IS NULL) AS updated_at,
                      count(*) FILTER (WHERE city IS NULL) AS city,
                      count(*) FILTER (WHERE last_updated_ts IS NULL) AS last_updated_ts
               FROM silver_snapshot)
       ON COLUMNS(*) INTO NAME column_name VALUE null_rows)"""

CHECK_UNIQUE_SQL = f"""WITH {_SILVER}
SELECT 'hotel_master.hotel_id' AS target, hotel_id AS value, count(*) AS occurrences
FROM hotel_master WHERE hotel_id IS NOT NULL GROUP BY hotel_id HAVING count(*) > 1
UNION ALL
SELECT 'silver_snapshot.booking_id', booking_id, count(*)
FROM silver_snapshot WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1"""

CHECK_REVENUE_SQL = f"""WITH {_SILVER}, kpis AS ({_kpi_v2('silver_snapshot')})
SELECT booking_date, city, total_revenue FROM kpis WHERE total_revenue < 0"""

CHECK_DATE_GAPS_SQL = f"""WITH {_SILVER}, kpis AS ({_kpi_v2('silver_snapshot')})
SELECT CAST(d AS DATE) AS expected_date
FROM generate_series(DATE '2025-01-01', LEAST(DATE '2025-12-31', DATE '2026-01-10'), INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT booking_date FROM kpis WHERE booking_date IS NOT NULL)"""

CHECK_FRESHNESS_SQL = f"""WITH {_BRONZE},
newest AS (
    SELECT 'bookings' AS table_name, (SELECT max(kafka_timestamp) FROM bronze_bookings) AS newest
    UNION ALL SELECT 'events', (SELECT max(kafka_timestamp) FROM bronze_events)
    UNION ALL SELECT 'hotels', (SELECT max(kafka_timestamp) FROM bronze_hotels))
SELECT table_name, newest,
       (epoch_us(TIMESTAMPTZ '2026-01-10 12:00:00+00') - epoch_us(newest)) / 1e6 AS age_seconds,
       CASE WHEN newest IS NULL
              OR (epoch_us(TIMESTAMPTZ '2026-01-10 12:00:00+00') - epoch_us(newest)) / 1e6 > 86400 THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2026-01-10 12:00:00+00') - epoch_us(newest)) / 1e6 > 3600 THEN 'warn'
            ELSE 'pass' END AS status
FROM newest"""

TOPIC_BATCH_SCAN_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") AS copy_no
      FROM booking_messages)
WHERE copy_no = 1 AND value IS NOT NULL AND coalesce(json_valid(decode(value)), false)"""

STATE_AS_OF_SQL = SILVER_RECONCILED_SQL.replace(
    " FROM booking_messages)", " FROM booking_messages WHERE \"timestamp\" <= TIMESTAMPTZ '2025-06-30 23:59:59.999999+00')"
).replace(
    " FROM booking_event_messages)",
    " FROM booking_event_messages WHERE \"timestamp\" <= TIMESTAMPTZ '2025-06-30 23:59:59.999999+00')"
).replace(
    " FROM hotel_messages)", " FROM hotel_messages WHERE \"timestamp\" <= TIMESTAMPTZ '2025-06-30 23:59:59.999999+00')")

RETENTION_SQL = f"""WITH {_SILVER}
SELECT * FROM bronze_bookings WHERE kafka_timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
UNION ALL
SELECT key, booking_id, user_id, hotel_id, status, price, created_at, updated_at,
       topic, "partition", "offset", kafka_timestamp, processing_ts
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id
              ORDER BY updated_at DESC NULLS LAST, {_ARRIVAL_DESC}) AS rn
      FROM bronze_bookings WHERE kafka_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00')
WHERE rn = 1"""

def _episodes(metric: str, keys: list[str], limit: float, hold_s: float) -> str:
    key_cols = ", ".join(keys)
    return f"""
src AS (SELECT {', '.join(f'labels.{k} AS "{k}"' if k != 'instance' else 'labels.instance AS instance' for k in keys)},
               ts, value FROM metric_samples WHERE metric = '{metric}'),
dedup AS (SELECT {key_cols}, ts, max(value) AS value FROM src GROUP BY ALL),
flagged AS (SELECT *, (NOT lower(CAST(value AS VARCHAR)) LIKE '%nan%' AND value > {limit}) AS hit FROM dedup),
runs AS (SELECT *, sum(CASE WHEN hit THEN 0 ELSE 1 END)
                    OVER (PARTITION BY {key_cols} ORDER BY ts ROWS UNBOUNDED PRECEDING) AS grp
         FROM flagged),
episodes AS (SELECT {key_cols}, grp, min(ts) AS breach_start, max(ts) AS breach_end, max(value) AS peak
             FROM runs WHERE hit GROUP BY ALL),
fired AS (SELECT e.*, (SELECT min(r.ts) FROM runs r
                       WHERE {' AND '.join(f'r.{k} IS NOT DISTINCT FROM e.{k}' for k in keys)}
                         AND r.grp = e.grp AND r.hit
                         AND epoch_us(r.ts) - epoch_us(e.breach_start) >= {int(hold_s * 1_000_000)}) AS fired_at
          FROM episodes e)"""


SUSTAINED_BREACH_SQL = f"""WITH {_episodes('pipeline_lag_seconds', ['instance', 'layer'], 3600, 300)}
SELECT instance, layer, breach_start, breach_end, fired_at, peak FROM fired WHERE fired_at IS NOT NULL"""

OFFSET_LAG_SQL = f"""WITH {_episodes('kafka_consumer_lag_records', ['instance', 'topic', 'partition'], 100000, 600)}
SELECT d.instance, d.topic, d."partition",
       max(value) FILTER (WHERE NOT lower(CAST(value AS VARCHAR)) LIKE '%nan%') AS max_backlog,
       (SELECT count(*) FROM fired f WHERE f.fired_at IS NOT NULL AND f.instance IS NOT DISTINCT FROM d.instance
          AND f.topic IS NOT DISTINCT FROM d.topic AND f."partition" IS NOT DISTINCT FROM d."partition")
           AS fired_episodes,
       arg_max(value, ts) AS last_value
FROM dedup d GROUP BY d.instance, d.topic, d."partition\""""

COUNTER_INCREASE_SQL = f"""WITH
dedup AS (SELECT metric, labels, ts, max(value) AS value FROM metric_samples
          WHERE metric IN ('pipeline_records_processed_total', 'pipeline_records_rejected_total')
            AND NOT lower(CAST(value AS VARCHAR)) LIKE '%nan%' GROUP BY ALL),
deltas AS (SELECT *, lag(value) OVER (PARTITION BY metric, labels ORDER BY ts) AS prev FROM dedup)
SELECT metric, labels.instance AS instance, labels.layer AS layer, labels."table" AS table_name,
       labels.reason AS reason,
       time_bucket(INTERVAL 5 MINUTE, {_naive('ts')}, {_EPOCH}) AS window_start,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) AS increase,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) / 300 AS per_second
FROM deltas WHERE prev IS NOT NULL GROUP BY ALL"""

LAG_AND_STALENESS_SQL = """WITH
clock AS (SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00' AS t),
usable AS (SELECT * FROM metric_samples, clock WHERE ts <= clock.t AND NOT lower(CAST(value AS VARCHAR)) LIKE '%nan%'),
lag_rows AS (SELECT labels.instance AS instance, 'pipeline_lag' AS signal, labels.layer AS subject,
                    arg_max(value, (ts, value)) AS value, 3600.0 AS threshold
             FROM usable WHERE metric = 'pipeline_lag_seconds' GROUP BY ALL),
stale_rows AS (SELECT labels.instance, 'staleness', labels."table",
                      epoch_us((SELECT t FROM clock)) / 1e6 - arg_max(value, (ts, value)), 7200.0
               FROM usable WHERE metric = 'data_last_updated_timestamp_seconds' GROUP BY ALL),
ok_rows AS (SELECT cluster, 'since_success', job,
                   (epoch_us((SELECT t FROM clock)) - epoch_us(max(ended_at))) / 1e6, 3600.0
            FROM job_runs WHERE status = 'success' AND ended_at <= (SELECT t FROM clock) GROUP BY ALL)
SELECT *, value > threshold AS breach FROM (
    SELECT * FROM lag_rows UNION ALL SELECT * FROM stale_rows UNION ALL SELECT * FROM ok_rows)"""

_KPI_EXPRESSIONS = [
    "total_bookings >= 0",
    "confirmed_bookings >= 0",
    "cancelled_bookings >= 0",
    "cancellation_rate BETWEEN 0 AND 100",
    "total_revenue >= 0",
    "avg_booking_price > 0",
    "avg_confirmed_price > 0",
    "confirmed_bookings + cancelled_bookings + pending_bookings = total_bookings",
    "confirmed_bookings <= total_bookings",
]


def _failing(expr: str) -> str:
    """Rows where ``expr`` is false; a NULL result passes."""
    return f"count(*) FILTER (WHERE NOT coalesce({expr}, true))"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


CHECK_UNIQUE_KEY_SQL = f"""WITH {_SILVER}, kpis AS ({_kpi_v2('silver_snapshot')})
SELECT 'daily_kpis_v2' AS target, CAST(booking_date AS VARCHAR) AS key_1, city AS key_2,
       count(*) AS duplicate_count
FROM kpis GROUP BY booking_date, city HAVING count(*) > 1
UNION ALL
SELECT 'silver_snapshot', booking_id, NULL, count(*) FROM silver_snapshot
GROUP BY booking_id HAVING count(*) > 1"""

CHECK_RANGE_SQL = f"""WITH {_SILVER}, kpis AS ({_kpi_v2('silver_reconciled')})
SELECT 'hotel_master.star_rating' AS rule, {_failing('star_rating BETWEEN 1 AND 5')} AS failing_rows,
       count(*) AS checked_rows, {_failing('star_rating BETWEEN 1 AND 5')} = 0 AS passed FROM hotel_master
UNION ALL
SELECT 'silver_snapshot.price', {_failing('price > 0')}, count(*), {_failing('price > 0')} = 0
FROM silver_snapshot
UNION ALL
SELECT 'daily_kpis_v2_reconciled.cancellation_rate', {_failing('cancellation_rate BETWEEN 0 AND 100')},
       count(*), {_failing('cancellation_rate BETWEEN 0 AND 100')} = 0 FROM kpis"""

CHECK_EXPRESSION_SQL = f"""WITH {_SILVER}, kpis AS ({_kpi_v2('silver_snapshot')})
""" + "\nUNION ALL\n".join(
    f"SELECT {_quote(e)} AS expression, {_failing(e)} AS failing_rows, {_failing(e)} = 0 AS passed FROM kpis"
    for e in _KPI_EXPRESSIONS)

CHECK_NO_FUTURE_SQL = f"""WITH {_SILVER}, kpis AS ({_kpi_v2('silver_snapshot')})
SELECT 'silver_snapshot.created_at' AS target,
       count(*) FILTER (WHERE created_at > TIMESTAMP '2025-12-01 00:00:00') AS failing_rows,
       'warn' AS severity FROM silver_snapshot
UNION ALL
SELECT 'daily_kpis_v2.booking_date', count(*) FILTER (WHERE booking_date > DATE '2025-12-01'), 'warn'
FROM kpis"""

_SUITE_ROWS = [
    ("not_null:booking_date", "error", "SELECT count(*) FILTER (WHERE booking_date IS NULL) FROM kpis"),
    ("not_null:city", "error", "SELECT count(*) FILTER (WHERE city IS NULL) FROM kpis"),
    ("not_null:total_bookings", "error", "SELECT count(*) FILTER (WHERE total_bookings IS NULL) FROM kpis"),
    ("unique:booking_date,city", "error",
     "SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM kpis GROUP BY booking_date, city) "
     "WHERE n > 1"),
    *[(e, "error", f"SELECT {_failing(e)} FROM kpis") for e in _KPI_EXPRESSIONS],
    ("booking_date <= as_of", "warn",
     "SELECT count(*) FILTER (WHERE booking_date > DATE '2026-01-10') FROM kpis"),
]

CHECK_SUITE_SQL = f"""WITH {_SILVER}, kpis AS ({_kpi_v2('silver_snapshot')}),
report AS (
""" + "\nUNION ALL\n".join(
    f"SELECT {_quote(rule)} AS rule, '{sev}' AS severity, ({query}) AS failing_rows"
    for rule, sev, query in _SUITE_ROWS) + """)
SELECT rule, severity, failing_rows, failing_rows = 0 AS success,
       NOT bool_or(severity = 'error' AND failing_rows > 0) OVER () AS suite_success
FROM report"""

_SILVER_SUITE_ROWS = [
    ("not_null:booking_id", "booking_id IS NULL"),
    ("not_null:user_id", "user_id IS NULL"),
    ("not_null:hotel_id", "hotel_id IS NULL"),
    ("in_set:status", "status NOT IN ('created', 'confirmed', 'cancelled')"),
    ("greater_than:price", "price <= 0"),
]

CHECK_SILVER_SUITE_SQL = f"""WITH {_SILVER},
report AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS unexpected_count, "
    f"count(*) AS element_count FROM silver_snapshot" for rule, cond in _SILVER_SUITE_ROWS) + """)
SELECT rule, unexpected_count, element_count, unexpected_count = 0 AS success,
       bool_and(unexpected_count = 0) OVER () AS suite_success
FROM report"""

TOPIC_HEAD_SQL = f"""SELECT * FROM ({TOPIC_BATCH_SCAN_SQL}) s
ORDER BY "timestamp", "partition", "offset" LIMIT 1000"""

BRONZE_ALL_SQL = f"""WITH {_BRONZE}
SELECT 'bookings_raw' AS feed, count(*) AS messages, count(*) FILTER (WHERE decoded) AS decoded,
       count(*) FILTER (WHERE coalesce({BOOKING_GATE}, false)) AS accepted FROM dm_b
UNION ALL
SELECT 'booking_events_raw', count(*), count(*) FILTER (WHERE decoded),
       count(*) FILTER (WHERE coalesce({EVENT_GATE}, false)) FROM dm_e
UNION ALL
SELECT 'hotels_raw', count(*), count(*) FILTER (WHERE decoded),
       count(*) FILTER (WHERE coalesce({HOTEL_GATE}, false)) FROM dm_h"""

CITY_MONTHLY_SERVING_SOURCE_SQL = CITY_MONTHLY_METRICS_SQL
MEDALLION_RUN_SQL = DAILY_KPIS_V2_RECONCILED_SQL
STREAM_RECONCILE_SQL = SILVER_RECONCILED_SQL

HOTEL_MASTER_DRIFT_SQL = f"""WITH {_SILVER},
m AS (SELECT hotel_id, count(*) AS master_rows,
             coalesce(list_sort(list_distinct(list(city) FILTER (WHERE city IS NOT NULL))),
                      []::VARCHAR[]) AS master_cities,
             coalesce(list_sort(list_distinct(list(star_rating) FILTER (WHERE star_rating IS NOT NULL))),
                      []::INTEGER[]) AS master_ratings,
             count(*) FILTER (WHERE city IS NULL) AS null_cities,
             count(*) FILTER (WHERE star_rating IS NULL) AS null_ratings
      FROM hotel_master GROUP BY hotel_id),
j AS (SELECT coalesce(m.hotel_id, f.hotel_id) AS hotel_id, coalesce(m.master_rows, 0) AS master_rows,
             m.master_cities, m.master_ratings, f.city AS feed_city, f.star_rating AS feed_star_rating,
             m.hotel_id IS NOT NULL AS in_master, f.hotel_id IS NOT NULL AS in_feed,
             m.null_cities, m.null_ratings
      FROM m FULL OUTER JOIN hotel_current f ON m.hotel_id = f.hotel_id),
found AS (
    SELECT hotel_id, master_rows, master_cities, master_ratings, feed_city, feed_star_rating,
           list_sort(list_filter([
               CASE WHEN NOT in_master THEN 'missing_in_master' END,
               CASE WHEN NOT in_feed THEN 'missing_in_feed' END,
               CASE WHEN master_rows > 1 THEN 'duplicated_in_master' END,
               CASE WHEN in_master AND in_feed AND (null_cities > 0
                    OR len(list_filter(master_cities, lambda c: c IS DISTINCT FROM feed_city)) > 0)
                    THEN 'city' END,
               CASE WHEN in_master AND in_feed AND (null_ratings > 0
                    OR len(list_filter(master_ratings, lambda r: r IS DISTINCT FROM feed_star_rating)) > 0)
                    THEN 'star_rating' END
           ], lambda x: x IS NOT NULL)) AS findings
    FROM j)
SELECT * FROM found WHERE len(findings) > 0"""


def silver_ctes(where: str | None = None) -> str:
    """The bronze and silver CTEs, optionally over only the messages matching ``where``."""
    if where is None:
        return _SILVER
    out = _SILVER
    for table in ("booking_messages", "booking_event_messages", "hotel_messages"):
        out = out.replace(f" FROM {table})", f" FROM {table} WHERE {where})")
    return out


def kpi_v2_sql(source: str) -> str:
    """Daily KPI v2 select over a silver CTE named ``source``."""
    return _kpi_v2(source)

_SILVER_SUITE_REPORT = "\nUNION ALL\n".join(
    f"SELECT 'silver' AS layer, '{rule}' AS rule, 'error' AS severity, "
    f"(SELECT count(*) FILTER (WHERE {cond}) FROM silver_snapshot) AS failing_rows"
    for rule, cond in _SILVER_SUITE_ROWS)

_GOLD_SUITE_REPORT = "\nUNION ALL\n".join(
    f"SELECT 'gold' AS layer, {_quote(rule)} AS rule, '{sev}' AS severity, ({query}) AS failing_rows"
    for rule, sev, query in _SUITE_ROWS)

CHECK_LAYERS_SQL = f"""WITH {_SILVER}, kpis AS ({_kpi_v2('silver_snapshot')}),
bronze AS (
    SELECT 'bronze' AS layer, 'bookings.not_null:booking_id' AS rule, 'error' AS severity,
           (SELECT count(*) FILTER (WHERE booking_id IS NULL) FROM bronze_bookings) AS failing_rows
    UNION ALL SELECT 'bronze', 'bookings.not_null:price', 'error',
           (SELECT count(*) FILTER (WHERE price IS NULL) FROM bronze_bookings)
    UNION ALL SELECT 'bronze', 'hotel_master.not_null:hotel_id', 'error',
           (SELECT count(*) FILTER (WHERE hotel_id IS NULL) FROM hotel_master)
    UNION ALL SELECT 'bronze', 'hotel_master.unique:hotel_id', 'error',
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM hotel_master GROUP BY hotel_id)
            WHERE n > 1)
    UNION ALL SELECT 'bronze', 'hotel_master.not_null:city', 'error',
           (SELECT count(*) FILTER (WHERE city IS NULL) FROM hotel_master)),
silver AS ({_SILVER_SUITE_REPORT}),
gold AS ({_GOLD_SUITE_REPORT}),
bronze_ok AS (SELECT NOT bool_or(severity = 'error' AND failing_rows > 0) AS ok FROM bronze),
silver_ok AS (SELECT NOT bool_or(severity = 'error' AND failing_rows > 0) AS ok FROM silver)
SELECT layer, rule, failing_rows, failing_rows = 0 AS success FROM bronze
UNION ALL
SELECT layer, rule, failing_rows, failing_rows = 0 FROM silver WHERE (SELECT ok FROM bronze_ok)
UNION ALL
SELECT layer, rule, failing_rows, failing_rows = 0 FROM gold
WHERE (SELECT ok FROM bronze_ok) AND (SELECT ok FROM silver_ok)"""

# ---------------------------------------------------------------- history and customers

_PERIODS = f"""
seen AS (
    SELECT booking_id, updated_at AS since, status, 1 AS version, kafka_timestamp, "partition", "offset" FROM bronze_bookings
    UNION ALL
    SELECT booking_id, event_ts, event_type, 0, kafka_timestamp, "partition", "offset" FROM bronze_events
    WHERE booking_id IN (SELECT booking_id FROM bronze_bookings)),
states AS (
    SELECT booking_id, since, status FROM seen WHERE since IS NOT NULL AND status IN ('created', 'confirmed', 'cancelled')
    QUALIFY row_number() OVER (PARTITION BY booking_id, since ORDER BY version DESC, {_ARRIVAL_DESC}) = 1),
changes AS (
    SELECT * FROM states
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY booking_id ORDER BY since)),
periods AS (
    SELECT booking_id, status, since AS valid_from, lead(since) OVER (PARTITION BY booking_id ORDER BY since) AS valid_to FROM changes)"""

BOOKING_HISTORY_SQL = f"WITH {_BRONZE}, {_PERIODS} SELECT * FROM periods"

BRONZE_LATE_VERSIONS_SQL = f"""WITH {_BRONZE},
versions AS (
    SELECT *, max(updated_at) OVER (PARTITION BY booking_id ORDER BY kafka_timestamp, "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM bronze_bookings),
flagged AS (SELECT *, newest IS NOT NULL AND (updated_at IS NULL OR updated_at < newest) AS late FROM versions)
SELECT CAST(kafka_timestamp AS DATE) AS arrival_date, count(*) AS versions, count(*) FILTER (late) AS late_versions,
       count(DISTINCT booking_id) FILTER (late) AS late_bookings,
       max(epoch_us(newest) - epoch_us(updated_at)) FILTER (late) / 1000000.0 AS max_behind_seconds
FROM flagged GROUP BY 1"""

SILVER_DISAGREEMENTS_SQL = f"""WITH {_SILVER},
pairs AS (
    SELECT coalesce(r.booking_id, s.booking_id) AS booking_id, r.status AS r_status, s.status AS s_status,
           r.booking_id IS NULL AS only_snapshot, s.booking_id IS NULL AS only_reconciled,
           r.status IS DISTINCT FROM s.status AS status_differs, r.city IS DISTINCT FROM s.city AS city_differs,
           r.star_rating IS DISTINCT FROM s.star_rating AS rating_differs
    FROM silver_reconciled r FULL JOIN silver_snapshot s ON r.booking_id = s.booking_id),
found AS (
    SELECT booking_id, 'only_reconciled' AS difference FROM pairs WHERE only_reconciled
    UNION SELECT booking_id, 'only_snapshot' FROM pairs WHERE only_snapshot
    UNION SELECT booking_id, 'repeated' FROM silver_snapshot GROUP BY booking_id HAVING count(*) > 1
    UNION SELECT booking_id, 'status' FROM pairs WHERE NOT only_reconciled AND NOT only_snapshot AND status_differs
    UNION SELECT booking_id, 'city' FROM pairs WHERE NOT only_reconciled AND NOT only_snapshot AND city_differs
    UNION SELECT booking_id, 'star_rating' FROM pairs WHERE NOT only_reconciled AND NOT only_snapshot AND rating_differs)
SELECT f.booking_id, (SELECT max(r_status) FROM pairs p WHERE p.booking_id = f.booking_id) AS reconciled_status,
       (SELECT max(s_status) FROM pairs p WHERE p.booking_id = f.booking_id) AS snapshot_status,
       list_sort(list(f.difference)) AS differences
FROM found f GROUP BY f.booking_id"""

SILVER_AS_BOOKED_SQL = f"""WITH {_SILVER}
SELECT s.booking_id, s.hotel_id, s.status, s.price, s.created_at, v.city AS city_then, v.star_rating AS star_rating_then,
       v.start AS version_start, s.city AS city_now, s.star_rating AS star_rating_now
FROM silver_reconciled s
LEFT JOIN (SELECT *, coalesce(updated_at, kafka_timestamp) AS start FROM bronze_hotels) v
  ON v.hotel_id = s.hotel_id AND v.start <= s.created_at
QUALIFY row_number() OVER (PARTITION BY s.booking_id ORDER BY v.start DESC NULLS LAST, v.kafka_timestamp DESC,
                           v."partition" DESC, v."offset" DESC) = 1"""

CANCELLATION_CURVE_SQL = f"""WITH {_SILVER}, {_PERIODS},
aged AS (
    SELECT s.city, s.status = 'cancelled' AND p.valid_from IS NOT NULL AS gone,
           greatest(0, floor((epoch_us(CASE WHEN s.status = 'cancelled' AND p.valid_from IS NOT NULL THEN p.valid_from
                                       ELSE TIMESTAMP '2026-01-10' END) - epoch_us(s.created_at)) / 86400000000.0)) AS day
    FROM silver_reconciled s
    LEFT JOIN periods p ON p.booking_id = s.booking_id AND p.valid_to IS NULL AND p.valid_from <= TIMESTAMP '2026-01-10'
    WHERE s.created_at <= TIMESTAMP '2026-01-10'),
ages AS (SELECT city, day, count(*) AS n, count(*) FILTER (gone) AS cancelled FROM aged GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY city ORDER BY day DESC) AS at_risk FROM ages)
SELECT city, CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, cancelled,
       product(1 - cancelled / at_risk) OVER (PARTITION BY city ORDER BY day) AS surviving
FROM risk WHERE cancelled > 0"""

CUSTOMER_COHORTS_SQL = f"""WITH {_SILVER},
first AS (SELECT user_id, date_trunc('month', min(created_at)) AS cohort FROM silver_reconciled GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1),
months AS (
    SELECT cohort, date_trunc('month', created_at) AS month, count(DISTINCT s.user_id) AS active,
           sum(CASE WHEN status = 'confirmed' THEN price ELSE 0 END) AS revenue
    FROM silver_reconciled s JOIN first f ON f.user_id = s.user_id GROUP BY 1, 2)
SELECT CAST(m.cohort AS DATE) AS cohort_month, CAST(month AS DATE) AS booking_month,
       datediff('month', m.cohort, month) AS months_since, cohort_size, active AS active_customers,
       {_half_up('100 * active', 'cohort_size', 2)} AS retention_rate, revenue
FROM months m JOIN sizes z ON z.cohort = m.cohort"""

_AS_KNOWN = _SILVER.replace("WHERE copy_no = 1", "WHERE copy_no = 1 AND \"timestamp\" <= TIMESTAMP '2025-06-30 23:59:59.999999'")

KPI_RESTATEMENTS_SQL = f"""WITH known AS (WITH {_AS_KNOWN} SELECT * FROM silver_reconciled),
current AS (WITH {_SILVER} SELECT * FROM silver_reconciled),
both_states AS (SELECT *, 1 AS was FROM known UNION ALL SELECT *, 0 FROM current)
SELECT CAST(created_at AS DATE) AS booking_date, city,
       count(*) FILTER (was = 1) AS bookings_then, count(*) FILTER (was = 0) AS bookings_now,
       count(*) FILTER (was = 1 AND status = 'cancelled') AS cancelled_then,
       count(*) FILTER (was = 0 AND status = 'cancelled') AS cancelled_now,
       coalesce(sum(price) FILTER (was = 1 AND status = 'confirmed'), 0) AS revenue_then,
       coalesce(sum(price) FILTER (was = 0 AND status = 'confirmed'), 0) AS revenue_now
FROM both_states WHERE CAST(created_at AS DATE) <= DATE '2025-06-30' GROUP BY 1, 2
HAVING bookings_then <> bookings_now OR cancelled_then <> cancelled_now OR revenue_then <> revenue_now"""

_ERASED = "(SELECT booking_id FROM bronze_bookings WHERE user_id = 'usr-guest')"

ERASE_CUSTOMERS_SQL = f"""WITH {_SILVER},
counted AS (
    SELECT 'bronze_bookings' AS table_name, count(*) AS n, count(*) FILTER (booking_id IN {_ERASED}) AS gone FROM bronze_bookings
    UNION ALL SELECT 'bronze_events', count(*), count(*) FILTER (booking_id IN {_ERASED}) FROM bronze_events
    UNION ALL SELECT 'silver_bookings', count(*), count(*) FILTER (booking_id IN {_ERASED}) FROM silver_reconciled
    UNION ALL SELECT 'quarantine', count(*), count(*) FILTER (contains(v, 'usr-guest')) FROM (
        SELECT v FROM dm_b WHERE NOT coalesce({BOOKING_GATE}, false)
        UNION ALL SELECT v FROM dm_e WHERE NOT coalesce({EVENT_GATE}, false)
        UNION ALL SELECT v FROM dm_h WHERE NOT coalesce({HOTEL_GATE}, false)) q)
SELECT table_name, n AS rows_before, gone AS rows_removed, n - gone AS rows_left FROM counted"""

BOOKING_FATE_SQL = f"""WITH {_SILVER},
rejects AS ({BUSINESS_RULE_REJECTS_SQL}),
unusable AS ({PARSE_QUARANTINE_SQL}),
sent AS (
    SELECT booking_id, 1 AS b, 0 AS e FROM dm_b WHERE decoded AND booking_id IS NOT NULL
    UNION ALL SELECT booking_id, 0, 1 FROM dm_e WHERE decoded AND booking_id IS NOT NULL),
ids AS (SELECT booking_id, sum(b) AS booking_messages, sum(e) AS event_messages FROM sent GROUP BY 1),
gated AS (
    SELECT booking_id, list_sort(list(DISTINCT reason)) AS reasons FROM (
        SELECT d.booking_id, unnest(u.reasons) AS reason FROM dm_b d
        JOIN unusable u ON u.topic = d.topic AND u."partition" = d."partition" AND u."offset" = d."offset") GROUP BY 1)
SELECT i.booking_id,
       CASE WHEN s.city IS NOT NULL THEN 'in_kpis' WHEN s.booking_id IS NOT NULL THEN 'no_city'
            WHEN r.booking_id IS NOT NULL THEN 'rule_rejected' WHEN booking_messages > 0 THEN 'gate_rejected'
            ELSE 'no_booking' END AS fate,
       CASE WHEN s.booking_id IS NOT NULL THEN [] WHEN r.booking_id IS NOT NULL THEN r.reasons
            WHEN booking_messages > 0 THEN g.reasons ELSE [] END AS reasons,
       booking_messages, event_messages
FROM ids i LEFT JOIN silver_reconciled s ON s.booking_id = i.booking_id
LEFT JOIN rejects r ON r.booking_id = i.booking_id LEFT JOIN gated g ON g.booking_id = i.booking_id"""

ALSO_BOOKED_SQL = f"""WITH {_SILVER},
stays AS (SELECT DISTINCT user_id, hotel_id FROM silver_reconciled WHERE user_id NOT IN ('usr-guest', 'nan')),
sizes AS (SELECT hotel_id, count(*) AS customers FROM stays GROUP BY 1),
common AS (
    SELECT a.hotel_id, b.hotel_id AS other_hotel_id, count(*) AS common_customers
    FROM stays a JOIN stays b ON a.user_id = b.user_id AND a.hotel_id <> b.hotel_id GROUP BY 1, 2),
alike AS (
    SELECT c.*, common_customers / (s.customers + o.customers - common_customers) AS similarity
    FROM common c JOIN sizes s ON s.hotel_id = c.hotel_id JOIN sizes o ON o.hotel_id = c.other_hotel_id)
SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY similarity DESC, common_customers DESC, other_hotel_id) AS rank
FROM alike QUALIFY rank <= 10"""

UNCONFIRMED_ALERTS_SQL = f"""WITH {_BRONZE},
first AS (
    SELECT booking_id, hotel_id, kafka_timestamp AS first_arrival, kafka_timestamp + INTERVAL 24 HOUR AS deadline
    FROM bronze_bookings
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY kafka_timestamp, "partition", "offset") = 1),
told AS (
    SELECT booking_id, status, kafka_timestamp FROM bronze_bookings
    UNION ALL SELECT booking_id, event_type, kafka_timestamp FROM bronze_events),
answers AS (SELECT booking_id, min(kafka_timestamp) AS answered FROM told WHERE status IN ('confirmed', 'cancelled') GROUP BY 1)
SELECT f.* FROM first f LEFT JOIN answers a ON a.booking_id = f.booking_id
WHERE (answered IS NULL OR answered > deadline) AND deadline <= (SELECT max(kafka_timestamp) FROM told)"""
