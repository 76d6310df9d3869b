"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant reads the raw tables as views named after them and returns the
rows of the Spark query of the same name, computed the plain way (per-event
window expansion, window functions, recursive reachability). Tests run both
and compare. Dashboard constants report on the latest stored active-device
day, as the catalog does when no date is given.
"""

from __future__ import annotations

from shoplens.schemas import EVENT_FIELDS, LAUNCH_FIELDS, ORDER_COLUMNS, ORDER_FIELDS

REPORT_DATE = "(SELECT max(log_date) FROM dau_store)"
ORDER_DAY = "(SELECT max(create_date) FROM order_store)"


_INTEGER_TS = ("coalesce(json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') "
               "AND TRY_CAST(json_extract(value, '$.ts') AS BIGINT) IS NOT NULL, false)")


def _decoded(table: str, fields: list[tuple[str, str]]) -> str:
    valid = "CASE WHEN json_valid(value) THEN value END"
    cols = ", ".join(f"json_extract_string({valid}, '$.{m}') AS {c}" for m, c in fields)
    return f"""
    SELECT seq, {cols}, TRY_CAST(json_extract({valid}, '$.ts') AS BIGINT) AS ts
    FROM {table}
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
               AND coalesce(json_type(value, '$.mid') = 'VARCHAR', false)
               AND {_INTEGER_TS} ELSE false END"""


LAUNCHES = _decoded("startup_msgs", LAUNCH_FIELDS)
EVENTS = _decoded("event_msgs", EVENT_FIELDS)

DAU_COLS = "mid, uid, app_id, area, os, channel, log_type, version, ts, log_date, log_hour"

ACTIVE = f"""
    SELECT {DAU_COLS} FROM (
      SELECT *, row_number() OVER (PARTITION BY log_date, mid
                                   ORDER BY src, ts, uid NULLS LAST, app_id NULLS LAST,
                                            area NULLS LAST, os NULLS LAST, channel NULLS LAST,
                                            log_type NULLS LAST, version NULLS LAST, seq) AS rn
      FROM (
        SELECT {DAU_COLS}, 0 AS src, CAST(NULL AS BIGINT) AS seq FROM dau_store
        UNION ALL
        SELECT mid, uid, app_id, area, os, channel, log_type, version, ts,
               strftime(epoch_ms(ts), '%Y-%m-%d'), strftime(epoch_ms(ts), '%H'), 1, seq
        FROM ({LAUNCHES})
      )
    ) WHERE rn = 1"""


def _field(name: str) -> str:
    return f"(list_filter(r.after, lambda x: x.name = '{name}'))[1].value AS {name}"


FEED = f"""
    SELECT seq, i - 1 AS row_index, {", ".join(_field(n) for n in ORDER_FIELDS)}
    FROM (SELECT seq, rows FROM change_entries
          WHERE entry_type = 'ROWDATA' AND event_type = 'INSERT' AND schema_name = 'shop'
            AND table_name = 'order_info' AND len(rows) > 0) e,
         range(1, len(e.rows) + 1) t(i),
         LATERAL (SELECT e.rows[t.i] AS r)"""

ACCEPTED = f"""
    SELECT * FROM ({FEED})
    WHERE length(coalesce(id, '')) > 0 AND length(coalesce(create_time, '')) >= 13"""

AMOUNT = ("CASE WHEN regexp_full_match(total_amount, '[+-]?[0-9]+(\\.[0-9]+)?') "
          "THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END")

_CONVERTED = {
    "consignee": "CASE WHEN length(consignee) > 0 THEN substr(consignee, 1, 1) || '**' END",
    "consignee_tel": ("CASE WHEN length(consignee_tel) >= 11 THEN substr(consignee_tel, 1, 3) "
                      "|| '****' || substr(consignee_tel, 8, 4) END"),
    "total_amount": AMOUNT,
}
ORDER_ROWS = f"""
    SELECT seq, row_index,
           {", ".join(f"{_CONVERTED.get(c, c)} AS {c}" for c in ORDER_FIELDS)},
           substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour
    FROM ({ACCEPTED})"""

_ORDER_COLS = ", ".join(ORDER_COLUMNS)
ORDERS = f"""
    SELECT {_ORDER_COLS} FROM (
      SELECT *, row_number() OVER (PARTITION BY id
                                   ORDER BY src DESC, seq DESC NULLS LAST,
                                            row_index DESC NULLS LAST) AS rn
      FROM (SELECT {_ORDER_COLS}, 1 AS src, seq, row_index FROM ({ORDER_ROWS})
            UNION ALL
            SELECT {_ORDER_COLS}, 0, NULL, NULL FROM order_store)
    ) WHERE rn = 1"""

# ------------------------------------------------------------------ collector

_OBJECT_BODY = ("CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END")

STAMP_LOGS = f"""
SELECT post_id, CAST(json_merge_patch(body, json_object('ts', epoch_ms(received_at))) AS VARCHAR)
       AS value
FROM log_posts WHERE {_OBJECT_BODY}"""

POST_REJECTS = f"""
SELECT post_id, CASE WHEN trim(coalesce(body, ''), ' \t\r\n') = '' THEN 'empty'
                     ELSE 'malformed' END AS reason, body
FROM log_posts WHERE NOT ({_OBJECT_BODY})"""

ROUTE_LOGS = f"""
SELECT post_id, CASE WHEN contains(body, 'event') THEN 'app_event' ELSE 'app_startup' END AS topic
FROM log_posts WHERE {_OBJECT_BODY}"""

ROUTE_LOGS_BY_TYPE = f"""
SELECT post_id,
       CASE WHEN json_type(body, '$.logType') = 'VARCHAR'
             AND json_extract_string(body, '$.logType') = 'event'
            THEN 'app_event' ELSE 'app_startup' END AS topic
FROM log_posts WHERE {_OBJECT_BODY}"""

# ------------------------------------------------------------------ topics

DECODE_STARTUPS = LAUNCHES
DECODE_EVENTS = EVENTS


def _rejects(table: str) -> str:
    return f"""
    SELECT '{table}' AS source, seq, reason, value FROM (
      SELECT seq, value,
             CASE WHEN NOT json_valid(value) THEN 'malformed'
                  WHEN json_type(value) <> 'OBJECT' THEN 'malformed'
                  WHEN coalesce(json_type(value, '$.mid') <> 'VARCHAR', true) THEN 'no_mid'
                  WHEN NOT {_INTEGER_TS} THEN 'no_ts'
             END AS reason
      FROM {table}) WHERE reason IS NOT NULL"""


TOPIC_REJECTS = f"{_rejects('startup_msgs')}\nUNION ALL{_rejects('event_msgs')}"

WITH_LOG_TIME = f"""
SELECT seq, ts, epoch_ms(ts) AS event_time, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date,
       strftime(epoch_ms(ts), '%H') AS log_hour
FROM ({LAUNCHES})"""


def _dedupe(table: str) -> str:
    return f"""
    SELECT '{table}' AS source, min(seq) AS seq, count(*) AS copies,
           arg_min(arrived_at, seq) AS arrived_at
    FROM {table} GROUP BY value"""


DEDUPE_TOPIC_MESSAGES = f"{_dedupe('startup_msgs')}\nUNION ALL{_dedupe('event_msgs')}"

# ------------------------------------------------------------------ active devices

FIRST_STARTUPS = f"""
SELECT log_date, mid, seq, uid, app_id, area, os, channel, log_type, version, ts, log_hour FROM (
  SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour,
         row_number() OVER (PARTITION BY strftime(epoch_ms(ts), '%Y-%m-%d'), mid
                            ORDER BY ts, seq) AS rn
  FROM ({LAUNCHES})
) WHERE rn = 1"""

UNSEEN_DEVICES = f"""
SELECT seq, mid, log_date, ts FROM (
  SELECT seq, mid, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, ts FROM ({LAUNCHES})
) l
WHERE NOT EXISTS (SELECT 1 FROM dau_store d WHERE d.log_date = l.log_date AND d.mid = l.mid)"""

DAU_BACKFILL = ACTIVE

DAU_STORE_DUPLICATES = """
SELECT log_date, mid, count(*) AS copies, count(DISTINCT ts) AS distinct_ts, min(ts) AS first_ts
FROM dau_store GROUP BY log_date, mid HAVING count(*) >= 2"""

SCAN_DAY = f"SELECT {DAU_COLS} FROM dau_store WHERE log_date = {REPORT_DATE}"

DAU_TOTAL = f"""
SELECT {REPORT_DATE} AS date, count(*) AS dau FROM ({ACTIVE}) WHERE log_date = {REPORT_DATE}"""

DAU_HOURLY = f"""
SELECT log_hour, count(*) AS devices FROM ({ACTIVE}) WHERE log_date = {REPORT_DATE}
GROUP BY log_hour"""

DAU_BY_CHANNEL = f"""
SELECT channel, version, count(*) AS devices FROM ({ACTIVE})
WHERE log_date = {REPORT_DATE} GROUP BY channel, version"""

NEW_DEVICES = f"""
SELECT {REPORT_DATE} AS date, count(*) AS new_devices FROM (
  SELECT mid FROM ({ACTIVE}) GROUP BY mid HAVING min(log_date) = {REPORT_DATE})"""

_DAY_BEFORE = f"strftime(CAST({REPORT_DATE} AS DATE) - 1, '%Y-%m-%d')"

DAU_DAY_OVER_DAY = f"""
SELECT CASE WHEN log_date = {REPORT_DATE} THEN 'today' ELSE 'yesterday' END AS period,
       log_hour AS hour, count(*) AS devices
FROM ({ACTIVE}) WHERE log_date = {REPORT_DATE} OR log_date = {_DAY_BEFORE}
GROUP BY 1, 2"""

# ------------------------------------------------------------------ orders

FILTER_CHANGES = """
SELECT seq, CAST(len(rows) AS INTEGER) AS n_rows FROM change_entries
WHERE entry_type = 'ROWDATA' AND event_type = 'INSERT' AND schema_name = 'shop'
  AND table_name = 'order_info' AND len(rows) > 0"""

DECODE_ORDERS = f"""
SELECT seq, CAST(row_index AS INTEGER) AS row_index, id, user_id, province_id, order_status,
       payment_way, create_time, {AMOUNT} AS total_amount
FROM ({ACCEPTED})"""

ORDER_REJECTS = f"""
SELECT seq, CAST(row_index AS INTEGER) AS row_index,
       CASE WHEN length(id) > 0 THEN id END AS id,
       CASE WHEN length(coalesce(id, '')) = 0 THEN 'no_id' ELSE 'bad_create_time' END AS reason
FROM ({FEED})
WHERE length(coalesce(id, '')) = 0 OR length(coalesce(create_time, '')) < 13"""

MASK_NAMES = f"SELECT seq, CAST(row_index AS INTEGER) AS row_index, consignee FROM ({ORDER_ROWS})"
MASK_PHONES = (f"SELECT seq, CAST(row_index AS INTEGER) AS row_index, consignee_tel "
               f"FROM ({ORDER_ROWS})")
WITH_ORDER_TIME = (f"SELECT seq, CAST(row_index AS INTEGER) AS row_index, create_date, "
                   f"create_hour FROM ({ORDER_ROWS})")

SCAN_ORDER_DAY = f"SELECT {_ORDER_COLS} FROM order_store WHERE create_date = {ORDER_DAY}"

REVENUE_TOTAL = f"""
SELECT {REPORT_DATE} AS date, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM ({ORDERS}) WHERE create_date = {REPORT_DATE}"""

REVENUE_HOURLY = f"""
SELECT create_hour, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM ({ORDERS}) WHERE create_date = {REPORT_DATE} AND create_hour IS NOT NULL
GROUP BY create_hour"""

REVENUE_BY_PROVINCE = f"""
SELECT province_id, create_hour, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM ({ORDERS}) WHERE create_date = {REPORT_DATE} AND create_hour IS NOT NULL
GROUP BY province_id, create_hour"""

REVENUE_DAY_OVER_DAY = f"""
SELECT CASE WHEN create_date = {REPORT_DATE} THEN 'today' ELSE 'yesterday' END AS period,
       create_hour AS hour, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM ({ORDERS})
WHERE (create_date = {REPORT_DATE} OR create_date = {_DAY_BEFORE}) AND create_hour IS NOT NULL
GROUP BY 1, 2"""

_MERGE_CHANGES = f"""
    SELECT log_file, log_pos, i - 1 AS row_index, event_type, r
    FROM (SELECT DISTINCT ON (log_file, log_pos) log_file, log_pos, event_type, rows
          FROM change_entries
          WHERE entry_type = 'ROWDATA' AND schema_name = 'shop' AND table_name = 'order_info'
            AND event_type IN ('INSERT', 'UPDATE', 'DELETE')) e,
         range(1, len(e.rows) + 1) t(i),
         LATERAL (SELECT e.rows[t.i] AS r)"""

_MERGE_PUTS = f"""
    SELECT log_file, log_pos, row_index,
           {", ".join(f"{_CONVERTED.get(c, c)} AS {c}" for c in ORDER_FIELDS)},
           substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour,
           false AS deleted
    FROM (SELECT log_file, log_pos, row_index, {", ".join(_field(n) for n in ORDER_FIELDS)}
          FROM ({_MERGE_CHANGES}) WHERE event_type <> 'DELETE')
    WHERE length(coalesce(id, '')) > 0 AND length(coalesce(create_time, '')) >= 13"""

_MERGE_DELETES = f"""
    SELECT log_file, log_pos, row_index,
           {", ".join("(list_filter(r.before, lambda x: x.name = 'id'))[1].value AS id"
                      if c == "id" else f"NULL AS {c}" for c in ORDER_COLUMNS)},
           true AS deleted
    FROM ({_MERGE_CHANGES}) WHERE event_type = 'DELETE'"""

ORDER_CDC_MERGE = f"""
SELECT {_ORDER_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY src DESC, log_file DESC NULLS LAST,
                                        log_pos DESC NULLS LAST, row_index DESC NULLS LAST) AS rn
  FROM (SELECT NULL AS log_file, NULL AS log_pos, NULL AS row_index, {_ORDER_COLS},
               false AS deleted, 0 AS src FROM order_store
        UNION ALL SELECT *, 1 FROM ({_MERGE_PUTS})
        UNION ALL SELECT *, 1 FROM ({_MERGE_DELETES}) WHERE id IS NOT NULL)
) WHERE rn = 1 AND NOT deleted"""

ORDER_STATUS_BY_HOUR = f"""
SELECT create_hour, order_status, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM ({ORDER_CDC_MERGE}) WHERE create_date = {REPORT_DATE} AND create_hour IS NOT NULL
GROUP BY create_hour, order_status"""

# ------------------------------------------------------------------ dashboard

DAILY_TOTALS = f"""
SELECT 1 AS position, 'dau' AS id, 'Active devices' AS name,
       CAST(count(*) AS DECIMAL(28,2)) AS value
FROM ({ACTIVE}) WHERE log_date = {REPORT_DATE}
UNION ALL
SELECT 2, 'new_mid', 'New devices', CAST(count(*) AS DECIMAL(28,2)) FROM (
  SELECT mid FROM ({ACTIVE}) GROUP BY mid HAVING min(log_date) = {REPORT_DATE})
UNION ALL
SELECT 3, 'order_amount', 'Order amount', CAST(sum(total_amount) AS DECIMAL(28,2))
FROM ({ORDERS}) WHERE create_date = {REPORT_DATE}"""

TOTALS_REPORT_JSON = f"""
SELECT {REPORT_DATE} AS date,
       '[' || string_agg(json_object('id', id, 'name', name,
                         'value', CASE WHEN id = 'order_amount'
                                       THEN coalesce(CAST(value AS VARCHAR), 'null')
                                       ELSE CAST(CAST(value AS BIGINT) AS VARCHAR) END)::VARCHAR,
                         ',' ORDER BY position) || ']' AS json
FROM ({DAILY_TOTALS})"""


def _hour_map(rows: str, value: str, period: str) -> str:
    return f"""coalesce((SELECT '{{' || string_agg('"' || hour || '":' ||
                          coalesce(CAST({value} AS VARCHAR), 'null'), ',' ORDER BY hour) || '}}'
                         FROM ({rows}) WHERE period = '{period}'), '{{}}')"""


HOURLY_REPORT_JSON = f"""
SELECT 'dau' AS id, {REPORT_DATE} AS date,
       '{{"today":' || {_hour_map(DAU_DAY_OVER_DAY, "devices", "today")} ||
       ',"yesterday":' || {_hour_map(DAU_DAY_OVER_DAY, "devices", "yesterday")} || '}}' AS json"""

# ------------------------------------------------------------------ alerts

_WINDOWED = f"""
    SELECT e.*, (e.ts // 5000 + t.k) * 5000 AS wend
    FROM ({EVENTS}) e, range(1, 61) t(k)"""

SLIDING_EVENTS = f"""
SELECT seq, mid, make_timestamptz((wend - 300000) * 1000) AS window_start,
       make_timestamptz(wend * 1000) AS window_end
FROM ({_WINDOWED})"""

_ACTIVITY = f"""
    SELECT mid, wend,
           coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE event_id = 'coupon'
                                                               AND uid IS NOT NULL))), []) AS uids,
           coalesce(list_sort(list_distinct(list(item_id) FILTER (WHERE event_id = 'coupon'
                                                        AND item_id IS NOT NULL))), []) AS item_ids,
           coalesce(list(event_id ORDER BY ts, seq) FILTER (WHERE event_id IS NOT NULL), [])
             AS events,
           coalesce(bool_or(event_id = 'clickItem'), false) AS clicked
    FROM ({_WINDOWED}) GROUP BY mid, wend"""

DEVICE_ACTIVITY = f"""
SELECT mid, make_timestamptz((wend - 300000) * 1000) AS window_start,
       make_timestamptz(wend * 1000) AS window_end, uids, item_ids, events, clicked
FROM ({_ACTIVITY})"""

FLAG_COUPON_ABUSE = f"""
SELECT mid, wend AS ts, mid || '_' || CAST(wend // 60000 AS VARCHAR) AS alert_id,
       uids, item_ids, events
FROM ({_ACTIVITY}) WHERE len(uids) >= 3 AND NOT clicked"""

THROTTLE_ALERTS = f"""
SELECT alert_id, mid, ts, uids, item_ids, events FROM (
  SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC) AS rn
  FROM ({FLAG_COUPON_ABUSE})
) WHERE rn = 1"""

ALERT_BACKFILL = f"SELECT alert_id, mid, uids, item_ids, events, ts FROM ({THROTTLE_ALERTS})"

ACCOUNT_RINGS = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT uid, mid FROM ({EVENTS})
  WHERE event_id = 'coupon' AND uid IS NOT NULL
), linked AS (
  SELECT DISTINCT a.uid AS u1, b.uid AS u2 FROM edges a JOIN edges b USING (mid)
), reach(src, dst) AS (
  SELECT u1, u2 FROM linked
  UNION
  SELECT r.src, l.u2 FROM reach r JOIN linked l ON r.dst = l.u1
), ring AS (
  SELECT src AS uid, min(dst) AS ring_id FROM reach GROUP BY src
)
SELECT ring.uid, ring.ring_id, a.ring_accounts, d.ring_devices
FROM ring
JOIN (SELECT ring_id, count(*) AS ring_accounts FROM ring GROUP BY ring_id) a USING (ring_id)
JOIN (SELECT ring.ring_id, count(DISTINCT edges.mid) AS ring_devices
      FROM ring JOIN edges USING (uid) GROUP BY ring.ring_id) d USING (ring_id)"""

ALERT_RINGS_REPORT = f"""
SELECT r.ring_id, r.ring_accounts, r.ring_devices, count(*) AS alerts,
       count(DISTINCT a.mid) AS alerted_devices, min(a.ts) AS first_alert_ts,
       max(a.ts) AS last_alert_ts
FROM ({ALERT_BACKFILL}) a JOIN ({ACCOUNT_RINGS}) r ON r.uid = a.uids[1]
GROUP BY r.ring_id, r.ring_accounts, r.ring_devices"""

def _retained(k: int) -> str:
    seen = f"CAST(p.log_date AS DATE) + {k} <= last.last_day"
    return (f"CASE WHEN {seen} THEN p.a{k} END AS active_after_{k}, "
            f"CASE WHEN {seen} THEN round(p.a{k} / p.new_devices, 4) END AS share_after_{k}")


DAU_RETENTION = f"""
WITH days AS (SELECT DISTINCT log_date, mid FROM ({ACTIVE})),
firsts AS (SELECT mid, min(log_date) AS cohort FROM days GROUP BY mid),
lagged AS (
  SELECT f.cohort, date_diff('day', CAST(f.cohort AS DATE), CAST(d.log_date AS DATE)) AS lag
  FROM days d JOIN firsts f USING (mid)),
p AS (
  SELECT cohort AS log_date, count(*) FILTER (WHERE lag = 0) AS new_devices,
         count(*) FILTER (WHERE lag = 1) AS a1, count(*) FILTER (WHERE lag = 7) AS a7,
         count(*) FILTER (WHERE lag = 30) AS a30
  FROM lagged GROUP BY cohort),
last AS (SELECT max(CAST(log_date AS DATE)) AS last_day FROM days)
SELECT p.log_date, p.new_devices, {_retained(1)}, {_retained(7)}, {_retained(30)}
FROM p, last"""

_EVENTS_ONCE = _decoded("(SELECT * FROM event_msgs WHERE seq IN "
                        "(SELECT min(seq) FROM event_msgs GROUP BY value)) AS once", EVENT_FIELDS)

COUPON_CLAIMS_BY_ITEM = f"""
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, item_id, count(*) AS claims,
       count(DISTINCT uid) AS accounts
FROM ({_EVENTS_ONCE}) WHERE event_id = 'coupon' AND item_id IS NOT NULL
GROUP BY 1, 2"""

_LAUNCHES_ONCE = _decoded("(SELECT * FROM startup_msgs WHERE seq IN "
                          "(SELECT min(seq) FROM startup_msgs GROUP BY value)) AS once",
                          LAUNCH_FIELDS)

ITEM_FUNNEL = f"""
WITH e AS (SELECT item_id, uid, event_id, ts FROM ({EVENTS})
           WHERE uid IS NOT NULL AND item_id IS NOT NULL
             AND event_id IN ('clickItem', 'addCart', 'coupon')),
v AS (SELECT item_id, uid, min(ts) AS first FROM e WHERE event_id = 'clickItem' GROUP BY ALL),
a AS (
  SELECT item_id, uid, bool_or(event_id = 'clickItem') AS viewed,
         coalesce(bool_or(event_id = 'addCart' AND ts >= first), false) AS carted,
         coalesce(bool_or(event_id = 'coupon' AND ts >= first), false) AS claimed,
         bool_or(event_id = 'coupon') AS ever_claimed
  FROM e LEFT JOIN v USING (item_id, uid) GROUP BY item_id, uid)
SELECT item_id, count(*) FILTER (viewed) AS viewers, count(*) FILTER (carted) AS carted,
       count(*) FILTER (claimed) AS claimed,
       count(*) FILTER (ever_claimed AND NOT claimed) AS claimed_unseen
FROM a GROUP BY item_id"""

ALERT_ORDERS_REPORT = f"""
WITH a AS (SELECT unnest(uids) AS uid, mid FROM ({ALERT_BACKFILL})),
n AS (SELECT uid, count(*) AS alerts, count(DISTINCT mid) AS devices FROM a GROUP BY uid)
SELECT n.uid, n.alerts, n.devices, count(o.id) AS orders,
       count(*) FILTER (o.order_status = '1002') AS paid_orders,
       CAST(sum(o.total_amount) FILTER (o.order_status = '1002') AS DECIMAL(28,2)) AS paid_amount
FROM n LEFT JOIN ({ORDER_CDC_MERGE}) o ON o.user_id = n.uid AND n.uid <> ''
GROUP BY n.uid, n.alerts, n.devices"""

LAUNCH_SESSIONS = f"""
WITH l AS ({_LAUNCHES_ONCE}),
e AS (SELECT * FROM ({_EVENTS_ONCE}) WHERE event_id IS NOT NULL),
a AS (
  SELECT e.seq, e.ts, e.event_id, max({{'ts': l.ts, 'seq': l.seq}}).seq AS launch
  FROM e JOIN l ON l.mid = e.mid AND l.uid IS NOT DISTINCT FROM e.uid AND l.ts <= e.ts
  GROUP BY e.seq, e.ts, e.event_id),
f AS (SELECT launch, min({{'ts': ts, 'seq': seq}}) AS view FROM a WHERE event_id = 'clickItem'
      GROUP BY launch)
SELECT l.seq, l.mid, l.uid, l.ts, count(a.seq) AS events,
       count(*) FILTER (a.event_id = 'coupon') AS claims,
       count(*) FILTER (a.event_id = 'clickItem') AS views,
       count(*) FILTER (a.event_id = 'coupon'
                        AND (f.view IS NULL OR {{'ts': a.ts, 'seq': a.seq}} < f.view))
         AS unseen_claims,
       max(a.ts) AS last_ts
FROM l LEFT JOIN a ON a.launch = l.seq LEFT JOIN f ON f.launch = l.seq
GROUP BY l.seq, l.mid, l.uid, l.ts"""

ORDER_HISTORY = f"""
WITH t AS (SELECT log_file, log_pos, arg_min(execute_time, seq) AS execute_time
           FROM change_entries WHERE entry_type = 'ROWDATA' GROUP BY log_file, log_pos),
c AS (SELECT * FROM ({_MERGE_PUTS}) UNION ALL SELECT * FROM ({_MERGE_DELETES})),
h AS (
  SELECT c.*, count(*) FILTER (NOT deleted) OVER w AS version, execute_time AS valid_from,
         lead(execute_time) OVER w AS valid_to
  FROM c JOIN t USING (log_file, log_pos)
  WINDOW w AS (PARTITION BY id ORDER BY log_file, log_pos, row_index))
SELECT id, version, valid_from, valid_to, {", ".join(ORDER_COLUMNS[1:])} FROM h WHERE NOT deleted"""


def _timed(decoded: str, table: str) -> str:
    return f"""
    SELECT '{table}' AS source, d.seq, d.ts, strftime(m.arrived_at, '%Y-%m-%d') AS day
    FROM ({decoded}) d JOIN {table} m USING (seq)
    WHERE d.ts BETWEEN -62135596800000 AND 253402300799999"""


TOPIC_LATENESS = f"""
WITH m AS ({_timed(LAUNCHES, "startup_msgs")} UNION ALL {_timed(EVENTS, "event_msgs")}),
late AS (
  SELECT source, day, greatest(0, coalesce(max(ts) OVER (
           PARTITION BY source ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts, 0)) AS ms
  FROM m)
SELECT source, day, count(*) AS messages, count(*) FILTER (ms > 10000) AS late,
       max(ms) AS max_late_ms, list_sort(list(ms))[(count(*) * 99 + 99) // 100] AS p99_late_ms
FROM late GROUP BY source, day"""

DAU_STREAM = f"""
SELECT {DAU_COLS} FROM ({ACTIVE}) a
WHERE NOT EXISTS (SELECT 1 FROM dau_store d WHERE d.log_date = a.log_date AND d.mid = a.mid)"""

ORDER_STREAM = ORDERS

SEEN_DEVICES = f"""
SELECT DISTINCT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, mid FROM ({LAUNCHES})"""

LOG_COLLECTION = f"""
SELECT post_id, received_at, strftime(received_at, '%Y-%m-%d') AS log_date,
       CASE WHEN contains(body, 'event') THEN 'app_event' ELSE 'app_startup' END AS topic,
       CAST(json_merge_patch(body, json_object('ts', epoch_ms(received_at))) AS VARCHAR) AS value
FROM log_posts WHERE {_OBJECT_BODY}"""

ARCHIVE_LOGS = f"""
SELECT strftime(received_at, '%Y-%m-%d') AS log_date, post_id,
       CAST(json_merge_patch(body, json_object('ts', epoch_ms(received_at))) AS VARCHAR) AS line
FROM log_posts WHERE {_OBJECT_BODY}"""

CHANGE_FEED_RELAY = f"""
SELECT seq, CAST(i - 1 AS INTEGER) AS row_index,
       CAST(json_object_from_pairs AS VARCHAR) AS value
FROM (SELECT seq, i, to_json(map_from_entries(list_transform(e.rows[i].after,
                                  lambda x: {{'k': x.name, 'v': x.value}}))) AS json_object_from_pairs
      FROM (SELECT seq, rows FROM change_entries
            WHERE entry_type = 'ROWDATA' AND event_type = 'INSERT' AND schema_name = 'shop'
              AND table_name = 'order_info' AND len(rows) > 0) e,
           range(1, len(e.rows) + 1) t(i))"""

COUPON_ALERT_STREAM = ALERT_BACKFILL

ORDER_ATTRIBUTION = f"""
WITH launches AS (
  SELECT uid, ts, mid, channel FROM dau_store
  UNION ALL SELECT uid, ts, mid, channel FROM ({LAUNCHES})),
bought AS (
  SELECT *, CASE WHEN regexp_full_match(create_time,
                                        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN epoch_ms(TRY_CAST(create_time AS TIMESTAMP)) END AS created
  FROM ({ORDERS})),
ranked AS (
  SELECT id, user_id, create_date, total_amount, mid, channel, ts AS launch_ts,
         row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, mid NULLS LAST,
                                                     channel NULLS LAST) AS rn
  FROM bought LEFT JOIN launches ON uid = user_id AND user_id <> '' AND ts <= created)
SELECT id, user_id, create_date, total_amount, mid, channel, launch_ts FROM ranked WHERE rn = 1"""

PRODUCT_SALES = f"""
WITH images AS (
  SELECT log_file, log_pos, i, event_type = 'DELETE' AS deleted,
         CASE WHEN event_type = 'DELETE' THEN rows[i].before ELSE rows[i].after END AS image
  FROM change_entries, range(1, len(rows) + 1) t(i)
  WHERE entry_type = 'ROWDATA' AND schema_name = 'shop' AND table_name = 'order_detail'
    AND event_type IN ('INSERT', 'UPDATE', 'DELETE')),
changes AS (
  SELECT log_file, log_pos, i, deleted, {", ".join(
      f"list_filter(image, lambda x: x.name = '{c}')[1].value AS {c}"
      for c in ("id", "order_id", "sku_id", "sku_num", "order_price"))} FROM images),
lines AS (
  SELECT sku_id, order_id, order_status = '1002' AS paid,
         CASE WHEN regexp_full_match(sku_num, '[+-]?[0-9]+') THEN TRY_CAST(sku_num AS BIGINT) END AS n,
         CASE WHEN regexp_full_match(order_price, '[+-]?[0-9]+([.][0-9]+)?')
              THEN TRY_CAST(order_price AS DECIMAL(18,2)) END AS price
  FROM (SELECT * FROM changes WHERE id <> ''
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_file DESC, log_pos DESC, i DESC) = 1) l
  JOIN (SELECT id AS order_id, order_status FROM ({ORDER_CDC_MERGE})) o USING (order_id)
  WHERE NOT deleted AND sku_id <> '')
SELECT sku_id, count(DISTINCT order_id) AS orders, CAST(coalesce(sum(n), 0) AS BIGINT) AS units,
       count(DISTINCT order_id) FILTER (paid) AS paid_orders,
       CAST(coalesce(sum(n) FILTER (paid), 0) AS BIGINT) AS paid_units,
       CAST(coalesce(sum(CAST(n AS DECIMAL(19,0)) * price) FILTER (paid), 0) AS DECIMAL(38,2)) AS paid_amount
FROM lines GROUP BY sku_id"""

_BY_NAME = {
    "stamp_logs": STAMP_LOGS,
    "post_rejects": POST_REJECTS,
    "route_logs": ROUTE_LOGS,
    "route_logs_by_type": ROUTE_LOGS_BY_TYPE,
    "decode_startups": DECODE_STARTUPS,
    "decode_events": DECODE_EVENTS,
    "topic_rejects": TOPIC_REJECTS,
    "with_log_time": WITH_LOG_TIME,
    "dedupe_topic_messages": DEDUPE_TOPIC_MESSAGES,
    "first_startups": FIRST_STARTUPS,
    "unseen_devices": UNSEEN_DEVICES,
    "dau_backfill": DAU_BACKFILL,
    "dau_store_duplicates": DAU_STORE_DUPLICATES,
    "scan_day": SCAN_DAY,
    "dau_total": DAU_TOTAL,
    "dau_hourly": DAU_HOURLY,
    "new_devices": NEW_DEVICES,
    "dau_day_over_day": DAU_DAY_OVER_DAY,
    "filter_changes": FILTER_CHANGES,
    "decode_orders": DECODE_ORDERS,
    "order_rejects": ORDER_REJECTS,
    "mask_names": MASK_NAMES,
    "mask_phones": MASK_PHONES,
    "with_order_time": WITH_ORDER_TIME,
    "order_cdc_merge": ORDER_CDC_MERGE,
    "scan_order_day": SCAN_ORDER_DAY,
    "revenue_total": REVENUE_TOTAL,
    "revenue_hourly": REVENUE_HOURLY,
    "revenue_day_over_day": REVENUE_DAY_OVER_DAY,
    "daily_totals": DAILY_TOTALS,
    "totals_report_json": TOTALS_REPORT_JSON,
    "hourly_report_json": HOURLY_REPORT_JSON,
    "sliding_events": SLIDING_EVENTS,
    "device_activity": DEVICE_ACTIVITY,
    "flag_coupon_abuse": FLAG_COUPON_ABUSE,
    "throttle_alerts": THROTTLE_ALERTS,
    "alert_backfill": ALERT_BACKFILL,
    "account_rings": ACCOUNT_RINGS,
    "dau_stream": DAU_STREAM,
    "order_stream": ORDER_STREAM,
    "seen_devices": SEEN_DEVICES,
    "log_collection": LOG_COLLECTION,
    "archive_logs": ARCHIVE_LOGS,
    "change_feed_relay": CHANGE_FEED_RELAY,
    "coupon_alert_stream": COUPON_ALERT_STREAM,
    "alert_rings_report": ALERT_RINGS_REPORT,
    "dau_retention": DAU_RETENTION,
    "revenue_by_province": REVENUE_BY_PROVINCE,
    "order_status_by_hour": ORDER_STATUS_BY_HOUR,
    "dau_by_channel": DAU_BY_CHANNEL,
    "coupon_claims_by_item": COUPON_CLAIMS_BY_ITEM,
    "item_funnel": ITEM_FUNNEL,
    "alert_orders_report": ALERT_ORDERS_REPORT,
    "launch_sessions": LAUNCH_SESSIONS,
    "order_history": ORDER_HISTORY,
    "topic_lateness": TOPIC_LATENESS,
    "order_attribution": ORDER_ATTRIBUTION,
    "product_sales": PRODUCT_SALES,
}

# Queries whose text output (JSON member order, number spelling) is compared as
# parsed objects rather than as text.
JSON_COLUMNS = {"stamp_logs": ["value"], "log_collection": ["value"], "archive_logs": ["line"],
                "change_feed_relay": ["value"]}


def reference_sql(name: str) -> str | None:
    """The reference SQL of a named query, or None when it has none."""
    sql = _BY_NAME.get(name)
    return sql.strip() if sql else None
