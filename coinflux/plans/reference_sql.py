"""DuckDB SQL stating what the queries of this package return, over the raw tables as views
named after them (hit_messages, track_messages, feed_messages, hit_store,
consumer_offsets).

Payloads are decoded here with DuckDB's own hex functions, independently of the Spark
decoders, and range conditions are plain BETWEEN joins, independent of the bucketing, so
comparing a query with its SQL checks decoding, pairing and aggregation together.
"""

from __future__ import annotations

# Record-level decoding of both topics: one row per distinct (topic, partition, offset),
# with the reason a record is rejected (NULL when valid) and the exact t_ns.
DECODED_CTES = """
hit_rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "value" FROM hit_messages
),
hit_hex AS (
  SELECT topic, "partition", "offset", "timestamp", octet_length("value") AS value_length,
         hex("value") AS hx FROM hit_rec
),
hit_u AS (
  SELECT *,
    CASE WHEN value_length >= 24 THEN ('0x' || substr(hx, 1, 8))::UBIGINT::BIGINT END AS u1,
    CASE WHEN value_length >= 24 THEN ('0x' || substr(hx, 9, 8))::UBIGINT::BIGINT END AS u2,
    CASE WHEN value_length >= 24 THEN ('0x' || substr(hx, 17, 16))::UBIGINT::HUGEINT END AS u3,
    CASE WHEN value_length >= 24 THEN ('0x' || substr(hx, 33, 16))::UBIGINT::HUGEINT END AS u4
  FROM hit_hex
),
hit_all AS (
  SELECT topic, "partition", "offset", "timestamp", value_length,
    CAST(u1 - CASE WHEN u1 >= 2147483648 THEN 4294967296 ELSE 0 END AS INTEGER) AS ix,
    CAST(u2 - CASE WHEN u2 >= 2147483648 THEN 4294967296 ELSE 0 END AS INTEGER) AS iy,
    CAST(u3 - CASE WHEN u3 >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END AS BIGINT) AS time_sec,
    CAST(u4 - CASE WHEN u4 >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END AS BIGINT) AS time_nanosec
  FROM hit_u
),
hit_t AS (
  SELECT *, time_sec::HUGEINT * 1000000000 + time_nanosec AS t_big FROM hit_all
),
hit_checked AS (
  SELECT *, CASE WHEN value_length IS NULL THEN 'null'
                 WHEN value_length < 24 THEN 'short'
                 WHEN t_big NOT BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 'time_overflow'
            END AS reason
  FROM hit_t
),
hits AS (
  SELECT topic, "partition", "offset", "timestamp", ix, iy, time_sec, time_nanosec,
         CAST(t_big AS BIGINT) AS t_ns FROM hit_checked WHERE reason IS NULL
),
trk_rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "value" FROM track_messages
),
trk_hex AS (
  SELECT topic, "partition", "offset", "timestamp", octet_length("value") AS value_length,
         hex("value") AS hx FROM trk_rec
),
trk_bits AS (
  SELECT topic, "partition", "offset", "timestamp", value_length, i,
    CASE WHEN value_length >= 40 THEN ('0x' || substr(hx, 1 + 8 * i, 8))::UBIGINT::BIGINT END AS b
  FROM trk_hex, range(6) AS r(i)
),
trk_float AS (
  SELECT topic, "partition", "offset", i,
    CAST((CASE WHEN (b >> 23) & 255 = 255 THEN CASE WHEN b & 8388607 = 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END
               WHEN (b >> 23) & 255 = 0 THEN (b & 8388607) * pow(2.0, -149)
               ELSE ((b & 8388607) + 8388608) * pow(2.0, ((b >> 23) & 255) - 150) END)
         * (CASE WHEN b >> 31 = 1 THEN -1.0 ELSE 1.0 END) AS FLOAT) AS f
  FROM trk_bits
),
trk_floats AS (
  SELECT topic, "partition", "offset",
    max(f) FILTER (WHERE i = 0) AS x, max(f) FILTER (WHERE i = 1) AS y,
    max(f) FILTER (WHERE i = 2) AS z, max(f) FILTER (WHERE i = 3) AS vx,
    max(f) FILTER (WHERE i = 4) AS vy, max(f) FILTER (WHERE i = 5) AS vz
  FROM trk_float GROUP BY ALL
),
trk_u AS (
  SELECT *,
    CASE WHEN value_length >= 40 THEN ('0x' || substr(hx, 49, 16))::UBIGINT::HUGEINT END AS u3,
    CASE WHEN value_length >= 40 THEN ('0x' || substr(hx, 65, 16))::UBIGINT::HUGEINT END AS u4
  FROM trk_hex
),
trk_t AS (
  SELECT *,
    CAST(u3 - CASE WHEN u3 >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END AS BIGINT) AS time_sec,
    CAST(u4 - CASE WHEN u4 >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END AS BIGINT) AS time_nanosec
  FROM trk_u
),
trk_checked AS (
  SELECT *, time_sec::HUGEINT * 1000000000 + time_nanosec AS t_big,
    CASE WHEN value_length IS NULL THEN 'null'
         WHEN value_length < 40 THEN 'short'
         WHEN time_sec::HUGEINT * 1000000000 + time_nanosec NOT BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 'time_overflow'
    END AS reason
  FROM trk_t
),
tracks AS (
  SELECT c.topic, c."partition", c."offset", c."timestamp", f.x, f.y, f.z, f.vx, f.vy, f.vz,
         c.time_sec, c.time_nanosec, CAST(c.t_big AS BIGINT) AS t_ns
  FROM trk_checked c JOIN trk_floats f USING (topic, "partition", "offset")
  WHERE c.reason IS NULL
),
hit_keys AS (
  SELECT ix, iy, time_sec, time_nanosec, any_value(t_ns) AS t_ns FROM hits GROUP BY ALL
),
track_ids AS (
  SELECT x, y, z, vx, vy, vz, time_sec, time_nanosec, any_value(t_ns) AS t_ns FROM tracks GROUP BY ALL
),
labels AS (
  SELECT h.ix, h.iy, h.time_sec, h.time_nanosec, any_value(h.t_ns) AS t_ns,
         bool_or(t.t_ns IS NOT NULL) AS is_signal
  FROM hit_keys h LEFT JOIN tracks t ON h.t_ns - t.t_ns BETWEEN -70000 AND 70000
  GROUP BY h.ix, h.iy, h.time_sec, h.time_nanosec
),
pairs AS (
  SELECT t.x, t.y, t.z, t.vx, t.vy, t.vz, t.time_sec AS track_time_sec,
         t.time_nanosec AS track_time_nanosec, t.t_ns AS track_t_ns, h.ix, h.iy,
         h.time_sec AS hit_time_sec, h.time_nanosec AS hit_time_nanosec, h.t_ns AS hit_t_ns,
         greatest(t.t_ns, h.t_ns) AS pair_t_ns
  FROM tracks t JOIN hits h ON h.t_ns - t.t_ns BETWEEN -70000 AND 70000
)
"""


def _with(body: str) -> str:
    return "WITH " + DECODED_CTES.strip() + "\n" + body.strip()


INGEST_HITS_SQL = _with("""
SELECT "partition", "offset", "timestamp", ix, iy, time_sec, time_nanosec, t_ns,
       make_timestamp((t_ns // 1000)::BIGINT) AS event_time, false AS is_signal
FROM hits
""")

INGEST_TRACKS_SQL = _with("""
SELECT "partition", "offset", "timestamp", x, y, z, vx, vy, vz, time_sec, time_nanosec, t_ns,
       make_timestamp((t_ns // 1000)::BIGINT) AS event_time
FROM tracks
""")

REJECTED_PAYLOADS_SQL = _with("""
SELECT topic, "partition", "offset", "timestamp", value_length, reason FROM hit_checked WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", "timestamp", value_length, reason FROM trk_checked WHERE reason IS NOT NULL
""")

INTERVAL_JOIN_SQL = _with("SELECT * FROM pairs")

SIGNAL_HITS_SQL = _with("""
SELECT ix, iy, hit_time_sec AS time_sec, hit_time_nanosec AS time_nanosec, hit_t_ns AS t_ns,
       true AS is_signal FROM pairs
""")

LABEL_HITS_SQL = _with("SELECT ix, iy, time_sec, time_nanosec, is_signal FROM labels")

DISTINCT_HITS_SQL = _with("""
SELECT ix, iy, time_sec, time_nanosec, any_value(t_ns) AS t_ns, count(*) AS copies,
       false AS is_signal
FROM hits GROUP BY ix, iy, time_sec, time_nanosec
""")

_GROUPS = """
groups AS (
  SELECT x, y, z, vx, vy, vz, track_time_sec, track_time_nanosec,
         {anchor} - ({anchor} % 1000000 + 1000000) % 1000000 AS window_start_ns,
         count(*) AS hit_count,
         list({{'ix': ix, 'iy': iy, 'time_sec': hit_time_sec, 'time_nanosec': hit_time_nanosec}}
              ORDER BY hit_t_ns, ix, iy, hit_time_sec, hit_time_nanosec) AS hits
  FROM pairs GROUP BY ALL
)
"""


def _groups(anchor: str) -> str:
    return _GROUPS.format(anchor=anchor)


HITS_PER_TRACK_SQL = _with(", " + _groups("pair_t_ns") + """
SELECT x, y, z, vx, vy, vz, track_time_sec AS time_sec, track_time_nanosec AS time_nanosec,
       window_start_ns, hit_count, hits FROM groups
""")

HITS_PER_TRACK_BY_TRACK_SQL = _with(", " + _groups("track_t_ns") + """
SELECT x, y, z, vx, vy, vz, track_time_sec AS time_sec, track_time_nanosec AS time_nanosec,
       window_start_ns, hit_count, hits FROM groups
""")

_STATS = """
SELECT window_start_ns - (window_start_ns % 1000000000 + 1000000000) % 1000000000 AS window_start_ns,
       count(*) AS track_count, sum(hit_count) / count(*) AS avg_hits_per_track
FROM groups GROUP BY 1
"""

TRACK_STATS_SQL = _with(", " + _groups("pair_t_ns") + _STATS)
TRACK_STATS_BY_TRACK_SQL = _with(", " + _groups("track_t_ns") + _STATS)

OUT_OF_GRID_HITS_SQL = _with("""
SELECT ix, iy, time_sec, time_nanosec, is_signal FROM labels
WHERE ix NOT BETWEEN 0 AND 239 OR iy NOT BETWEEN 0 AND 239
""")

PIXEL_OCCUPANCY_SQL = _with("""
SELECT ix, iy, count(*) AS hits, count(*) FILTER (WHERE is_signal) AS signal,
       min(t_ns) AS first_t_ns, max(t_ns) AS last_t_ns
FROM labels GROUP BY ix, iy
""")

DEAD_PIXELS_SQL = _with("""
SELECT g.ix::INTEGER AS ix, g.iy::INTEGER AS iy
FROM (SELECT a.range AS ix, b.range AS iy FROM range(240) a, range(240) b) g
WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.ix = g.ix AND h.iy = g.iy)
""")

LABEL_COUNTS_PER_SECOND_SQL = _with("""
SELECT t_ns - (t_ns % 1000000000 + 1000000000) % 1000000000 AS second_start_ns,
       count(*) AS hits, count(*) FILTER (WHERE is_signal) AS signal,
       count(*) FILTER (WHERE NOT is_signal) AS noise
FROM labels GROUP BY 1
""")

TRACKS_WITHOUT_HITS_SQL = _with("""
SELECT x, y, z, vx, vy, vz, time_sec, time_nanosec, t_ns FROM track_ids t
WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.t_ns - t.t_ns BETWEEN -70000 AND 70000)
""")

SHARED_HITS_SQL = _with("""
SELECT h.ix, h.iy, h.time_sec, h.time_nanosec, count(*) AS tracks
FROM hit_keys h JOIN track_ids t ON h.t_ns - t.t_ns BETWEEN -70000 AND 70000
GROUP BY h.ix, h.iy, h.time_sec, h.time_nanosec HAVING count(*) >= 2
""")

NEAREST_TRACK_PER_HIT_SQL = _with("""
SELECT h.ix, h.iy, h.time_sec, h.time_nanosec,
       arg_min(t.t_ns, [abs(h.t_ns - t.t_ns), t.t_ns]) AS track_t_ns,
       any_value(h.t_ns) - arg_min(t.t_ns, [abs(h.t_ns - t.t_ns), t.t_ns]) AS delta_ns,
       count(DISTINCT t.t_ns) AS candidates
FROM hit_keys h JOIN tracks t ON h.t_ns - t.t_ns BETWEEN -70000 AND 70000
GROUP BY h.ix, h.iy, h.time_sec, h.time_nanosec
""")

TIME_RESIDUAL_HISTOGRAM_SQL = _with("""
SELECT CAST(floor((hit_t_ns - track_t_ns) / 1000) AS INTEGER) AS bin_us, count(*) AS pairs
FROM pairs GROUP BY 1
""")

HIT_MULTIPLICITY_HISTOGRAM_SQL = _with("""
SELECT n AS hits_per_track, count(*) AS tracks FROM (
  SELECT t.x, t.y, t.z, t.vx, t.vy, t.vz, t.time_sec, t.time_nanosec, count(h.t_ns) AS n
  FROM track_ids t LEFT JOIN hit_keys h ON h.t_ns - t.t_ns BETWEEN -70000 AND 70000
  GROUP BY ALL
) GROUP BY 1
""")

TRACK_PILEUP_PER_SECOND_SQL = _with("""
SELECT t_ns - (t_ns % 1000000000 + 1000000000) % 1000000000 AS second_start_ns,
       count(*) AS tracks, count(*) FILTER (WHERE piled) AS piled_up
FROM (
  SELECT a.*, EXISTS (SELECT 1 FROM track_ids b
                      WHERE b.t_ns - a.t_ns BETWEEN -70000 AND 70000
                        AND NOT (a.x = b.x AND a.y = b.y AND a.z = b.z AND a.vx = b.vx
                                 AND a.vy = b.vy AND a.vz = b.vz AND a.time_sec = b.time_sec
                                 AND a.time_nanosec = b.time_nanosec)) AS piled
  FROM track_ids a
) GROUP BY 1
""")

ACCIDENTAL_COINCIDENCES_SQL = _with("""
SELECT t.t_ns - (t.t_ns % 60000000000 + 60000000000) % 60000000000 AS minute_start_ns,
       count(DISTINCT (t.x, t.y, t.z, t.vx, t.vy, t.vz, t.time_sec, t.time_nanosec)) AS tracks,
       sum((SELECT count(*) FROM hit_keys h WHERE h.t_ns - t.t_ns BETWEEN -70000 AND 70000)) AS on_time,
       sum((SELECT count(*) FROM hit_keys h WHERE h.t_ns - t.t_ns BETWEEN 930000 AND 1070000)) AS off_plus,
       sum((SELECT count(*) FROM hit_keys h WHERE h.t_ns - t.t_ns BETWEEN -1070000 AND -930000)) AS off_minus,
       (sum((SELECT count(*) FROM hit_keys h WHERE h.t_ns - t.t_ns BETWEEN 930000 AND 1070000))
        + sum((SELECT count(*) FROM hit_keys h WHERE h.t_ns - t.t_ns BETWEEN -1070000 AND -930000))) / 2.0 AS accidental
FROM track_ids t GROUP BY 1
""")

TOLERANCE_SCAN_SQL = _with("""
SELECT tol.range AS tolerance_ns,
  (SELECT count(*) FROM track_ids t JOIN hit_keys h ON abs(h.t_ns - t.t_ns) <= tol.range) AS pairs,
  (SELECT count(*) FROM hit_keys h WHERE EXISTS (SELECT 1 FROM tracks t WHERE abs(h.t_ns - t.t_ns) <= tol.range)) AS signal_hits,
  (SELECT count(*) FROM track_ids t WHERE EXISTS (SELECT 1 FROM hits h WHERE abs(h.t_ns - t.t_ns) <= tol.range)) AS matched_tracks
FROM range(10000, 100001, 10000) tol
""")

HOT_PIXELS_SQL = _with("""
, grid AS (SELECT a.range::INTEGER AS ix, b.range::INTEGER AS iy FROM range(240) a, range(240) b),
noise AS (
  SELECT g.ix, g.iy, count(l.ix) AS noise_hits FROM grid g
  LEFT JOIN labels l ON l.ix = g.ix AND l.iy = g.iy AND NOT l.is_signal GROUP BY ALL
),
med AS (SELECT quantile_cont(noise_hits, 0.5) AS m FROM noise)
SELECT ix, iy, noise_hits, m AS median_noise, CASE WHEN m <> 0 THEN noise_hits / m END AS ratio
FROM noise, med WHERE noise_hits >= 100 AND noise_hits > 10 * m
""")

LIVE_HITS_SQL = _with("""
, frames AS (
  SELECT l.ix, l.iy, l.is_signal,
         (l.t_ns - (l.t_ns % 100000000 + 100000000) % 100000000) + 100000000 * k.range AS frame_end_ns
  FROM labels l, range(1, 6) k
)
SELECT frame_end_ns, ix, iy, count(*) AS hits, count(*) FILTER (WHERE is_signal) AS signal
FROM frames GROUP BY ALL
""")

TIME_FIELD_CHECKS_SQL = _with("""
SELECT topic, "partition", "offset", time_sec, time_nanosec, t_ns,
       (t_ns - (t_ns % 1000000000 + 1000000000) % 1000000000) // 1000000000 AS norm_sec,
       (t_ns % 1000000000 + 1000000000) % 1000000000 AS norm_nanosec
FROM (SELECT topic, "partition", "offset", time_sec, time_nanosec, t_ns FROM hits
      UNION ALL SELECT topic, "partition", "offset", time_sec, time_nanosec, t_ns FROM tracks)
WHERE time_nanosec < 0 OR time_nanosec >= 1000000000
""")

DISPLAY_POINTS_SQL = _with("""
SELECT ix, iy, time_sec, time_nanosec, ix::DOUBLE / 240 * 800 AS x, iy::DOUBLE / 240 * 800 AS y,
       CASE WHEN is_signal THEN 'red' ELSE 'grey' END AS color
FROM labels
""")

DUPLICATE_PAYLOADS_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "value" FROM hit_messages
  UNION
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "value" FROM track_messages
)
SELECT topic, "value", count(*) AS copies, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM recs WHERE "value" IS NOT NULL GROUP BY topic, "value" HAVING count(*) >= 2
"""

ARRIVAL_DELAY_STATS_SQL = _with("""
, d AS (
  SELECT topic, "partition", date_trunc('minute', "timestamp") AS minute_start,
         epoch_us("timestamp") - (t_ns - (t_ns % 1000 + 1000) % 1000) // 1000 AS delay_us
  FROM (SELECT topic, "partition", "timestamp", t_ns FROM hits
        UNION ALL SELECT topic, "partition", "timestamp", t_ns FROM tracks)
)
SELECT topic, "partition", minute_start, count(*) AS records, avg(delay_us) AS mean_delay_us,
       max(delay_us) AS max_delay_us, count(*) FILTER (WHERE delay_us > 1000000) AS late_records
FROM d GROUP BY ALL
""")

CONSUMER_LAG_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset" FROM hit_messages
  UNION SELECT DISTINCT topic, "partition", "offset" FROM track_messages
),
parts AS (SELECT topic, "partition", max("offset") AS end_offset FROM recs GROUP BY ALL),
grp AS (SELECT DISTINCT group_id FROM consumer_offsets),
pos AS (
  SELECT g.group_id, p.topic, p."partition", p.end_offset,
         (SELECT max(c.committed_offset) FROM consumer_offsets c WHERE c.group_id = g.group_id
            AND c.topic = p.topic AND c."partition" = p."partition") AS committed_offset
  FROM grp g, parts p
)
SELECT group_id, topic, "partition", committed_offset, end_offset,
  (SELECT count(*) FROM recs r WHERE r.topic = pos.topic AND r."partition" = pos."partition"
     AND (pos.committed_offset IS NULL OR r."offset" >= pos.committed_offset)) AS pending
FROM pos
"""

PARTITION_PROFILE_SQL = _with("""
, raw AS (
  SELECT topic, "partition", count(*) AS n_rows FROM (
    SELECT topic, "partition" FROM hit_messages UNION ALL SELECT topic, "partition" FROM track_messages)
  GROUP BY ALL
),
recs AS (
  SELECT topic, "partition", "offset", "timestamp", value_length, reason FROM hit_checked
  UNION ALL SELECT topic, "partition", "offset", "timestamp", value_length, reason FROM trk_checked
)
SELECT r.topic, r."partition", any_value(raw.n_rows) AS "rows", count(*) AS records,
       sum(coalesce(value_length, 0))::BIGINT AS bytes, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM recs r JOIN raw USING (topic, "partition") GROUP BY r.topic, r."partition"
""")

COMPACT_HIT_STORE_SQL = """
SELECT ix, iy, time_sec, time_nanosec, bool_or(is_signal) AS is_signal, count(*) AS writes,
       max(written_at) AS last_written_at
FROM hit_store GROUP BY ix, iy, time_sec, time_nanosec
"""

STORE_LABEL_CHANGES_SQL = _with("""
, stored AS (SELECT ix, iy, time_sec, time_nanosec, bool_or(is_signal) AS stored FROM hit_store GROUP BY ALL)
SELECT s.ix, s.iy, s.time_sec, s.time_nanosec, s.stored, l.is_signal AS computed
FROM stored s JOIN labels l USING (ix, iy, time_sec, time_nanosec) WHERE s.stored <> l.is_signal
""")

MERGE_LABELS_INTO_STORE_SQL = _with("""
, stored AS (SELECT ix, iy, time_sec, time_nanosec, bool_or(is_signal) AS stored FROM hit_store GROUP BY ALL)
SELECT coalesce(s.ix, l.ix) AS ix, coalesce(s.iy, l.iy) AS iy,
       coalesce(s.time_sec, l.time_sec) AS time_sec, coalesce(s.time_nanosec, l.time_nanosec) AS time_nanosec,
       coalesce(s.stored, false) OR coalesce(l.is_signal, false) AS is_signal,
       l.ix IS NOT NULL AS in_new
FROM stored s FULL OUTER JOIN labels l
  ON s.ix = l.ix AND s.iy = l.iy AND s.time_sec = l.time_sec AND s.time_nanosec = l.time_nanosec
""")

HIT_KEY_ALIASES_SQL = _with("""
SELECT ix, iy, t_ns, count(*) AS spellings, min(time_sec) AS min_time_sec
FROM hit_keys GROUP BY ix, iy, t_ns HAVING count(*) >= 2
""")

REPLAY_TIME_RANGE_SQL = _with("""
SELECT ix, iy, time_sec, time_nanosec, is_signal FROM labels
WHERE t_ns >= 1772413200000000000 AND t_ns < 1772416800000000000
""")

TRACK_POSITION_MAP_SQL = _with("""
SELECT CAST(floor(x) AS INTEGER) AS cell_x, CAST(floor(y) AS INTEGER) AS cell_y, count(*) AS tracks,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM hits h WHERE h.t_ns - t.t_ns BETWEEN -70000 AND 70000)) AS matched
FROM track_ids t WHERE isfinite(x) AND isfinite(y) GROUP BY 1, 2
""")

TRACK_QUALITY_FLAGS_SQL = _with("""
, n AS (
  SELECT "partition", "offset", t_ns,
         NOT (isfinite(x) AND isfinite(y) AND isfinite(z) AND isfinite(vx) AND isfinite(vy) AND isfinite(vz)) AS non_finite,
         sqrt(vx::DOUBLE * vx::DOUBLE + vy::DOUBLE * vy::DOUBLE + vz::DOUBLE * vz::DOUBLE) AS direction_norm
  FROM tracks
)
SELECT "partition", "offset", t_ns, non_finite,
       coalesce(isfinite(direction_norm) AND abs(direction_norm - 1) > 0.001, false) AS off_unit, direction_norm
FROM n WHERE non_finite OR coalesce(isfinite(direction_norm) AND abs(direction_norm - 1) > 0.001, false)
""")

FEED_EXPORT_SQL = _with("""
SELECT '{"ix":' || ix || ',"iy":' || iy || ',"timeSec":' || time_sec || ',"timeNanosec":' || time_nanosec
       || ',"isSignal":' || CASE WHEN is_signal THEN 'true' ELSE 'false' END || '}' AS value
FROM labels
""")

RUN_SUMMARY_PER_MINUTE_SQL = _with("""
, m AS (SELECT 60000000000 AS w),
hr AS (SELECT t_ns - (t_ns % 60000000000 + 60000000000) % 60000000000 AS minute_start_ns, count(*) AS n FROM hits GROUP BY 1),
lb AS (SELECT t_ns - (t_ns % 60000000000 + 60000000000) % 60000000000 AS minute_start_ns, count(*) AS d,
              count(*) FILTER (WHERE is_signal) AS s FROM labels GROUP BY 1),
tr AS (SELECT t_ns - (t_ns % 60000000000 + 60000000000) % 60000000000 AS minute_start_ns, count(*) AS n FROM tracks GROUP BY 1),
ti AS (SELECT t_ns - (t_ns % 60000000000 + 60000000000) % 60000000000 AS minute_start_ns, count(*) AS d,
              count(*) FILTER (WHERE EXISTS (SELECT 1 FROM hits h WHERE h.t_ns - t.t_ns BETWEEN -70000 AND 70000)) AS mt
       FROM track_ids t GROUP BY 1),
keys AS (SELECT minute_start_ns FROM hr UNION SELECT minute_start_ns FROM tr)
SELECT k.minute_start_ns, coalesce(hr.n, 0) AS hit_records, coalesce(lb.d, 0) AS distinct_hits,
       coalesce(lb.s, 0) AS signal_hits, coalesce(tr.n, 0) AS track_records,
       coalesce(ti.d, 0) AS distinct_tracks, coalesce(ti.mt, 0) AS matched_tracks
FROM keys k LEFT JOIN hr USING (minute_start_ns) LEFT JOIN lb USING (minute_start_ns)
  LEFT JOIN tr USING (minute_start_ns) LEFT JOIN ti USING (minute_start_ns)
""")

PIXEL_BURSTS_SQL = _with("""
, o AS (
  SELECT ix, iy, t_ns, lag(t_ns) OVER (PARTITION BY ix, iy ORDER BY t_ns, time_sec) AS prev FROM hit_keys
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR t_ns - prev > 1000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY ix, iy ORDER BY t_ns ROWS UNBOUNDED PRECEDING) AS burst FROM o
)
SELECT ix, iy, min(t_ns) AS start_ns, max(t_ns) AS end_ns, count(*) AS hits
FROM s GROUP BY ix, iy, burst HAVING count(*) >= 3
""")

LATE_ROWS_SQL = _with("""
, r AS (
  SELECT topic, "partition", "offset", "timestamp", t_ns FROM hits
  UNION ALL SELECT topic, "partition", "offset", "timestamp", t_ns FROM tracks
),
s AS (
  SELECT *, max(t_ns) OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max_ns
  FROM r
)
SELECT topic, "partition", "offset", t_ns, seen_max_ns, seen_max_ns - t_ns AS lateness_ns
FROM s WHERE t_ns < seen_max_ns - 1000000000
""")

PIXEL_TIME_OFFSETS_SQL = _with("""
, res AS (
  SELECT h.ix, h.iy, (h.t_ns - t.t_ns)::DOUBLE AS r
  FROM hit_keys h JOIN track_ids t ON h.t_ns - t.t_ns BETWEEN -70000 AND 70000
),
ok AS (SELECT ix, iy FROM res GROUP BY ALL HAVING count(*) >= 5),
r0 AS (SELECT res.* FROM res JOIN ok USING (ix, iy)),
s1 AS (SELECT ix, iy, avg(r) AS m, stddev_pop(r) AS s FROM r0 GROUP BY ALL),
r1 AS (SELECT r0.ix, r0.iy, r FROM r0 JOIN s1 USING (ix, iy) WHERE abs(r - m) <= 3 * s),
s2 AS (SELECT ix, iy, avg(r) AS m, stddev_pop(r) AS s FROM r1 GROUP BY ALL),
r2 AS (SELECT r1.ix, r1.iy, r FROM r1 JOIN s2 USING (ix, iy) WHERE abs(r - m) <= 3 * s),
s3 AS (SELECT ix, iy, avg(r) AS m, stddev_pop(r) AS s FROM r2 GROUP BY ALL),
r3 AS (SELECT r2.ix, r2.iy, r FROM r2 JOIN s3 USING (ix, iy) WHERE abs(r - m) <= 3 * s)
SELECT ix, iy, avg(r) AS offset_ns, stddev_pop(r) AS spread_ns, count(*) AS kept FROM r3 GROUP BY ALL
""")


_STATS_WITH_LINE = _with(", " + _groups("pair_t_ns") + """
, stats AS (
""" + _STATS + """
)
SELECT window_start_ns, track_count, avg_hits_per_track,
       'Tracks: ' || track_count || ' | Avg hits per track: ' || avg_hits_per_track::VARCHAR AS line
FROM stats
""")

STATS_REPORT_SQL = "SELECT window_start_ns, line FROM (" + _STATS_WITH_LINE + ")"

COINCIDENCE_JOB_SQL = _STATS_WITH_LINE

LABEL_HITS_JOB_SQL = _with("""
SELECT ix, iy, time_sec, time_nanosec, is_signal,
       '{"ix":' || ix || ',"iy":' || iy || ',"timeSec":' || time_sec || ',"timeNanosec":' || time_nanosec
       || ',"isSignal":' || CASE WHEN is_signal THEN 'true' ELSE 'false' END || '}' AS feed
FROM labels
""")

RESUME_LABELS_AFTER_STOP_SQL = _with("""
, commits AS (
  SELECT topic, "partition", max(committed_offset) AS c FROM consumer_offsets
  WHERE group_id = 'coincidence-labeller' GROUP BY ALL
),
rh AS (SELECT h.* FROM hits h LEFT JOIN commits c USING (topic, "partition") WHERE c.c IS NULL OR h."offset" >= c.c),
rt AS (SELECT t.* FROM tracks t LEFT JOIN commits c USING (topic, "partition") WHERE c.c IS NULL OR t."offset" >= c.c)
SELECT h.ix, h.iy, h.time_sec, h.time_nanosec, bool_or(t.t_ns IS NOT NULL) AS is_signal
FROM rh h LEFT JOIN rt t ON h.t_ns - t.t_ns BETWEEN -70000 AND 70000
GROUP BY h.ix, h.iy, h.time_sec, h.time_nanosec
""")

LIVE_VIEW_SQL = _with("""
, frames AS (
  SELECT l.ix, l.iy, l.is_signal,
         (l.t_ns - (l.t_ns % 100000000 + 100000000) % 100000000) + 100000000 * k.range AS frame_end_ns
  FROM labels l, range(1, 6) k
)
SELECT frame_end_ns, ix, iy, ix::DOUBLE / 240 * 800 AS x, iy::DOUBLE / 240 * 800 AS y,
       count(*) AS hits, count(*) FILTER (WHERE is_signal) AS signal
FROM frames GROUP BY ALL
""")

# Name -> SQL for every query stated above.
_TRACK_SHOWN = ", ".join(f"CASE WHEN {c} = 0 THEN 0::FLOAT ELSE {c} END AS {c}" for c in ("x", "y", "z", "vx", "vy", "vz"))

DETECTOR_EVENTS_SQL = _with(f""",
shown AS (SELECT DISTINCT {_TRACK_SHOWN}, time_sec, time_nanosec, t_ns FROM track_ids),
links AS (SELECT DISTINCT t.t_ns AS track_t, h.t_ns AS hit_t FROM shown t JOIN hit_keys h
          ON h.t_ns - t.t_ns BETWEEN -70000 AND 70000),
times AS (SELECT track_t, min(hit_t) AS first_hit, max(hit_t) AS last_hit FROM links GROUP BY track_t),
cuts AS (SELECT track_t, coalesce(first_hit > max(last_hit) OVER (ORDER BY track_t ROWS BETWEEN UNBOUNDED PRECEDING
                                                                  AND 1 PRECEDING), true) AS cut FROM times),
numbered AS (SELECT track_t, sum(cut::INT) OVER (ORDER BY track_t) AS event FROM cuts),
of_tracks AS (SELECT event, count(*) AS track_count, min(t_ns) AS t0, max(t_ns) AS t1,
    list({{'x': x, 'y': y, 'z': z, 'vx': vx, 'vy': vy, 'vz': vz, 'time_sec': time_sec, 'time_nanosec': time_nanosec}}
         ORDER BY t_ns, x, y, z, vx, vy, vz, time_sec) AS tracks
  FROM shown JOIN numbered ON t_ns = track_t GROUP BY event),
of_hits AS (SELECT event, count(*) AS hit_count, min(t_ns) AS t0, max(t_ns) AS t1,
    list({{'ix': ix, 'iy': iy, 'time_sec': time_sec, 'time_nanosec': time_nanosec}} ORDER BY t_ns, ix, iy, time_sec) AS hits
  FROM hit_keys JOIN (SELECT hit_t, min(event) AS event FROM links JOIN numbered USING (track_t) GROUP BY hit_t)
    ON t_ns = hit_t GROUP BY event)
SELECT least(t.t0, h.t0) AS start_ns, greatest(t.t1, h.t1) AS end_ns, track_count, hit_count, tracks, hits
FROM of_tracks t JOIN of_hits h USING (event)
""")

CLOCK_SHIFT_PER_MINUTE_SQL = _with(""",
near AS (SELECT t.t_ns - (t.t_ns % 60000000000) AS minute, h.t_ns - t.t_ns AS gap
         FROM track_ids t JOIN hit_keys h ON h.t_ns - t.t_ns BETWEEN -1070000 AND 1070000),
shifted AS (SELECT minute, s * 10000 AS shift, count(*) AS n FROM near JOIN range(-100, 101) AS r(s)
            ON gap - s * 10000 BETWEEN -70000 AND 70000 GROUP BY ALL),
minutes AS (SELECT t_ns - (t_ns % 60000000000) AS minute, count(*) AS tracks FROM track_ids GROUP BY 1)
SELECT m.minute AS minute_start_ns, any_value(tracks) AS tracks,
       coalesce(max(n) FILTER (WHERE shift = 0), 0) AS pairs,
       first(shift ORDER BY n DESC, abs(shift), shift) AS best_shift_ns, coalesce(max(n), 0) AS best_pairs
FROM minutes m LEFT JOIN shifted s ON m.minute = s.minute GROUP BY m.minute
""")

ASSIGN_HITS_TO_TRACKS_SQL = _with(f""",
good AS (SELECT DISTINCT {_TRACK_SHOWN}, time_sec, time_nanosec, t_ns FROM track_ids
         WHERE isfinite(x) AND isfinite(y) AND isfinite(z) AND isfinite(vx) AND isfinite(vy) AND isfinite(vz)
           AND x BETWEEN -30 AND 30 AND y BETWEEN -30 AND 30
           AND abs(sqrt(vx::DOUBLE * vx + vy::DOUBLE * vy + vz::DOUBLE * vz) - 1) <= 0.001),
options AS (SELECT h.ix, h.iy, h.time_sec, h.time_nanosec, t.x, t.y, t.z, t.vx, t.vy, t.vz, t.t_ns,
                   t.time_sec AS track_time_sec, t.time_nanosec AS track_time_nanosec,
                   count(*) OVER (PARTITION BY h.ix, h.iy, h.time_sec, h.time_nanosec) AS candidates
            FROM hit_keys h JOIN good t ON h.t_ns - t.t_ns BETWEEN -70000 AND 70000
            WHERE h.ix BETWEEN 0 AND 239 AND h.iy BETWEEN 0 AND 239),
fit AS (SELECT regr_intercept(ix, x::DOUBLE) AS a, regr_slope(ix, x::DOUBLE) AS b,
               regr_intercept(iy, y::DOUBLE) AS c, regr_slope(iy, y::DOUBLE) AS d FROM options WHERE candidates = 1),
placed AS (SELECT *, sqrt(pow(ix - (a + b * x::DOUBLE), 2) + pow(iy - (c + d * y::DOUBLE), 2)) AS distance
           FROM options, fit),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ix, iy, time_sec, time_nanosec ORDER BY
                abs(distance - (SELECT avg(distance) FROM placed WHERE candidates = 1)), t_ns, x, y, z, vx, vy, vz,
                track_time_sec) AS k FROM placed)
SELECT ix, iy, time_sec, time_nanosec, candidates, x, y, z, vx, vy, vz, track_time_sec, track_time_nanosec, distance
FROM ranked WHERE k = 1
""")

ALL: dict[str, str] = {
    "ingest_hits": INGEST_HITS_SQL,
    "ingest_tracks": INGEST_TRACKS_SQL,
    "interval_join": INTERVAL_JOIN_SQL,
    "signal_hits": SIGNAL_HITS_SQL,
    "label_hits": LABEL_HITS_SQL,
    "distinct_hits": DISTINCT_HITS_SQL,
    "hits_per_track": HITS_PER_TRACK_SQL,
    "hits_per_track_by_track": HITS_PER_TRACK_BY_TRACK_SQL,
    "track_stats": TRACK_STATS_SQL,
    "track_stats_by_track": TRACK_STATS_BY_TRACK_SQL,
    "out_of_grid_hits": OUT_OF_GRID_HITS_SQL,
    "pixel_occupancy": PIXEL_OCCUPANCY_SQL,
    "dead_pixels": DEAD_PIXELS_SQL,
    "label_counts_per_second": LABEL_COUNTS_PER_SECOND_SQL,
    "tracks_without_hits": TRACKS_WITHOUT_HITS_SQL,
    "shared_hits": SHARED_HITS_SQL,
    "nearest_track_per_hit": NEAREST_TRACK_PER_HIT_SQL,
    "time_residual_histogram": TIME_RESIDUAL_HISTOGRAM_SQL,
    "hit_multiplicity_histogram": HIT_MULTIPLICITY_HISTOGRAM_SQL,
    "track_pileup_per_second": TRACK_PILEUP_PER_SECOND_SQL,
    "accidental_coincidences": ACCIDENTAL_COINCIDENCES_SQL,
    "tolerance_scan": TOLERANCE_SCAN_SQL,
    "hot_pixels": HOT_PIXELS_SQL,
    "live_hits": LIVE_HITS_SQL,
    "time_field_checks": TIME_FIELD_CHECKS_SQL,
    "display_points": DISPLAY_POINTS_SQL,
    "duplicate_payloads": DUPLICATE_PAYLOADS_SQL,
    "arrival_delay_stats": ARRIVAL_DELAY_STATS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "partition_profile": PARTITION_PROFILE_SQL,
    "store_label_changes": STORE_LABEL_CHANGES_SQL,
    "hit_key_aliases": HIT_KEY_ALIASES_SQL,
    "replay_time_range": REPLAY_TIME_RANGE_SQL,
    "track_position_map": TRACK_POSITION_MAP_SQL,
    "track_quality_flags": TRACK_QUALITY_FLAGS_SQL,
    "run_summary_per_minute": RUN_SUMMARY_PER_MINUTE_SQL,
    "pixel_bursts": PIXEL_BURSTS_SQL,
    "late_rows": LATE_ROWS_SQL,
    "pixel_time_offsets": PIXEL_TIME_OFFSETS_SQL,
    "live_view": LIVE_VIEW_SQL,
}
