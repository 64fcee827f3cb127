"""Plain SQL statements of what some jobs return, over the plant tables as views.

They restate a job's result in set-based SQL (written for DuckDB) so a test
can compare the Spark plan with an independent formulation on the same
tables.  Each constant is named for what it computes.
"""

# Validated, classified readings: one per (sensor_id, ts), earliest arrival then smaller value wins.
CLEAN_READINGS_SQL = r"""
WITH p AS (
  SELECT t.*,
         CASE WHEN regexp_matches(trim(ts), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
              THEN date_trunc('second', try_cast(CASE WHEN regexp_matches(trim(ts), '(Z|[+-]\d{2}:\d{2})$')
                                                      THEN trim(ts) ELSE trim(ts) || 'Z' END AS TIMESTAMPTZ))
         END AS ts_utc
  FROM telemetry t
), v AS (
  SELECT p.*, c.sensor_id, c.iso_alarm_threshold AS alarm
  FROM p JOIN channels c ON c.component_id = p.component_id AND c.sensor_type = p.sensor_type
  WHERE p.ts IS NOT NULL AND p.value IS NOT NULL AND NOT isnan(p.value) AND p.cycle_number IS NOT NULL
    AND p.sensor_type IN ('vibration', 'temperature', 'rpm', 'load', 'oil_debris') AND p.value >= 0
    AND p.is_failure_event IN (0, 1) AND p.cascade_flag IN (0, 1)
    AND (p.r_derated IS NULL OR p.r_derated BETWEEN 0 AND 1)
    AND (p.health_score IS NULL OR p.health_score BETWEEN 0 AND 100)
    AND p.ts_utc IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, ts_utc ORDER BY received_ts NULLS LAST, value NULLS LAST,
         is_failure_event NULLS LAST, cascade_flag NULLS LAST, cycle_number NULLS LAST, health_score NULLS LAST,
         r_derated NULLS LAST, af NULLS LAST, rpm_rated NULLS LAST, NULLIF(failure_mode, '') NULLS LAST) AS rn FROM v
)
SELECT sensor_id, timezone('UTC', ts_utc) AS ts, component_id, value,
       CASE WHEN alarm IS NOT NULL AND value >= alarm THEN 1 ELSE 0 END AS is_anomaly,
       CASE WHEN sensor_type = 'vibration' THEN
            CASE WHEN value < 2.3 THEN 'A' WHEN value < 4.5 THEN 'B' WHEN value < 7.1 THEN 'C' ELSE 'D' END END AS iso_zone,
       is_failure_event, NULLIF(failure_mode, '') AS failure_mode, r_derated, af AS arrhenius_factor, cascade_flag,
       cycle_number, health_score, rpm_rated
FROM r WHERE rn = 1
"""

_VALID_STOPPAGES = """
  SELECT * FROM stoppages
  WHERE downtime_category IN ('unplanned_failure', 'planned_maintenance', 'changeover', 'idle', 'cascade_upstream')
    AND duration_min > 0
    AND (downtime_category <> 'cascade_upstream'
         OR (root_cause_component_id IS NOT NULL AND root_cause_component_id <> component_id))
"""

# Availability per planned shift from valid stoppages other than planned maintenance.
SHIFT_AVAILABILITY_SQL = f"""
WITH s AS ({_VALID_STOPPAGES}),
d AS (SELECT shift_id, sum(duration_min) AS m FROM s WHERE downtime_category <> 'planned_maintenance' GROUP BY shift_id)
SELECT p.shift_id, p.component_id, p.shift_date, p.shift_label, p.planned_duration_min,
       coalesce(d.m, 0.0) AS downtime_min,
       p.planned_duration_min - coalesce(d.m, 0.0) AS run_min,
       CASE WHEN p.planned_duration_min <> 0 THEN (p.planned_duration_min - coalesce(d.m, 0.0)) / p.planned_duration_min END AS availability,
       CASE WHEN (p.planned_duration_min - coalesce(d.m, 0.0)) / p.planned_duration_min >= 0.85 THEN 'WORLD_CLASS'
            WHEN (p.planned_duration_min - coalesce(d.m, 0.0)) / p.planned_duration_min >= 0.75 THEN 'ACCEPTABLE'
            WHEN (p.planned_duration_min - coalesce(d.m, 0.0)) / p.planned_duration_min >= 0.65 THEN 'ALERT'
            ELSE 'CRITICAL' END AS tier
FROM prod_shifts p LEFT JOIN d ON d.shift_id = p.shift_id
"""

# Pareto of stoppage categories with rounded shares and their running sum.
PARETO_BY_CAUSE_SQL = f"""
WITH s AS ({_VALID_STOPPAGES}),
g AS (SELECT downtime_category, sum(duration_min) AS total_min, count(*) AS events,
             count(DISTINCT component_id) AS components FROM s GROUP BY downtime_category),
t AS (SELECT sum(total_min) AS grand FROM g),
r AS (SELECT g.*, total_min / events AS mean_min,
             CAST(rank() OVER (ORDER BY total_min DESC) AS INTEGER) AS pareto_rank,
             round(CAST(100.0 * total_min / grand AS DECIMAL(38, 12)), 2) AS share_dec
      FROM g, t)
SELECT downtime_category, total_min, events, components, mean_min, pareto_rank, CAST(share_dec AS DOUBLE) AS share_pct,
       CAST(sum(share_dec) OVER (ORDER BY total_min DESC, downtime_category ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cum_share_pct,
       CASE WHEN sum(share_dec) OVER (ORDER BY total_min DESC, downtime_category ROWS UNBOUNDED PRECEDING) <= 80
            THEN 'VITAL_FEW' ELSE 'USEFUL_MANY' END AS class
FROM r
"""

# Per asset counts over the cleaned readings.
COMPONENT_SUMMARY_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL})
SELECT component_id, count(*) AS readings, count(*) FILTER (WHERE is_anomaly = 1) AS anomalies,
       count(*) FILTER (WHERE is_anomaly = 1) / count(*) AS anomaly_rate,
       count(*) FILTER (WHERE is_failure_event = 1) AS failure_events, avg(health_score) AS mean_health
FROM r GROUP BY component_id
"""

# One-row profile of raw telemetry and failure history.
PREFLIGHT_PROFILE_SQL = """
SELECT * FROM
  (SELECT count(*) AS telemetry_rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
          count(*) FILTER (WHERE value < 0) AS negative_values,
          count(*) FILTER (WHERE is_failure_event = 1) AS failure_rows,
          count(*) FILTER (WHERE cascade_flag = 1) AS cascade_rows,
          count(DISTINCT component_id) AS components FROM telemetry),
  (SELECT count(*) AS ttf_rows, count(DISTINCT component_id) AS ttf_components FROM ttf_records)
"""

# Per telemetry file: rows, rule violations other than time and channel, missing health, grade.
TELEMETRY_FILE_AUDIT_SQL = """
WITH f AS (
  SELECT file_name,
         (component_id IS NULL OR sensor_type IS NULL OR ts IS NULL OR value IS NULL OR isnan(value)
          OR is_failure_event IS NULL OR cascade_flag IS NULL OR cycle_number IS NULL
          OR sensor_type NOT IN ('vibration', 'temperature', 'rpm', 'load', 'oil_debris') OR value < 0
          OR is_failure_event NOT IN (0, 1) OR cascade_flag NOT IN (0, 1)
          OR (r_derated IS NOT NULL AND (r_derated < 0 OR r_derated > 1))
          OR (health_score IS NOT NULL AND (health_score < 0 OR health_score > 100))
          OR cycle_number < 1 OR af <= 0) AS bad,
         health_score IS NULL AS no_health
  FROM telemetry)
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE bad) AS violations,
       count(*) FILTER (WHERE no_health) AS null_health,
       CASE WHEN count(*) FILTER (WHERE bad) > 0 THEN 'FAIL'
            WHEN count(*) FILTER (WHERE no_health) > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM f GROUP BY file_name
"""

# Weekly share of planned time lost to valid stoppages.
WEEKLY_DOWNTIME_RATE_SQL = f"""
WITH s AS ({_VALID_STOPPAGES}),
d AS (SELECT shift_id, sum(duration_min) AS m FROM s GROUP BY shift_id),
w AS (SELECT CAST(year(p.shift_date) AS INTEGER) AS year, CAST(strftime(p.shift_date, '%W') AS INTEGER) AS week,
             sum(p.planned_duration_min) AS planned_min, sum(coalesce(d.m, 0.0)) AS downtime_min
      FROM prod_shifts p LEFT JOIN d ON d.shift_id = p.shift_id GROUP BY 1, 2)
SELECT year, week, planned_min, downtime_min, downtime_min / planned_min AS rate, 1 - downtime_min / planned_min AS uptime,
       avg(downtime_min / planned_min) OVER (ORDER BY year, week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rate_mean_4,
       downtime_min / planned_min - lag(downtime_min / planned_min) OVER (ORDER BY year, week) AS change,
       CASE WHEN downtime_min / planned_min > 0.10 THEN 'AVAILABILITY_ALERT' ELSE 'OK' END AS alert
FROM w
"""

# Observed against Weibull mean life per asset and parameter set, over distinct failure records.
MTBF_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT ON (component_id, cycle_number) * FROM ttf_records),
g AS (SELECT component_id, beta_mid, eta_nominal_h, eta_eff AS eta_effective_h, count(*) AS failures,
             avg(ttf_hours) AS mean_ttf, stddev_pop(ttf_hours) AS sd_ttf
      FROM f GROUP BY component_id, beta_mid, eta_nominal_h, eta_eff)
SELECT component_id, beta_mid, eta_nominal_h, eta_effective_h, failures, mean_ttf, sd_ttf,
       CASE WHEN mean_ttf <> 0 THEN sd_ttf / mean_ttf END AS cov,
       CASE WHEN eta_effective_h <> 0 THEN eta_nominal_h / eta_effective_h END AS af,
       eta_nominal_h * gamma(1 + 1 / beta_mid) AS nominal_mtbf,
       eta_effective_h * gamma(1 + 1 / beta_mid) AS derated_mtbf,
       CASE WHEN eta_effective_h * gamma(1 + 1 / beta_mid) <> 0
            THEN mean_ttf / (eta_effective_h * gamma(1 + 1 / beta_mid)) END AS observed_ratio
FROM g
"""

# Valid/invalid verdict per stoppage with the number of overlapping valid stoppages of the same asset.
DOWNTIME_VERDICT_SQL = f"""
WITH v AS ({_VALID_STOPPAGES}),
t AS (
  SELECT s.*, CASE
      WHEN s.downtime_category IS NULL OR s.downtime_category NOT IN
           ('unplanned_failure', 'planned_maintenance', 'changeover', 'idle', 'cascade_upstream') THEN 'category'
      WHEN s.duration_min IS NULL OR s.duration_min <= 0 THEN 'duration'
      WHEN s.downtime_category = 'cascade_upstream'
           AND (s.root_cause_component_id IS NULL OR s.root_cause_component_id = s.component_id) THEN 'root_cause'
    END AS reason
  FROM stoppages s),
o AS (
  SELECT t.downtime_id, count(v.downtime_id) AS overlaps
  FROM t LEFT JOIN v ON v.component_id = t.component_id AND v.downtime_id <> t.downtime_id
                    AND v.start_ts < t.end_ts AND t.start_ts < v.end_ts
  GROUP BY t.downtime_id)
SELECT t.downtime_id, CAST(CASE WHEN t.reason IS NULL THEN 1 ELSE 0 END AS INTEGER) AS valid, t.reason, o.overlaps
FROM t JOIN o ON o.downtime_id = t.downtime_id
"""

# Valid count rows, the one with the highest count_id chosen per shift.
_CHOSEN_COUNTS = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shift_id ORDER BY count_id DESC) AS rn FROM unit_counts
    WHERE good_units + defective_units + rework_units = total_units AND total_units > 0 AND ideal_cycle_time_min > 0)
  WHERE rn = 1
"""

# Per-shift minutes by category from valid stoppages.
_SHIFT_MINUTES = f"""
  SELECT shift_id,
         sum(duration_min) FILTER (WHERE downtime_category = 'unplanned_failure') AS failure_min,
         sum(duration_min) FILTER (WHERE downtime_category = 'cascade_upstream') AS cascade_min,
         sum(duration_min) FILTER (WHERE downtime_category = 'planned_maintenance') AS planned_min,
         sum(duration_min) FILTER (WHERE downtime_category = 'changeover') AS changeover_min,
         sum(duration_min) FILTER (WHERE downtime_category = 'idle') AS idle_min,
         sum(duration_min) AS all_min, count(*) AS events
  FROM ({_VALID_STOPPAGES}) GROUP BY shift_id
"""

# Quality per shift that has a chosen count row, with loss share and defect origin.
SHIFT_QUALITY_SQL = f"""
WITH c AS ({_CHOSEN_COUNTS})
SELECT p.shift_id, p.component_id, c.total_units, c.good_units, c.good_units / c.total_units AS quality,
       (c.defective_units + c.rework_units) / c.total_units AS loss_share,
       CASE WHEN c.good_units / c.total_units >= 0.85 THEN 'WORLD_CLASS'
            WHEN c.good_units / c.total_units >= 0.75 THEN 'ACCEPTABLE'
            WHEN c.good_units / c.total_units >= 0.65 THEN 'ALERT' ELSE 'CRITICAL' END AS tier,
       CASE WHEN c.defect_source_component_id IS NOT NULL AND c.defect_source_component_id <> p.component_id
            THEN 'cascade_from_upstream' ELSE 'self_caused' END AS defect_origin,
       a.component_name AS defect_source_name
FROM prod_shifts p JOIN c ON c.shift_id = p.shift_id
LEFT JOIN assets a ON a.component_id = c.defect_source_component_id
"""

# Six big losses per shift with waterfall OEE and the dominant loss.
SIX_BIG_LOSSES_SQL = f"""
WITH m AS ({_SHIFT_MINUTES}), c AS ({_CHOSEN_COUNTS}),
b AS (
  SELECT p.shift_id, p.component_id, p.planned_duration_min AS planned,
         coalesce(m.failure_min, 0) AS breakdown_min, coalesce(m.changeover_min, 0) AS setup_min,
         coalesce(m.idle_min, 0) + coalesce(m.cascade_min, 0) AS minor_stop_min,
         CASE WHEN c.shift_id IS NULL THEN 0.0 ELSE greatest(0.0,
              p.planned_duration_min - (coalesce(m.all_min, 0) - coalesce(m.planned_min, 0))
              - c.ideal_cycle_time_min * c.total_units) END AS speed_min,
         coalesce(c.defective_units, 0) * coalesce(c.ideal_cycle_time_min, 0) AS defect_min,
         coalesce(c.rework_units, 0) * coalesce(c.ideal_cycle_time_min, 0) AS rework_min,
         coalesce(c.good_units, 0) * coalesce(c.ideal_cycle_time_min, 0) AS valuable_min
  FROM prod_shifts p LEFT JOIN m ON m.shift_id = p.shift_id LEFT JOIN c ON c.shift_id = p.shift_id),
g AS (SELECT *, greatest(breakdown_min, setup_min, minor_stop_min, defect_min, rework_min) AS top FROM b)
SELECT shift_id, component_id, breakdown_min, setup_min, minor_stop_min, speed_min, defect_min, rework_min,
       breakdown_min + setup_min + minor_stop_min + defect_min + rework_min + speed_min AS total_loss_min,
       valuable_min, CASE WHEN planned <> 0 THEN valuable_min / planned END AS waterfall_oee,
       CASE WHEN top > 0 AND breakdown_min = top THEN 'breakdown'
            WHEN top > 0 AND setup_min = top THEN 'setup'
            WHEN top > 0 AND minor_stop_min = top THEN 'minor_stop'
            WHEN top > 0 AND defect_min = top THEN 'defect'
            WHEN top > 0 AND rework_min = top THEN 'rework'
            WHEN speed_min > 0 THEN 'speed' ELSE 'none' END AS dominant_loss
FROM g
"""

# Shift OEE with every stoppage counted, factors clamped and rounded half away from zero.
CLAMPED_OEE_SQL = """
WITH d AS (SELECT shift_id, sum(duration_min) AS m FROM stoppages GROUP BY shift_id),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shift_id ORDER BY count_id DESC) AS rn
                     FROM unit_counts) WHERE rn = 1),
f AS (
  SELECT p.shift_id, p.planned_duration_min - coalesce(d.m, 0) AS run, p.planned_duration_min AS planned,
         c.shift_id IS NOT NULL AS has, c.ideal_cycle_time_min AS ict, c.total_units AS total, c.good_units AS good
  FROM prod_shifts p LEFT JOIN d ON d.shift_id = p.shift_id LEFT JOIN c ON c.shift_id = p.shift_id),
k AS (
  SELECT shift_id,
         CASE WHEN planned = 0 THEN 0.0 ELSE least(1.0, greatest(0.0, run / planned)) END AS a,
         CASE WHEN NOT has THEN NULL WHEN run <= 0 THEN 0.0 ELSE least(1.0, greatest(0.0, ict * total / run)) END AS p,
         CASE WHEN NOT has THEN NULL WHEN total = 0 THEN 0.0 ELSE least(1.0, greatest(0.0, good / total)) END AS q
  FROM f)
SELECT shift_id, CAST(round(CAST(a AS DECIMAL(38, 12)), 4) AS DOUBLE) AS availability,
       CAST(round(CAST(p AS DECIMAL(38, 12)), 4) AS DOUBLE) AS performance,
       CAST(round(CAST(q AS DECIMAL(38, 12)), 4) AS DOUBLE) AS quality,
       CAST(round(CAST(a * p * q AS DECIMAL(38, 12)), 4) AS DOUBLE) AS oee,
       CAST(round(CAST(greatest(0.0, 0.85 - a * p * q) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS gap_to_world_class
FROM k
"""

# Pareto of assets over valid stoppages.
PARETO_BY_COMPONENT_SQL = f"""
WITH s AS ({_VALID_STOPPAGES}),
g AS (SELECT component_id, sum(duration_min) AS total_min, count(*) AS events,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category IN ('unplanned_failure', 'cascade_upstream')), 0) AS unplanned_min,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category = 'planned_maintenance'), 0) AS planned_min,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category = 'cascade_upstream'), 0) AS cascade_min
      FROM s GROUP BY component_id),
t AS (SELECT sum(total_min) AS grand FROM g),
r AS (SELECT g.*, round(CAST(100.0 * total_min / grand AS DECIMAL(38, 12)), 2) AS share_dec FROM g, t)
SELECT component_id, total_min, events, unplanned_min, planned_min, cascade_min, total_min / events AS mean_min,
       unplanned_min / total_min AS unplanned_share,
       CAST(rank() OVER (ORDER BY total_min DESC) AS INTEGER) AS pareto_rank, CAST(share_dec AS DOUBLE) AS share_pct,
       CAST(sum(share_dec) OVER (ORDER BY total_min DESC, component_id ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cum_share_pct,
       CASE WHEN sum(share_dec) OVER (ORDER BY total_min DESC, component_id ROWS UNBOUNDED PRECEDING) <= 80
            THEN 'VITAL_FEW' ELSE 'USEFUL_MANY' END AS class
FROM r
"""

# Cascade stoppages per root-cause asset with its multiplier on its own failure minutes.
CASCADE_ATTRIBUTION_SQL = f"""
WITH s AS ({_VALID_STOPPAGES}),
c AS (SELECT * FROM s WHERE downtime_category = 'cascade_upstream'),
g AS (SELECT root_cause_component_id, count(*) AS events, count(DISTINCT component_id) AS victims,
             sum(duration_min) AS caused_min FROM c GROUP BY root_cause_component_id),
own AS (SELECT component_id, sum(duration_min) AS own_min FROM s WHERE downtime_category = 'unplanned_failure'
        GROUP BY component_id),
t AS (SELECT sum(duration_min) AS total FROM c)
SELECT g.root_cause_component_id, events, victims, caused_min, caused_min / events AS mean_min,
       CAST(round(CAST(100.0 * caused_min / total AS DECIMAL(38, 12)), 2) AS DOUBLE) AS share_pct,
       CAST(rank() OVER (ORDER BY caused_min DESC) AS INTEGER) AS cause_rank,
       coalesce(own.own_min, 0.0) AS own_min,
       CASE WHEN coalesce(own.own_min, 0) <> 0 THEN caused_min / own.own_min END AS multiplier
FROM g CROSS JOIN t LEFT JOIN own ON own.component_id = g.root_cause_component_id
"""

# Monthly downtime per asset by the month of each stoppage's shift.
MONTHLY_DOWNTIME_SQL = f"""
WITH s AS ({_VALID_STOPPAGES}),
g AS (SELECT strftime(p.shift_date, '%Y-%m') AS month, s.component_id, sum(s.duration_min) AS total_min,
             count(*) AS events
      FROM s JOIN prod_shifts p ON p.shift_id = s.shift_id GROUP BY 1, 2)
SELECT month, component_id, total_min, events, total_min / sum(total_min) OVER (PARTITION BY month) AS month_share,
       total_min - lag(total_min) OVER (PARTITION BY component_id ORDER BY month) AS change,
       CAST(rank() OVER (PARTITION BY month ORDER BY total_min DESC) AS INTEGER) AS month_rank
FROM g
"""

# Weekly downtime by cause with rolling means, running total and trend label.
WEEKLY_DOWNTIME_SQL = f"""
WITH m AS ({_SHIFT_MINUTES}),
w AS (SELECT CAST(year(p.shift_date) AS INTEGER) AS year, CAST(strftime(p.shift_date, '%W') AS INTEGER) AS week,
             coalesce(sum(m.failure_min), 0.0) AS failure_min, coalesce(sum(m.cascade_min), 0.0) AS cascade_min,
             coalesce(sum(m.planned_min), 0.0) AS planned_min,
             coalesce(sum(m.changeover_min), 0.0) + coalesce(sum(m.idle_min), 0.0) AS other_min,
             sum(m.all_min) AS total_min
      FROM prod_shifts p LEFT JOIN m ON m.shift_id = p.shift_id GROUP BY 1, 2),
r AS (SELECT *, avg(total_min) OVER (ORDER BY year, week ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS mean_2,
             avg(total_min) OVER (ORDER BY year, week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS mean_4,
             sum(total_min) OVER (ORDER BY year, week ROWS UNBOUNDED PRECEDING) AS running_total,
             total_min - lag(total_min) OVER (ORDER BY year, week) AS change
      FROM w)
SELECT year, week, failure_min, cascade_min, planned_min, other_min, total_min, mean_2, mean_4, running_total, change,
       CASE WHEN mean_4 > 1.05 * lag(mean_4, 4) OVER (ORDER BY year, week) THEN 'DETERIORATING'
            WHEN mean_4 < 0.95 * lag(mean_4, 4) OVER (ORDER BY year, week) THEN 'IMPROVING' ELSE 'STABLE' END AS trend
FROM r
"""

# Failure history once per component and cycle, with gamma factor and hours from 2025-11-01 to the failure.
FAILURE_HISTORY_SQL = """
WITH f AS (SELECT DISTINCT ON (component_id, cycle_number) * FROM ttf_records)
SELECT component_id, cycle_number, ttf_hours, repair_hours, beta_mid, eta_nominal_h, eta_eff AS eta_effective_h, ea_ev,
       gamma(1 + 1 / beta_mid) AS gamma_factor, strategy,
       coalesce(sum(ttf_hours + coalesce(repair_hours, 0)) OVER (PARTITION BY component_id ORDER BY cycle_number
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + ttf_hours AS t_failure_abs
FROM f
"""

# Per channel anomaly and danger rates over the cleaned readings.
ANOMALY_RATE_BY_SENSOR_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
j AS (SELECT r.*, c.iso_alarm_threshold AS alarm, c.iso_danger_threshold AS danger FROM r JOIN channels c USING (sensor_id)),
g AS (SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE is_anomaly = 1) AS anomalies,
             count(*) FILTER (WHERE danger IS NOT NULL AND value >= danger) AS dangers,
             avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
             count(iso_zone) AS zoned, count(*) FILTER (WHERE iso_zone = 'C') AS zc,
             count(*) FILTER (WHERE iso_zone = 'D') AS zd,
             count(*) FILTER (WHERE is_anomaly = 1 AND cascade_flag = 1) AS cascade_anomalies,
             count(*) FILTER (WHERE is_anomaly = 1 AND cascade_flag = 0) AS intrinsic_anomalies,
             bool_or(alarm IS NOT NULL) AS has_alarm
      FROM j GROUP BY sensor_id)
SELECT sensor_id, readings, anomalies, anomalies / readings AS anomaly_rate, dangers, dangers / readings AS danger_rate,
       mean_value, min_value, max_value, CASE WHEN zoned > 0 THEN zc / zoned END AS zone_c_share,
       CASE WHEN zoned > 0 THEN zd / zoned END AS zone_d_share, cascade_anomalies, intrinsic_anomalies,
       CASE WHEN NOT has_alarm THEN 'NO_THRESHOLD' WHEN anomalies / readings >= 0.20 THEN 'HIGH_RISK'
            WHEN anomalies / readings >= 0.10 THEN 'ELEVATED' WHEN anomalies / readings >= 0.05 THEN 'MODERATE'
            WHEN anomalies / readings > 0 THEN 'LOW' ELSE 'NOMINAL' END AS risk
FROM g
"""

# Descriptive statistics of valid stoppage duration in four strata.
DESCRIBE_DOWNTIME_SQL = f"""
WITH s AS ({_VALID_STOPPAGES}),
l AS (SELECT 'all' AS stratum, CAST(NULL AS VARCHAR) AS group_value, duration_min AS x FROM s
      UNION ALL SELECT 'category', downtime_category, duration_min FROM s
      UNION ALL SELECT 'component', CAST(component_id AS VARCHAR), duration_min FROM s
      UNION ALL SELECT 'category_component', downtime_category || '|' || CAST(component_id AS VARCHAR), duration_min FROM s)
SELECT stratum, group_value, count(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, stddev_samp(x) AS sd,
       CASE WHEN count(x) < 3 THEN NULL WHEN var_pop(x) * count(x) < 1e-14 THEN 0.0 ELSE skewness(x) END AS skewness,
       CASE WHEN count(x) < 4 THEN NULL WHEN var_pop(x) * count(x) < 1e-14 THEN 0.0 ELSE kurtosis(x) END AS kurtosis,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95
FROM l GROUP BY stratum, group_value
"""

# Per-shift factors shared by the window analyses: valid stoppages, chosen count row.
_SHIFT_FACTORS = f"""
  SELECT p.*, coalesce(m.failure_min, 0.0) AS failure_min, coalesce(m.cascade_min, 0.0) AS cascade_min,
         coalesce(m.planned_min, 0.0) AS planned_min, coalesce(m.changeover_min, 0.0) AS changeover_min,
         coalesce(m.idle_min, 0.0) AS idle_min, coalesce(m.all_min, 0.0) AS all_min,
         coalesce(m.all_min, 0.0) - coalesce(m.planned_min, 0.0) AS downtime_min,
         p.planned_duration_min - (coalesce(m.all_min, 0.0) - coalesce(m.planned_min, 0.0)) AS run_min,
         c.count_id IS NOT NULL AS has_count, c.total_units, c.good_units, c.defective_units, c.rework_units,
         c.ideal_cycle_time_min AS ict
  FROM prod_shifts p LEFT JOIN ({_SHIFT_MINUTES}) m ON m.shift_id = p.shift_id
  LEFT JOIN ({_CHOSEN_COUNTS}) c ON c.shift_id = p.shift_id
"""

# Shift OEE with performance from unit counts only, rolling means, trend and rank among assets.
OEE_TREND_SQL = f"""
WITH f AS ({_SHIFT_FACTORS}),
o AS (SELECT shift_id, component_id, shift_date, shift_label,
             CASE WHEN planned_duration_min <> 0 THEN run_min / planned_duration_min END
             * CASE WHEN run_min > 0 AND has_count THEN least(1.0, ict * total_units / run_min) END
             * CASE WHEN has_count THEN good_units / total_units END AS oee
      FROM f)
SELECT shift_id, component_id, oee,
       avg(oee) OVER (PARTITION BY component_id ORDER BY shift_date, shift_label, shift_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7,
       avg(oee) OVER (PARTITION BY component_id ORDER BY shift_date, shift_label, shift_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mean_30,
       oee - lag(oee, 7) OVER (PARTITION BY component_id ORDER BY shift_date, shift_label, shift_id) AS trend_7,
       CAST(rank() OVER (PARTITION BY shift_date, shift_label ORDER BY oee DESC NULLS LAST) AS INTEGER) AS shift_rank,
       CASE WHEN oee IS NULL THEN 'NO_DATA' WHEN oee >= 0.85 THEN 'WORLD_CLASS' WHEN oee >= 0.75 THEN 'ACCEPTABLE'
            WHEN oee >= 0.65 THEN 'ALERT' ELSE 'CRITICAL' END AS tier
FROM o
"""

# Quartile and percentile of each producing shift's OEE within its asset.
OEE_QUARTILES_SQL = f"""
WITH f AS ({_SHIFT_FACTORS}),
o AS (SELECT shift_id, component_id, shift_date, shift_label,
             CASE WHEN planned_duration_min <> 0 THEN run_min / planned_duration_min END
             * CASE WHEN run_min > 0 THEN least(1.0, ict * total_units / run_min) END
             * (good_units / total_units) AS oee
      FROM f WHERE has_count)
SELECT shift_id, component_id, oee,
       CAST(ntile(4) OVER (PARTITION BY component_id ORDER BY oee DESC NULLS LAST, shift_id) AS INTEGER) AS quartile,
       row_number() OVER (PARTITION BY component_id ORDER BY oee ASC NULLS FIRST, shift_id)
         / count(*) OVER (PARTITION BY component_id) AS percentile,
       CAST(row_number() OVER (PARTITION BY component_id ORDER BY shift_date, shift_label, shift_id) AS INTEGER) AS shift_seq,
       CASE WHEN oee >= 0.85 THEN 'WORLD_CLASS' WHEN oee >= 0.75 THEN 'ACCEPTABLE' WHEN oee >= 0.65 THEN 'ALERT'
            ELSE 'CRITICAL' END AS tier
FROM o
"""

# Per asset and shift: downtime by cause with rolling means, running total, trend and availability.
DOWNTIME_ROLLING_SQL = f"""
WITH f AS ({_SHIFT_FACTORS}),
r AS (SELECT shift_id, component_id, failure_min, cascade_min, changeover_min + idle_min AS other_min,
             downtime_min AS total_min, planned_duration_min, shift_date, shift_label,
             avg(downtime_min) OVER w7 AS mean_7, avg(downtime_min) OVER w30 AS mean_30,
             sum(downtime_min) OVER wall AS running_total
      FROM f
      WINDOW w7 AS (PARTITION BY component_id ORDER BY shift_date, shift_label, shift_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
             w30 AS (PARTITION BY component_id ORDER BY shift_date, shift_label, shift_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
             wall AS (PARTITION BY component_id ORDER BY shift_date, shift_label, shift_id ROWS UNBOUNDED PRECEDING))
SELECT shift_id, component_id, failure_min, cascade_min, other_min, total_min, mean_7, mean_30, running_total,
       mean_7 - lag(mean_7, 7) OVER (PARTITION BY component_id ORDER BY shift_date, shift_label, shift_id) AS trend_7,
       CASE WHEN planned_duration_min <> 0 THEN (planned_duration_min - total_min) / planned_duration_min END AS availability
FROM r
"""

# Per asset running totals of failure, cascade and idle minutes with share of each shift.
DOWNTIME_CUMULATIVE_SQL = f"""
WITH f AS ({_SHIFT_FACTORS})
SELECT shift_id, failure_min, cascade_min, changeover_min, idle_min,
       sum(failure_min) OVER w AS cum_failure, sum(cascade_min) OVER w AS cum_cascade,
       sum(failure_min + cascade_min + idle_min) OVER w AS cum_unplanned,
       CASE WHEN planned_duration_min <> 0 THEN (failure_min + cascade_min + idle_min) / planned_duration_min END AS shift_share
FROM f
WINDOW w AS (PARTITION BY component_id ORDER BY shift_date, shift_label, shift_id ROWS UNBOUNDED PRECEDING)
"""

# Minutes per shift date and category with a failure marker.
DAILY_DOWNTIME_SQL = f"""
WITH f AS ({_SHIFT_FACTORS})
SELECT shift_date, sum(failure_min) AS unplanned_failure, sum(planned_min) AS planned_maintenance,
       sum(changeover_min) AS changeover, sum(idle_min) AS idle, sum(cascade_min) AS cascade_upstream,
       sum(failure_min) + sum(planned_min) + sum(changeover_min) + sum(idle_min) + sum(cascade_min) AS total_min,
       CASE WHEN sum(failure_min) > 0 THEN 1 ELSE 0 END AS had_failure
FROM f GROUP BY shift_date
"""

# Downtime per shift label with availability and running share.
PARETO_BY_SHIFT_SQL = f"""
WITH f AS ({_SHIFT_FACTORS}),
g AS (SELECT shift_label, count(*) AS shifts, sum(
        (SELECT count(*) FROM ({_VALID_STOPPAGES}) s WHERE s.shift_id = f.shift_id)) AS events,
             sum(all_min) AS total_min, sum(planned_duration_min) AS planned FROM f GROUP BY shift_label),
t AS (SELECT sum(total_min) AS grand FROM g),
r AS (SELECT g.*, round(CAST(100.0 * total_min / grand AS DECIMAL(38, 12)), 2) AS share_dec FROM g, t)
SELECT shift_label, shifts, events, total_min, total_min / shifts AS min_per_shift, 1 - total_min / planned AS availability,
       CAST(share_dec AS DOUBLE) AS share_pct,
       CAST(sum(share_dec) OVER (ORDER BY total_min DESC, shift_label ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cum_share_pct
FROM r
"""

# Asset by category minutes with row total and share of all unplanned minutes.
CAUSE_MATRIX_SQL = f"""
WITH s AS ({_VALID_STOPPAGES}),
g AS (SELECT component_id,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category = 'unplanned_failure'), 0.0) AS unplanned_failure,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category = 'planned_maintenance'), 0.0) AS planned_maintenance,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category = 'changeover'), 0.0) AS changeover,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category = 'idle'), 0.0) AS idle,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category = 'cascade_upstream'), 0.0) AS cascade_upstream
      FROM s GROUP BY component_id),
t AS (SELECT sum(unplanned_failure + cascade_upstream) AS u FROM g)
SELECT component_id, unplanned_failure, planned_maintenance, changeover, idle, cascade_upstream,
       unplanned_failure + planned_maintenance + changeover + idle + cascade_upstream AS row_total,
       CASE WHEN u <> 0 THEN (unplanned_failure + cascade_upstream) / u END AS unplanned_share
FROM g, t
"""

# Planned and unplanned shares of each asset's downtime with flags.
PLANNED_VS_UNPLANNED_SQL = f"""
WITH s AS ({_VALID_STOPPAGES}),
g AS (SELECT component_id,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category IN ('planned_maintenance', 'changeover')), 0.0) AS planned_min,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category IN ('unplanned_failure', 'cascade_upstream', 'idle')), 0.0) AS unplanned_min
      FROM s GROUP BY component_id)
SELECT component_id, planned_min, unplanned_min,
       CASE WHEN planned_min + unplanned_min <> 0 THEN unplanned_min / (planned_min + unplanned_min) END AS unplanned_share,
       CASE WHEN unplanned_min / (planned_min + unplanned_min) > 0.5 THEN 'UNPLANNED_DOMINANT'
            WHEN unplanned_min / (planned_min + unplanned_min) > 0.3 THEN 'BELOW_BENCHMARK' ELSE 'OK' END AS flag
FROM g
"""

# Pareto of failure modes recorded on valid stoppages, text taken as stored.
PARETO_BY_FAILURE_MODE_SQL = f"""
WITH s AS (SELECT * FROM ({_VALID_STOPPAGES}) WHERE failure_mode IS NOT NULL AND failure_mode <> ''),
g AS (SELECT failure_mode, sum(duration_min) AS total_min, count(*) AS events, count(DISTINCT component_id) AS components,
             min(duration_min) AS min_min, max(duration_min) AS max_min FROM s GROUP BY failure_mode),
t AS (SELECT sum(total_min) AS grand FROM g),
r AS (SELECT g.*, round(CAST(100.0 * total_min / grand AS DECIMAL(38, 12)), 2) AS share_dec FROM g, t)
SELECT failure_mode, total_min, events, components, total_min / events AS mean_min, min_min, max_min,
       CAST(rank() OVER (ORDER BY total_min DESC) AS INTEGER) AS pareto_rank, CAST(share_dec AS DOUBLE) AS share_pct,
       CAST(sum(share_dec) OVER (ORDER BY total_min DESC, failure_mode ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cum_share_pct,
       CASE WHEN sum(share_dec) OVER (ORDER BY total_min DESC, failure_mode ROWS UNBOUNDED PRECEDING) <= 80
            THEN 'VITAL_FEW' ELSE 'USEFUL_MANY' END AS class
FROM r
"""

# Minutes each asset caused as root cause, running share and ratio to its own downtime.
ROOT_CAUSE_DOWNTIME_SQL = f"""
WITH s AS ({_VALID_STOPPAGES}),
g AS (SELECT root_cause_component_id, sum(duration_min) AS caused_min FROM s
      WHERE root_cause_component_id IS NOT NULL GROUP BY root_cause_component_id),
own AS (SELECT component_id, sum(duration_min) AS own_min FROM s WHERE downtime_category <> 'planned_maintenance'
        GROUP BY component_id)
SELECT g.root_cause_component_id, caused_min,
       sum(caused_min) OVER (ORDER BY caused_min DESC, a.component_name NULLS LAST, g.root_cause_component_id
                             ROWS UNBOUNDED PRECEDING) / sum(caused_min) OVER () AS cum_share,
       coalesce(own.own_min, 0.0) AS own_min,
       CASE WHEN coalesce(own.own_min, 0) <> 0 THEN caused_min / own.own_min END AS ratio
FROM g LEFT JOIN assets a ON a.component_id = g.root_cause_component_id
LEFT JOIN own ON own.component_id = g.root_cause_component_id
"""

# Defective units of valid count rows by the asset recorded as their source, with running share.
UPSTREAM_DEFECTS_SQL = """
WITH c AS (SELECT * FROM unit_counts WHERE good_units + defective_units + rework_units = total_units
           AND total_units > 0 AND ideal_cycle_time_min > 0 AND defect_source_component_id IS NOT NULL),
g AS (SELECT defect_source_component_id, CAST(sum(defective_units) AS BIGINT) AS defective_units FROM c
      GROUP BY defect_source_component_id)
SELECT g.defect_source_component_id, defective_units,
       sum(defective_units) OVER (ORDER BY defective_units DESC, a.component_name NULLS LAST, g.defect_source_component_id
                                  ROWS UNBOUNDED PRECEDING) / sum(defective_units) OVER () AS cum_share
FROM g LEFT JOIN assets a ON a.component_id = g.defect_source_component_id
"""

# Breakdown, setup and minor-stop minutes per asset with the largest named.
LOSS_MEASURES_SQL = f"""
WITH s AS ({_VALID_STOPPAGES}),
g AS (SELECT component_id,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category = 'unplanned_failure'), 0.0) AS breakdown_min,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category = 'changeover'), 0.0) AS setup_min,
             coalesce(sum(duration_min) FILTER (WHERE downtime_category IN ('idle', 'cascade_upstream')), 0.0) AS minor_min
      FROM s GROUP BY component_id),
m AS (SELECT *, greatest(breakdown_min, setup_min, minor_min) AS top FROM g)
SELECT component_id, breakdown_min, setup_min, minor_min,
       CASE WHEN top = 0 THEN NULL
            WHEN (breakdown_min = top)::INT + (setup_min = top)::INT + (minor_min = top)::INT > 1 THEN 'Tied'
            WHEN breakdown_min = top THEN 'breakdown' WHEN setup_min = top THEN 'setup' ELSE 'minor' END AS largest
FROM m
"""

# Weekly count and severity of unplanned failure stops with a control band.
FAILURE_INTENSITY_SQL = f"""
WITH s AS (SELECT s.*, p.shift_date FROM ({_VALID_STOPPAGES}) s JOIN prod_shifts p ON p.shift_id = s.shift_id
           WHERE s.downtime_category = 'unplanned_failure'),
g AS (SELECT CAST(year(shift_date) AS INTEGER) AS year, CAST(strftime(shift_date, '%W') AS INTEGER) AS week,
             count(*) AS stops, avg(duration_min) AS mean_min, max(duration_min) AS max_min FROM s GROUP BY 1, 2),
c AS (SELECT avg(mean_min) AS centre FROM g)
SELECT year, week, stops, mean_min, max_min, stops * mean_min AS intensity,
       avg(stops) OVER (ORDER BY year, week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS stops_mean_4,
       avg(stops * mean_min) OVER (ORDER BY year, week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS intensity_mean_4,
       CASE WHEN mean_min > 1.2 * centre THEN 'ABOVE' WHEN mean_min < 0.8 * centre THEN 'BELOW' ELSE 'WITHIN' END AS band
FROM g, c
"""

# Weekly downtime per asset with rolling mean, running total, change and rank in the week.
WEEKLY_BY_COMPONENT_SQL = f"""
WITH s AS (SELECT s.*, p.shift_date FROM ({_VALID_STOPPAGES}) s JOIN prod_shifts p ON p.shift_id = s.shift_id),
g AS (SELECT CAST(year(shift_date) AS INTEGER) AS year, CAST(strftime(shift_date, '%W') AS INTEGER) AS week,
             component_id, sum(duration_min) AS total_min FROM s GROUP BY 1, 2, 3)
SELECT year, week, component_id, total_min,
       CAST(row_number() OVER (PARTITION BY component_id ORDER BY year, week) AS INTEGER) AS week_seq,
       avg(total_min) OVER (PARTITION BY component_id ORDER BY year, week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS mean_4,
       sum(total_min) OVER (PARTITION BY component_id ORDER BY year, week ROWS UNBOUNDED PRECEDING) AS running_total,
       total_min - lag(total_min) OVER (PARTITION BY component_id ORDER BY year, week) AS change,
       CAST(rank() OVER (PARTITION BY year, week ORDER BY total_min DESC) AS INTEGER) AS week_rank
FROM g
"""

# Calendar days between the first and last shift date.
CALENDAR_DAYS_SQL = """
WITH r AS (SELECT min(shift_date) AS lo, max(shift_date) AS hi FROM prod_shifts),
d AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM r)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, strftime(date, '%B') AS month_name,
       strftime(date, '%Y-%m') AS year_month, CAST(strftime(date, '%W') AS INTEGER) AS week,
       CAST(isodow(date) AS INTEGER) AS iso_weekday
FROM d
"""

# Time to failure by cycle with running mean and ratio to the Weibull mean life.
MTBF_SEQUENCE_SQL = f"""
WITH f AS ({FAILURE_HISTORY_SQL})
SELECT f.component_id, cycle_number, ttf_hours,
       lag(ttf_hours) OVER (PARTITION BY f.component_id ORDER BY cycle_number) AS prev_ttf,
       ttf_hours - lag(ttf_hours) OVER (PARTITION BY f.component_id ORDER BY cycle_number) AS ttf_change,
       avg(ttf_hours) OVER (PARTITION BY f.component_id ORDER BY cycle_number ROWS UNBOUNDED PRECEDING) AS running_mtbf,
       a.weibull_eta_hours * gamma(1 + 1 / a.weibull_beta_mid) AS weibull_mtbf,
       avg(ttf_hours) OVER (PARTITION BY f.component_id ORDER BY cycle_number ROWS UNBOUNDED PRECEDING)
         / (a.weibull_eta_hours * gamma(1 + 1 / a.weibull_beta_mid)) AS ratio,
       CAST(rank() OVER (PARTITION BY cycle_number ORDER BY ttf_hours) AS INTEGER) AS cycle_rank
FROM f LEFT JOIN assets a ON a.component_id = f.component_id
"""

# Repair time by cycle with running MTTR and availability, over rows with a repair time.
MTTR_SEQUENCE_SQL = f"""
WITH f AS (SELECT * FROM ({FAILURE_HISTORY_SQL}) WHERE repair_hours IS NOT NULL),
r AS (SELECT *, avg(repair_hours) OVER w AS running_mttr, avg(ttf_hours) OVER w AS running_mtbf FROM f
      WINDOW w AS (PARTITION BY component_id ORDER BY cycle_number ROWS UNBOUNDED PRECEDING))
SELECT component_id, cycle_number, repair_hours,
       lag(repair_hours) OVER (PARTITION BY component_id ORDER BY cycle_number) AS prev_repair,
       repair_hours - lag(repair_hours) OVER (PARTITION BY component_id ORDER BY cycle_number) AS repair_change,
       running_mttr, running_mtbf / (running_mtbf + running_mttr) AS running_availability,
       CAST(rank() OVER (PARTITION BY cycle_number ORDER BY repair_hours DESC) AS INTEGER) AS cycle_rank
FROM r
"""

# MTTR, repair totals and inherent availability per asset.
REPAIR_SUMMARY_SQL = f"""
WITH f AS ({FAILURE_HISTORY_SQL})
SELECT component_id, count(repair_hours) AS repairs, sum(repair_hours) AS total_repair_h, avg(repair_hours) AS mttr_h,
       avg(ttf_hours) AS mtbf_h, avg(ttf_hours) / (avg(ttf_hours) + avg(repair_hours)) AS availability
FROM f GROUP BY component_id HAVING count(repair_hours) > 0
"""

# Mean time between failures from failure times, assets with at least two failures.
MTBF_FROM_HISTORY_SQL = f"""
WITH f AS ({FAILURE_HISTORY_SQL})
SELECT component_id, count(*) AS failures, (max(t_failure_abs) - min(t_failure_abs)) / (count(*) - 1) AS mtbf_h
FROM f GROUP BY component_id HAVING count(*) >= 2
"""

# Observed mean life less the modelled Weibull mean life per asset.
MTBF_MODEL_GAP_SQL = f"""
WITH f AS ({FAILURE_HISTORY_SQL}),
o AS (SELECT component_id, avg(ttf_hours) AS observed FROM f GROUP BY component_id)
SELECT a.component_id, o.observed, a.weibull_eta_hours * gamma(1 + 1 / a.weibull_beta_mid) AS modelled,
       o.observed - a.weibull_eta_hours * gamma(1 + 1 / a.weibull_beta_mid) AS gap,
       abs(o.observed - a.weibull_eta_hours * gamma(1 + 1 / a.weibull_beta_mid)) AS abs_gap
FROM assets a LEFT JOIN o ON o.component_id = a.component_id
"""

# Arrhenius acceleration factor and derated life per asset.
DERATE_LIFE_SQL = """
SELECT component_id, af, weibull_eta_hours / af AS eta_effective_h FROM (
  SELECT component_id, weibull_eta_hours,
         CASE WHEN activation_energy_ev IS NOT NULL AND rated_temp_c IS NOT NULL AND operating_temp_c IS NOT NULL
              THEN exp((activation_energy_ev / 8.617e-5) * (1 / (rated_temp_c + 273.15) - 1 / (operating_temp_c + 273.15)))
              ELSE 1.0 END AS af
  FROM assets)
"""

# Count, mean, min and max of reading values per channel type.
SENSOR_TYPE_SUMMARY_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL})
SELECT c.sensor_type, count(*) AS readings, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM r JOIN channels c USING (sensor_id) GROUP BY c.sensor_type
"""

# Share of each asset's readings strictly above the alarm, over channels with one.
BREACH_RATE_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
g AS (SELECT c.component_id, count(*) AS readings, count(*) FILTER (WHERE r.value > c.iso_alarm_threshold) AS breaches
      FROM r JOIN channels c USING (sensor_id) WHERE c.iso_alarm_threshold IS NOT NULL GROUP BY c.component_id)
SELECT a.component_id, coalesce(g.readings, 0) AS readings, coalesce(g.breaches, 0) AS breaches,
       coalesce(g.breaches / g.readings, 0.0) AS breach_rate
FROM (SELECT DISTINCT component_id FROM channels) a LEFT JOIN g USING (component_id)
"""

# Share of reporting days with an anomaly per asset, banded.
VIOLATION_RATE_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
d AS (SELECT component_id, CAST(ts AS DATE) AS day, max(is_anomaly) AS any_anomaly FROM r GROUP BY 1, 2),
g AS (SELECT component_id, count(*) AS days, count(*) FILTER (WHERE any_anomaly = 1) AS anomaly_days FROM d GROUP BY 1)
SELECT component_id, days, anomaly_days, anomaly_days / days AS rate,
       CASE WHEN anomaly_days = 0 THEN 'none' WHEN anomaly_days / days <= 0.10 THEN 'low'
            WHEN anomaly_days / days <= 0.30 THEN 'medium' WHEN anomaly_days / days <= 0.60 THEN 'high' ELSE 'severe' END AS band
FROM g
"""

# Health, reliability and event measures per asset and month of the reading.
HEALTH_MEASURES_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL})
SELECT component_id, strftime(ts, '%Y-%m') AS month, avg(health_score) AS mean_health, min(health_score) AS min_health,
       stddev_pop(health_score) AS sd_health, avg(r_derated) AS mean_r, avg(arrhenius_factor) AS mean_af,
       count(*) FILTER (WHERE is_failure_event = 1) AS failure_events, avg(cascade_flag) AS cascade_rate,
       max(CASE WHEN is_failure_event = 1 THEN 1 ELSE 0 END) AS has_failure,
       max(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END) AS has_anomaly
FROM r GROUP BY 1, 2
"""

# Readings strictly above alarm and danger limits per asset with a status.
BREACH_MEASURES_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
g AS (SELECT r.component_id, count(*) FILTER (WHERE r.value > c.iso_alarm_threshold) AS alarm_breaches,
             count(*) FILTER (WHERE r.value > c.iso_danger_threshold) AS danger_breaches
      FROM r JOIN channels c USING (sensor_id) GROUP BY r.component_id)
SELECT component_id, alarm_breaches, danger_breaches,
       CASE WHEN danger_breaches > 0 THEN 'Critical' WHEN alarm_breaches > 5 THEN 'Warning'
            WHEN alarm_breaches > 0 THEN 'Caution' ELSE 'Normal' END AS status
FROM g
"""

# Affected shifts: failure, else cascade, with run time floored at 0.
AFFECTED_SHIFTS_SQL = f"""
WITH f AS ({_SHIFT_FACTORS})
SELECT shift_id, CASE WHEN failure_min > 0 THEN 'failure' WHEN cascade_min > 0 THEN 'cascade' ELSE 'none' END AS impact,
       greatest(0.0, planned_duration_min - failure_min - cascade_min) AS run_min
FROM f
"""

# Planned maintenance every 30 days at the start of the DAY shift, 120 minutes capped at the shift end.
MAINTENANCE_WINDOWS_SQL = """
WITH f AS (SELECT min(shift_date) AS first FROM prod_shifts),
s AS (SELECT p.* FROM prod_shifts p, f WHERE p.shift_label = 'DAY' AND date_diff('day', f.first, p.shift_date) > 0
      AND date_diff('day', f.first, p.shift_date) % 30 = 0)
SELECT shift_id, component_id, planned_start_ts AS start_ts,
       least(planned_end_ts, planned_start_ts + INTERVAL 120 MINUTE) AS end_ts,
       date_diff('microsecond', planned_start_ts, least(planned_end_ts, planned_start_ts + INTERVAL 120 MINUTE)) / 6e7 AS duration_min
FROM s
"""

# Performance per shift: unit counts, else the rpm ratio of the shift's readings, else unavailable.
SHIFT_PERFORMANCE_SQL = f"""
WITH f AS ({_SHIFT_FACTORS}),
r AS (SELECT * FROM ({CLEAN_READINGS_SQL}) JOIN channels USING (sensor_id) WHERE channels.sensor_type = 'rpm'),
rp AS (SELECT f.shift_id, avg(r.value) AS v, avg(r.rpm_rated) AS rated, count(r.value) AS k
       FROM f JOIN r ON r.component_id = f.component_id
                    AND r.ts >= f.planned_start_ts AND r.ts <= f.planned_end_ts
       WHERE NOT (f.run_min > 0 AND f.has_count) GROUP BY f.shift_id)
SELECT f.shift_id, f.component_id, f.run_min,
       CASE WHEN f.run_min > 0 AND f.has_count THEN least(1.0, f.ict * f.total_units / f.run_min)
            WHEN coalesce(rp.k, 0) > 0 THEN least(1.0, CASE WHEN rp.rated <> 0 THEN rp.v / rp.rated END) END AS performance,
       CASE WHEN f.run_min > 0 AND f.has_count THEN 'unit_count' WHEN coalesce(rp.k, 0) > 0 THEN 'rpm_proxy'
            ELSE 'unavailable' END AS method
FROM f LEFT JOIN rp ON rp.shift_id = f.shift_id
"""

# Shift OEE with loss points and tier.
SHIFT_OEE_SQL = f"""
WITH f AS ({_SHIFT_FACTORS}), p AS ({SHIFT_PERFORMANCE_SQL}),
o AS (SELECT f.shift_id, f.component_id, f.shift_date, f.shift_label,
             CASE WHEN f.planned_duration_min <> 0 THEN f.run_min / f.planned_duration_min END AS a,
             p.performance AS pf, CASE WHEN f.has_count THEN f.good_units / f.total_units END AS q
      FROM f JOIN p ON p.shift_id = f.shift_id)
SELECT shift_id, component_id, shift_date, shift_label, a AS availability, pf AS performance, q AS quality,
       a * pf * q AS oee,
       CASE WHEN a * pf * q IS NULL THEN 'NO_DATA' WHEN a * pf * q >= 0.85 THEN 'WORLD_CLASS'
            WHEN a * pf * q >= 0.75 THEN 'ACCEPTABLE' WHEN a * pf * q >= 0.65 THEN 'ALERT' ELSE 'CRITICAL' END AS tier,
       100 * (1 - a) AS availability_loss, 100 * a * (1 - pf) AS performance_loss, 100 * a * pf * (1 - q) AS quality_loss
FROM o
"""

# Daily series-system OEE per line with bottleneck assets.
SYSTEM_OEE_DAILY_SQL = f"""
WITH o AS ({SHIFT_OEE_SQL}),
j AS (SELECT o.*, a.line_id, a.position_in_chain FROM o JOIN assets a USING (component_id)),
g AS (SELECT line_id, shift_date, min(availability) AS system_a, min(performance) AS system_p,
             product(quality) AS system_q,
             count(DISTINCT component_id) FILTER (WHERE availability IS NOT NULL OR performance IS NOT NULL
                                                 OR quality IS NOT NULL) AS components,
             arg_min(component_id, (availability, position_in_chain, component_id)) FILTER (WHERE availability IS NOT NULL) AS a_bottleneck,
             arg_min(component_id, (performance, position_in_chain, component_id)) FILTER (WHERE performance IS NOT NULL) AS p_bottleneck
      FROM j GROUP BY line_id, shift_date)
SELECT line_id, shift_date, system_a, system_p, system_q, system_a * system_p * system_q AS system_oee, components,
       CASE WHEN system_a * system_p * system_q IS NULL THEN 'NO_DATA' WHEN system_a * system_p * system_q >= 0.85 THEN 'WORLD_CLASS'
            WHEN system_a * system_p * system_q >= 0.75 THEN 'ACCEPTABLE' WHEN system_a * system_p * system_q >= 0.65 THEN 'ALERT'
            ELSE 'CRITICAL' END AS tier, a_bottleneck, p_bottleneck
FROM g
"""

# Shift OEE with planned maintenance taken out of planned time first.
OEE_NET_OF_MAINTENANCE_SQL = f"""
WITH f AS ({_SHIFT_FACTORS}),
k AS (SELECT shift_id, shift_label, planned_duration_min - planned_min AS avail,
             planned_duration_min - planned_min - downtime_min AS run, has_count, ict, total_units, good_units FROM f)
SELECT shift_id, shift_label,
       CASE WHEN avail > 0 THEN least(1.0, greatest(0.0, run / avail)) END AS availability,
       CASE WHEN has_count AND run > 0 THEN least(1.0, greatest(0.0, ict * total_units / run)) END AS performance,
       CASE WHEN has_count AND total_units > 0 THEN least(1.0, greatest(0.0, good_units / total_units)) END AS quality,
       CASE WHEN avail > 0 THEN least(1.0, greatest(0.0, run / avail)) END
       * CASE WHEN has_count AND run > 0 THEN least(1.0, greatest(0.0, ict * total_units / run)) END
       * CASE WHEN has_count AND total_units > 0 THEN least(1.0, greatest(0.0, good_units / total_units)) END AS oee
FROM k
"""

# Unweighted fleet means of shift OEE factors with unit totals.
OEE_SUMMARY_SQL = f"""
WITH f AS ({_SHIFT_FACTORS}),
k AS (SELECT run_min / planned_duration_min AS a,
             coalesce(ict, 0) * coalesce(total_units, 0) / greatest(run_min, 1.0) AS p,
             coalesce(good_units, 0) / greatest(coalesce(total_units, 0), 1) AS q,
             coalesce(total_units, 0) AS t, coalesce(good_units, 0) AS g, planned_duration_min,
             coalesce(ict, 0) * coalesce(total_units, 0) AS ideal FROM f)
SELECT avg(a) AS mean_availability, avg(p) AS mean_performance, avg(q) AS mean_quality, avg(a * p * q) AS mean_oee,
       CAST(sum(t) AS BIGINT) AS total_units, CAST(sum(g) AS BIGINT) AS good_units,
       avg(planned_duration_min) AS mean_planned_min, avg(ideal) AS mean_ideal_min,
       avg(q) FILTER (WHERE t > 0) AS mean_quality_producing
FROM k
"""

_CLAMPED_FACTORS = """
  SELECT p.shift_id, p.component_id, p.shift_date, p.planned_start_ts,
         CASE WHEN p.planned_duration_min = 0 THEN 0.0
              ELSE least(1.0, greatest(0.0, (p.planned_duration_min - coalesce(d.m, 0)) / p.planned_duration_min)) END AS a,
         CASE WHEN c.shift_id IS NULL THEN NULL WHEN p.planned_duration_min - coalesce(d.m, 0) <= 0 THEN 0.0
              ELSE least(1.0, greatest(0.0, c.ideal_cycle_time_min * c.total_units / (p.planned_duration_min - coalesce(d.m, 0)))) END AS p,
         CASE WHEN c.shift_id IS NULL THEN NULL WHEN c.total_units = 0 THEN 0.0
              ELSE least(1.0, greatest(0.0, c.good_units / c.total_units)) END AS q
  FROM prod_shifts p
  LEFT JOIN (SELECT shift_id, sum(duration_min) AS m FROM stoppages GROUP BY shift_id) d ON d.shift_id = p.shift_id
  LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shift_id ORDER BY count_id DESC) AS rn
                            FROM unit_counts) WHERE rn = 1) c ON c.shift_id = p.shift_id
"""

# Seven-shift trailing mean of clamped shift OEE per asset.
ROLLING_OEE_SQL = f"""
WITH k AS ({_CLAMPED_FACTORS}),
r AS (SELECT shift_id, component_id, planned_start_ts,
             CAST(round(CAST(a * p * q AS DECIMAL(38, 12)), 4) AS DOUBLE) AS oee FROM k)
SELECT shift_id, component_id, oee,
       avg(oee) OVER (PARTITION BY component_id ORDER BY planned_start_ts, shift_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_oee
FROM r
"""

# Clamped shift OEE rolled up to line and date as a series system.
SERIES_OEE_ROLLUP_SQL = f"""
WITH k AS ({_CLAMPED_FACTORS}),
r AS (SELECT k.shift_id, k.component_id, k.shift_date,
             CAST(round(CAST(a AS DECIMAL(38, 12)), 4) AS DOUBLE) AS availability,
             CAST(round(CAST(p AS DECIMAL(38, 12)), 4) AS DOUBLE) AS performance,
             CAST(round(CAST(q AS DECIMAL(38, 12)), 4) AS DOUBLE) AS quality, s.line_id, s.position_in_chain
      FROM k JOIN assets s USING (component_id)),
g AS (SELECT line_id, shift_date, min(availability) AS a, min(performance) AS p, product(quality) AS q,
             arg_min(component_id, (availability, position_in_chain, component_id)) FILTER (WHERE availability IS NOT NULL) AS a_bottleneck,
             arg_min(component_id, (performance, position_in_chain, component_id)) FILTER (WHERE performance IS NOT NULL) AS p_bottleneck
      FROM r GROUP BY line_id, shift_date)
SELECT line_id, shift_date, a, p, q, a * p * q AS oee, a_bottleneck, p_bottleneck FROM g
"""

# OEE as ratios of sums per asset and month of the shift date.
POOLED_OEE_SQL = f"""
WITH s AS (SELECT shift_id, component_id, strftime(shift_date, '%Y-%m') AS month, planned_duration_min FROM prod_shifts),
pl AS (SELECT component_id, month, sum(planned_duration_min) AS planned FROM s GROUP BY 1, 2),
dn AS (SELECT s.component_id, s.month, sum(v.duration_min) AS down FROM ({_VALID_STOPPAGES}) v
       JOIN s ON s.shift_id = v.shift_id WHERE v.downtime_category <> 'planned_maintenance' GROUP BY 1, 2),
ct AS (SELECT s.component_id, s.month, sum(c.ideal_cycle_time_min * c.total_units) AS ideal, sum(c.good_units) AS good,
              sum(c.total_units) AS total FROM ({_CHOSEN_COUNTS}) c JOIN s ON s.shift_id = c.shift_id GROUP BY 1, 2),
j AS (SELECT pl.component_id, pl.month, pl.planned, greatest(0.0, pl.planned - coalesce(dn.down, 0.0)) AS run,
             ct.ideal, ct.good, ct.total
      FROM pl LEFT JOIN dn USING (component_id, month) LEFT JOIN ct USING (component_id, month)),
f AS (SELECT component_id, month, CASE WHEN planned <> 0 THEN run / planned END AS availability,
             least(1.0, CASE WHEN run <> 0 THEN ideal / run END) AS performance,
             CASE WHEN total <> 0 THEN good / total END AS quality FROM j)
SELECT component_id, month, availability, performance, quality, availability * performance * quality AS oee,
       CASE WHEN availability * performance * quality IS NULL THEN 'NO_DATA'
            WHEN availability * performance * quality >= 0.85 THEN 'WORLD_CLASS'
            WHEN availability * performance * quality >= 0.75 THEN 'ACCEPTABLE'
            WHEN availability * performance * quality >= 0.65 THEN 'ALERT' ELSE 'CRITICAL' END AS tier,
       100 * (1 - availability) AS availability_loss, 100 * (1 - performance) AS performance_loss,
       100 * (1 - quality) AS quality_loss
FROM f
"""

# Line OEE per month from pooled asset factors; any missing quality makes the product missing.
POOLED_SYSTEM_OEE_SQL = f"""
WITH p AS ({POOLED_OEE_SQL}),
g AS (SELECT a.line_id, p.month, min(availability) AS system_a, min(performance) AS system_p,
             CASE WHEN bool_or(quality IS NULL) THEN NULL ELSE product(quality) END AS system_q
      FROM p JOIN assets a USING (component_id) GROUP BY 1, 2)
SELECT line_id, month, system_a, system_p, system_q, system_a * system_p * system_q AS system_oee FROM g
"""

# Box-plot figures of net-of-maintenance shift OEE factors per shift label.
SHIFT_SEASONALITY_SQL = f"""
WITH n AS ({OEE_NET_OF_MAINTENANCE_SQL}),
l AS (UNPIVOT n ON availability, performance, quality, oee INTO NAME metric VALUE value),
q AS (SELECT shift_label, metric, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT q.shift_label, q.metric, q.n, q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN l USING (shift_label, metric) WHERE value IS NOT NULL
GROUP BY q.shift_label, q.metric, q.n, q1, median, q3
"""

# Week by category grid of valid stoppage minutes, zero-filled, with share and running total.
WEEKLY_BY_CATEGORY_SQL = f"""
WITH s AS (SELECT s.*, p.shift_date FROM ({_VALID_STOPPAGES}) s JOIN prod_shifts p ON p.shift_id = s.shift_id),
g AS (SELECT CAST(year(shift_date) AS INTEGER) AS year, CAST(strftime(shift_date, '%W') AS INTEGER) AS week,
             downtime_category, sum(duration_min) AS minutes FROM s GROUP BY 1, 2, 3),
grid AS (SELECT w.year, w.week, c.downtime_category FROM (SELECT DISTINCT year, week FROM g) w,
         (SELECT DISTINCT downtime_category FROM g) c),
f AS (SELECT grid.*, coalesce(g.minutes, 0.0) AS minutes FROM grid LEFT JOIN g USING (year, week, downtime_category))
SELECT year, week, downtime_category, minutes,
       CASE WHEN sum(minutes) OVER (PARTITION BY year, week) <> 0 THEN minutes / sum(minutes) OVER (PARTITION BY year, week) END AS week_share,
       sum(minutes) OVER (PARTITION BY downtime_category ORDER BY year, week ROWS UNBOUNDED PRECEDING) AS running_total
FROM f
"""

# Monthly downtime change per asset with trend label.
MONTH_OVER_MONTH_SQL = f"""
WITH m AS ({MONTHLY_DOWNTIME_SQL}),
k AS (SELECT *, lag(total_min) OVER (PARTITION BY component_id ORDER BY month) AS prev_min FROM m)
SELECT month, component_id, total_min, prev_min, change,
       CASE WHEN prev_min <> 0 THEN (total_min - prev_min) / prev_min END AS pct_change,
       CASE WHEN prev_min IS NULL THEN 'BASELINE_MONTH'
            WHEN (total_min - prev_min) / prev_min > 0.10 THEN 'WORSENING'
            WHEN (total_min - prev_min) / prev_min < -0.10 THEN 'IMPROVING' ELSE 'STABLE' END AS trend,
       month_rank
FROM k
"""

# Per asset observed hours, failure rate and risk class.
FAILURE_RATE_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
span AS (SELECT component_id, date_diff('microsecond', min(ts), max(ts)) / 3.6e9 AS observed_h FROM r GROUP BY 1),
f AS (SELECT component_id, count(*) AS failures, avg(ttf_hours) AS mean_ttf, min(ttf_hours) AS min_ttf,
             max(ttf_hours) AS max_ttf, avg(eta_effective_h) AS eta_eff FROM ({FAILURE_HISTORY_SQL}) GROUP BY 1),
j AS (SELECT a.component_id, a.weibull_eta_hours, span.observed_h, coalesce(f.failures, 0) AS failures, f.mean_ttf,
             f.min_ttf, f.max_ttf, f.eta_eff
      FROM assets a LEFT JOIN span USING (component_id) LEFT JOIN f USING (component_id)),
k AS (SELECT *, CASE WHEN observed_h <> 0 THEN failures / observed_h END AS per_h FROM j)
SELECT component_id, observed_h, failures, per_h AS failures_per_h, 1000 * per_h AS per_1000h,
       CASE WHEN failures <> 0 THEN observed_h / failures END AS hours_per_failure, mean_ttf, min_ttf, max_ttf,
       CASE WHEN eta_eff <> 0 THEN weibull_eta_hours / eta_eff END AS af,
       CASE WHEN failures = 0 THEN 'NO_FAILURES' WHEN 1000 * per_h >= 1 THEN 'HIGH_RISK' WHEN 1000 * per_h >= 0.5 THEN 'ELEVATED'
            WHEN 1000 * per_h >= 0.2 THEN 'MODERATE' ELSE 'LOW' END AS risk
FROM k
"""

# Assets ranked by mean life and spread into a maintenance priority.
MTBF_RANKING_SQL = f"""
WITH f AS ({FAILURE_HISTORY_SQL}),
g AS (SELECT component_id, count(*) AS failures, avg(ttf_hours) AS mean_ttf, min(ttf_hours) AS min_ttf,
             max(ttf_hours) AS max_ttf, stddev_pop(ttf_hours) / avg(ttf_hours) AS cov, 1000 / avg(ttf_hours) AS failures_per_1000h
      FROM f GROUP BY 1),
r AS (SELECT *, round(CAST(mean_ttf AS DECIMAL(38, 12)), 2) AS m, round(CAST(failures_per_1000h AS DECIMAL(38, 12)), 2) AS fr,
             round(CAST(cov AS DECIMAL(38, 12)), 2) AS c FROM g)
SELECT component_id, failures, mean_ttf, min_ttf, max_ttf, cov, failures_per_1000h,
       CAST(rank() OVER (ORDER BY m DESC) AS INTEGER) AS reliability_rank,
       CAST(rank() OVER (ORDER BY fr DESC) AS INTEGER) AS risk_rank,
       CAST(rank() OVER (ORDER BY c ASC) AS INTEGER) AS predictability_rank,
       CAST(rank() OVER (ORDER BY m ASC) + rank() OVER (ORDER BY c DESC) AS INTEGER) AS priority
FROM r
"""

# Weibull reliability, hazard and mean life of each asset at 2,920 hours.
RELIABILITY_SNAPSHOT_SQL = """
SELECT component_id, 2920.0 AS age_h, exp(-pow(2920.0 / weibull_eta_hours, weibull_beta_mid)) AS reliability,
       1 - exp(-pow(2920.0 / weibull_eta_hours, weibull_beta_mid)) AS unreliability,
       (weibull_beta_mid / weibull_eta_hours) * pow(2920.0 / weibull_eta_hours, weibull_beta_mid - 1) AS hazard,
       weibull_eta_hours * gamma(1 + 1 / weibull_beta_mid) AS mtbf
FROM assets WHERE weibull_beta_mid > 0 AND weibull_eta_hours > 0
"""

# Series reliability of each line at 2,920 hours and its weakest asset.
SERIES_RELIABILITY_SQL = f"""
WITH s AS ({RELIABILITY_SNAPSHOT_SQL}), j AS (SELECT s.*, a.line_id, a.position_in_chain FROM s JOIN assets a USING (component_id))
SELECT line_id, product(reliability) AS system_reliability,
       arg_min(component_id, (reliability, position_in_chain, component_id)) AS weakest, count(*) AS components
FROM j GROUP BY line_id
"""

# Absolute start and end of each failure outage; missing repairs take the strategy default.
FAILURE_TIMELINE_SQL = f"""
WITH f AS (SELECT *, coalesce(repair_hours, CASE strategy WHEN 'PM' THEN 8.0 WHEN 'CBM' THEN 12.0 WHEN 'PM_CBM' THEN 10.0 END) AS rep
           FROM ({FAILURE_HISTORY_SQL})),
h AS (SELECT *, coalesce(sum(ttf_hours + rep) OVER (PARTITION BY component_id ORDER BY cycle_number
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + ttf_hours AS start_h FROM f)
SELECT h.component_id, cycle_number,
       TIMESTAMP '2025-11-01 00:00:00' + to_microseconds(CAST(round(start_h * 3.6e9) AS BIGINT)) AS failure_ts,
       TIMESTAMP '2025-11-01 00:00:00' + to_microseconds(CAST(round((start_h + rep) * 3.6e9) AS BIGINT)) AS restored_ts,
       rep AS repair_hours, a.failure_mode
FROM h LEFT JOIN assets a USING (component_id)
"""

# Failure outages clipped to the same asset's planned shifts.
SPLIT_BY_SHIFT_SQL = f"""
WITH t AS ({FAILURE_TIMELINE_SQL}),
j AS (SELECT t.component_id, t.cycle_number, p.shift_id, greatest(t.failure_ts, p.planned_start_ts) AS start_ts,
             least(t.restored_ts, p.planned_end_ts) AS end_ts
      FROM t JOIN prod_shifts p ON p.component_id = t.component_id
       AND p.planned_start_ts < t.restored_ts AND t.failure_ts < p.planned_end_ts)
SELECT component_id, cycle_number, shift_id, start_ts, end_ts,
       CAST(round(CAST(date_diff('microsecond', start_ts, end_ts) / 6e7 AS DECIMAL(38, 12)), 2) AS DOUBLE) AS minutes
FROM j WHERE round(CAST(date_diff('microsecond', start_ts, end_ts) / 6e7 AS DECIMAL(38, 12)), 2) >= 1
"""

# Median-rank probability plot points per asset type.
WEIBULL_POINTS_SQL = f"""
WITH f AS (SELECT f.component_id, f.cycle_number, f.ttf_hours, a.component_name FROM ({FAILURE_HISTORY_SQL}) f
           JOIN assets a USING (component_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY component_name ORDER BY ttf_hours, component_id, cycle_number) AS i,
             count(*) OVER (PARTITION BY component_name) AS n FROM f)
SELECT component_name, component_id, cycle_number, CAST(i AS INTEGER) AS i, n, (i - 0.3) / (n + 0.4) AS f,
       ln(ttf_hours) AS x, ln(-ln(1 - (i - 0.3) / (n + 0.4))) AS y
FROM r WHERE n >= 2
"""

# Least-squares Weibull shape and scale per asset type with fit grade.
WEIBULL_FIT_SQL = f"""
WITH p AS ({WEIBULL_POINTS_SQL}),
g AS (SELECT component_name, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_r2(y, x) AS r2
      FROM p GROUP BY 1)
SELECT component_name, n, CASE WHEN n >= 3 THEN b END AS beta, CASE WHEN n >= 3 THEN exp(-a / b) END AS eta,
       CASE WHEN n >= 3 THEN r2 END AS r2,
       CASE WHEN n < 3 THEN 'INSUFFICIENT_DATA' WHEN r2 >= 0.95 THEN 'PASS' WHEN r2 >= 0.90 THEN 'WARN' ELSE 'FAIL' END AS grade
FROM g
"""

# Mean health per asset and month less that of the previous calendar month.
HEALTH_MONTH_DELTA_SQL = f"""
WITH h AS ({HEALTH_MEASURES_SQL})
SELECT h.component_id, h.month, h.mean_health, h.mean_health - p.mean_health AS delta
FROM h LEFT JOIN h p ON p.component_id = h.component_id
 AND p.month = strftime(CAST(h.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

# Green, amber or red zone of mean health per asset and month.
HEALTH_ZONES_SQL = f"""
WITH h AS ({HEALTH_MEASURES_SQL})
SELECT component_id, month, mean_health,
       CASE WHEN mean_health >= 90 THEN 'green' WHEN mean_health >= 75 THEN 'amber' WHEN mean_health IS NOT NULL THEN 'red' END AS zone
FROM h
"""

# Count and share of zoned readings per severity zone.
ZONE_DISTRIBUTION_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL})
SELECT iso_zone, count(*) AS readings, count(*) / sum(count(*)) OVER () AS share FROM r WHERE iso_zone IS NOT NULL GROUP BY 1
"""

# Anomalies overall, per asset and per channel type.
ANOMALY_BREAKDOWN_SQL = f"""
WITH r AS (SELECT r.*, c.sensor_type FROM ({CLEAN_READINGS_SQL}) r JOIN channels c USING (sensor_id) WHERE is_anomaly = 1),
g AS (SELECT 'all' AS level, CAST(NULL AS VARCHAR) AS group_value, count(*) AS anomalies, count(DISTINCT sensor_id) AS sensors,
             min(ts) AS first_ts, max(ts) AS last_ts FROM r
      UNION ALL SELECT 'component', CAST(component_id AS VARCHAR), count(*), count(DISTINCT sensor_id), min(ts), max(ts) FROM r GROUP BY 2
      UNION ALL SELECT 'sensor_type', sensor_type, count(*), count(DISTINCT sensor_id), min(ts), max(ts) FROM r GROUP BY 2)
SELECT level, group_value, anomalies, sensors, anomalies / (SELECT count(*) FROM r) AS share, first_ts, last_ts FROM g
"""

# The five newest readings with asset and channel names.
LATEST_READINGS_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL})
SELECT r.sensor_id, r.ts, a.component_name, c.sensor_type, r.value
FROM r JOIN channels c USING (sensor_id) LEFT JOIN assets a ON a.component_id = r.component_id
ORDER BY r.ts DESC, r.sensor_id ASC LIMIT 5
"""

# Soft limits of valid stoppage duration per category and each stoppage's cost class.
PERCENTILE_LIMITS_SQL = f"""
WITH s AS ({_VALID_STOPPAGES}),
q AS (SELECT downtime_category, quantile_cont(duration_min, 0.25) AS p25, quantile_cont(duration_min, 0.5) AS p50,
             quantile_cont(duration_min, 0.75) AS p75, quantile_cont(duration_min, 0.95) AS p95 FROM s GROUP BY 1)
SELECT s.downtime_id, s.downtime_category, s.duration_min, p25, p50, p75, p95,
       CASE WHEN s.duration_min > p95 THEN 'FULL_SHIFT_LOSS' WHEN s.duration_min > p75 THEN 'HIGH_COST' ELSE 'NORMAL' END AS cost_class
FROM s JOIN q USING (downtime_category)
"""

# Failure records whose copied parameters differ from the register or lack an effective life.
PARAMETER_DRIFT_SQL = """
WITH j AS (SELECT t.component_id, t.cycle_number, t.eta_nominal_h, a.weibull_eta_hours,
                  t.eta_nominal_h IS DISTINCT FROM a.weibull_eta_hours AS e,
                  t.beta_mid IS DISTINCT FROM a.weibull_beta_mid AS b, t.eta_eff IS NULL AS ne
           FROM ttf_records t JOIN assets a USING (component_id)),
g AS (SELECT component_id, cycle_number, bool_or(e) AS e, bool_or(b) AS b, bool_or(ne) AS ne,
             any_value(eta_nominal_h) AS eta_nominal_h, any_value(weibull_eta_hours) AS weibull_eta_hours
      FROM j WHERE e OR b OR ne GROUP BY 1, 2)
SELECT component_id, cycle_number,
       concat_ws(',', CASE WHEN e THEN 'eta' END, CASE WHEN b THEN 'beta' END, CASE WHEN ne THEN 'no_effective_eta' END) AS issue,
       eta_nominal_h, weibull_eta_hours
FROM g
"""

# Row count of each table against a minimum of one.
VOLUME_GATE_SQL = """
SELECT table_name, rows, CAST(1 AS BIGINT) AS minimum, rows >= 1 AS passed FROM (
  SELECT 'assets' AS table_name, count(*) AS rows FROM assets UNION ALL SELECT 'channels', count(*) FROM channels
  UNION ALL SELECT 'telemetry', count(*) FROM telemetry UNION ALL SELECT 'ttf_records', count(*) FROM ttf_records
  UNION ALL SELECT 'prod_shifts', count(*) FROM prod_shifts UNION ALL SELECT 'stoppages', count(*) FROM stoppages
  UNION ALL SELECT 'unit_counts', count(*) FROM unit_counts)
"""

_DESCRIBE_COLUMNS = """
  count(x) AS n, count(*) - count(x) AS missing, avg(x) AS mean, quantile_cont(x, 0.5) AS median, var_samp(x) AS variance,
  stddev_samp(x) AS sd,
  CASE WHEN count(x) < 3 THEN NULL WHEN var_pop(x) * count(x) < 1e-14 THEN 0.0 ELSE skewness(x) END AS skewness,
  CASE WHEN count(x) < 4 THEN NULL WHEN var_pop(x) * count(x) < 1e-14 THEN 0.0 ELSE kurtosis(x) END AS kurtosis,
  min(x) AS min, max(x) AS max, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25,
  quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95
"""

# Descriptive statistics of valid unit counts, cycle time and yield overall, by asset and by shift label.
DESCRIBE_PRODUCTION_SQL = f"""
WITH c AS (SELECT u.*, CAST(u.good_units AS DOUBLE) / u.total_units AS yield, p.shift_label
           FROM unit_counts u LEFT JOIN prod_shifts p USING (shift_id)
           WHERE good_units + defective_units + rework_units = total_units AND total_units > 0 AND ideal_cycle_time_min > 0),
v AS (UNPIVOT (SELECT count_id, component_id, shift_label, CAST(total_units AS DOUBLE) AS total_units,
                      CAST(good_units AS DOUBLE) AS good_units, CAST(defective_units AS DOUBLE) AS defective_units,
                      CAST(rework_units AS DOUBLE) AS rework_units, ideal_cycle_time_min, yield FROM c)
      ON total_units, good_units, defective_units, rework_units, ideal_cycle_time_min, yield INTO NAME variable VALUE x),
l AS (SELECT variable, 'all' AS stratum, CAST(NULL AS VARCHAR) AS group_value, x FROM v
      UNION ALL SELECT variable, 'component', CAST(component_id AS VARCHAR), x FROM v
      UNION ALL SELECT variable, 'shift_label', shift_label, x FROM v),
d AS (SELECT variable, stratum, group_value, {_DESCRIBE_COLUMNS} FROM l GROUP BY 1, 2, 3)
SELECT variable, stratum, group_value, n, mean, median, sd, skewness, kurtosis, p25, p75 FROM d
"""

# Descriptive statistics of reading variables overall, by channel type and by asset.
DESCRIBE_READINGS_SQL = f"""
WITH r AS (SELECT r.*, c.sensor_type FROM ({CLEAN_READINGS_SQL}) r JOIN channels c USING (sensor_id)),
v AS (SELECT component_id, sensor_type, 'value' AS variable, value AS x FROM r
      UNION ALL SELECT component_id, sensor_type, 'r_derated', r_derated FROM r
      UNION ALL SELECT component_id, sensor_type, 'arrhenius_factor', arrhenius_factor FROM r
      UNION ALL SELECT component_id, sensor_type, 'health_score', health_score FROM r),
l AS (SELECT variable, 'all' AS stratum, CAST(NULL AS VARCHAR) AS group_value, x FROM v
      UNION ALL SELECT variable, 'sensor_type', sensor_type, x FROM v
      UNION ALL SELECT variable, 'component', CAST(component_id AS VARCHAR), x FROM v),
d AS (SELECT variable, stratum, group_value, {_DESCRIBE_COLUMNS} FROM l GROUP BY 1, 2, 3)
SELECT variable, stratum, group_value, n, missing, mean, median, variance, sd, skewness, kurtosis, min, max, p05, p25, p75,
       p95, p75 - p25 AS iqr, CASE WHEN mean <> 0 THEN 100 * sd / mean END AS cv_pct,
       CASE WHEN abs(skewness) < 0.5 THEN 'symmetric' WHEN abs(skewness) < 1 THEN 'moderate'
            WHEN skewness IS NOT NULL THEN 'skewed' END AS shape
FROM d
"""

_DISTINCT_LINKS = """
  SELECT s.line_id, l.src, l.dst, avg(l.correlation_r) AS r
  FROM asset_links l JOIN assets s ON s.component_id = l.src JOIN assets d ON d.component_id = l.dst
  WHERE l.src <> l.dst AND s.line_id = d.line_id GROUP BY 1, 2, 3
"""

# In and out degree per asset with mean adjacent link correlation.
DEGREE_CENTRALITY_SQL = f"""
WITH e AS ({_DISTINCT_LINKS}),
ends AS (SELECT dst AS component_id, 1 AS i, 0 AS o, r FROM e UNION ALL SELECT src, 0, 1, r FROM e),
g AS (SELECT component_id, sum(i) AS in_degree, sum(o) AS out_degree, avg(r) AS mean_weight FROM ends GROUP BY 1),
n AS (SELECT line_id, count(*) AS nodes FROM assets GROUP BY 1)
SELECT a.component_id, CAST(coalesce(in_degree, 0) AS INTEGER) AS in_degree, CAST(coalesce(out_degree, 0) AS INTEGER) AS out_degree,
       CASE WHEN nodes > 1 THEN coalesce(in_degree, 0) / (nodes - 1) END AS in_centrality,
       CASE WHEN nodes > 1 THEN coalesce(out_degree, 0) / (nodes - 1) END AS out_centrality,
       coalesce(mean_weight, 0.0) AS mean_weight
FROM assets a JOIN n USING (line_id) LEFT JOIN g USING (component_id)
"""

# Descendants and ancestors of each asset with reach, exposure and centrality (recursive closure).
REACHABILITY_SQL = f"""
WITH RECURSIVE e AS ({_DISTINCT_LINKS}),
reach(line_id, s, t) AS (
  SELECT line_id, src, dst FROM e
  UNION
  SELECT reach.line_id, reach.s, e.dst FROM reach JOIN e ON e.line_id = reach.line_id AND e.src = reach.t),
p AS (SELECT DISTINCT line_id, s, t FROM reach WHERE s <> t),
n AS (SELECT line_id, count(*) AS nodes FROM assets GROUP BY 1),
d AS (SELECT p.s AS component_id, list(p.t ORDER BY a.position_in_chain, p.t) AS descendants
      FROM p JOIN assets a ON a.component_id = p.t GROUP BY 1),
u AS (SELECT p.t AS component_id, list(p.s ORDER BY a.position_in_chain, p.s) AS ancestors
      FROM p JOIN assets a ON a.component_id = p.s GROUP BY 1)
SELECT a.component_id, a.line_id, coalesce(d.descendants, []) AS descendants, coalesce(u.ancestors, []) AS ancestors,
       CAST(len(coalesce(d.descendants, [])) AS INTEGER) AS reach, CAST(len(coalesce(u.ancestors, [])) AS INTEGER) AS exposure,
       CASE WHEN nodes > 1 THEN (len(coalesce(d.descendants, [])) + len(coalesce(u.ancestors, []))) / (nodes - 1) END AS centrality
FROM assets a JOIN n USING (line_id) LEFT JOIN d USING (component_id) LEFT JOIN u USING (component_id)
"""

# Planned shifts for every asset over 120 days from 2025-11-01.
SHIFT_CALENDAR_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2025-11-01', TIMESTAMP '2026-02-28', INTERVAL 1 DAY)) AS DATE) AS shift_date),
pat AS (SELECT * FROM (VALUES ('DAY', 6), ('SWING', 14), ('NIGHT', 22)) v(shift_label, h))
SELECT a.component_id, d.shift_date, pat.shift_label,
       CAST(d.shift_date AS TIMESTAMP) + to_hours(pat.h) AS planned_start_ts,
       CAST(d.shift_date AS TIMESTAMP) + to_hours(pat.h) + INTERVAL 480 MINUTE AS planned_end_ts,
       480.0 AS planned_duration_min
FROM assets a, d, pat
"""

# Verdict and yield of each count row.
COUNT_VERDICT_SQL = """
WITH t AS (SELECT count_id, good_units, total_units, CASE
    WHEN good_units + defective_units + rework_units <> total_units THEN 'sum'
    WHEN total_units <= 0 THEN 'total' WHEN ideal_cycle_time_min <= 0 THEN 'cycle_time' END AS reason FROM unit_counts)
SELECT count_id, CAST(CASE WHEN reason IS NULL THEN 1 ELSE 0 END AS INTEGER) AS valid, reason,
       CASE WHEN reason IS NULL THEN CAST(good_units AS DOUBLE) / total_units END AS yield
FROM t
"""

# Stream-maintained readings hold exactly the batch readings (selected columns).
STREAM_READINGS_SQL = f"""
SELECT sensor_id, ts, component_id, value, is_anomaly, iso_zone, cycle_number, health_score FROM ({CLEAN_READINGS_SQL})
"""

# Per line, the asset with the lowest mean health and its pooled OEE over the whole period.
BOTTLENECK_WATERFALL_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
h AS (SELECT r.component_id, a.line_id, avg(health_score) AS mean_health FROM r JOIN assets a USING (component_id)
      GROUP BY 1, 2 HAVING avg(health_score) IS NOT NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY mean_health, component_id DESC) AS rn FROM h)
      WHERE rn = 1),
s AS (SELECT shift_id, component_id, planned_duration_min FROM prod_shifts),
pl AS (SELECT component_id, sum(planned_duration_min) AS planned FROM s GROUP BY 1),
dn AS (SELECT s.component_id, sum(v.duration_min) AS down FROM ({_VALID_STOPPAGES}) v JOIN s ON s.shift_id = v.shift_id
       WHERE v.downtime_category <> 'planned_maintenance' GROUP BY 1),
ct AS (SELECT s.component_id, sum(c.ideal_cycle_time_min * c.total_units) AS ideal, sum(c.good_units) AS good,
              sum(c.total_units) AS total FROM ({_CHOSEN_COUNTS}) c JOIN s ON s.shift_id = c.shift_id GROUP BY 1),
f AS (SELECT pl.component_id, greatest(0.0, planned - coalesce(down, 0.0)) / planned AS a,
             least(1.0, CASE WHEN greatest(0.0, planned - coalesce(down, 0.0)) <> 0
                             THEN ideal / greatest(0.0, planned - coalesce(down, 0.0)) END) AS p,
             CASE WHEN total <> 0 THEN good / total END AS q
      FROM pl LEFT JOIN dn USING (component_id) LEFT JOIN ct USING (component_id))
SELECT w.line_id, w.component_id AS bottleneck, w.mean_health, f.a AS availability, f.p AS performance, f.q AS quality,
       CASE WHEN f.a = 0 THEN 0.0 ELSE f.a * f.p * f.q END AS oee, 100 * (1 - f.a) AS availability_loss,
       100 * f.a * (1 - f.p) AS performance_loss, 100 * f.a * f.p * (1 - f.q) AS quality_loss
FROM w LEFT JOIN f ON f.component_id = w.component_id
"""

# Anomaly and severe-zone counts per line with the asset having the most anomalies.
ALERT_MEASURES_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
g AS (SELECT component_id, count(*) FILTER (WHERE is_anomaly = 1) AS anomalies,
             count(*) FILTER (WHERE iso_zone = 'C') AS zone_c, count(*) FILTER (WHERE iso_zone = 'D') AS zone_d FROM r GROUP BY 1),
j AS (SELECT g.*, a.line_id, a.component_name FROM g LEFT JOIN assets a USING (component_id))
SELECT line_id, CAST(sum(anomalies) AS BIGINT) AS anomalies, CAST(sum(zone_c) AS BIGINT) AS zone_c,
       CAST(sum(zone_d) AS BIGINT) AS zone_d,
       arg_max(component_id, (anomalies, component_name, component_id)) FILTER (WHERE anomalies > 0) AS top_component
FROM j GROUP BY line_id
"""

# Daily mean per channel on the grid of reporting dates with trailing means.
SENSOR_DAILY_TREND_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
d AS (SELECT sensor_id, CAST(ts AS DATE) AS date, avg(value) AS daily_mean FROM r GROUP BY 1, 2),
grid AS (SELECT s.sensor_id, t.date FROM (SELECT DISTINCT sensor_id FROM d) s, (SELECT DISTINCT date FROM d) t),
g AS (SELECT grid.*, d.daily_mean FROM grid LEFT JOIN d USING (sensor_id, date))
SELECT sensor_id, date, daily_mean,
       avg(daily_mean) OVER (PARTITION BY sensor_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7,
       avg(daily_mean) OVER (PARTITION BY sensor_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS mean_14
FROM g
"""

# Runs of three or more consecutive days with the 7-day mean above the alarm.
SUSTAINED_ALERTS_SQL = f"""
WITH t AS ({SENSOR_DAILY_TREND_SQL}),
a AS (SELECT t.*, c.iso_alarm_threshold AS alarm FROM t JOIN channels c USING (sensor_id)
      WHERE c.iso_alarm_threshold IS NOT NULL AND t.mean_7 > c.iso_alarm_threshold),
i AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY date) AS INTEGER) AS island FROM a)
SELECT sensor_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days, max(mean_7) AS peak
FROM i GROUP BY sensor_id, island HAVING count(*) >= 3
"""

# Channel days above the alarm with a positive least-squares slope over the last seven days.
RISING_ALERTS_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
d AS (SELECT sensor_id, CAST(ts AS DATE) AS date, avg(value) AS daily_mean FROM r GROUP BY 1, 2),
s AS (SELECT *, regr_slope(daily_mean, date_diff('day', DATE '1970-01-01', date)) OVER w AS slope, count(*) OVER w AS pts
      FROM d WINDOW w AS (PARTITION BY sensor_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT s.sensor_id, date, daily_mean, slope FROM s JOIN channels c USING (sensor_id)
WHERE c.iso_alarm_threshold IS NOT NULL AND daily_mean > c.iso_alarm_threshold AND pts >= 2 AND slope > 0
"""

_CYCLE_START = f"""
  SELECT a.component_id, a.cycle_number, coalesce(t.restored_ts, CASE WHEN a.cycle_number = 1 THEN TIMESTAMP '2025-11-01' END) AS start
  FROM (SELECT DISTINCT component_id, cycle_number FROM ({CLEAN_READINGS_SQL})) a
  LEFT JOIN ({FAILURE_TIMELINE_SQL}) t ON t.component_id = a.component_id AND t.cycle_number + 1 = a.cycle_number
"""

# Nominal and temperature-derated reliability and health of each reading at its cycle age.
HEALTH_SCORING_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}), st AS ({_CYCLE_START}),
a AS (SELECT component_id, weibull_beta_mid AS b, weibull_eta_hours AS e,
             CASE WHEN activation_energy_ev IS NULL OR rated_temp_c IS NULL OR operating_temp_c IS NULL
                       OR operating_temp_c <= rated_temp_c THEN 1.0
                  ELSE exp((activation_energy_ev / 8.617e-5) * (1 / (rated_temp_c + 273.15) - 1 / (operating_temp_c + 273.15))) END AS af
      FROM assets),
j AS (SELECT r.sensor_id, r.ts, CASE WHEN st.start IS NOT NULL THEN greatest(0.0, date_diff('microsecond', st.start, r.ts) / 3.6e9) END AS age_h,
             a.af, a.b, a.e
      FROM r LEFT JOIN st USING (component_id, cycle_number) LEFT JOIN a USING (component_id))
SELECT sensor_id, ts, age_h, af, exp(-pow(age_h / e, b)) AS r_nominal, exp(-pow(age_h / (e / af), b)) AS r_derated,
       100 * exp(-pow(age_h / (e / af), b)) AS health
FROM j
"""

# Wear progress of readings whose cycle has a failure record.
WEAR_PHASE_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}), st AS ({_CYCLE_START}),
f AS (SELECT component_id, cycle_number, ttf_hours AS l FROM ({FAILURE_HISTORY_SQL})),
j AS (SELECT r.sensor_id, r.ts, f.l, CASE WHEN st.start IS NOT NULL THEN greatest(0.0, date_diff('microsecond', st.start, r.ts) / 3.6e9) END AS age_h
      FROM r JOIN f USING (component_id, cycle_number) LEFT JOIN st USING (component_id, cycle_number))
SELECT sensor_id, ts, CASE WHEN age_h <= 0.7 * l THEN 0.0 ELSE least(1.0, (age_h - 0.7 * l) / (0.3 * l)) END AS wear FROM j
"""

# Failures, operating and repair hours, MTBF, MTTR and availability per asset and month of failure.
MAINTENANCE_MEASURES_SQL = f"""
WITH f AS ({FAILURE_HISTORY_SQL}), t AS ({FAILURE_TIMELINE_SQL}),
j AS (SELECT f.*, strftime(t.failure_ts, '%Y-%m') AS month FROM f LEFT JOIN t USING (component_id, cycle_number)),
g AS (SELECT component_id, month, count(*) AS failures, sum(ttf_hours) AS operating_h,
             coalesce(sum(repair_hours), 0.0) AS repair_h, avg(repair_hours) AS mttr FROM j GROUP BY 1, 2)
SELECT component_id, month, failures, operating_h, repair_h, operating_h / failures AS mtbf, mttr,
       (operating_h / failures) / (operating_h / failures + mttr) AS availability, mttr / (operating_h / failures) AS mttr_ratio
FROM g
"""

# Pearson and Spearman (average ranks) between stoppage variables.
DOWNTIME_CORRELATION_SQL = f"""
WITH s AS (SELECT v.duration_min AS duration, a.position_in_chain,
                  CASE WHEN v.downtime_category = 'unplanned_failure' THEN 1 ELSE 0 END AS is_failure,
                  CASE WHEN v.downtime_category = 'cascade_upstream' THEN 1 ELSE 0 END AS is_cascade,
                  CASE WHEN v.downtime_category = 'planned_maintenance' THEN 1 ELSE 0 END AS is_planned,
                  CASE p.shift_label WHEN 'DAY' THEN 0 WHEN 'SWING' THEN 1 WHEN 'NIGHT' THEN 2 END AS shift_code,
                  CASE v.downtime_category WHEN 'idle' THEN 0 WHEN 'planned_maintenance' THEN 1 WHEN 'cascade_upstream' THEN 2
                       WHEN 'unplanned_failure' THEN 3 WHEN 'changeover' THEN 4 END AS category_code
           FROM ({_VALID_STOPPAGES}) v LEFT JOIN assets a USING (component_id) LEFT JOIN prod_shifts p USING (shift_id)),
l AS (SELECT row_number() OVER () AS rid, * FROM s),
u AS (UNPIVOT l ON duration, position_in_chain, is_failure, is_cascade, is_planned, shift_code, category_code
      INTO NAME var VALUE v),
pr AS (SELECT x.var AS var_a, y.var AS var_b, CAST(CAST(x.v AS DECIMAL(38, 12)) AS DOUBLE) AS x,
              CAST(CAST(y.v AS DECIMAL(38, 12)) AS DOUBLE) AS y
       FROM u x JOIN u y ON x.rid = y.rid AND x.var < y.var WHERE x.v IS NOT NULL AND y.v IS NOT NULL),
rk AS (SELECT *, rank() OVER (PARTITION BY var_a, var_b ORDER BY x) + (count(*) OVER (PARTITION BY var_a, var_b, x) - 1) / 2.0 AS rx,
              rank() OVER (PARTITION BY var_a, var_b ORDER BY y) + (count(*) OVER (PARTITION BY var_a, var_b, y) - 1) / 2.0 AS ry
       FROM pr),
g AS (SELECT var_a, var_b, count(*) AS n, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy,
             covar_samp(rx, ry) AS rc, stddev_samp(rx) AS rsx, stddev_samp(ry) AS rsy FROM rk GROUP BY 1, 2)
SELECT var_a, var_b, n,
       CASE WHEN n >= 5 AND sx > 0 AND sy > 0 THEN least(1.0, greatest(-1.0, c / (sx * sy))) END AS pearson,
       CASE WHEN n >= 5 AND rsx > 0 AND rsy > 0 THEN least(1.0, greatest(-1.0, rc / (rsx * rsy))) END AS spearman
FROM g
"""

# The five strongest stoppage variable pairs by absolute Pearson r.
TOP_CORRELATIONS_SQL = f"""
WITH m AS ({DOWNTIME_CORRELATION_SQL})
SELECT CAST(row_number() OVER (ORDER BY abs(pearson) DESC, var_a, var_b) AS INTEGER) AS rank, var_a, var_b, pearson
FROM m WHERE pearson IS NOT NULL ORDER BY rank LIMIT 5
"""


def _correlation_from_pairs(pairs: str, group: str) -> str:
    """Pearson and Spearman (average ranks) per group and pair from rows (group, var_a, var_b, x, y)."""
    g = f"{group}, " if group else ""
    return f"""
WITH pr0 AS ({pairs}),
pr AS (SELECT * REPLACE (CAST(CAST(x AS DECIMAL(38, 12)) AS DOUBLE) AS x, CAST(CAST(y AS DECIMAL(38, 12)) AS DOUBLE) AS y)
       FROM pr0),
rk AS (SELECT *, rank() OVER (PARTITION BY {g}var_a, var_b ORDER BY x)
                 + (count(*) OVER (PARTITION BY {g}var_a, var_b, x) - 1) / 2.0 AS rx,
              rank() OVER (PARTITION BY {g}var_a, var_b ORDER BY y)
                 + (count(*) OVER (PARTITION BY {g}var_a, var_b, y) - 1) / 2.0 AS ry
       FROM pr WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
s AS (SELECT {g}var_a, var_b, count(*) AS n, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy,
             covar_samp(rx, ry) AS rc, stddev_samp(rx) AS rsx, stddev_samp(ry) AS rsy FROM rk GROUP BY {g}var_a, var_b)
SELECT {g}var_a, var_b, n,
       CASE WHEN n >= 5 AND sx > 0 AND sy > 0 THEN least(1.0, greatest(-1.0, c / (sx * sy))) END AS pearson,
       CASE WHEN n >= 5 AND rsx > 0 AND rsy > 0 THEN least(1.0, greatest(-1.0, rc / (rsx * rsy))) END AS spearman
FROM s
"""


# Correlation between channel types of a line on their means per cycle number.
CROSS_SENSOR_CORRELATION_SQL = _correlation_from_pairs(f"""
  WITH r AS (SELECT r.*, c.sensor_type, a.line_id, a.position_in_chain FROM ({CLEAN_READINGS_SQL}) r
             JOIN channels c USING (sensor_id) JOIN assets a ON a.component_id = r.component_id),
  m AS (SELECT line_id, cycle_number, CAST(position_in_chain AS VARCHAR) || ':' || sensor_type AS variable, avg(value) AS x
        FROM r GROUP BY 1, 2, 3)
  SELECT a.line_id, a.variable AS var_a, b.variable AS var_b, a.x, b.x AS y
  FROM m a JOIN m b ON a.line_id = b.line_id AND a.cycle_number = b.cycle_number AND a.variable < b.variable
""", "line_id")

# Per asset correlation between channel means, reliability, health and anomaly rate over cycles.
WITHIN_COMPONENT_CORRELATION_SQL = _correlation_from_pairs(f"""
  WITH r AS (SELECT r.*, c.sensor_type FROM ({CLEAN_READINGS_SQL}) r JOIN channels c USING (sensor_id)),
  m AS (SELECT component_id, cycle_number, sensor_type AS variable, avg(value) AS x FROM r GROUP BY 1, 2, 3
        UNION ALL SELECT component_id, cycle_number, 'r_derated', avg(r_derated) FROM r GROUP BY 1, 2
        UNION ALL SELECT component_id, cycle_number, 'health_score', avg(health_score) FROM r GROUP BY 1, 2
        UNION ALL SELECT component_id, cycle_number, 'anomaly_rate', avg(is_anomaly) FROM r GROUP BY 1, 2)
  SELECT a.component_id, a.variable AS var_a, b.variable AS var_b, a.x, b.x AS y
  FROM m a JOIN m b ON a.component_id = b.component_id AND a.cycle_number = b.cycle_number AND a.variable < b.variable
""", "component_id")

_COUNT_VARIABLES = """
  SELECT u.component_id, CAST(total_units AS DOUBLE) AS total, CAST(good_units AS DOUBLE) AS good,
         CAST(defective_units AS DOUBLE) AS defective, CAST(rework_units AS DOUBLE) AS rework, ideal_cycle_time_min AS ict,
         CAST(good_units AS DOUBLE) / total_units AS yield,
         CAST(CASE p.shift_label WHEN 'DAY' THEN 0 WHEN 'SWING' THEN 1 WHEN 'NIGHT' THEN 2 END AS DOUBLE) AS shift_code
  FROM unit_counts u LEFT JOIN prod_shifts p USING (shift_id)
  WHERE good_units + defective_units + rework_units = total_units AND total_units > 0 AND ideal_cycle_time_min > 0
"""


def _fixed_pairs(source: str, group: str, variables) -> str:
    names = sorted(variables)
    parts = [f"SELECT {group}, '{a}' AS var_a, '{b}' AS var_b, {a} AS x, {b} AS y FROM src"
             for i, a in enumerate(names) for b in names[i + 1:]]
    return f"WITH src AS ({source}) " + " UNION ALL ".join(parts)


# Correlation among unit counts, cycle time, yield and shift code per asset, with yield's strongest partner.
PRODUCTION_CORRELATION_SQL = f"""
WITH m AS ({_correlation_from_pairs(_fixed_pairs(
    f"SELECT * FROM ({_COUNT_VARIABLES}) WHERE shift_code IS NOT NULL", "component_id",
    ["total", "good", "defective", "rework", "ict", "yield", "shift_code"]), "component_id")})
SELECT *, CASE WHEN (var_a = 'yield' OR var_b = 'yield') AND pearson IS NOT NULL
                    AND row_number() OVER (PARTITION BY component_id
                        ORDER BY CASE WHEN (var_a = 'yield' OR var_b = 'yield') AND pearson IS NOT NULL THEN abs(pearson) END
                                 DESC NULLS LAST, var_a, var_b) = 1 THEN 1 ELSE 0 END AS best_for_yield
FROM m
"""

# Daily vibration, temperature, health and anomaly rate against daily output and yield per asset.
SENSOR_PRODUCTION_CORRELATION_SQL = _correlation_from_pairs(_fixed_pairs(f"""
  WITH r AS (SELECT r.*, c.sensor_type, CAST(r.ts AS DATE) AS date FROM ({CLEAN_READINGS_SQL}) r JOIN channels c USING (sensor_id)),
  d AS (SELECT component_id, date, avg(value) FILTER (WHERE sensor_type = 'vibration') AS vibration,
               avg(value) FILTER (WHERE sensor_type = 'temperature') AS temperature, avg(health_score) AS health,
               avg(is_anomaly) AS anomaly_rate FROM r GROUP BY 1, 2),
  o AS (SELECT u.component_id, p.shift_date AS date, CAST(sum(total_units) AS DOUBLE) AS total_units,
               avg(CAST(good_units AS DOUBLE) / total_units) AS yield
        FROM unit_counts u JOIN prod_shifts p USING (shift_id)
        WHERE good_units + defective_units + rework_units = total_units AND total_units > 0 AND ideal_cycle_time_min > 0
        GROUP BY 1, 2)
  SELECT * FROM d JOIN o USING (component_id, date)
  WHERE vibration IS NOT NULL AND temperature IS NOT NULL AND health IS NOT NULL AND anomaly_rate IS NOT NULL
    AND total_units IS NOT NULL AND yield IS NOT NULL
""", "component_id", ["vibration", "temperature", "health", "anomaly_rate", "total_units", "yield"]), "component_id")

# Paired channels raised on a line and day where a trigger-type channel breached.
CO_ALERTS_SQL = f"""
WITH r AS (SELECT r.*, c.sensor_type, a.line_id, CAST(r.ts AS DATE) AS date FROM ({CLEAN_READINGS_SQL}) r
           JOIN channels c USING (sensor_id) JOIN assets a ON a.component_id = r.component_id),
rules AS (SELECT * FROM (VALUES ('temperature', 'vibration'), ('oil_debris', 'vibration')) v(trigger_type, paired_type)),
t AS (SELECT line_id, date, paired_type, count(*) AS triggers FROM r JOIN rules ON r.sensor_type = rules.trigger_type
      WHERE is_anomaly = 1 GROUP BY 1, 2, 3),
p AS (SELECT c.sensor_id, c.sensor_type AS paired_type, a.line_id FROM channels c JOIN assets a USING (component_id)),
g AS (SELECT sensor_id, date, count(*) AS tagged FROM r WHERE is_anomaly = 1 GROUP BY 1, 2)
SELECT t.line_id, t.date, p.sensor_id, t.triggers, coalesce(g.tagged, 0) AS tagged
FROM t JOIN p USING (line_id, paired_type) LEFT JOIN g ON g.sensor_id = p.sensor_id AND g.date = t.date
"""

_REACH_HOPS = f"""
  WITH RECURSIVE e AS ({_DISTINCT_LINKS}),
  walk(s, t, hops) AS (
    SELECT src, dst, 1 FROM e
    UNION
    SELECT walk.s, e.dst, walk.hops + 1 FROM walk JOIN e ON e.src = walk.t
    WHERE walk.hops < (SELECT count(*) FROM assets))
  SELECT s, t, min(hops) AS hops FROM walk WHERE s <> t GROUP BY 1, 2
"""

# Stoppages derived from failure history, the dependency graph and planned maintenance.
FAILURE_DOWNTIME_DERIVATION_SQL = f"""
WITH tl AS ({FAILURE_TIMELINE_SQL}), rh AS ({_REACH_HOPS}),
iv AS (SELECT component_id, CAST(NULL AS BIGINT) AS root, cycle_number, failure_ts, restored_ts, failure_mode,
              'unplanned_failure' AS downtime_category FROM tl
       UNION ALL
       SELECT rh.t, tl.component_id, tl.cycle_number, tl.failure_ts, tl.restored_ts, CAST(NULL AS VARCHAR), 'cascade_upstream'
       FROM tl JOIN rh ON rh.s = tl.component_id),
pc AS (SELECT iv.component_id, p.shift_id, iv.root AS root_cause_component_id,
              greatest(iv.failure_ts, p.planned_start_ts) AS start_ts, least(iv.restored_ts, p.planned_end_ts) AS end_ts,
              iv.downtime_category, iv.failure_mode
       FROM iv JOIN prod_shifts p ON p.component_id = iv.component_id
        AND p.planned_start_ts < iv.restored_ts AND iv.failure_ts < p.planned_end_ts),
pieces AS (SELECT component_id, shift_id, root_cause_component_id, start_ts, end_ts,
                  CAST(round(CAST(date_diff('microsecond', start_ts, end_ts) / 6e7 AS DECIMAL(38, 12)), 2) AS DOUBLE) AS duration_min,
                  downtime_category, failure_mode FROM pc),
pm AS ({MAINTENANCE_WINDOWS_SQL})
SELECT * FROM pieces WHERE duration_min >= 1
UNION ALL
SELECT component_id, shift_id, CAST(NULL AS BIGINT), start_ts, end_ts, duration_min, 'planned_maintenance', CAST(NULL AS VARCHAR)
FROM pm
"""

# Cascade rows of the derivation with the least number of links from root cause to victim.
CASCADE_PROPAGATION_SQL = f"""
WITH tl AS ({FAILURE_TIMELINE_SQL}), rh AS ({_REACH_HOPS}),
iv AS (SELECT tl.component_id AS root, tl.cycle_number, rh.t AS component_id, rh.hops, tl.failure_ts, tl.restored_ts
       FROM tl JOIN rh ON rh.s = tl.component_id),
pc AS (SELECT iv.root AS root_cause_component_id, iv.cycle_number, iv.component_id, p.shift_id, CAST(iv.hops AS INTEGER) AS hops,
              CAST(round(CAST(date_diff('microsecond', greatest(iv.failure_ts, p.planned_start_ts),
                                        least(iv.restored_ts, p.planned_end_ts)) / 6e7 AS DECIMAL(38, 12)), 2) AS DOUBLE) AS duration_min
       FROM iv JOIN prod_shifts p ON p.component_id = iv.component_id
        AND p.planned_start_ts < iv.restored_ts AND iv.failure_ts < p.planned_end_ts)
SELECT * FROM pc WHERE duration_min >= 1
"""

# Upstream failures at or before each reading and the vibration cascade flag.
CASCADE_READING_FLAGS_SQL = f"""
WITH r AS (SELECT r.*, c.sensor_type FROM ({CLEAN_READINGS_SQL}) r JOIN channels c USING (sensor_id)),
tl AS ({FAILURE_TIMELINE_SQL}), rh AS ({_REACH_HOPS}),
ev AS (SELECT rh.t AS component_id, tl.failure_ts FROM tl JOIN rh ON rh.s = tl.component_id),
n AS (SELECT r.sensor_id, r.ts, count(ev.failure_ts) AS upstream_failures, any_value(r.sensor_type) AS sensor_type
      FROM r LEFT JOIN ev ON ev.component_id = r.component_id AND ev.failure_ts <= r.ts
      GROUP BY 1, 2)
SELECT sensor_id, ts, upstream_failures,
       CASE WHEN sensor_type = 'vibration' AND upstream_failures > 0 THEN 1 ELSE 0 END AS cascade
FROM n
"""

# Valid stoppages with hours, flags and category label.
ENRICH_DOWNTIME_SQL = f"""
SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 6e7 AS elapsed_min, duration_min / 60.0 AS duration_h,
       CASE WHEN downtime_category = 'cascade_upstream' THEN 1 ELSE 0 END AS is_cascade,
       CASE WHEN downtime_category = 'unplanned_failure' THEN 1 ELSE 0 END AS is_unplanned
FROM ({_VALID_STOPPAGES})
"""

# Shifts with month, week (1 January in week 1, Monday start), quarter and shift number.
ENRICH_SHIFTS_SQL = """
SELECT *, CAST(month(shift_date) AS INTEGER) AS month,
       CAST((dayofyear(shift_date) - 1 + (isodow(make_date(year(shift_date), 1, 1)) - 1)) // 7 + 1 AS INTEGER) AS week,
       CAST(quarter(shift_date) AS INTEGER) AS quarter,
       CASE WHEN hour(planned_start_ts) < 8 THEN 1 WHEN hour(planned_start_ts) < 16 THEN 2 ELSE 3 END AS shift_number
FROM prod_shifts
"""

# Place, strategy, thermal model and sensor types of each asset.
LABEL_ASSETS_SQL = """
WITH s AS (SELECT component_id, count(*) AS channels, list_sort(list(DISTINCT sensor_type)) AS sensor_types
           FROM channels GROUP BY 1)
SELECT a.component_id, a.component_name, a.line_id, a.position_in_chain, a.maintenance_strategy,
       a.activation_energy_ev IS NOT NULL AS has_thermal_model, coalesce(s.channels, 0) AS channels,
       coalesce(s.sensor_types, []) AS sensor_types
FROM assets a LEFT JOIN s USING (component_id)
"""
