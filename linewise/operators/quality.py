"""Validation, normalisation and data-quality checks.

Validators tag each row with the first rule it breaks (``reason``), so the same
expression both filters the good rows and quarantines the rest.  They are
stateless column expressions and work on streaming DataFrames too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.columns import ratio

# Sensor types accepted by the telemetry loader (exact text).
SENSOR_TYPES = ["vibration", "temperature", "rpm", "load", "oil_debris"]
# Sensor types the register's value list allows.
REGISTER_SENSOR_TYPES = SENSOR_TYPES + ["pressure"]
# Stoppage categories.
DOWNTIME_CATEGORIES = ["unplanned_failure", "planned_maintenance", "changeover", "idle",
                       "cascade_upstream"]
SHIFT_LABELS = ["DAY", "SWING", "NIGHT"]
STRATEGIES = ["PM", "CBM", "PM_CBM"]
# Vibration severity zone upper limits in mm/s: A below 2.3, B below 4.5, C below 7.1, else D.
ZONE_LIMITS = [("A", 2.3), ("B", 4.5), ("C", 7.1)]

TELEMETRY_REQUIRED = ["component_id", "sensor_type", "ts", "value", "is_failure_event",
                      "failure_mode", "r_derated", "af", "cascade_flag", "cycle_number",
                      "health_score", "received_ts"]
TELEMETRY_NOT_NULL = ["component_id", "sensor_type", "ts", "value", "is_failure_event",
                      "cascade_flag", "cycle_number"]

_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})"


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required column(s) {missing}")


def parse_utc_timestamp(text) -> Column:
    """ISO-8601 text to a UTC instant cut to the second.

    Zone-less text is read as UTC, 'Z' and offsets are converted; anything else
    (other layouts, impossible dates, empty text) gives NULL.
    """
    s = F.trim(text) if not isinstance(text, str) else F.trim(F.col(text))
    # most times have no zone, so most rows are matched only once
    zoned = F.when(s.rlike(f"{_TS_PATTERN}$"), F.concat(s, F.lit("Z"))).when(s.rlike(f"{_TS_PATTERN}{_ZONE_PATTERN}$"), s)
    return F.date_trunc("second", zoned.try_cast("timestamp"))


def _missing(c: str) -> Column:
    col = F.col(c)
    if c == "value":
        return col.isNull() | F.isnan(col)
    return col.isNull()


def telemetry_reject_reason(ts_parsed: Column | None = None) -> Column:
    """First broken rule of a raw telemetry row, NULL when the row is valid.

    Rules in order: required values present, known sensor type, value >= 0,
    flags 0/1, reliability in [0, 1], health in [0, 100], parseable time.
    """
    reason = F.when(F.lit(False), F.lit(None).cast("string"))
    for c in TELEMETRY_NOT_NULL:
        reason = reason.when(_missing(c), F.lit(f"missing_{c}"))
    reason = (reason
              .when(~F.col("sensor_type").isin(SENSOR_TYPES), "sensor_type")
              .when(F.col("value") < 0, "negative_value")
              .when(~F.col("is_failure_event").isin(0, 1), "failure_flag")
              .when(~F.col("cascade_flag").isin(0, 1), "cascade_flag")
              .when(F.col("r_derated").isNotNull() & ((F.col("r_derated") < 0) | (F.col("r_derated") > 1)),
                    "r_derated")
              .when(F.col("health_score").isNotNull()
                    & ((F.col("health_score") < 0) | (F.col("health_score") > 100)), "health_score"))
    if ts_parsed is not None:
        reason = reason.when(ts_parsed.isNull(), "timestamp")
    return reason


def tag_telemetry(telemetry: DataFrame, channels: DataFrame) -> DataFrame:
    """Every raw row with its parsed time, channel id and first broken rule.

    The channel register, a row per sensor, goes to every task, so that raw telemetry stays
    where it is read however many sensors there are.
    """
    require_columns(telemetry, TELEMETRY_REQUIRED, "telemetry")
    parsed = telemetry.withColumn("ts_utc", parse_utc_timestamp("ts"))
    chan = channels.select(
        F.col("component_id").alias("_c_component_id"), F.col("sensor_type").alias("_c_sensor_type"),
        "sensor_id", F.col("iso_alarm_threshold").alias("_alarm"))
    joined = parsed.join(
        F.broadcast(chan), (parsed.component_id == chan._c_component_id) & (parsed.sensor_type == chan._c_sensor_type),
        "left")
    reason = telemetry_reject_reason(F.col("ts_utc")).when(F.col("sensor_id").isNull(), "channel")
    return joined.withColumn("reject_reason", reason).drop("_c_component_id", "_c_sensor_type")


def classify(df: DataFrame, value="value", alarm="_alarm", sensor_type="sensor_type") -> DataFrame:
    """Anomaly flag (value >= alarm, 0 without one) and vibration severity zone."""
    v = F.col(value)
    zone = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, limit in ZONE_LIMITS:
        zone = zone.when(v < limit, name)
    zone = zone.otherwise("D")
    return df.withColumns({
        "is_anomaly": F.when(F.col(alarm).isNotNull() & (v >= F.col(alarm)), 1).otherwise(0),
        "iso_zone": F.when(F.col(sensor_type) == "vibration", zone),
    })


# Fields that order copies of a reading tying on arrival time and value.
TIE_ORDER = ["is_failure_event", "cascade_flag", "cycle_number", "health_score", "r_derated", "arrhenius_factor",
             "rpm_rated", "failure_mode"]

READING_COLUMNS = ["sensor_id", "ts", "component_id", "value", "is_anomaly", "iso_zone",
                   "is_failure_event", "failure_mode", "r_derated", "arrhenius_factor",
                   "cascade_flag", "cycle_number", "health_score", "rpm_rated"]


def shape_readings(valid_rows: DataFrame, *more: str) -> DataFrame:
    """Valid tagged rows to the readings layout (before de-duplication), with the columns ``more`` as they are."""
    out = classify(valid_rows)
    return out.select(
        "sensor_id", F.col("ts_utc").alias("ts"), "component_id", "value", "is_anomaly", "iso_zone",
        "is_failure_event",
        F.when(F.col("failure_mode") != "", F.col("failure_mode")).alias("failure_mode"),
        "r_derated", F.col("af").alias("arrhenius_factor"), "cascade_flag", "cycle_number",
        "health_score", "rpm_rated", "sensor_type", "received_ts", *more)


def arrival_order(columns) -> list[Column]:
    """Order of copies of a reading: earliest received_ts, then the smaller value.

    Copies that tie on both are ordered by their remaining fields, non-null
    values first, so the choice does not depend on row order.
    """
    fields = ["received_ts", "value"] + [c for c in TIE_ORDER if c in columns]
    return [F.col(c).asc_nulls_last() for c in fields]


def first_arrival(df: DataFrame, keys=("sensor_id", "ts")) -> DataFrame:
    """One row per key, the first copy in arrival order."""
    w = Window.partitionBy(*keys).orderBy(*arrival_order(df.columns))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def clean_readings(telemetry: DataFrame, channels: DataFrame, keep_type: bool = True) -> DataFrame:
    """Validated readings, one per (sensor_id, ts), with anomaly flag and zone.

    ``sensor_type`` (of the channel) is kept as an extra column when
    ``keep_type``; use ``READING_COLUMNS`` to select the stored layout.
    """
    tagged = tag_telemetry(telemetry, channels)
    valid = shape_readings(tagged.filter(F.col("reject_reason").isNull()))
    out = first_arrival(valid)
    cols = READING_COLUMNS + (["sensor_type"] if keep_type else [])
    return out.select(*cols)


def telemetry_rejects(telemetry: DataFrame, channels: DataFrame) -> DataFrame:
    """Raw rows that fail validation, with the first rule broken."""
    return only_rejects(tag_telemetry(telemetry, channels))


def only_rejects(tagged: DataFrame) -> DataFrame:
    """The rejected rows of ``tag_telemetry`` as they came, with their reason."""
    return tagged.filter(F.col("reject_reason").isNotNull()).drop("ts_utc", "_alarm", "sensor_id")


# ----------------------------------------------------------------------------- stoppages

def _interval_overlap_counts(left: DataFrame, right: DataFrame, key: str, lid: str, rid: str) -> DataFrame:
    """Count, per left row, right rows of the same key whose [start, end) intersects it.

    Both sides are spread over the calendar days they touch and joined on
    (key, day); a pair is kept only on the day its overlap begins, so each pair
    is seen once without a distinct.  Groups are one key's rows of one day.
    """
    def by_day(df, prefix):
        days = F.sequence(F.to_date(F.col("start_ts")),
                          F.to_date(F.greatest(F.col("start_ts"), F.col("end_ts"))))
        return df.select(F.col(key).alias(f"{prefix}_key"), F.col("start_ts").alias(f"{prefix}_s"),
                         F.col("end_ts").alias(f"{prefix}_e"), F.col(lid if prefix == "l" else rid)
                         .alias(f"{prefix}_id"), F.explode(days).alias(f"{prefix}_day"))
    l = by_day(left, "l")
    r = by_day(right, "r")
    pairs = l.join(r, (F.col("l_key") == F.col("r_key")) & (F.col("l_day") == F.col("r_day"))
                   & (F.col("r_s") < F.col("l_e")) & (F.col("l_s") < F.col("r_e"))
                   & (F.col("l_id") != F.col("r_id"))
                   & (F.to_date(F.greatest(F.col("l_s"), F.col("r_s"))) == F.col("l_day")))
    return pairs.groupBy(F.col("l_id").alias(lid)).agg(F.count("*").alias("overlaps"))


def stoppage_reject_reason() -> Column:
    cat = F.col("downtime_category")
    return (F.when(cat.isNull() | ~cat.isin(DOWNTIME_CATEGORIES), "category")
            .when(F.col("duration_min").isNull() | (F.col("duration_min") <= 0), "duration")
            .when((cat == "cascade_upstream")
                  & (F.col("root_cause_component_id").isNull()
                     | (F.col("root_cause_component_id") == F.col("component_id"))), "root_cause"))


def validate_stoppages(stoppages: DataFrame) -> DataFrame:
    """Every stoppage with valid, reason and the number of overlapping valid stoppages."""
    require_columns(stoppages, ["downtime_id", "component_id", "start_ts", "end_ts", "duration_min",
                                "downtime_category"], "stoppages")
    tagged = stoppages.withColumn("reason", stoppage_reject_reason())
    tagged = tagged.withColumn("valid", F.when(F.col("reason").isNull(), 1).otherwise(0))
    valid = tagged.filter("valid = 1").select("downtime_id", "component_id", "start_ts", "end_ts")
    every = tagged.select("downtime_id", "component_id", "start_ts", "end_ts")
    counts = _interval_overlap_counts(every, valid, "component_id", "downtime_id", "downtime_id")
    return tagged.join(counts, "downtime_id", "left").withColumn(
        "overlaps", F.coalesce(F.col("overlaps"), F.lit(0)).cast("bigint"))


def valid_stoppages(stoppages: DataFrame) -> DataFrame:
    return stoppages.filter(stoppage_reject_reason().isNull())


# ----------------------------------------------------------------------------- unit counts

def count_reject_reason() -> Column:
    return (F.when(F.col("good_units") + F.col("defective_units") + F.col("rework_units")
                   != F.col("total_units"), "sum")
            .when(F.col("total_units") <= 0, "total")
            .when(F.col("ideal_cycle_time_min") <= 0, "cycle_time"))


def validate_counts(counts: DataFrame) -> DataFrame:
    reason = count_reject_reason()
    return counts.withColumns({
        "reason": reason,
        "valid": F.when(reason.isNull(), 1).otherwise(0),
        "yield": F.when(reason.isNull(), ratio("good_units", "total_units")),
    })


def valid_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(count_reject_reason().isNull()).withColumn(
        "yield", ratio("good_units", "total_units"))


def latest_count_per_shift(counts: DataFrame) -> DataFrame:
    """The count row with the highest count_id of each shift (no sort: a max aggregate)."""
    best = counts.groupBy("shift_id").agg(F.max("count_id").alias("count_id"))
    return counts.join(best, ["shift_id", "count_id"], "left_semi")


# ----------------------------------------------------------------------------- audits

def file_audit(telemetry: DataFrame) -> DataFrame:
    """Per source file: rows, rule violations, missing health, and a PASS/WARN/FAIL grade."""
    violation = (telemetry_reject_reason(None).isNotNull() | (F.col("cycle_number") < 1)
                 | (F.col("af") <= 0))
    out = telemetry.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.count_if(violation).alias("violations"),
        F.count_if(F.col("health_score").isNull()).alias("null_health"))
    return out.withColumn("status", F.when(F.col("violations") > 0, "FAIL")
                          .when(F.col("null_health") > 0, "WARN").otherwise("PASS"))


def load_preview(t: dict[str, DataFrame]) -> DataFrame:
    """What a load of the plant tables in ``t`` into an empty store would add and reject, without loading it.

    Repeated rows are those beyond the first for a reading's (sensor_id, ts) or a
    life's (component_id, cycle_number).
    """
    telemetry = tag_telemetry(t["telemetry"], t["channels"]).select(
        F.col("reject_reason").alias("reason"), F.struct("sensor_id", "ts_utc").alias("key"))
    none = F.lit(None).cast("string")
    sources = {
        "assets": (t["assets"].select(none.alias("reason")), False),
        "channels": (t["channels"].select(none.alias("reason")), False),
        "telemetry": (telemetry, True),
        "ttf_records": (t["ttf_records"].select(none.alias("reason"), F.struct("component_id", "cycle_number").alias("key")), True),
        "stoppages": (t["stoppages"].select(stoppage_reject_reason().alias("reason")), False),
        "unit_counts": (t["unit_counts"].select(count_reject_reason().alias("reason")), False),
    }
    parts = []
    for source, (rows, keyed) in sources.items():
        accepted = F.col("reason").isNull()
        # rows of a key are counted before the table is, so no task holds all keys
        rows = (rows.groupBy("key", "reason").agg(F.count("*").alias("rows")) if keyed
                else rows.withColumn("rows", F.lit(1)))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        parts.append(rows.agg(total("rows").alias("received"), total(F.when(~accepted, F.col("rows"))).alias("rejected"),
                              F.count_if(accepted).alias("would_add")).select(F.lit(source).alias("source"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("repeated", F.col("received") - F.col("rejected") - F.col("would_add"))


def preflight_profile(telemetry: DataFrame, ttf: DataFrame) -> DataFrame:
    """Counts over raw telemetry and failure history before a load (one row)."""
    t = telemetry.agg(
        F.count("*").alias("telemetry_rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("value") < 0).alias("negative_values"),
        F.count_if(F.col("is_failure_event") == 1).alias("failure_rows"),
        F.count_if(F.col("cascade_flag") == 1).alias("cascade_rows"),
        F.countDistinct("component_id").alias("components"))
    f = ttf.agg(F.count("*").alias("ttf_rows"), F.countDistinct("component_id").alias("ttf_components"))
    return t.crossJoin(f)


def volume_gate(tables: dict[str, DataFrame], minimums: dict[str, int] | None = None) -> DataFrame:
    """Row count of each table against a minimum (default 1)."""
    minimums = minimums or {}
    parts = [df.agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(int(minimums.get(name, 1))).cast("bigint").alias("minimum"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("rows") >= F.col("minimum"))


def parameter_drift(ttf: DataFrame, assets: DataFrame) -> DataFrame:
    """Failure records whose copied life parameters differ from the register or lack an effective life."""
    a = assets.select("component_id", "weibull_eta_hours", "weibull_beta_mid")
    j = ttf.join(a, "component_id")
    eta = ~F.col("eta_nominal_h").eqNullSafe(F.col("weibull_eta_hours"))
    beta = ~F.col("beta_mid").eqNullSafe(F.col("weibull_beta_mid"))
    no_eff = F.col("eta_eff").isNull()
    flagged = j.filter(eta | beta | no_eff).select(
        "component_id", "cycle_number", "eta_nominal_h", "weibull_eta_hours",
        eta.alias("_eta"), beta.alias("_beta"), no_eff.alias("_noeff"))
    g = flagged.groupBy("component_id", "cycle_number").agg(
        F.bool_or("_eta").alias("_eta"), F.bool_or("_beta").alias("_beta"),
        F.bool_or("_noeff").alias("_noeff"),
        F.first("eta_nominal_h").alias("eta_nominal_h"), F.first("weibull_eta_hours").alias("weibull_eta_hours"))
    issue = F.concat_ws(",", F.when(F.col("_eta"), "eta"), F.when(F.col("_beta"), "beta"),
                        F.when(F.col("_noeff"), "no_effective_eta"))
    return g.select("component_id", "cycle_number", issue.alias("issue"), "eta_nominal_h", "weibull_eta_hours")


def constraint_check(t: dict[str, DataFrame]) -> DataFrame:
    """Violations of key, reference, not-null and value-list rules over the plant tables.

    ``t`` maps table names (assets, channels, asset_links, telemetry, ttf_records,
    prod_shifts, stoppages, unit_counts) to DataFrames.
    """
    pk = {"assets": ["component_id"], "channels": ["sensor_id"], "prod_shifts": ["shift_id"],
          "stoppages": ["downtime_id"], "unit_counts": ["count_id"],
          "ttf_records": ["component_id", "cycle_number"]}
    not_null = {
        "assets": ["component_id", "component_name", "line_id", "maintenance_strategy", "position_in_chain",
                   "weibull_beta_mid", "weibull_eta_hours"],
        "asset_links": ["dst", "line_id", "src"],
        "channels": ["component_id", "is_active", "sample_rate_hz", "sensor_id", "sensor_type",
                     "unit_of_measure"],
        "telemetry": ["cascade_flag", "component_id", "cycle_number", "file_name", "is_failure_event",
                      "received_ts", "sensor_type"],
        "ttf_records": ["beta_mid", "component_id", "component_name", "cycle_number", "eta_nominal_h",
                        "strategy", "ttf_hours"],
        "prod_shifts": ["component_id", "planned_duration_min", "planned_end_ts", "planned_start_ts",
                        "shift_date", "shift_label", "shift_id"],
        "stoppages": ["component_id", "downtime_category", "downtime_id", "duration_min", "end_ts",
                      "shift_id", "start_ts"],
        "unit_counts": ["component_id", "count_id", "defective_units", "good_units", "ideal_cycle_time_min",
                        "rework_units", "shift_id", "total_units"],
    }
    fk_component = {"channels": ["component_id"], "asset_links": ["src", "dst"],
                    "telemetry": ["component_id"], "ttf_records": ["component_id"],
                    "prod_shifts": ["component_id"],
                    "stoppages": ["component_id", "root_cause_component_id"],
                    "unit_counts": ["component_id", "defect_source_component_id"]}
    fk_shift = ["stoppages", "unit_counts"]
    checks = {"prod_shifts": F.col("shift_label").isNotNull() & ~F.col("shift_label").isin(SHIFT_LABELS),
              "stoppages": F.col("downtime_category").isNotNull()
              & ~F.col("downtime_category").isin(DOWNTIME_CATEGORIES),
              "ttf_records": F.col("strategy").isNotNull() & ~F.col("strategy").isin(STRATEGIES),
              "assets": F.col("maintenance_strategy").isNotNull()
              & ~F.col("maintenance_strategy").isin(STRATEGIES),
              "channels": F.col("sensor_type").isNotNull() & ~F.col("sensor_type").isin(REGISTER_SENSOR_TYPES),
              "telemetry": F.col("sensor_type").isNotNull() & ~F.col("sensor_type").isin(REGISTER_SENSOR_TYPES),
              "unit_counts": (F.col("total_units") < 0) | (F.col("good_units") < 0)
              | (F.col("defective_units") < 0) | (F.col("rework_units") < 0)}
    asset_ids = t["assets"].select(F.col("component_id").alias("_ref")).distinct()
    shift_ids = t["prod_shifts"].select(F.col("shift_id").alias("_ref")).distinct()
    parts = []
    order = ["assets", "channels", "asset_links", "telemetry", "ttf_records", "prod_shifts", "stoppages",
             "unit_counts"]
    for name in order:
        df = t[name]
        rules = []
        if name in fk_component or name in fk_shift:
            # a row is one violation even when several of its references are missing
            cond = F.lit(False)
            for i, c in enumerate(fk_component.get(name, [])):
                ref = asset_ids.select(F.col("_ref").alias(f"_r{i}"), F.lit(True).alias(f"_ok{i}"))
                df = df.join(ref, F.col(c) == F.col(f"_r{i}"), "left")
                cond = cond | (F.col(c).isNotNull() & F.col(f"_ok{i}").isNull())
            if name in fk_shift:
                ref = shift_ids.select(F.col("_ref").alias("_rs"), F.lit(True).alias("_oks"))
                df = df.join(ref, F.col("shift_id") == F.col("_rs"), "left")
                cond = cond | (F.col("shift_id").isNotNull() & F.col("_oks").isNull())
            rules.append(("fk", cond))
        nn = F.lit(False)
        for c in not_null.get(name, []):
            nn = nn | F.col(c).isNull()
        rules.append(("not_null", nn))
        if name in checks:
            rules.append(("check", checks[name]))
        # one pass over the table for every row-level rule
        counts = df.agg(*[F.count_if(cond).cast("bigint").alias(rule) for rule, cond in rules])
        parts.append(counts.unpivot([], [rule for rule, _ in rules], "rule", "violations")
                     .select(F.lit(name).alias("table_name"), "rule", "violations"))
        if name in pk:
            dup = t[name].groupBy(*pk[name]).agg(F.count("*").alias("_n")).filter("_n > 1")
            parts.append(dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
                         .select(F.lit(name).alias("table_name"), F.lit("pk").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
