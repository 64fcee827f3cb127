"""Reading raw telemetry delivered as CSV files.

Files arrive either one per asset or as one combined file.  Every field is
read as text and converted by name with ``try_cast``, so a malformed field
becomes NULL for validation to reject instead of failing the read; the
source file of each row is kept in ``file_name``.

Deliveries whose files differ in their columns arrive as a table of lines instead;
``tag_csv_lines`` reads each line by the header of its own file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Telemetry fields and their types; ts stays text for timestamp normalisation.
TELEMETRY_TYPES = {
    "component_id": "bigint", "sensor_type": "string", "ts": "string", "value": "double",
    "is_failure_event": "int", "failure_mode": "string", "r_derated": "double", "af": "double",
    "cascade_flag": "int", "cycle_number": "bigint", "health_score": "double", "rpm_rated": "double",
    "component_name": "string", "received_ts": "timestamp",
}


def existing_paths(spark: SparkSession, paths) -> list[str]:
    """The given paths that exist (files or folders), in the given order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).exists(hp):
            out.append(p)
    return out


def read_telemetry_csv(spark: SparkSession, component_paths=(), combined_path: str | None = None) -> DataFrame:
    """Read per-asset telemetry CSV files (missing ones are skipped) and/or a combined file (which must exist).

    Columns are taken by header name and typed as ``TELEMETRY_TYPES``; a
    column absent from the files is NULL.  ``file_name`` is the source file.
    Fields must not hold line breaks, so a large file is read by several tasks.
    """
    paths = existing_paths(spark, list(component_paths))
    if combined_path is not None:
        if not existing_paths(spark, [combined_path]):
            raise FileNotFoundError(f"combined telemetry file not found: {combined_path}")
        paths.append(combined_path)
    if not paths:
        raise FileNotFoundError("no telemetry file found")
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(paths))
    raw = raw.select("*", F.col("_metadata.file_path").alias("_file"))
    present = set(raw.columns)
    cols = []
    for name, typ in TELEMETRY_TYPES.items():
        if name in present:
            cols.append((F.col(name) if typ == "string" else F.col(name).try_cast(typ)).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return raw.select(*cols, F.regexp_extract("_file", r"([^/]+)$", 1).alias("file_name"))


# Columns that every telemetry file must have.
CSV_REQUIRED = ["ts", "component_id", "component_name", "sensor_type", "value", "is_failure_event", "failure_mode",
                "r_derated", "af", "cascade_flag", "health_score", "cycle_number"]
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def csv_fields(line) -> Column:
    """Fields of a CSV line as they stand, quotes included; a lone quote does not join fields."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*"(?=,|$)|[^,]*)'), F.lit(1))


def _unquoted(field: Column) -> Column:
    quoted = (F.length(field) >= 2) & F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"'))
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def tag_csv_lines(lines: DataFrame) -> DataFrame:
    """Telemetry fields of ``lines`` (line_id, file_name, line) with a reason where a line cannot be read.

    The line of a file with the least line_id is its header: names in any order and case,
    unknown ones are ignored.  Blank lines and repeats of the header are skipped.
    line_reason is ``header`` for all lines of a file that lacks a required column, ``fields``
    where the number of fields differs from the header's, and ``number`` where text stands for
    a number.  An empty field is null.
    """
    lines = lines.select("line_id", "file_name", F.coalesce("line", F.lit("")).alias("line"))
    first = lines.groupBy("file_name").agg(F.min(F.struct("line_id", "line")).alias("first")).select(
        F.col("file_name").alias("of_file"), F.col("first.line_id").alias("header_id"), F.lower("first.line").alias("header"))
    names = F.transform(csv_fields(F.col("header")), lambda f: F.btrim(_unquoted(f)))
    first = first.withColumn("names", names)
    rows = lines.join(first, F.col("file_name").eqNullSafe(F.col("of_file"))).filter(
        (F.btrim("line") != "") & ((F.lower("line") != F.col("header"))
                                   | ((F.col("line_id") == F.col("header_id")) & _lacks_columns())))
    wanted = F.array(*map(F.lit, TELEMETRY_TYPES))
    rows = rows.withColumn("fields", csv_fields(F.col("line"))).withColumn("cells", F.transform(wanted, lambda name: _unquoted(
        F.try_element_at("fields", F.nullif(F.array_position("names", name).cast("int"), F.lit(0))))))
    cells = {name: F.col("cells")[k] for k, name in enumerate(TELEMETRY_TYPES)}
    rows = rows.withColumns({name: _typed(cells[name], kind) for name, kind in TELEMETRY_TYPES.items()})
    no_number = F.lit(False)
    for name, kind in TELEMETRY_TYPES.items():
        if kind in _NUMERIC:
            no_number = no_number | (cells[name].isNotNull() & F.col(name).isNull())
    reason = (F.when(_lacks_columns(), "header").when(F.size("fields") != F.size("names"), "fields")
              .when(no_number, "number"))
    return rows.select("line_id", "file_name", "line", *TELEMETRY_TYPES, reason.alias("line_reason"))


_NUMERIC = ("bigint", "int", "double")


def _typed(text: Column, kind: str) -> Column:
    """``text`` as a value of ``kind``; numbers have a decimal point, and whole ones may be written with one."""
    if kind not in _NUMERIC:
        return text.try_cast(kind)
    value = F.when(F.btrim(text).rlike(_NUMBER), text.try_cast("double"))
    return value if kind == "double" else F.when(value == F.floor(value), value.try_cast(kind))


def _lacks_columns() -> Column:
    return F.size(F.array_except(F.array(*map(F.lit, CSV_REQUIRED)), "names")) > 0
