"""Data quality reports on raw exports and on the effect of migrating them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, regexp_replace, when

from tripflow.functions.clock import month_start, seconds_between
from tripflow.functions.delimited import strip_carriage_return
from tripflow.functions.expressions import named_exprs
from tripflow.functions.parsing import has_duration_shape, shorten_duration_units
from tripflow.operators.chains import merge_chains, migrate_rides, build_ride_histories
from tripflow.operators.cleaning import (
    CONVERSIONS,
    IS_CLEAN,
    IS_DROPPED,
    IS_FAULTY,
    IS_MALFORMED,
    select_clean_rides,
    validate_lines,
    validate_rows,
)
from tripflow.operators.groups import Groups
from tripflow.schemas import RAW_COLUMNS
from tripflow.staging import stage


def profile_raw_fields(raw: DataFrame) -> DataFrame:
    """Return each raw field's max length and its null, blank, distinct and unparseable counts."""
    values = raw.selectExpr(
        f"posexplode(array({', '.join(RAW_COLUMNS)})) AS (place, value)"
    )
    # Aggregate first so that each distinct value is parsed only once. The zero-count rows
    # guarantee an output row for every field, even if the export is empty.
    zero_counts = raw.sparkSession.range(len(RAW_COLUMNS), numPartitions=1).selectExpr(
        "int(id)", "string(NULL)", "0"
    )
    value_counts = (
        values.groupBy("place", "value")
        .agg(*named_exprs(n="count(*)"))
        .union(zero_counts)
    )
    is_unparseable = coalesce(
        *(
            when(expr(f"place = {RAW_COLUMNS.index(field)}"), isnull(parse("value")))
            for field, (_, parse) in CONVERSIONS.items()
        )
    )
    return (
        value_counts.withColumn("unreadable", is_unparseable)
        .groupBy(
            *named_exprs(field=f"array({', '.join(map(repr, RAW_COLUMNS))})[place]")
        )
        .agg(
            *named_exprs(
                n_null="sum(if(value IS NULL, n, 0))",
                n_blank="sum(if(trim(value) = '', n, 0))",
                n_distinct="count(value)",
                max_length="bigint(max(length(value)))",
                n_unreadable="sum(int(unreadable) * if(value IS NULL, 0, n))",
            )
        )
    )


def duration_shapes(raw: DataFrame) -> DataFrame:
    """Count rows per duration format (numbers masked as 9) and flag those that cleaning accepts."""
    duration_counts = raw.filter("duration IS NOT NULL").groupBy("duration").count()
    shape = regexp_replace(shorten_duration_units("duration"), "[0-9]+", "9").alias(
        "shape"
    )
    shapes = duration_counts.groupBy(shape).agg(
        *named_exprs(n_rows="sum(count)", example="min(duration)")
    )
    return shapes.withColumn("passes_filter", has_duration_shape("shape"))


def find_period_mismatches(rides: DataFrame) -> DataFrame:
    """Summarize the period codes that do not match their ride's start month (`yyyyMM`)."""
    expected_period = "string(year(start_ts) * 100 + month(start_ts))"
    mismatch_kind = r"""CASE
        WHEN period_code IS NULL THEN 'missing'
        WHEN period_code RLIKE r'\A\d{4}(0[1-9]|1[0-2])\z' THEN 'other_month'
        ELSE 'not_a_month' END"""
    return (
        rides.filter(f"period_code IS DISTINCT FROM {expected_period}")
        .groupBy(month_start("start_ts").alias("start_month"), "period_code")
        .agg(
            *named_exprs(
                kind=mismatch_kind, n_rows="count(*)", n_users="count(DISTINCT user_id)"
            )
        )
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Count each file's data lines by validation status and find the first to block migration."""
    conditions = {
        "n_lines": "true",
        "n_malformed": IS_MALFORMED,
        "n_dropped": IS_DROPPED,
        "n_faulty": IS_FAULTY,
        "n_clean": IS_CLEAN,
    }
    counts = {
        name: f"count_if(line_no > 1 AND {condition})"
        for name, condition in conditions.items()
    }
    first_bad = (
        f"min(if(line_no > 1 AND ({IS_MALFORMED} OR {IS_FAULTY}), line_no, NULL))"
    )
    return (
        validate_lines(lines)
        .groupBy("file_id")
        .agg(
            *named_exprs(
                **counts, first_bad_line=first_bad, can_migrate=f"{first_bad} IS NULL"
            )
        )
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate lines from earlier files, and the main source of the duplicates."""
    data_lines = lines.filter("line_no > 1").withColumn(
        "text", strip_carriage_return("line_text")
    )
    by_text = Groups.of(
        data_lines.filter("text <> ''").select("file_id", "text"), "text"
    )
    source_counts = (
        by_text.with_totals(source="min(file_id)")
        .rows.groupBy("file_id", "source")
        .count()
    )
    resent_filter = "FILTER (WHERE source < file_id)"
    return (
        source_counts.groupBy("file_id")
        .agg(
            *named_exprs(
                n_lines="sum(count)",
                n_resent=f"sum(count) {resent_filter}",
                main_source=f"min_by(source, struct(-count, source)) {resent_filter}",
            )
        )
        .filter("n_resent > 0")
    )


def compute_migration_funnel(raw: DataFrame) -> DataFrame:
    """Count the rows remaining after, and removed by, each stage of the migration."""
    validated = stage(validate_rows(raw).select("period_code", "parsed", "reason"))
    chains = merge_chains(build_ride_histories(select_clean_rides(validated)))
    rows_and_chains = validated.selectExpr(
        "coalesce(reason, 'clean') AS verdict"
    ).unionByName(chains.select("n_trips"), allowMissingColumns=True)
    drop_reasons = ["'missing_field'", "'signed_duration'", "'malformed_duration'"]
    stage_counts = {
        "raw": "count(verdict)",
        "complete": f"count_if(verdict NOT IN ({drop_reasons[0]}))",
        "unsigned": f"count_if(verdict NOT IN ({', '.join(drop_reasons[:2])}))",
        "well_shaped": f"count_if(verdict NOT IN ({', '.join(drop_reasons)}))",
        "clean": "count_if(verdict = 'clean')",
        "deduped": "coalesce(sum(n_trips), 0)",
        "merged": "count(n_trips)",
    }
    stack_args = ", ".join(
        f"{stage_no}, '{name}', {name}, {previous} - {name}"
        for stage_no, (previous, name) in enumerate(
            zip(["raw", *stage_counts], stage_counts), start=1
        )
    )
    return rows_and_chains.agg(*named_exprs(**stage_counts)).selectExpr(
        f"stack({len(stage_counts)}, {stack_args}) AS (stage_no, stage, n_rows, n_removed)"
    )


def compute_usage_totals(rides: DataFrame) -> DataFrame:
    """Total trips, ride time and riders per month and overall (`all`), pre- and post-migration."""
    rides = stage(rides)
    month = month_start("start_ts").alias("month")
    ride_s = F.sum(seconds_between("start_ts", "end_ts")).alias("ride_s")
    before = (
        rides.select(month, "duration_s")
        .rollup("month")
        .agg(*named_exprs(n_clean="count(*)", clean_s="sum(duration_s)"))
    )
    after = (
        migrate_rides(rides)
        .groupBy("user_id", month)
        .agg(*named_exprs(n="count(*)"), ride_s)
        .rollup("month")
        .agg(
            *named_exprs(
                n_trips="sum(n)",
                ride_s="sum(ride_s)",
                n_users="count(DISTINCT user_id)",
            )
        )
    )
    # A rollup over empty input has no grand total row, so always add a placeholder for it.
    total_row = rides.sparkSession.range(1, numPartitions=1).selectExpr(
        "date(NULL) AS month"
    )
    combined = before.unionByName(after, allowMissingColumns=True)
    sums = {metric: f"coalesce(sum({metric}), 0)" for metric in combined.columns[1:]}
    return (
        combined.unionByName(total_row, allowMissingColumns=True)
        .groupBy(*named_exprs(start_month="coalesce(left(string(month), 7), 'all')"))
        .agg(*named_exprs(**sums))
    )
