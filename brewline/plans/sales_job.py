"""The sales feature job: raw till log in, feature table and quarantine out.

Every sale is classified once.  Grammar-valid lines are split into fields,
standardized row by row, looked up against the broadcast dimensions and
checked; a single ``outcome`` column then says whether the row is silently
dropped by the promotion rule, rejected with a reason, or kept as a feature
row.  The feature table, the rejects and the stage counts are all views of
that one classification, so the log is parsed once per run and the sales are
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.config import DEFAULT_RULES, RECORD_FIELDS, REJECT_REASONS, SalesRules
from brewline.functions.grammar import parts_fit, record_parts
from brewline.functions.prices import converted_price
from brewline.functions.records import key_value_record
from brewline.functions.timestamps import iso_local_text
from brewline.functions.encoding import vector_text
from brewline.operators.cleaning import (
    normalize_promotions,
    promotion_without_user,
    split_record_fields,
)
from brewline.operators.features import scale_temperature
from brewline.operators.once import add_columns_once
from brewline.operators.lookups import (
    attach_currency,
    attach_fx_rate,
    attach_location,
    attach_weather,
)
from brewline.operators.quality import fail_on_reject, failed_checks, first_failure, outcome
from brewline.operators.standardize import standardize_sales
from brewline.plans.inputs import Dimensions, SalesInputs, load_dimensions
from brewline.sources.dimensions import dimension_key_report, read_fx_rates, read_weather
from brewline.sources.runs import read_latest_runs, write_run_folder

LOG_KEYS = ("file_name", "line_no")

# Output columns of the feature table and where each comes from.
FEATURE_COLUMNS = (
    ("uuid", "uuid"),
    ("timestamp", "local_ts"),
    ("type", "type_vector"),
    ("size", "size_vector"),
    ("price", "price"),
    ("price_base", "price_base"),
    ("offer", "offer"),
    ("discount", "discount"),
    ("user_id", "user_id"),
    ("country", "country"),
    ("city", "city"),
    ("temperature", "temperature"),
    ("temperature_scaled", "temperature_scaled"),
)


def log_fields(lines: DataFrame, keep: tuple[str, ...] = LOG_KEYS) -> DataFrame:
    """Grammar-valid log lines split into fields, promotions normalized.

    The promotion rule is not applied here; :func:`classify` marks those rows,
    so the rule is evaluated once, next to the quality checks.
    """
    return normalize_promotions(split_record_fields(lines, keep))


def enrich(fields: DataFrame, dims: Dimensions, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Standardize and look up every sale: all columns the checks and features need."""
    dims.check("currencies", "rates", "locations", "weather")
    out = standardize_sales(fields, rules)
    out = attach_currency(out, dims.lookup("currencies"))
    out = attach_fx_rate(out, dims.lookup("rates"), rules)
    out = attach_location(out, dims.lookup("locations"))
    out = attach_weather(out, dims.lookup("weather"))
    out = out.withColumn("price_base", converted_price("amount", "rate"))
    return scale_temperature(out, dims.bounds)


def classify(
    fields: DataFrame,
    dims: Dimensions,
    rules: SalesRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``reject_reason`` and ``outcome`` (dropped_promotion, rejected or feature)."""
    enriched = enrich(fields, dims, rules)
    reason = first_failure(failed_checks(rules))
    return enriched.withColumn("reject_reason", reason).withColumn(
        "outcome", outcome(F.col("reject_reason"), promotion_without_user())
    )


def feature_rows(classified: DataFrame) -> DataFrame:
    """The feature table: valid sales with their encoded and enriched columns."""
    return classified.filter(F.col("outcome") == "feature").select(
        *[F.col(src).alias(name) for name, src in FEATURE_COLUMNS]
    )


def reject_rows(classified: DataFrame, keep: tuple[str, ...] = LOG_KEYS) -> DataFrame:
    """The quarantine: each rejected sale's fields and the first reason it fails."""
    return classified.filter(F.col("outcome") == "rejected").select(
        *keep, *RECORD_FIELDS, "reject_reason"
    )


def classify_log(
    spark: SparkSession,
    inputs: SalesInputs,
    month: str | None = None,
    rules: SalesRules = DEFAULT_RULES,
) -> DataFrame:
    """Classification of every grammar-valid line of the till log."""
    return classify_lines(spark, inputs.log(spark), inputs, month, rules)


def classify_lines(
    spark: SparkSession,
    lines: DataFrame,
    inputs: SalesInputs,
    month: str | None = None,
    rules: SalesRules = DEFAULT_RULES,
) -> DataFrame:
    """Classification of every grammar-valid line of ``lines``.

    ``lines`` has the log columns (file_name, line_no, value, ...) from any
    source, e.g. raw till files; the dimensions come from ``inputs``.
    """
    dims = load_dimensions(spark, inputs, month, rules)
    return classify(log_fields(lines), dims, rules)


def classify_field_feed(
    spark: SparkSession, inputs: SalesInputs, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Classification of every row of the structured field feed (no grammar step)."""
    dims = load_dimensions(spark, inputs, None, rules)
    return classify(normalize_promotions(inputs.raw(spark)), dims, rules)


def classify_every_line(
    lines: DataFrame, dims: Dimensions, rules: SalesRules = DEFAULT_RULES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Like :func:`classify`, but no line is left out: those that the grammar drops have
    the outcome ``dropped_grammar`` and null fields.  ``keep`` names columns of ``lines`` to carry.
    """
    parts = add_columns_once(lines.select("value", *[c for c in keep if c != "value"]), {"_fields": record_parts("value")})
    fields = parts.select(
        *keep,
        parts_fit("_fields").alias("_grammar_ok"),
        *[
            F.when(parts_fit("_fields"), F.get(F.col("_fields"), i)).alias(name)
            for i, name in enumerate(RECORD_FIELDS)
        ],
    )
    classified = classify(normalize_promotions(fields), dims, rules)
    return classified.withColumn(
        "outcome", F.when(~F.col("_grammar_ok"), F.lit("dropped_grammar")).otherwise(F.col("outcome"))
    )


def lost_lines(lines: DataFrame, dims: Dimensions, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Every line that gives no feature row: file_name, line_no, value and the reason.

    The reason is ``dropped_grammar``, ``dropped_promotion`` or the first quality check that the sale fails.
    """
    every = classify_every_line(lines, dims, rules, keep=(*LOG_KEYS, "value"))
    reason = F.when(F.col("outcome") == "rejected", F.col("reject_reason")).otherwise(F.col("outcome"))
    return every.filter(F.col("outcome") != "feature").select(*LOG_KEYS, "value", reason.alias("reason"))


def stage_counts(
    spark: SparkSession, inputs: SalesInputs, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Reconciliation of one run: rows in, dropped per step, rejected per reason, out.

    Every log line is classified,
    then a single global aggregate counts each stage; partial aggregation
    leaves one row per task to combine, whatever the data size.
    """
    dims = load_dimensions(spark, inputs, None, rules)
    classified = classify_every_line(inputs.log(spark), dims, rules)
    stage = F.col("outcome")
    labels: list[tuple[str, str, Column]] = [
        ("input", "", F.lit(True)),
        ("dropped_grammar", "", stage == "dropped_grammar"),
        ("dropped_promotion", "", stage == "dropped_promotion"),
        *[
            ("rejected", r, (stage == "rejected") & (F.col("reject_reason") == r))
            for r in REJECT_REASONS
        ],
        ("output", "", stage == "feature"),
    ]
    totals = classified.agg(
        *[F.count_if(cond).alias(f"n{i}") for i, (_, _, cond) in enumerate(labels)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("stage"), F.lit(r).alias("reason"), F.col(f"n{i}").alias("rows")
            )
            for i, (s, r, _) in enumerate(labels)
        ]
    )
    return totals.select(F.inline(rows))


def record_text(features: DataFrame) -> DataFrame:
    """Each feature row as the text record of the original job.

    ``{uuid=..., timestamp=..., type=[...], size=[...], price=..., offer=...,
    discount=..., userId=..., country=..., city=..., temperature=...}``; a null
    offer or discount is left out.
    """
    pairs = [
        ("uuid", F.col("uuid")),
        ("timestamp", iso_local_text("timestamp")),
        ("type", vector_text("type")),
        ("size", vector_text("size")),
        ("price", F.col("price")),
        ("offer", F.col("offer")),
        ("discount", F.col("discount")),
        ("userId", F.col("user_id")),
        ("country", F.col("country")),
        ("city", F.col("city")),
        ("temperature", F.col("temperature").cast("string")),
    ]
    return features.select(key_value_record(pairs).alias("record"))


FEATURES_SCHEMA = (
    "uuid string, timestamp timestamp_ntz, type array<int>, size array<int>, price string, "
    "price_base decimal(38,10), offer string, discount string, user_id string, country string, "
    "city string, temperature double, temperature_scaled double"
)
KEY_REPORT_SCHEMA = (
    "table_name string, date date, code string, row_count bigint, distinct_rows bigint, kept boolean"
)


def _place(folder: str, month: str | None) -> str:
    return folder if month is None else f"{folder}/month={month}"


def write_run(
    classified: DataFrame,
    output: str,
    keep: tuple[str, ...] = LOG_KEYS,
    month: str | None = None,
    strict: bool = False,
    key_report: DataFrame | None = None,
) -> None:
    """Write one run's tables ``features`` and ``rejects``, and ``dimension_keys`` where given.

    They become visible together and replace all earlier output of whole runs in
    ``output`` or, with ``month``, that of the month's runs; the two never mix (see
    :mod:`brewline.sources.runs`).  Rows the promotion rule drops are not written.  In
    strict mode the first rejected sale fails the run, which then leaves nothing.

    Each table is a pass over the log of its own: parsing twice costs less than a copy
    of all sales on the executors, and a lost executor costs only its tasks.
    """
    features, rejects = feature_rows(classified), reject_rows(classified, keep)
    if strict:
        checked = fail_on_reject(classified, F.col("outcome") == F.lit("feature"))
        features = checked.select(*[F.col(src).alias(name) for name, src in FEATURE_COLUMNS])
        rejects = rejects.limit(0)

    def write(run: str) -> None:
        features.write.parquet(f"{run}/features")
        rejects.write.parquet(f"{run}/rejects")
        if key_report is not None:
            key_report.write.parquet(f"{run}/dimension_keys")

    write_run_folder(classified.sparkSession, _place(output, month), write)


def read_run_features(
    spark: SparkSession, output: str, month: str | None = None, parts: str | None = None
) -> DataFrame:
    """The feature table of the latest run written by :func:`write_run`, or of all ``parts`` of a stream."""
    return read_latest_runs(spark, _place(output, month), FEATURES_SCHEMA, "features", parts)


def read_run_rejects(
    spark: SparkSession,
    output: str,
    keep: tuple[str, ...] = LOG_KEYS,
    month: str | None = None,
    parts: str | None = None,
) -> DataFrame:
    """The rejects of the latest run written by :func:`write_run`, with their reasons."""
    columns = [f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in (*keep, *RECORD_FIELDS, "reject_reason")]
    return read_latest_runs(spark, _place(output, month), ", ".join(columns), "rejects", parts)


def read_run_key_report(spark: SparkSession, output: str, month: str | None = None) -> DataFrame:
    """The report on repeated and null dimension keys of the latest run of the whole job."""
    return read_latest_runs(spark, _place(output, month), KEY_REPORT_SCHEMA, "dimension_keys")


def run_sales_feature_job(
    spark: SparkSession,
    inputs: SalesInputs,
    output: str,
    month: str | None = None,
    strict: bool = False,
    rules: SalesRules = DEFAULT_RULES,
) -> None:
    """Run the whole job and write its tables as one run in ``output/sales`` (see :func:`write_run`).

    The key report lists rate and weather keys that repeat or carry a null rate, and
    whether loading kept them.
    """
    dims = load_dimensions(spark, inputs, month, rules)
    classified = classify(log_fields(inputs.log(spark)), dims, rules)
    report = dimension_key_report(
        read_fx_rates(spark, inputs.fx_rates, month),
        read_weather(spark, inputs.weather, month),
        dims.rates.table,
        dims.weather.table,
    )
    write_run(classified, f"{output}/sales", month=month, strict=strict, key_report=report)
