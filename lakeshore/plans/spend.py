"""Ingest, checks and reports over monthly spend CSV files.

``ingest_spend`` is the shared parse: header promotion, kept columns, rows
lacking Supplier or Reference dropped, amounts cleaned and one date format
chosen per file.  Per-file decisions (header, date format, validity) are small
per-file aggregates joined back to the records, never a window over a whole
file, so one very large file cannot pin a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.money import (
    LONG_MONTH_FORMAT,
    SHORT_MONTH_FORMAT,
    clean_currency,
    parse_month,
)
from lakeshore.session import read_table, scratch_dir, spread
from lakeshore.sources.spend_csv import (
    KEPT_COLUMNS,
    file_attributes,
    file_headers,
    promoted_headers,
    raw_records,
)

MINIMUM_TOTAL = 25000.0
RULES = ["schema", "has_date", "has_rows", "supplier_minimum"]
RECORD_COLUMNS = ["file_name", "line_no"] + KEPT_COLUMNS


def ingest_spend(lines: DataFrame, headers: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Clean typed spend records, one per data record with Supplier and Reference.

    Columns: file_name, line_no, Date (date), Expense_Type, Expense_Area,
    Supplier, Reference (strings), Amount (float), plus amount_text (the
    trimmed raw amount), date_format (the file's chosen format) and kept.
    """
    info, width = headers if headers is not None else file_headers(lines)
    raw = raw_records(lines, info, width).filter(
        F.col("Supplier").isNotNull() & F.col("Reference").isNotNull()
    )
    per_file = raw.groupBy("file_name").agg(
        F.count(parse_month(F.col("Date"), LONG_MONTH_FORMAT)).alias("_long_dates")
    )
    has_date_col = F.array_contains("kept", "Date")
    fmt = F.when(
        has_date_col,
        F.when(F.col("_long_dates") > 0, F.lit(LONG_MONTH_FORMAT)).otherwise(F.lit(SHORT_MONTH_FORMAT)),
    )
    with_fmt = raw.join(per_file, "file_name").withColumn("date_format", fmt)
    date = F.when(
        F.col("date_format") == LONG_MONTH_FORMAT, parse_month(F.col("Date"), LONG_MONTH_FORMAT)
    ).when(F.col("date_format") == SHORT_MONTH_FORMAT, parse_month(F.col("Date"), SHORT_MONTH_FORMAT))
    return with_fmt.select(
        "file_name",
        "line_no",
        date.alias("Date"),
        "Expense_Type",
        "Expense_Area",
        "Supplier",
        "Reference",
        clean_currency(F.col("Amount")).alias("Amount"),
        F.col("Amount").alias("amount_text"),
        "date_format",
        "kept",
    )


def spend_records(lines: DataFrame, headers: tuple[DataFrame, int] | None = None) -> DataFrame:
    """The published record columns of ``ingest_spend``."""
    return ingest_spend(lines, headers).select(*RECORD_COLUMNS)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "expense_lines"))


def expense_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spend CSV lines parsed into clean typed records."""
    return spend_records(_lines(spark, tables_dir))


def expense_header_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's column names from its second record, by position."""
    return promoted_headers(_lines(spark, tables_dir))


def file_kept_columns(lines: DataFrame, headers: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Per file, the kept column names in file order (empty when none)."""
    info, _ = headers if headers is not None else file_headers(lines)
    return info.select("file_name", "kept")


def expense_keep_named_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, which of the six named columns survive, underscored, in file order."""
    return file_kept_columns(_lines(spark, tables_dir))


def expense_amount_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw Amount text of every record and its cleaned number (null for bad text)."""
    recs = ingest_spend(_lines(spark, tables_dir))
    return recs.filter(F.array_contains("kept", "Amount")).select(
        "file_name", "line_no", "amount_text", "Amount"
    )


def all_files(lines: DataFrame) -> DataFrame:
    """Every file named in the lines table."""
    return lines.select("file_name").distinct()


def date_fallback_of(lines: DataFrame) -> DataFrame:
    """Per file: chosen date format and counts of parsed and unparsed records."""
    headers = file_headers(lines)
    recs = ingest_spend(lines, headers)
    counts = recs.groupBy("file_name").agg(
        F.count("Date").alias("parsed"),
        F.count(F.lit(1)).alias("_n"),
        F.max("date_format").alias("_fmt"),
    )
    kept = file_kept_columns(lines, headers)
    files = all_files(lines).join(kept, "file_name", "left").join(counts, "file_name", "left")
    has_date = F.coalesce(F.array_contains("kept", "Date"), F.lit(False))
    parsed = F.coalesce("parsed", F.lit(0))
    # A file without records has nothing in the long format, so it falls back.
    fmt = F.when(has_date, F.coalesce("_fmt", F.lit(SHORT_MONTH_FORMAT)))
    return files.select(
        "file_name",
        fmt.alias("date_format"),
        parsed.cast("long").alias("parsed"),
        (F.coalesce("_n", F.lit(0)) - parsed).cast("long").alias("unparsed"),
    )


def expense_date_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's date format, chosen once per file, with parse counts."""
    return date_fallback_of(_lines(spark, tables_dir))


def supplier_minimum_violations(records: DataFrame, minimum: float = MINIMUM_TOTAL) -> DataFrame:
    """(file_name, Supplier, total) pairs whose total is below ``minimum``.

    A null total (all amounts null) passes; exactly the minimum passes.
    """
    totals = records.groupBy("file_name", "Supplier").agg(
        F.sum(F.col("Amount").cast("double")).alias("total")
    )
    return totals.filter(F.col("total") < F.lit(minimum))


def supplier_minimum_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spend file, the suppliers whose total in that file is below £25,000."""
    return supplier_minimum_violations(spend_records(_lines(spark, tables_dir)))


def validate_files(
    lines: DataFrame, records: DataFrame | None = None, headers: tuple[DataFrame, int] | None = None
) -> DataFrame:
    """Per file, one row per rule with ``passed`` and the file's overall ``valid``.

    Rules: 'schema' (the kept columns are exactly the six, in order),
    'has_date', 'has_rows', 'supplier_minimum'.  Every rule is reported.
    """
    headers = headers if headers is not None else file_headers(lines)
    recs = records if records is not None else spend_records(lines, headers)
    counts = recs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("Date").alias("_dated")
    )
    failing = (
        supplier_minimum_violations(recs).groupBy("file_name").agg(F.count(F.lit(1)).alias("_bad"))
    )
    kept = file_kept_columns(lines, headers)
    files = (
        all_files(lines)
        .join(kept, "file_name", "left")
        .join(counts, "file_name", "left")
        .join(failing, "file_name", "left")
    )
    schema_ok = F.coalesce(F.col("kept") == F.array(*[F.lit(c) for c in KEPT_COLUMNS]), F.lit(False))
    checks = F.array(
        F.struct(F.lit("schema").alias("rule"), schema_ok.alias("passed")),
        F.struct(F.lit("has_date").alias("rule"), (F.coalesce("_dated", F.lit(0)) > 0).alias("passed")),
        F.struct(F.lit("has_rows").alias("rule"), (F.coalesce("_rows", F.lit(0)) > 0).alias("passed")),
        F.struct(
            F.lit("supplier_minimum").alias("rule"), (F.coalesce("_bad", F.lit(0)) == 0).alias("passed")
        ),
    )
    valid = F.aggregate(checks, F.lit(True), lambda acc, c: acc & c["passed"])
    return files.select("file_name", F.inline(checks), valid.alias("valid"))


def file_validity(
    lines: DataFrame, records: DataFrame | None = None, headers: tuple[DataFrame, int] | None = None
) -> DataFrame:
    """One row per file: file_name and valid."""
    return validate_files(lines, records, headers).groupBy("file_name").agg(F.min("valid").alias("valid"))


def expense_batch_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spend file checked as one batch against the four publishing rules."""
    return validate_files(_lines(spark, tables_dir))


def with_file_attributes(df: DataFrame) -> DataFrame:
    """Add unit, file_year, file_month and issue parsed from file_name."""
    return df.withColumns(file_attributes("file_name"))


def latest_issue_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records of the latest issue of every (unit, month) file; older issues dropped.

    ``files`` names all files, so an issue without records still replaces the one before.
    """
    files = with_file_attributes(files.select("file_name").distinct())
    latest = files.groupBy("unit", "file_year", "file_month").agg(F.max("issue").alias("issue"))
    chosen = files.join(latest, ["unit", "file_year", "file_month", "issue"]).select("file_name")
    return records.join(chosen, "file_name")


def supplier_monthly_totals_of(records: DataFrame, files: DataFrame) -> DataFrame:
    """Total amount and record count per supplier and month."""
    return latest_issue_records(records, files).groupBy("Supplier", F.col("Date").alias("month")).agg(
        F.sum(F.col("Amount").cast("double")).alias("total"),
        F.count(F.lit(1)).alias("records"),
    )


def supplier_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each supplier received each month, latest issue of every file."""
    lines = _lines(spark, tables_dir)
    return supplier_monthly_totals_of(spend_records(lines), lines)


def supplier_spend_top_of(records: DataFrame, files: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` suppliers with the largest totals; ties by supplier text."""
    per_supplier = latest_issue_records(records, files).groupBy("Supplier").agg(
        F.coalesce(F.sum(F.col("Amount").cast("double")), F.lit(0.0)).alias("total"),
        F.count_distinct("file_name").alias("files"),
    )
    top = per_supplier.orderBy(F.desc("total"), F.asc("Supplier")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc("Supplier")))
    return top.select(rank.cast("int").alias("rank"), "Supplier", "total", "files")


def supplier_spend_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 suppliers that received the most money across all units."""
    lines = _lines(spark, tables_dir)
    return supplier_spend_top_of(spend_records(lines), lines)


def hash_keys(records: DataFrame) -> DataFrame:
    """Supplier and expense type replaced by their 32-bit Murmur3 keys (seed 42)."""
    return records.select(
        "file_name",
        "line_no",
        F.hash("Supplier").alias("supplier_hash"),
        F.hash("Expense_Type").alias("expense_type_hash"),
    )


def expense_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean record keyed by the hashes of its supplier and expense type."""
    return hash_keys(spend_records(_lines(spark, tables_dir)))


def hash_collisions_of(records: DataFrame) -> DataFrame:
    """Distinct dimension values whose 32-bit keys collide, per dimension and hash."""
    values = records.select(
        F.inline(
            F.array(
                F.struct(F.lit("supplier").alias("dimension"), F.col("Supplier").alias("value")),
                F.struct(F.lit("expense_type").alias("dimension"), F.col("Expense_Type").alias("value")),
            )
        )
    ).filter(F.col("value").isNotNull())
    distinct_values = values.distinct().withColumn("hash", F.hash("value"))
    shared = distinct_values.groupBy("dimension", "hash").agg(
        F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_n") > 1)
    # Only colliding hashes are gathered into arrays, so each list is tiny.
    return (
        distinct_values.join(shared.select("dimension", "hash"), ["dimension", "hash"])
        .groupBy("dimension", "hash")
        .agg(F.array_sort(F.collect_list("value")).alias("values"))
    )


def expense_hash_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier or expense-type values whose 32-bit keys collide."""
    return hash_collisions_of(spend_records(_lines(spark, tables_dir)))


# Bucket boundaries of spend amounts: below 0, under 25k, under 100k, under 1m, the rest.
AMOUNT_SPLITS = [float("-inf"), 0.0, 25000.0, 100000.0, 1000000.0, float("inf")]


def bucketize_amounts(records: DataFrame, stage_path: str) -> DataFrame:
    """Bin Amount with a saved and reloaded ``Bucketizer``.

    The stage is written to ``stage_path`` and read back before use, so changes
    to the in-memory stage after saving have no effect on the result.
    """
    from pyspark.ml.feature import Bucketizer

    stage = Bucketizer(
        splits=AMOUNT_SPLITS, inputCol="_amount", outputCol="bucket", handleInvalid="keep"
    )
    stage.write().overwrite().save(stage_path)
    stage.setSplits([float("-inf"), float("inf")])
    loaded = Bucketizer.load(stage_path)
    prepared = records.select("file_name", "line_no", "Amount", F.col("Amount").cast("double").alias("_amount"))
    return loaded.transform(prepared).select("file_name", "line_no", "Amount", "bucket")


def amount_bucketize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean amount binned into fixed ranges by a saved and reloaded stage."""
    return bucketize_amounts(spend_records(_lines(spark, tables_dir)), scratch_dir(spark, "bucketizer"))
