"""Monthly "spend over £25,000" CSV files, stored one physical line per row.

Each file is its lines in ``line_no`` order.  Lines with no characters are
skipped; of the remaining records the first is a title (of any width), the
second names the columns, and the rest are data.  Fields are comma separated,
double-quote quoted (a doubled quote is a literal quote), trimmed, and an empty
field is null.

Header discovery never groups a whole file into one task: the first and second
record numbers come from per-file aggregates (partially combined on the map
side) that are joined back to the lines, so a very large file is as cheap as
many small ones, and Spark's adaptive planner broadcasts the per-file tables
when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import cut_lineage

# Options of the spend-file CSV dialect.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}

# The columns a published spend record keeps, as named in the header.
KEPT_HEADERS = ["Date", "Expense Type", "Expense Area", "Supplier", "Reference", "Amount"]
KEPT_COLUMNS = [h.replace(" ", "_") for h in KEPT_HEADERS]

# Path layout: spend/<unit>/<yyyy>/<mm>/spend-over-25k-<yyyy>-<mm>[-rev2].csv
_UNIT_RE = r"spend/([^/]+)/"
_PERIOD_RE = r"(\d{4})/(\d{2})/[^/]*$"
_REV_RE = r"-rev(\d+)\.csv$"
# A double-quoted CSV field, doubled quotes included.
_QUOTED_RE = r'"(?:[^"]|"")*"'


# White space of the dialect: every character up to the space, but no no-break space.
BLANKS = "".join(map(chr, range(33)))


def _csv_schema(width: int) -> str:
    return ", ".join(f"_c{i} string" for i in range(width))


def field_count(line: Column) -> Column:
    """Number of CSV fields on a line: separators outside quotes, plus one."""
    bare = F.regexp_replace(line, _QUOTED_RE, "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def parse_fields(line: Column, width: int) -> Column:
    """The line's first ``width`` CSV fields as an array of strings (empty → null).

    The struct from ``from_csv`` is referenced once per field; callers that
    parse many lines select it into its own column first (``parsed_struct``)
    so the parser runs once per line.
    """
    parsed = F.from_csv(line, _csv_schema(width), CSV_OPTIONS)
    return fields_of(parsed, width)


def parsed_struct(line: Column, width: int) -> Column:
    """The raw ``from_csv`` struct of a line (fields ``_c0`` …)."""
    return F.from_csv(line, _csv_schema(width), CSV_OPTIONS)


def fields_of(parsed: Column, width: int) -> Column:
    """Array of a parsed struct's fields without surrounding white space; empty fields are null."""
    trimmed = [F.btrim(parsed[f"_c{i}"], F.lit(BLANKS)) for i in range(width)]
    return F.array(*[F.when(field != F.lit(""), field) for field in trimmed])


def file_attributes(file_name: Column | str = "file_name") -> dict[str, Column]:
    """Unit, period and issue number taken from a spend-file path."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    rev = F.regexp_extract(f, _REV_RE, 1)
    return {
        "unit": F.regexp_extract(f, _UNIT_RE, 1),
        "file_year": F.regexp_extract(f, _PERIOD_RE, 1).try_cast("int"),
        "file_month": F.regexp_extract(f, _PERIOD_RE, 2).try_cast("int"),
        "issue": F.when(rev == "", F.lit(1)).otherwise(rev.try_cast("int")),
    }


def record_lines(lines: DataFrame) -> DataFrame:
    """Lines that are CSV records (at least one character)."""
    return lines.filter(F.col("line") != F.lit("")).select("file_name", "line_no", "line")


def header_lines(lines: DataFrame) -> DataFrame:
    """Per file, the line number, text and field count of its second record."""
    records = record_lines(lines)
    first = records.groupBy("file_name").agg(F.min("line_no").alias("_first_no"))
    after_title = records.join(first, "file_name").filter(F.col("line_no") > F.col("_first_no"))
    return (
        after_title.groupBy("file_name")
        .agg(F.min_by(F.struct("line_no", "line"), F.col("line_no")).alias("_h"))
        .select(
            "file_name",
            F.col("_h.line_no").alias("header_no"),
            F.col("_h.line").alias("header_line"),
            field_count(F.col("_h.line")).alias("header_fields"),
        )
    )


def parse_width(lines: DataFrame) -> int:
    """The most CSV fields in any file's header (one aggregate brought to the driver).

    Fields beyond a header have no name, so a junk line of many commas does not widen the parse.
    """
    row = header_lines(lines).agg(F.max("header_fields").alias("w")).first()
    return max(int(row["w"] or 1), 1)


def file_headers(lines: DataFrame, width: int | None = None) -> tuple[DataFrame, int]:
    """Per file: header_no, the header names array and the kept names; plus the parse width.

    The per-file table is small (one row per file) and is checkpointed, so the
    many later uses do not repeat header discovery.
    """
    width = width or parse_width(lines)
    headers = header_lines(lines)
    info = headers.select(
        "file_name",
        "header_no",
        F.slice(parse_fields(F.col("header_line"), width), 1, F.col("header_fields")).alias("header"),
    ).withColumn("kept", kept_columns(F.col("header")))
    return cut_lineage(info), width


def promoted_headers(lines: DataFrame) -> DataFrame:
    """One row per header field: file_name, col_index (0-based) and header text."""
    info, _ = file_headers(lines)
    return info.select("file_name", F.posexplode("header").alias("col_index", "header")).select(
        "file_name", F.col("col_index").cast("int"), "header"
    )


def kept_columns(header: Column) -> Column:
    """Header names that match a kept column exactly, underscored, in file order."""
    kept = F.filter(header, lambda h: h.isin(*KEPT_HEADERS))
    return F.transform(kept, lambda h: F.replace(h, F.lit(" "), F.lit("_")))


def raw_records(lines: DataFrame, info: DataFrame | None = None, width: int | None = None) -> DataFrame:
    """Data records with the kept fields as raw text, before any row is dropped.

    Columns: file_name, line_no, the six kept columns as strings (null when
    the file lacks the column), and ``kept`` (the file's kept names).  Each
    line is parsed once, in a projection of its own.
    """
    if info is None or width is None:
        info, width = file_headers(lines, width)
    # Lines are parsed before the per-file join, so filters on parsed fields
    # that the optimizer pushes into the join refer to the parsed array and
    # never re-inline the parser once per field.
    parsed_lines = (
        record_lines(lines)
        .select("file_name", "line_no", parsed_struct(F.col("line"), width).alias("_p"))
        .select("file_name", "line_no", fields_of(F.col("_p"), width).alias("_f"))
    )
    parsed = parsed_lines.join(
        info.select("file_name", "header_no", "header", "kept"), "file_name"
    ).filter(F.col("line_no") > F.col("header_no"))
    fields = F.col("_f")
    cols = []
    for header, name in zip(KEPT_HEADERS, KEPT_COLUMNS):
        pos = F.array_position("header", header)
        cols.append(F.when(pos > 0, F.get(fields, (pos - 1).cast("int"))).alias(name))
    return parsed.select("file_name", "line_no", *cols, "kept")


def file_lines(files: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Files given as bytes (path, content) as (file_name, line_no, line) rows.

    A line ends at ``\\n``, ``\\r`` or ``\\r\\n``, also inside quotes, and lines are
    numbered from 1.  Lines of white space alone become empty, so that they are
    no records.  A file without bytes has one empty line.
    """
    lines = F.split(F.decode(F.coalesce("content", F.lit(b"")), encoding), r"\r\n|\r|\n", -1)
    numbered = files.select(F.col("path").alias("file_name"), F.posexplode(lines).alias("at", "line"))
    line = F.when(F.btrim("line", F.lit(BLANKS)) == "", "").otherwise(F.col("line"))
    return numbered.select("file_name", (F.col("at") + 1).cast("int").alias("line_no"), line.alias("line"))


def list_spend_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """The files under ``folder``, at any depth, with their bytes."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(folder)


def read_spend_files(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1", glob: str = "*.csv") -> DataFrame:
    """Spend CSV files under ``folder`` as (file_name, line_no, line) rows.

    ``file_name`` is the full path, which still holds the
    ``spend/<unit>/<yyyy>/<mm>/`` layout the publishing job reads.
    """
    return file_lines(list_spend_files(spark, folder, glob), encoding)
