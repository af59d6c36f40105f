"""Reader for the manually maintained sheet of KHIS elements to load, exported as a delimited file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.operators.numbering import number_rows
from tritally.session import checkpoint

# Maps sheet headers to catalog column names.
SHEET_HEADERS = {
    "KHIS UID": "data_element",
    "Data Element Name": "element_name",
    "Data Element Code": "element_code",
    "Program Area": "program_area",
    "Dataset": "dataset",
}
ORDER_HEADER = "Row"
_CORRUPT_RECORD_COLUMN = "_unfit_line"

# RFC 4180 quoting.
_SHEET_CSV_OPTIONS = {"multiLine": True, "escape": '"'}


def read_catalog(
    spark: SparkSession, path: str, separator: str = ",", in_line_order: bool = False
) -> DataFrame:
    """Read the catalog sheet at `path`, a file or a folder of files with the same header row.

    Headers may appear in any order and with surrounding whitespace; extra columns are ignored. Empty cells become
    null and all others are preserved verbatim. `ordinal` numbers the rows in the order of the `Row` column, or in
    file order if `in_line_order` is set, for sheets without that column. In files with CR line endings, a carriage
    return inside a cell is read as a line feed.

    Raises `ValueError` unless each required header occurs exactly once. A malformed record fails the import.
    """
    line_separator = _detect_line_separator(spark, path)
    # With a two-character `lineSep`, the reader would rewrite line endings inside cells.
    options = _SHEET_CSV_OPTIONS | {"sep": separator, "lineSep": line_separator[-1]}
    header_row = spark.read.options(**options).csv(path).first() or ()
    headers = [(cell or "").strip() for cell in header_row]
    required_headers = (
        SHEET_HEADERS if in_line_order else {ORDER_HEADER: "row_no"} | SHEET_HEADERS
    )
    if invalid_headers := [
        header for header in required_headers if headers.count(header) != 1
    ]:
        raise ValueError(
            f"The catalog at {path} needs exactly one column for each of {invalid_headers}."
        )

    column_names = [f"cell_{index}" for index in range(len(headers))]
    schema = ", ".join(
        f"{name} string" for name in (*column_names, _CORRUPT_RECORD_COLUMN)
    )
    sheet = spark.read.options(**options).csv(
        path, schema, header=True, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    # With CRLF line endings, the reader leaves a trailing carriage return in the last cell.
    if line_separator == "\r\n":
        sheet = sheet.withColumn(
            column_names[-1], F.regexp_replace(column_names[-1], r"\r\z", "")
        )
    # Files read with `multiLine` are not splittable, so the IDs increase in line order within each file.
    position = F.struct("_metadata.file_path", F.monotonically_increasing_id()).alias(
        "place"
    )
    cells = F.array(*(F.nullif(name, F.lit("")) for name in column_names)).alias(
        "cells"
    )
    lines = checkpoint(sheet.select(position, cells, _CORRUPT_RECORD_COLUMN)).where(
        F.isnull(_CORRUPT_RECORD_COLUMN) | F.col(_CORRUPT_RECORD_COLUMN).rlike(r"\S")
    )

    def build_error_expr(reason: str) -> Column:
        return F.raise_error(
            F.concat_ws(" ", F.lit(f"A catalog line {reason}:"), "cells")
        )

    validated_cells = F.when(
        F.isnull(_CORRUPT_RECORD_COLUMN), F.col("cells")
    ).otherwise(build_error_expr("does not fit the headers"))
    parsed_df = lines.withColumns(
        {
            name: validated_cells[headers.index(header)]
            for header, name in required_headers.items()
        }
    )
    if not in_line_order:
        row_number_error = build_error_expr(
            f"has no whole number under {ORDER_HEADER!r}"
        )
        parsed_df = parsed_df.withColumn(
            "place", F.coalesce(F.col("row_no").try_cast("bigint"), row_number_error)
        )
    numbered_df = number_rows(parsed_df, ["place"], "ordinal").rows
    row_no = F.col("ordinal" if in_line_order else "place").alias("row_no")
    return numbered_df.select(row_no, "ordinal", *SHEET_HEADERS.values())


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line ending of the header row: LF, CR or CRLF."""
    unquoted = F.regexp_replace("value", '"[^"]*"?', "")
    line_separator = (
        F.when(unquoted.rlike(r"(?s)\r."), "\r")
        .when(F.col("value").endswith("\r"), "\r\n")
        .otherwise("\n")
    )
    return (spark.read.text(path, lineSep="\n").select(line_separator).first() or "\n")[
        0
    ]
