"""CSV extracts in and CSV reports out.

Extracts arrive as CSV with a header. They are read with every column as
nullable text and bound by header name, so counts, years and ZIP codes keep
their exact spelling (`01234` stays `01234`) and column order does not matter.
Quotes follow RFC 4180 (a quote inside a quoted value is doubled), and
whitespace is kept on both read and write, because Spark's writer would
otherwise trim leading and trailing blanks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A text that no file holds. With it as the marker of NULL, an empty field is NULL and a quoted empty one is empty text.
_NO_TEXT = "\uffff\ufffe"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_text_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, multi_line: bool = True
) -> DataFrame:
    """Read CSV with a header; every column is nullable text, bound by header name.

    With `columns`, the result has exactly those columns in that order, looked
    up by name (case-insensitively) whatever order the file uses; a missing one
    raises an error naming it. An empty field is NULL, a quoted empty one is
    empty text. Quoted values may span lines, for which each file is read in one
    task; `multi_line=False` lets Spark split large files that are known to have
    no line breaks within values.
    """
    df = (
        spark.read.options(**_CSV_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "FAILFAST")
        .option("nullValue", _NO_TEXT)
        .option("emptyValue", "")
        .csv(path)
    )
    if columns is None:
        return df
    by_name = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in by_name]
    if missing:
        raise ValueError(f"CSV file {path} has no column '{missing[0]}'")
    return df.select(*[F.col(f"`{by_name[c.lower()]}`").alias(c) for c in columns])


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether any value in the CSV at `path` may have a line break in it, so that it needs `multi_line`.

    Spark splits large files for this look at them. If each line has an even number of
    quotes, no quoted value goes on in the next one. A carriage return may end a line
    too, so files that have any are taken to need it.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return bool(lines.agg(F.bool_or((quotes % 2 == 1) | F.contains("value", F.lit("\r")))).first()[0])


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write `df` as one CSV part file with a header, replacing the folder's content.

    Meant for ranked report tables, which are small; the single part is written
    by one task after the result has been computed in parallel.
    """
    df.coalesce(1).write.options(**_CSV_OPTIONS).mode("overwrite").csv(path)


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write `df` as CSV with a header, one part per partition, replacing earlier output.

    Compressed parts (`gzip`, say) are read back like plain ones, each in one task.
    """
    df.write.options(**_CSV_OPTIONS).option("compression", compression).mode("overwrite").csv(path)
