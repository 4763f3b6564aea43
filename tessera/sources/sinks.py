"""Writers for the jobs' outputs: typed tables, quarantines and text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Store a typed result as Parquet; returns the path for reading back.

    An existing folder is an error unless the caller asks for another mode, so a
    job never replaces data it did not write."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def split_valid(df: DataFrame, is_valid: Column) -> tuple[DataFrame, DataFrame]:
    """Rows passing ``is_valid`` and the rest; a null test counts as not valid."""
    flag = F.coalesce(is_valid, F.lit(False))
    return df.where(flag), df.where(~flag)


def write_quarantine(df: DataFrame, path: str, reason: Column | str) -> str:
    """Store rejected rows with the reason they were set aside."""
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    return write_table(df.withColumn("quarantine_reason", reason_col), path)


def write_lines(df: DataFrame, path: str, line_col: str = "line",
                order_cols: list[str] | None = None) -> str:
    """Write report lines as a text folder, in ``order_cols`` order.

    A global sort range-partitions the lines, so part files hold consecutive
    lines and reading the folder in file-name order gives the report in order.
    """
    out = df
    if order_cols:
        out = out.orderBy(*order_cols)
    out.select(F.col(line_col).cast("string")).write.mode("errorifexists").text(path)
    return path


def write_delimited(df: DataFrame, path: str, sep: str, header: bool = False,
                    null_value: str = "\\N") -> str:
    """Delimited text that the readers in ``tessera.sources.files`` read back exactly:
    every value quoted, quotes doubled, nulls written as ``null_value``, empty
    strings as ``""``, white space kept."""
    (df.write.mode("errorifexists").option("nullValue", null_value)
     .option("sep", sep).option("header", str(header).lower())
     .option("quote", '"').option("escape", '"').option("quoteAll", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    return path


def write_tsv(df: DataFrame, path: str) -> str:
    """Tab-separated lines that ``read_tsv`` reads back exactly with ``escaped``: tabs,
    line ends and backslashes inside values are escaped, and nulls are ``\\N``."""
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        for char, mark in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            text = F.replace(text, F.lit(char), F.lit(mark))
        return F.coalesce(text, F.lit("\\N"))
    df.select(F.concat_ws("\t", *[field(c) for c in df.columns])).write.mode("errorifexists").text(path)
    return path
