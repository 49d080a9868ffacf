"""Operators over a list of image URLs and captions awaiting download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.functions.urls import strip_outer_space, url_problem

URL_LIST_SCHEMA = "url string, caption string"
# Stands for a quoted empty field while reading, so that it stays apart from an
# unquoted empty field (null); it is turned back into the empty string.
_EMPTY = "\u0000empty\u0000"


def read_url_csv(spark: SparkSession, path: str, url_col: str = "url", caption_col: str = "caption") -> DataFrame:
    """Rows of a CSV list with a header, read with an explicit string schema.

    Fields may hold commas, doubled quotes and newlines: the reader uses ``"``
    as both quote and escape character and allows quoted fields over several
    lines.  Outer spaces are kept.  An unquoted empty field is null, a quoted
    one the empty string.
    """
    schema = f"{url_col} string, {caption_col} string"
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", _EMPTY)
        .option("mode", "FAILFAST")
        .csv(path)
    )

    def back(c: str) -> F.Column:
        return F.when(F.col(c) == F.lit(_EMPTY), F.lit("")).otherwise(F.col(c))

    return df.select(back(url_col).alias("url"), back(caption_col).alias("caption"))


def write_url_csv(df: DataFrame, path: str) -> None:
    """Write ``url, caption`` as CSV with a header, quoting so that :func:`read_url_csv` reads it back unchanged."""
    (
        df.select("url", "caption")
        .write.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode("errorifexists")
        .csv(path)
    )


def validate_url_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split URL lines into ``(valid, quarantined)``.

    ``valid`` has the URL trimmed of outer white space and the caption as it
    came; ``quarantined`` keeps the line as it came with ``reason``:
    ``null_url``, ``empty_url`` or ``bad_url``.
    """
    reason = url_problem("url")
    tagged = lines.withColumn("_reason", reason)
    valid = tagged.filter(F.col("_reason").isNull()).withColumn("url", strip_outer_space("url")).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def dedup_urls(valid: DataFrame) -> DataFrame:
    """One row per distinct (trimmed) URL: first line, its caption, lines and distinct captions.

    All four are mergeable aggregates, so a URL repeated on a third of the
    list is combined map-side.
    """
    s = valid.groupBy("url").agg(
        F.min(F.struct("line_no", "caption")).alias("_first"),
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("caption").alias("n_captions"),
    )
    return s.select(
        "url",
        F.col("_first.line_no").alias("first_line"),
        F.col("_first.caption").alias("caption"),
        F.col("n_lines").cast("bigint"),
        F.col("n_captions").cast("bigint"),
    )
