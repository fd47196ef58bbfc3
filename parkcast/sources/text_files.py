"""Readers for text, JSON and CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    from_json,
    inline,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamReader

from parkcast.errors import InputError
from parkcast.functions.delimited import NULL_TOKEN
from parkcast.operators.columns import (
    clean_column_names,
    try_cast_text,
    infer_types,
    normalize_columns,
)
from parkcast.session import checkpoint

CSV_OPTIONS = {"escape": '"', "nullValue": NULL_TOKEN, "emptyValue": NULL_TOKEN}


def read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read all matching files under `folder` as rows of `file_name`, `line_no` and `line`."""
    lines = read_lines_with_splits(spark.read, folder, pattern)
    if lines.isEmpty():
        raise InputError(f"{folder} has no lines in files like {pattern}")
    return with_line_numbers(lines)


def read_lines_with_splits(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    """Read each `line` of the matching files with its file path and input split offset."""
    return reader.text(
        folder, recursiveFileLookup=True, pathGlobFilter=pattern
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def with_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Add a per-file `line_no` to `read_lines_with_splits` output, which must be in read order.

    Lines are numbered within their input split, then offset by the line count of the preceding
    splits. This avoids processing a large file in a single task.
    """
    split_key = ["file_name", "split_start"]
    lines = checkpoint(raw_lines.withColumn("serial", monotonically_increasing_id()))
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = lines.groupBy(split_key).agg(
        (cumulative_count - F.max("serial")).alias("shift")
    )
    return lines.join(offsets, split_key).selectExpr(
        "url_decode(replace(file_name, '+', '%2B')) AS file_name",
        "serial + shift AS line_no",
        "line",
    )


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files that contain either JSON Lines or a single multiline JSON document.

    Any other layout raises `InputError`, since Spark would read only the file's first document.
    """
    file_path = col("_metadata.file_path").alias("file")
    lines = (
        spark.read.text(path)
        .select(file_path, "value")
        .filter(col("value").rlike(r"\S"))
    )
    file_stats = checkpoint(
        lines.groupBy("file").agg(
            every(col("value").rlike(r"(?s)^\s*\{.*\}\s*\z")).alias("by_line"),
            count_if(col("value").startswith("{")).alias("documents"),
        )
    )
    if invalid_file := file_stats.filter("NOT by_line AND documents > 1").first():
        raise InputError(
            f"{invalid_file.file} has several documents, but not one whole one on each line"
        )
    json_lines = lines.join(file_stats.filter("by_line"), "file", "left_semi")
    multiline_documents = spark.read.json(path, schema, multiLine=True).select(
        "*", file_path
    )
    return (
        multiline_documents.join(file_stats.filter("NOT by_line"), "file", "left_semi")
        .drop("file")
        .unionByName(json_lines.select(inline(array(from_json("value", schema)))))
    )


def read_csv_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines of `<namespace>/<table>/*.csv`, taking schema and table names from the path."""
    return read_lines(spark, folder, "*.csv").selectExpr(
        "file_name",
        "line_no",
        "split_part(file_name, '/', -3) AS schema_name",
        "split_part(file_name, '/', -2) AS table_name",
        "line",
    )


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files with a header and normalize the column names.

    Types missing from `column_types` are inferred from all values, which costs an extra pass.
    Empty fields and the string NULL are read as null.
    """
    first_record = spark.read.csv(path, escape='"').first() or ()
    header = [field or "" for field in first_record]
    if not header or (
        column_types and column_types.keys().isdisjoint(clean_column_names(header))
    ):
        raise InputError(f"{path} has no header")
    # Spark can validate that headers match across files only if it doesn't rename any column.
    needs_renaming = len(
        {name.lower() for name in header} - {"", NULL_TOKEN.lower()}
    ) < len(header)
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=needs_renaming, **CSV_OPTIONS
    )
    raw_df = normalize_columns(raw_df.toDF(*header))
    column_types = {
        **infer_types(raw_df.drop(*(column_types or ()))),
        **(column_types or {}),
    }
    return raw_df.select(
        *(
            try_cast_text(raw_df[name], column_types[name]).alias(name)
            for name in raw_df.columns
        )
    )
