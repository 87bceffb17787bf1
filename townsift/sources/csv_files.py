"""Strict CSV loading: each file is either loaded in full or rejected with a reason.

Columns are mapped by position and read as strings. Quoted fields may contain commas and line breaks,
and a doubled quote inside them is an escaped quote. An unquoted empty field is null; a quoted one is
an empty string. Backslashes are literal, nothing is trimmed, and a blank line is a record with one null field.

Spark's CSV reader skips blank lines, accepts unclosed quotes, and reads a file with multiline fields
in a single task. This module parses records with regular expressions instead, which still run in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.operators.ordering import (
    BlockedSequences,
    remaining_row_count,
    running_sum,
)
from townsift.operators.skew import salted_join
from townsift.sources.landing import read_files
from townsift.sources.scratch import materialize

UNCLOSED_QUOTE = "unclosed_quote"
WRONG_FIELD_COUNT = "wrong_field_count"
COMPRESSED = "compressed"
WHOLE_FILE_BYTES = 32 * 1024 * 1024

_BYTE_ORDER_MARK = "\ufeff"
# File extensions that make Spark's text reader decompress a file.
_COMPRESSED_NAME_PATTERN = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\z"
_QUOTED_PATTERN = r'"[^"]*+"'
_FIELD_PATTERN = rf'(?:[^",\r\n]++|{_QUOTED_PATTERN}|\r(?!\n))*+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_PATTERN}|\r(?!\n))*+'
_RECORD_END_PATTERN = r"(?:\r?\n|\z)"


@dataclass(frozen=True)
class CsvLoadResult:
    """The ``records`` parsed from valid files, numbered from 1 per file, and the ``rejected`` files."""

    records: DataFrame
    rejected: DataFrame


def parse_csv_files(
    files_df: DataFrame, columns: Sequence[str], header: bool
) -> CsvLoadResult:
    """Parse CSV files stored as ``file_name`` and ``content`` rows, without a shuffle.

    Other columns of ``files_df`` are copied to each record. The header, if any, is skipped without checking its fields.
    """
    content = F.col("content")
    header_pattern = _RECORD_PATTERN + _RECORD_END_PATTERN if header else ""
    is_valid = content.rlike(
        rf"\A{header_pattern}(?:(?!\z){_build_record_pattern(len(columns))}{_RECORD_END_PATTERN})*+\z"
    )
    all_records = F.regexp_extract_all(
        content, F.lit(rf"\G(?!\z)({_RECORD_PATTERN}){_RECORD_END_PATTERN}"), 1
    )
    records_df = (
        files_df.where(is_valid)
        .select(
            *files_df.drop("content").columns,
            F.posexplode(all_records).alias("record_no", "record"),
        )
        .withColumn(
            "record_no", F.col("record_no").cast("bigint") + (0 if header else 1)
        )
        .where(F.col("record_no") > 0)
    )
    rejected_df = files_df.where(~is_valid).select(
        "file_name", _rejection_reason(_count_quotes(content))
    )
    return CsvLoadResult(_split_fields(records_df, columns), rejected_df)


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    header: bool = True,
    names: str = "*",
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> CsvLoadResult:
    """Read a CSV file, or all files in a directory that match the ``names`` glob.

    A leading byte-order mark (BOM) is stripped. Files with a compression extension are rejected, since
    they cannot be split across tasks and their size on disk does not reflect their uncompressed size.

    Files up to ``whole_file_bytes`` are parsed whole. Larger files are split across tasks.
    """
    is_compressed = F.col("file_name").rlike(_COMPRESSED_NAME_PATTERN)
    content = F.col("content")
    content_without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    files_df = read_files(spark, path, names, whole_file_bytes).where(~is_compressed)
    parse_result = parse_csv_files(
        files_df.select("file_name", content_without_bom.alias("content")),
        columns,
        header,
    )
    compressed_df = (
        read_files(spark, path, names)
        .where(is_compressed)
        .select("file_name", F.lit(COMPRESSED))
    )
    small_result = CsvLoadResult(
        parse_result.records, parse_result.rejected.union(compressed_df)
    )
    lines_df = spark.read.text(path, lineSep="\n", pathGlobFilter=names).where(
        (F.col("_metadata.file_size") > whole_file_bytes)
        & ~F.col("_metadata.file_name").rlike(_COMPRESSED_NAME_PATTERN)
    )
    if lines_df.isEmpty():
        return small_result
    large_result = _parse_lines(lines_df, columns, header)
    return CsvLoadResult(
        small_result.records.unionByName(large_result.records),
        small_result.rejected.unionByName(large_result.rejected),
    )


def scan_csv_list(
    spark: SparkSession,
    path: str,
    column: str,
    names: str = "*",
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> CsvLoadResult:
    """Read single-column CSV files without a header. A blank line produces a row with a null value."""
    return scan_csv(
        spark,
        path,
        [column],
        header=False,
        names=names,
        whole_file_bytes=whole_file_bytes,
    )


def _parse_lines(
    lines_df: DataFrame, columns: Sequence[str], header: bool
) -> CsvLoadResult:
    """Reassemble lines into CSV records. A line starts a new record if an even number of quotes precedes it."""
    line = F.col("value")
    indexed_df = lines_df.select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        line,
    )
    is_record_start = (F.col("quotes") - _count_quotes(line)) % 2 == 0
    numbered_lines = (
        BlockedSequences.sort(indexed_df, "file_name", ["split", "place"])
        .with_measures(
            quotes=running_sum(_count_quotes(line)),
            end=running_sum(F.octet_length(line) + 1),
        )
        .with_measures(
            record_no=running_sum(is_record_start.cast("int")),
            lines_left=remaining_row_count(),
        )
    )
    # The text reader strips any BOM, but the file size still includes it.
    remaining_bytes = F.col("size") - (F.col("end") - 1)
    is_unterminated = (F.col("lines_left") == 1) & remaining_bytes.isin(
        0, len(_BYTE_ORDER_MARK.encode())
    )
    line_with_ending = F.when(is_unterminated, line).otherwise(
        F.concat(line, F.lit("\n"))
    )
    fragments_df = materialize(
        numbered_lines.rows.select(
            "file_name", "record_no", "quotes", "end", line_with_ending.alias("text")
        )
    )

    # An unclosed quote would turn the rest of the file into one record, so exclude those files before grouping.
    unclosed_df = (
        fragments_df.groupBy("file_name")
        .agg(F.max("quotes").alias("quotes"))
        .where(F.col("quotes") % 2 == 1)
    )
    record_text = F.array_join(
        F.array_sort(F.collect_list(F.struct("end", "text")))["text"], ""
    )
    records_df = materialize(
        salted_join(
            fragments_df, unclosed_df.select("file_name"), "file_name", "left_anti"
        )
        .groupBy("file_name", (F.col("record_no") - int(header)).alias("record_no"))
        .agg(F.regexp_replace(record_text, r"\r?\n\z", "").alias("record"))
        .where(F.col("record_no") > 0)
    )
    malformed_df = (
        records_df.where(
            ~F.col("record").rlike(rf"\A{_build_record_pattern(len(columns))}\z")
        )
        .select("file_name")
        .distinct()
    )
    rejected_df = unclosed_df.select(
        "file_name", F.lit(UNCLOSED_QUOTE).alias("reason")
    ).unionByName(malformed_df.withColumn("reason", F.lit(WRONG_FIELD_COUNT)))
    return CsvLoadResult(
        _split_fields(
            salted_join(records_df, malformed_df, "file_name", "left_anti"), columns
        ),
        rejected_df,
    )


def _build_record_pattern(num_fields: int) -> str:
    return ",".join([_FIELD_PATTERN] * num_fields)


def _count_quotes(text: Column) -> Column:
    return F.regexp_count(text, F.lit('"'))


def _rejection_reason(quote_count: Column) -> Column:
    return (
        F.when(quote_count % 2 == 1, UNCLOSED_QUOTE)
        .otherwise(WRONG_FIELD_COUNT)
        .alias("reason")
    )


def _split_fields(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    field_cols = {
        name: _unquote_field(F.get("record", index))
        for index, name in enumerate(columns)
    }
    return (
        records_df.withColumn("record", fields).withColumns(field_cols).drop("record")
    )


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_replace(field, r'"((?:[^"]++|"")*+)"', "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.contains('""'), unescaped).when(
        field != "", F.replace(field, F.lit('"'))
    )
