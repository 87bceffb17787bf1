"""Test both CSV readers against a character-by-character reference parser."""

import bz2
import gzip
import random

import pytest

from tests.support import assert_rows, settings
from townsift.sources.csv_files import parse_csv_files, scan_csv, scan_csv_list
from townsift.sources.tables import create_local_table


def reference_parse_csv(content):
    """Parse CSV text into records, or return None if it has an unclosed quote."""
    records = []
    record = []
    value = None
    in_quotes = False
    pos = 0
    while pos < len(content):
        char, pair = content[pos], content[pos : pos + 2]
        pos += 1
        if in_quotes and pair == '""':
            value, pos = value + '"', pos + 1
        elif char == '"':
            value, in_quotes = value or "", not in_quotes
        elif in_quotes or (char not in ",\n" and pair != "\r\n"):
            value = (value or "") + char
        elif char == ",":
            record, value = [*record, value], None
        elif char == "\n":
            records = [*records, [*record, value]]
            record = []
            value = None
    if record or value is not None:
        records.append([*record, value])
    return None if in_quotes else records


def expected_load(files, width, header):
    rows, rejected = [], []
    for name, content in files.items():
        records = reference_parse_csv(content)
        if records is None:
            rejected.append((name, "unclosed_quote"))
        elif any(len(record) != width for record in records[header:]):
            rejected.append((name, "wrong_field_count"))
        else:
            rows += [
                (name, record_number, *record)
                for record_number, record in enumerate(records[header:], 1)
            ]
    return rows, rejected


def generate_random_files(width):
    """Generate synthetic CSV files with ``width`` columns, deliberately corrupting about half of them."""
    rng = random.Random(width)
    fields = ["", "a", " b ", "\\", "r\rs", "é😀"]
    fields += ['""', '"x,y"', '"l1\nl2\n\nl3"', '"c\r\nd"', '""""', '"q""r"', 'm"i,d"z']
    files = {}
    for i in range(120):
        lines = [
            ",".join(rng.choices(fields, k=width)) + rng.choice(["\n", "\r\n"])
            for _ in range(i % 9)
        ]
        text = "".join(lines)
        pos = rng.randrange(len(text) + 1)
        corrupted = [
            text[:pos],
            text[:-1],
            text[:pos] + rng.choice('",\n') + text[pos:],
        ]
        files[f"part {i}+%.csv"] = rng.choice([text, text, *corrupted])
    return files


@pytest.mark.parametrize(("width", "header"), [(3, True), (1, False)])
def test_parse_csv_files_matches_reference_parser(spark, width, header):
    files = generate_random_files(width)
    expected_rows, expected_rejected = expected_load(files, width, header)
    result = parse_csv_files(
        create_local_table(spark, files.items(), "file_name string, content string"),
        "abc"[:width],
        header,
    )
    assert len(expected_rows) > 100 and len(expected_rejected) > 10
    assert_rows(result.records, expected_rows)
    assert_rows(result.rejected, expected_rejected)


@pytest.mark.parametrize(("width", "header"), [(3, True), (1, False)])
def test_scan_csv_matches_reference_parser_for_whole_and_split_files(
    spark, as_if_large, tmp_path, width, header
):
    files = generate_random_files(width)
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    expected_rows, expected_rejected = expected_load(files, width, header)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "40",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        result = scan_csv(
            spark, str(tmp_path), "abc"[:width], header, whole_file_bytes=15
        )
        assert_rows(result.records, expected_rows)
        assert_rows(result.rejected, expected_rejected)


def test_scan_csv_list_reads_blank_lines_as_null_and_quoted_blanks_as_empty(
    spark, tmp_path
):
    (tmp_path / "cities.csv").write_bytes(b'England\r\n\r\n""\n York* \n')
    records_df = scan_csv_list(spark, str(tmp_path / "cities.csv"), "city").records
    assert_rows(
        records_df.drop("file_name"),
        [(1, "England"), (2, None), (3, ""), (4, " York* ")],
    )


def test_large_files_and_fields_are_not_truncated(spark):
    field = 'say ""hi"",\n' * 50_000
    content = "h\n" + "007,x\n" * 100_000 + f'last,"{field}"'
    files_df = create_local_table(
        spark, [("big.csv", content)], "file_name string, content string"
    )
    records_df = parse_csv_files(files_df, ["id", "text"], header=True).records
    assert_rows(
        records_df.where("id = 'last'"),
        [("big.csv", 100_001, "last", field.replace('""', '"'))],
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_strips_leading_bom_regardless_of_file_size(spark, tmp_path, whole_file_bytes):
    files = {
        "a": "England\n\ufeffYork",
        "b": '"Hull"\r\nEly\r',
        "c": "Ely\r\n",
        "d": "",
        "e": "\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode("utf-8-sig"))
    result = scan_csv_list(
        spark, str(tmp_path), "city", whole_file_bytes=whole_file_bytes
    )
    expected = [
        ("a", 1, "England"),
        ("a", 2, "\ufeffYork"),
        ("b", 1, "Hull"),
        ("b", 2, "Ely\r"),
        ("c", 1, "Ely"),
    ]
    assert_rows(result.records, [*expected, ("e", 1, None)])
    assert_rows(result.rejected, [])


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_rejects_compressed_files_regardless_of_file_size(
    spark, tmp_path, whole_file_bytes
):
    content = b'id,address\n1,"x,\nLEEDS,\ny"\n'
    files = {
        "a.csv": content,
        "b.csv.gz": gzip.compress(content),
        "c.bz2": bz2.compress(content),
        "d.GZ": b"cut",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    result = scan_csv(
        spark, str(tmp_path), ["id", "address"], whole_file_bytes=whole_file_bytes
    )
    assert_rows(result.records, [("a.csv", 1, "1", "x,\nLEEDS,\ny")])
    assert_rows(
        result.rejected,
        [(name, "compressed") for name in ("b.csv.gz", "c.bz2", "d.GZ")],
    )
