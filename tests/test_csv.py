"""Test the CSV readers against Python's `csv` module. All malformed files are synthetic."""

import csv
import gzip
import io
import random
from urllib.parse import unquote

import pytest
from pyspark.sql import DataFrameWriter

from tests.samples import csv_content, make_product
from tests.support import assert_same_rows, collect_rows, settings
from vitrine.plans.extract import export_columns, extract
from vitrine.session import WHOLE_FILE_BYTES, create_small_dataframe
from vitrine.sources.csv_files import parse_csv_contents, read_csv_files
from vitrine.sources.csv_records import MISSING_MARKERS
from vitrine.sources.csv_text import read_records
from vitrine.transform.cleaning import MissingColumnsError

BOM = "\N{BYTE ORDER MARK}"
FIELDS = [
    "",
    " ",
    "a",
    "\xe9\N{HERB}",
    "back\\",
    '5" brush',
    'a""b',
    '""',
    '"a,b"',
    '"say ""hi"""',
]
FIELDS += [
    '"two\nlines"',
    '"\r\n\r\n"',
    '",\n"',
    '"\n""\n,"',
    '"' + "long line\n" * 12 + '"',
]


def random_content(rng: random.Random) -> str:
    lines = [
        ",".join(rng.choices(FIELDS, k=rng.randint(1, 4)))
        for _ in range(rng.randrange(30))
    ]
    text = "".join(line + rng.choice(["\n", "\r\n", "\n\r\n"]) for line in lines)
    prefix = rng.choice(["", BOM]) + rng.choice(["", "\n" * 50])
    return prefix + rng.choice([text, text.rstrip("\r\n")])


def expected_records(contents: dict[str, str]) -> list[tuple]:
    expected = []
    for name, content in contents.items():
        records = [
            r
            for r in csv.reader(io.StringIO(content.removeprefix(BOM), newline=""))
            if r
        ]
        expected += [
            (name, record_no, records[0], fields)
            for record_no, fields in enumerate(records)
        ]
    return expected


def write_files(directory, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def with_file_basename(df):
    return df.selectExpr("substring_index(file, '/', -1)", "* EXCEPT (file)")


@pytest.fixture
def contents():
    rng = random.Random(3)
    return {f"{i}.csv": random_content(rng) for i in range(12)} | {"mark.csv": BOM}


def test_parses_csv_content_from_dataframe(spark, contents):
    contents_df = create_small_dataframe(
        spark, contents.items(), "file string, content string"
    )
    assert_same_rows(
        parse_csv_contents(contents_df).records, expected_records(contents)
    )


@pytest.fixture
def set_after_scan(spark, monkeypatch):
    """Set a Spark config value after the large files are scanned and staged as Parquet."""
    original_write = DataFrameWriter.parquet

    def patch_writer(key: str, value: int) -> None:
        def write_then_set_conf(*args, **kwargs):
            original_write(*args, **kwargs)
            spark.conf.set(key, value)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_then_set_conf)

    return patch_writer


@pytest.mark.parametrize(
    ("whole", "block"), [(10**6, 10**6), (0, 10**6), (0, 37), (600, 101)]
)
def test_reads_files_whole_or_in_blocks(
    spark, tmp_path, contents, set_after_scan, whole, block
):
    conf = {WHOLE_FILE_BYTES.key: whole, "spark.sql.files.maxPartitionBytes": block}
    # Use tiny blocks only for the text scan; the staged Parquet would get far too many partitions.
    set_after_scan("spark.sql.files.maxPartitionBytes", 128 << 20)
    expected = expected_records(contents)
    headers = dict.fromkeys(contents, []) | {
        name: header for name, _, header, _ in expected
    }
    with settings(spark, conf):
        files = read_csv_files(spark, write_files(tmp_path, contents))
        assert_same_rows(with_file_basename(files.records), expected)
        assert_same_rows(with_file_basename(files.headers), headers.items())


def test_whole_file_and_block_reads_match_on_random_bytes(spark, tmp_path):
    rng = random.Random(15)
    symbols = [
        b"a",
        b"a",
        b",",
        b'"',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b" ",
        b"\xff",
        BOM.encode(),
    ]
    prefixes = [b"", b"", BOM.encode(), 2 * BOM.encode(), b"\n" + BOM.encode()]
    for i in range(400):
        content = rng.choice(prefixes) + b"".join(
            rng.choices(symbols, k=rng.randrange(16))
        )
        (tmp_path / f"{i}.csv").write_bytes(content)
    whole_file_result = read_csv_files(spark, str(tmp_path))
    with settings(spark, {WHOLE_FILE_BYTES.key: 0}):
        block_result = read_csv_files(spark, str(tmp_path))
    assert_same_rows(block_result.records, whole_file_result.records)
    assert_same_rows(block_result.headers, whole_file_result.headers)


def test_reads_hidden_files_and_skips_only_commit_artifacts(
    spark, tmp_path, either_size
):
    for files in ("_old", "_temporary"):
        (tmp_path / files).mkdir()
    data_files = [".a.csv", "_b 1%.csv", "_k=v.csv", "_old/-c.csv", "d.csv"]
    contents = {
        name: f"Name\n{name}" + "\n" * 300 for name in [*data_files, "_temporary/e.csv"]
    }
    files = read_csv_files(
        spark, write_files(tmp_path, contents | {"_SUCCESS": "", "_z": ""})
    )
    listed_paths = [unquote(file) for _, file in sorted(collect_rows(files.listing))]
    assert listed_paths == [
        f"file:{tmp_path}/{name}" for name in sorted([*data_files, "_z"])
    ]
    combined_df = files.pool(files.products()).orderBy("row_id")
    assert [name for (name,) in collect_rows(combined_df.select("name"))] == data_files
    assert read_csv_files(spark, str(tmp_path / ".a.csv")).products().count() == 1


def test_all_readers_match_on_random_bytes():
    rng = random.Random(14)
    symbols = [
        b"a",
        b"a",
        b",",
        b'"',
        b'"',
        b"\n",
        b"\r\n",
        b"\r",
        b" ",
        b"\0",
        b"\xff",
    ]
    symbols += [BOM.encode(), b"NA", b"\\"]
    for _ in range(20_000):
        content = b"".join(rng.choices(symbols, k=rng.randrange(12)))
        first, *others = (
            [
                record
                for batch in read_records(content, width)
                for record in batch.to_pylist()
            ]
            for width in (None, 1, 2)
        )
        assert others == [first, first], content


def test_parses_long_files_with_and_without_ragged_record(spark):
    regular = BOM + csv_content(make_product(name=f'"{n}"\r\n') for n in range(9000))
    contents = {"regular": regular, "ragged": regular + "short,one"}
    contents_df = create_small_dataframe(
        spark, contents.items(), "file string, content string"
    )
    assert_same_rows(
        parse_csv_contents(contents_df).records, expected_records(contents)
    )


def test_reads_header_and_record_spanning_chunks_within_a_block(spark, tmp_path):
    multiline = '"' + "line\n" * 1200 + '"'
    contents = {
        "tall.csv": f"{multiline},b\n1,2\n{multiline},3\n4,5",
        "gap.csv": "h" + "\n" * 1100 + "1\n",
    }
    with settings(spark, {WHOLE_FILE_BYTES.key: 0}):
        files = read_csv_files(spark, write_files(tmp_path, contents))
        assert_same_rows(with_file_basename(files.records), expected_records(contents))


def test_parses_very_long_fields_and_records(spark):
    content = 'h\n"' + 'x""\n' * 200_000 + '"\n' + "," * 100_000
    contents_df = create_small_dataframe(
        spark, [(1, content)], "file int, content string"
    )
    sizes_df = (
        parse_csv_contents(contents_df)
        .data_records()
        .selectExpr("size(fields)", "length(fields[0])")
    )
    assert_same_rows(sizes_df, [(1, 600_000), (100_001, 0)])


def test_missing_markers_are_null_when_quoted_but_not_when_padded(spark):
    names = [*MISSING_MARKERS, " NA", "none"]
    content = csv_content(
        [make_product(name=name) for name in names], quoting=csv.QUOTE_ALL
    )
    contents_df = create_small_dataframe(
        spark, [(1, content)], "file int, content string"
    )
    names_df = (
        parse_csv_contents(contents_df).products().orderBy("record_no").select("name")
    )
    assert [name for (name,) in collect_rows(names_df)] == [None] * len(
        MISSING_MARKERS
    ) + [" NA", "none"]


def test_missing_path_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        extract(spark, str(tmp_path / "absent"))


def test_reads_compressed_files_subdirectories_and_special_character_names(
    spark, tmp_path
):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "b 100% [\xe9].csv").write_text("Name\nsecond\n")
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"Name\nfirst\n"))
    files = read_csv_files(spark, str(tmp_path))
    combined_df = files.pool(files.products()).orderBy("row_id")
    assert collect_rows(combined_df.select("name", files.file_no())) == [
        ("first", 0),
        ("second", 1),
    ]
    assert unquote(collect_rows(files.listing)[1][1]).endswith(
        "/day=1/b 100% [\xe9].csv"
    )


def test_extraction_profiles_every_file_and_logs_missing_columns(
    spark, tmp_path, caplog
):
    contents = {
        "empty.csv": "",
        "odd.csv": "Name,brand,Sku\na,b,1\na,b,1\na,NA\na,,\n1,2,3,4\n",
    }
    extraction = extract(spark, write_files(tmp_path, contents))
    assert_same_rows(
        with_file_basename(extraction.profile.drop("missing_columns")),
        [("empty.csv", False, 0, 0, 0, 0), ("odd.csv", False, 4, 3, 2, 4)],
    )
    assert collect_rows(extraction.malformed.select("record_no")) == [(5,)]
    short_record_df = extraction.records.where("record_no = 3")
    assert collect_rows(short_record_df.select("cells")) == [(["a", None, None],)]
    assert "2 of 2 files lack the column Brand" in caplog.text


def test_export_keeps_extra_columns_with_sanitized_names(spark, tmp_path):
    contents = {"a.csv": "Name,Brand,Price,Rank,name,row id,Row.Id\n", "empty.csv": ""}
    columns = export_columns(
        read_csv_files(spark, write_files(tmp_path, contents)).headers
    )
    assert list(columns)[4:] == ["extra_name", "extra_row_id", "extra_row_id_"]


def test_column_count_is_unlimited_unless_max_columns_is_set(spark, tmp_path):
    contents = {"wide.csv": ",".join(["Name,Brand,Price,Rank", *map(str, range(1200))])}
    headers_df = read_csv_files(spark, write_files(tmp_path, contents)).headers
    assert len(export_columns(headers_df)) == 1204
    with pytest.raises(ValueError, match="more than 100 columns"):
        export_columns(headers_df, max_columns=100)


def test_every_export_file_must_have_required_columns(spark, tmp_path):
    contents = {"a.csv": "Name,Brand,Price,Rank\n", "b.csv": "Name,Brand,Rank\n"}
    with pytest.raises(MissingColumnsError, match="price"):
        export_columns(read_csv_files(spark, write_files(tmp_path, contents)).headers)


def test_no_records_are_lost_when_cluster_scales_down_during_read(
    spark, tmp_path, set_after_scan
):
    contents = {
        "large.csv": csv_content(
            make_product(name=f"two\nlines {n}") for n in range(2000)
        )
    }
    # Spark derives the input split size from the number of cores available at scan time.
    conf = {
        WHOLE_FILE_BYTES.key: 0,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.leafNodeDefaultParallelism": 8,
    }
    set_after_scan("spark.sql.leafNodeDefaultParallelism", 3)
    with settings(spark, conf):
        files = read_csv_files(spark, write_files(tmp_path, contents))
        assert_same_rows(with_file_basename(files.records), expected_records(contents))
