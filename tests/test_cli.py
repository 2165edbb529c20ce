"""Test the output and exit code of each CLI command."""

import pytest

from tests.samples import csv_content, make_product
from vitrine.cli import BAD_INPUT, CHECKS_FAILED, main
from vitrine.queries import find_queries


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_cli(*args, use_warehouse=True) -> tuple[int, str]:
        if use_warehouse:
            args += ("--warehouse", warehouse.root, "--prefix", warehouse.prefix)
        return main(list(map(str, args)), spark), capsys.readouterr().out

    return run_cli


def test_refresh_then_query_and_check(run, warehouse, tmp_path, awkward_dir):
    (tmp_path / "export.csv").write_text(
        csv_content([make_product(brand="Only Brand")])
    )
    exit_code, stdout = run("refresh", "--input", tmp_path)
    assert exit_code == 0 and "top_brands" in stdout
    _, stdout = run("sql", f"SELECT marque FROM {warehouse.prefix}mart.analyse_marques")
    assert "Only Brand" in stdout
    assert run("check")[0] == 0
    exit_code, stdout = run("check", "--rules", f"{awkward_dir}/quality_rules.parquet")
    assert exit_code == CHECKS_FAILED and "taux_reussite" in stdout


def test_extract_prints_profile_and_column_types(run, tmp_path):
    (tmp_path / "export.csv").write_text(csv_content([make_product()]))
    exit_code, stdout = run("extract", "--input", tmp_path, use_warehouse=False)
    assert exit_code == 0 and "doublons" in stdout and "bigint" in stdout


def test_failed_refresh_still_prints_reports(run, empty_dir):
    export_path = f"{empty_dir}/raw_products.parquet"
    exit_code, stdout = run("refresh", "--format", "parquet", "--input", export_path)
    assert exit_code == CHECKS_FAILED and "FAIL" in stdout


@pytest.mark.parametrize(
    "command", ["refresh", "refresh-folder", "merge", "quarantine"]
)
def test_missing_input_returns_bad_input_exit_code(run, tmp_path, command):
    assert run(command, "--input", tmp_path / "absent") == (BAD_INPUT, "")


@pytest.mark.parametrize(
    ("command", "table", "column"),
    [
        ("quarantine", "raw_products", "reason"),
        ("brand-keys", "raw_products", "marque_id"),
        ("violations", "stored_facts", "test"),
        ("publish", "stored_facts", "nb_published"),
        ("price-history", "product_updates", "valid_to"),
        ("merge", "product_updates", "is_live"),
    ],
)
def test_table_jobs(run, awkward_dir, command, table, column):
    exit_code, stdout = run(command, "--input", f"{awkward_dir}/{table}.parquet")
    assert exit_code == 0 and column in stdout


def test_daily_load_and_master(run, warehouse, awkward_dir):
    input_path = f"{awkward_dir}/catalog_files.parquet"
    exit_code, stdout = run(
        "daily", "--input", input_path, "--date", "2025-03-01", "--until", "2025-03-02"
    )
    assert exit_code == 0 and "2025-03-02" in stdout and "2025-03-03" not in stdout
    exit_code, stdout = run(
        "master",
        *(f"{awkward_dir}/{source}_products.parquet" for source in ("prior", "raw")),
    )
    assert exit_code == 0 and "nb_sources" in stdout
    for table in ("daily_facts", "mart.product_cross_reference"):
        assert (
            "true"
            in run("sql", f"SELECT count(*) > 0 FROM {warehouse.prefix}{table}")[1]
        )


def test_stream_processes_available_data_and_stops(
    spark, run, warehouse, awkward_dir, tmp_path
):
    updates_df = spark.read.parquet(f"{awkward_dir}/product_updates.parquet")
    updates_df.write.parquet(f"{tmp_path}/landing")
    assert run("stream", "catalog", "--input", tmp_path / "landing")[0] == 0
    assert warehouse.table("mart.live_brands").exists()
    assert run("stream", "updates", "--input", tmp_path / "landing")[0] == 0
    for table in ("live_brands", "current_products", "accepted_updates"):
        assert (
            "true"
            in run("sql", f"SELECT count(*) > 0 FROM {warehouse.prefix}{table}")[1]
        )


def test_sql_resolves_table_from_previous_session(spark, run, warehouse):
    warehouse.store("mart.extra", spark.range(4321))
    spark.sql(f"DROP DATABASE {warehouse.prefix}mart CASCADE")
    assert "4321" in run("sql", f"SELECT count(*) FROM {warehouse.prefix}mart.extra")[1]


def test_query_writes_full_result(spark, run, awkward_dir, tmp_path):
    output_path = str(tmp_path / "funnel")
    run(
        "query",
        "cleaning_funnel",
        "--input",
        awkward_dir,
        "--output",
        output_path,
        use_warehouse=False,
    )
    assert spark.read.parquet(output_path).count() == 5


def test_lists_all_queries_with_descriptions(run):
    lines = run("queries", use_warehouse=False)[1].splitlines()
    assert [line.split()[0] for line in lines] == list(find_queries())
    assert all(line.endswith(".") for line in lines)


def test_only_replaced_versions_are_listed_as_superseded(spark, run, warehouse):
    warehouse.store("t", spark.range(1))
    first_version = warehouse.table("t").latest_folder()
    assert run("superseded") == (0, "")
    warehouse.store("t", spark.range(2))
    assert run("superseded") == (0, f"{first_version}\n")
