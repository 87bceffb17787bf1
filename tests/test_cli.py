"""End-to-end CLI tests, from source files to a validated mart and from searches to postings."""

from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, assert_rows, at
from townsift.cli import main
from townsift.queries.inputs import JOB_SITE
from townsift.sources.stored import KeyedTable, StoredTable

FILES = {
    "addresses.csv": 'company_id,address,total_spend\n007,"1 Row,\nBATH,\nBA1",10.5\n8,elsewhere,3\n',
    "cities.csv": "England\n\nBath*\n",
    "agents.txt": "",
}


def offered(data_dir):
    manifest = [(name, f"https://files.example.org/{name}") for name in FILES]
    responses = [(url, 1, at(), 200, 1, FILES[name]) for name, url in manifest]
    return write_tables(
        data_dir,
        {"file_manifest": manifest, "responses": responses, "raw_cities": [("Bath",)]},
    )


def download(data_dir, landing_dir):
    table_args = [
        "--manifest",
        f"{data_dir}/file_manifest.parquet",
        "--recorded",
        f"{data_dir}/responses.parquet",
    ]
    return main(["download", *table_args, "--landing", str(landing_dir)])


def test_batch_commands_end_to_end(spark, namespace, tmp_path, capsys):
    project_args = ["--namespace", namespace, "--location", f"{tmp_path}/tables"]
    landing_args = ["--landing", f"{tmp_path}/landing"]
    assert download(offered(tmp_path / "data"), tmp_path / "landing") == 0
    for _ in range(2):
        assert (
            main(
                [
                    "build",
                    *project_args,
                    *landing_args,
                    "--load-id",
                    "first",
                    "--strict",
                ]
            )
            == 0
        )
    assert_rows(
        spark.table(f"{namespace}.spend_mart"), [(1, "BATH", 10.5), (2, "OTHER", 3)]
    )

    assert (
        main(["load", *project_args, *landing_args])
        == main(["run", *project_args])
        == 0
    )
    assert_rows(
        spark.table(f"{namespace}.spend_mart"), [(1, "BATH", 21), (2, "OTHER", 6)]
    )
    assert main(["test", *project_args]) == 1

    assert main(["agents", *landing_args, "--expect", "agents_2.txt"]) == 1
    assert {"missing_file", "no_usable_line"} <= {
        cell.strip() for cell in capsys.readouterr().out.split("|")
    }


def test_watch_processes_landed_files_incrementally(spark, tmp_path):
    data_dir = offered(tmp_path / "data")
    landing_dir = tmp_path / "landing"
    args = [
        "watch",
        "spend-by-city",
        "--data",
        str(data_dir),
        "--landing",
        str(landing_dir),
        "--output",
        f"{tmp_path}/out",
    ]
    assert download(data_dir, landing_dir) == main(args) == 0
    (landing_dir / "addresses_2.csv").write_text("header\n9,nowhere,4\n")
    assert main(args) == 0
    totals_df = KeyedTable(spark, f"{tmp_path}/out/totals", ["city"]).read()
    assert_rows(totals_df, [("BATH", 1, 10.5, 1), ("OTHER", 2, 7, 2)])


def test_crawl_from_recorded_site_matches_reference_sql(spark, odd_dir, tmp_path):
    tables = {
        "searches": "searches",
        "recorded": "responses",
        "detail-pages": "detail_pages",
    }
    options = [
        f"--{option}={odd_dir}/{name}.parquet" for option, name in tables.items()
    ]
    options += [f"--{name}-url={url}" for name, url in vars(JOB_SITE).items()]
    assert main(["crawl", "postings", *options, "--output", str(tmp_path)]) == 0
    assert_matches_sql(
        StoredTable(spark, f"{tmp_path}/postings").read(),
        odd_dir,
        "crawl_searches_to_postings",
    )


def test_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0 and "spend_by_city " in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "spend_by_city",
                "--data",
                str(odd_dir),
                "--output",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), odd_dir, "spend_by_city"
    )


def test_refresh_from_recorded_site_matches_reference_sql(
    spark, odd_dir, tmp_path, capsys
):
    tables = {"searches": "searches", "recorded": "responses", "pages": "search_pages"}
    options = [
        f"--{option}={odd_dir}/{name}.parquet" for option, name in tables.items()
    ]
    options += [f"--{name}-url={url}" for name, url in vars(JOB_SITE).items()]
    assert (
        main(
            [
                "refresh",
                *options,
                f"--catalog={tmp_path}/known",
                f"--output={tmp_path}",
                "--run-id=monday",
            ]
        )
        == 1
    )
    assert "Incomplete searches" in capsys.readouterr().out
    assert_matches_sql(
        KeyedTable(spark, f"{tmp_path}/postings", ["job_id"]).read(),
        odd_dir,
        "refresh_postings",
    )
