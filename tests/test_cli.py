"""End-to-end tests for CLI arguments, output datasets and exit codes."""

import pytest

from catalogflow.cli import main
from catalogflow.history.maintenance import BrandDimension, ProductTable
from catalogflow.queries import all_queries
from catalogflow.storage.datasets import read_latest_dataset
from catalogflow.streaming.products import CurrentProducts
from tests.awkward import to_csv_bytes, make_product, make_capture, write_tables
from tests.helpers import collect_sorted_column, write_files


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` in a command with the test's temporary directory."""
    write_files(
        tmp_path,
        {"landing/shop.csv": to_csv_bytes([make_product(id=1), make_product(id=2)])},
    )
    write_tables(
        tmp_path / "tables",
        catalog_raw=[make_product(id=1)],
        catalog_snapshots=[make_capture(0, id=2, brand="New")],
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_stages_run_individually(spark, tmp_path, run):
    assert run("extract --landing @/landing --raw @/raw") == 0
    assert run("transform --raw @/raw --processed @/processed") == 0
    assert run("model --processed @/processed --folder @/model") == 0
    assert run("load --processed @/processed --target file://@/store") == 0
    assert run("reconcile --processed @/processed --remote @/mirror") == 0
    assert collect_sorted_column(
        read_latest_dataset(spark, f"{tmp_path}/mirror").rows, "id"
    ) == [1, 2]
    assert collect_sorted_column(
        read_latest_dataset(spark, f"{tmp_path}/store").rows, "id"
    ) == [1, 2]
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/model/dim_brand"), "brand_name"
    ) == ["lumé"]


@pytest.mark.parametrize(
    "command, written, rows",
    [
        (
            "daily --landing @/landing --root @/lake --target @/out --run-id today",
            "out",
            2,
        ),
        ("daily --landing @/landing --root @/lake --stages extract", "lake/raw", 2),
        (
            "warehouse --landing @/landing --root @/lake --target @/out",
            "out/fact_reviews",
            2,
        ),
        (
            "daily --landing @/landing --root @/lake --remote @/out --stages extract",
            "out",
            2,
        ),
        ("grow --landing @/landing --folder @/out", "out/rows/batch-0", 2),
        ("rescue --landing @/landing --accepted @/out --quarantine @/bad", "out", 2),
        (
            "backfill --snapshots @/tables/catalog_snapshots.parquet --processed @/out",
            "out",
            1,
        ),
        (
            "store-facts --snapshots @/tables/catalog_snapshots.parquet --folder @/out",
            "out",
            1,
        ),
        ("query brand_scorecard --data @/tables --output @/out", "out", 1),
        ("inspect files --landing @/landing --output @/out", "out", 1),
        ("inspect preview --landing @/landing --output @/out", "out", 2),
        ("inspect types --landing @/landing --output @/out", "out", 21),
    ],
)
def test_commands_write_expected_row_counts(
    spark, tmp_path, run, command, written, rows
):
    assert run(command) == 0
    assert spark.read.parquet(str(tmp_path / written)).count() == rows


def test_incremental_commands_initialize_and_update_tables(spark, tmp_path, run):
    inputs = "--export @/tables/catalog_raw.parquet --snapshots @/tables/catalog_snapshots.parquet"
    assert (
        run(f"merge-products {inputs} --folder @/products")
        == run(f"extend-brands {inputs} --folder @/brands")
        == 0
    )
    assert (
        run(
            "stream products --feed @/tables/catalog_snapshots.parquet --folder @/stream"
        )
        == 0
    )
    assert collect_sorted_column(
        ProductTable(spark, f"{tmp_path}/products").read(), "status"
    ) == ["inserted", "kept"]
    assert collect_sorted_column(
        BrandDimension(spark, f"{tmp_path}/brands").read(), "brand_name"
    ) == ["lumé", "new"]
    assert collect_sorted_column(
        CurrentProducts(spark, f"{tmp_path}/stream").read(), "id"
    ) == [2]


@pytest.mark.parametrize(
    "command, message",
    [
        ("transform --raw @/nothing --processed @/processed", "no finished dataset"),
        ("query brand_scorecards --data @", "there is no query"),
        ("query brand_scorecard --data @/nothing", "there is no dataset"),
        ("query clean_catalog --data @/tables --output @", "must lie apart"),
        ("query clean_catalog --data @/tables --output @/landing", "exists already"),
        (
            "rescue --landing @/landing --accepted @/out --quarantine @/out",
            "must lie apart",
        ),
        (
            "rescue --landing @/landing --accepted @/landing --quarantine @/out",
            "must lie apart",
        ),
        ("stream lookup --feed @ --folder @/stream", "needs --dimension"),
    ],
)
def test_failed_command_logs_error_and_returns_exit_code_one(
    run, caplog, command, message
):
    assert run(command) == 1
    assert message in caplog.text


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith((".", "?")) for line in lines)
