import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from grainsight.cli import main
from grainsight.plans import (
    commodities_sql,
    fertilizer,
    fertilizer_sql,
    nutrition_sql,
    phases_sql,
    price_index_sql,
    spending_sql,
)
from grainsight.plans.refresh import refresh_all_reports
from tests.builders import indicator, write_rows
from tests.support import assert_rows_equal, read_csv_files, run_sql, read_parquet_rows

OUTPUTS = {
    "ipc_data": ("phase_rankings_live", phases_sql.PHASE_SNAPSHOT),
    **{
        f"ipc_phase_{n}": (
            "phase_rankings_live",
            f"FROM ({phases_sql.PHASE_RANKINGS_LIVE}) WHERE phase = 'phase_{n}'",
        )
        for n in (2, 3, 4, 5, "3plus")
    },
    "stunting_top_countries_bar": ("stunting_ranking", nutrition_sql.STUNTING_RANKING),
    "food_share_chart": ("food_share_vs_income", spending_sql.FOOD_SHARE_VS_INCOME),
    "food_commodity_chart": (
        "commodity_price_history",
        commodities_sql.COMMODITY_PRICE_HISTORY,
    ),
    "ifpri_restriction": ("export_restrictions", price_index_sql.EXPORT_RESTRICTIONS),
    "potash_map": ("dependence_map", fertilizer_sql.DEPENDENCE_MAP),
}


def read_logged_timestamps(output_dir: str) -> list[datetime]:
    files = Path(output_dir, "updates").glob("*.csv")
    return [
        datetime.fromisoformat(line)
        for file in files
        for line in file.read_text().splitlines()
    ]


def test_refresh_logs_only_on_success_and_rerun_does_not_duplicate_rows(
    spark, awkward_dir, out, monkeypatch
):
    def raise_disk_full(*_, **__):
        raise OSError("the disk is full")

    with monkeypatch.context() as patch:
        patch.setattr(fertilizer, "write_csv", raise_disk_full)
        with pytest.raises(OSError, match="disk is full"):
            refresh_all_reports(spark, awkward_dir, output_dir=out)
    assert Path(out, "ipc_data").exists() and read_logged_timestamps(out) == []

    expected = [
        (output, report, len(run_sql(sql, awkward_dir)))
        for output, (report, sql) in OUTPUTS.items()
    ]
    assert_rows_equal(refresh_all_reports(spark, awkward_dir, output_dir=out), expected)
    assert len(read_logged_timestamps(out)) == 1

    main(["refresh", awkward_dir, out])
    assert len(read_logged_timestamps(out)) == 2
    assert [len(read_csv_files(f"{out}/{output}")[1]) for output in OUTPUTS] == [
        count for *_, count in expected
    ]


def test_missing_column_fails_refresh_before_writing(
    spark, awkward_dir, tmp_path, out, capsys
):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "tables")
    shapes_path = data_dir / "map_shapes.parquet"
    pq.write_table(pq.read_table(shapes_path).drop_columns("geom"), shapes_path)
    with pytest.raises(SystemExit, match="1"):
        main(["refresh", str(data_dir), out])
    assert "map_shapes lacks the column(s) geom" in capsys.readouterr().err
    assert not Path(out).exists()


def test_unknown_series_fails_before_overwriting_output(
    spark, awkward_dir, tmp_path, out, capsys
):
    ranking_args = ["run", "stunting_ranking", awkward_dir, f"output_dir={out}"]
    main(ranking_args)
    published_paths = sorted(Path(out).rglob("*"))
    data_dir = shutil.copytree(awkward_dir, tmp_path / "tables")
    write_rows(
        data_dir / "indicator_wide.parquet",
        "indicator_wide",
        [indicator("ALD", {}, series="RENAMED")],
    )
    for command in ([*ranking_args, "series=NOPE"], ["refresh", str(data_dir), out]):
        with pytest.raises(SystemExit, match="1"):
            main(command)
        assert (
            "There is no series" in capsys.readouterr().err
            and sorted(Path(out).rglob("*")) == published_paths
        )


def test_missing_table_error_includes_table_name(spark, tmp_path, out):
    with pytest.raises(FileNotFoundError, match="The input table countries is missing"):
        refresh_all_reports(spark, str(tmp_path), output_dir=out)


def test_cli_runs_job_and_saves_result(spark, awkward_dir, out):
    main(
        [
            "run",
            "import_dependence",
            awkward_dir,
            "years=[2013]",
            "fertilizers=Urea",
            "--save",
            out,
        ]
    )
    assert {row["fertiliser"] for row in read_parquet_rows(out)} == {"Urea"}


def test_cli_accepts_single_value_for_list_parameter(spark, awkward_dir, capsys):
    main(
        [
            "run",
            "commodity_price_history",
            awkward_dir,
            "commodities=Maize",
            "start_date=2022-12-01",
        ]
    )
    assert "|maize|date_popup|" in capsys.readouterr().out


def test_cli_lists_jobs_and_rejects_unknown_parameters(capsys):
    main(["list"])
    assert "stunting_ranking" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "gdp_latest", "tables", "colour=red"])
    assert "it takes: release, target_year, min_year" in capsys.readouterr().err
