from pathlib import Path

import pytest

from skylull import Inputs, Study
from skylull.plans.delay_reports import store_delay_reports
from skylull.plans.studies import run_delay_study, run_traffic_study
from skylull.queries.delays_sql import DELAY_STUDY_RUN
from skylull.queries.traffic_sql import ROUTE_DURATION_SERIES, TRAFFIC_STUDY_RUN
from skylull.sources.tables import read_csv
from tests.support.comparison import assert_same_table, collect_sorted
from tests.support.failures import stopped_at
from tests.support.flights import csv_lines


def written(output_dir: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in output_dir.rglob("*")
        if path.is_file()
    }


def test_repeatedly_interrupted_traffic_study_matches_uninterrupted_run(
    spark, tables, duck, tmp_path
):
    inputs = Inputs.in_folder(spark, tables)
    for stage in ("/clean", "/avg_timedif_EHAM_EKCH", "/merged", "/series"):
        with stopped_at(stage):
            run_traffic_study(inputs, str(tmp_path))
    mtimes_before = written(tmp_path)

    counts_df = run_traffic_study(inputs, str(tmp_path))

    assert_same_table(counts_df, duck.sql(TRAFFIC_STUDY_RUN))
    assert mtimes_before.items() < written(tmp_path).items()
    merged_counts = {
        path.stem: len(csv_lines(path)) - 1 for path in tmp_path.glob("merged/*.csv")
    }
    assert len(merged_counts) == 18 and merged_counts.items() < set(
        duck.sql(TRAFFIC_STUDY_RUN).fetchall()
    )
    schema = (
        "result_set string, origin string, destination string, "
        "date date, avg_minutes double, position int"
    )
    series_df = read_csv(spark, [str(tmp_path / "series")], schema)
    assert_same_table(series_df, duck.sql(ROUTE_DURATION_SERIES))
    with pytest.raises(ValueError, match="other study parameters"):
        run_traffic_study(inputs, str(tmp_path), Study(min_seats=100))


def test_delay_reports_can_be_generated_later_without_raw_feed(
    spark, tables, duck, tmp_path
):
    clean_counts_df = run_delay_study(
        Inputs.in_folder(spark, tables), str(tmp_path), report=False
    )
    assert {name for name, count in collect_sorted(clean_counts_df) if count} <= {
        "clean"
    }
    with stopped_at("/routesnocovid"):
        run_delay_study(Inputs(spark), str(tmp_path), clean=False)
    mtimes_before = written(tmp_path)

    counts_df = run_delay_study(Inputs(spark), str(tmp_path), clean=False)

    assert_same_table(counts_df, duck.sql(DELAY_STUDY_RUN))
    assert mtimes_before.items() < written(tmp_path).items()
    assert [
        len(list(report_dir.glob("*.csv"))) for report_dir in tmp_path.glob("reports/*")
    ] == [1] * 8
    with pytest.raises(FileExistsError):
        store_delay_reports(spark, str(tmp_path / "clean"), str(tmp_path / "reports"))


@pytest.mark.parametrize("run", [run_traffic_study, run_delay_study])
def test_resuming_study_with_different_inputs_raises(run, spark, data_root, tmp_path):
    with stopped_at("/clean", published=True):
        run(Inputs.in_folder(spark, str(data_root / "sf0.001")), str(tmp_path))
    with pytest.raises(ValueError, match="other inputs"):
        run(Inputs.in_folder(spark, str(data_root / "sf0.01")), str(tmp_path))


def test_reports_reject_missing_or_incomplete_cleaned_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="missing"):
        run_delay_study(Inputs(spark), str(tmp_path), clean=False)
    (tmp_path / "clean").mkdir()
    with pytest.raises(FileNotFoundError, match="unfinished"):
        run_delay_study(Inputs(spark), str(tmp_path), clean=False)
