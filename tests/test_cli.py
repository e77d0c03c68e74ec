import json
import uuid

import pytest

from peerlift.cli import main
from peerlift.queries import catalog
from peerlift.schemas import ATTRIBUTION, FEATURE_PROFILES
from tests.support import list_parquet_files


def peerlift(command):
    main([*command.split(), "--run-date", "2025-02-05"])


@pytest.fixture(scope="module")
def places(odd, tmp_path_factory):
    """Write the ride and roster inputs, run the daily job on them, and return the input and output paths."""
    root = tmp_path_factory.mktemp("cli")
    odd.rides.write.parquet(f"{root}/rides")
    odd.roster.write.parquet(f"{root}/roster")
    peerlift(
        f"run --rides {root}/rides --roster {root}/roster --output {root}/model --segments 3 --starts 2"
    )
    return {name: f"{root}/{name}" for name in ("rides", "roster", "model")} | {
        "extract": odd.path("ride_extract")
    }


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )


def test_query_applies_run_config_options(spark, odd, tmp_path):
    peerlift(
        f"query default_segment --data {odd.folder} --default-segment -1 --save {tmp_path}/result"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result")
        .filter("customer_request_id IS NULL")
        .first()
        .cluster
        == -1
    )


def test_correct_rides_requires_order_id_column(odd, tmp_path):
    odd.rides.drop("order_id").write.parquet(f"{tmp_path}/rides")
    with pytest.raises(ValueError, match="order_id"):
        peerlift(
            f"correct-rides --load {tmp_path}/rides --extract {odd.path('ride_extract')} --output {tmp_path}"
        )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("extract-months --rides {rides}", "ride_months"),
        ("roll-population --rides {rides} --lookback-days 3", "rolling_population"),
        ("correct-rides --load {rides} --extract {extract}", "ride_log"),
        ("backfill-features --rides {rides}", "feature_history"),
        (
            "backfill-attribution --rides {rides} --roster {roster} --model {model}",
            "attribution_history",
        ),
        ("stream-rides --rides {rides}", "ingested_rides"),
        ("stream-features --rides {rides}", "customer_state"),
        ("stream-baseline --rides {rides} --model {model}", "live_baseline"),
        (
            "stream-target-daily --rides {rides} --roster {roster} --model {model}",
            "live_target_daily",
        ),
        (
            "stream-attribution --rides {rides} --roster {roster} --model {model}",
            "live_attribution",
        ),
        (
            "stream-sliding --rides {rides} --roster {roster} --model {model} --export {output}/plain",
            "plain",
        ),
        (
            "stream-matching --rides {rides} --roster {roster} --model {model}",
            "enrollment_matches",
        ),
    ],
)
def test_command_writes_output_table(places, tmp_path, command, table):
    peerlift(
        f"{command.format(**places, output=tmp_path)} --output {tmp_path} --history-start 2024-11-01"
    )
    assert list_parquet_files(tmp_path / table)
