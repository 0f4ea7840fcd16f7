import pytest

from quayside.cli import main
from quayside.loading.loader import LoadAborted
from quayside.plans.catalog import PLANS
from tests.support import values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("quayside.cli.build_session", lambda: spark)


def test_list_prints_every_plan_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(PLANS)
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_writes_plan_output(spark, data_root, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "audience_count",
            "--data-dir",
            str(data_root / "sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 5


def test_load_supports_validation_and_abort_on_error(stage, deliver, tmp_path, capsys):
    deliver("employees/dt=20240205/staff.csv", "too,short")
    load_args = [
        "load",
        "employees",
        "--stage",
        stage.root,
        "--table",
        str(tmp_path / "staff"),
    ]
    main([*load_args, "--validate"])
    assert "expected 6 fields but found 2" in capsys.readouterr().out
    with pytest.raises(LoadAborted):
        main([*load_args, "--on-error", "ABORT_STATEMENT"])
