import pytest

from meterhouse.cli import main
from meterhouse.model import (
    CALENDAR,
    DAILY_SUMMARY,
    FACTS,
    ORPHANS,
    STAGE,
    WIDE_TRIPS,
    ZONES,
)
from tests.support import FIRST_DAY, LAST_DAY, csv_line, fact, collect_map, write_csv


def test_builds_warehouse_step_by_step(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    landing = tmp_path / "landing"
    day = str(FIRST_DAY)
    write_csv(
        landing / "march.csv", [csv_line(), csv_line(vendorid=2), csv_line(vendorid=4)]
    )

    main(["create", warehouse])
    main(["stage", warehouse, str(landing)])
    main(["dimensions", warehouse, day, day])
    main(["load", warehouse, "--now", "2019-04-05"])
    main(["retry", warehouse, "--policy", "lenient"])
    main(
        ["report", warehouse, "vendor_comparison", "--output", str(tmp_path / "report")]
    )
    capsys.readouterr()
    main(["sql", warehouse, "SELECT count(*) || ' facts' FROM fact_trips"])

    assert "|3 facts" in capsys.readouterr().out
    assert collect_map(
        spark.read.parquet(str(tmp_path / "report")), "vendor_id", "trips"
    ) == {1: 1, 2: 1, 4: 1}


def test_maintenance_commands_update_loaded_warehouse(make_warehouse, tmp_path, capsys):
    warehouse = make_warehouse(fact_trips=[fact(1), fact(2), fact(3, pago_id=9)])
    (tmp_path / "zones.csv").write_text("id,borough,zone,service\n1,North,Quarter 1,\n")

    main(["prune-zones", warehouse.folder, str(tmp_path / "zones.csv")])
    for command in (
        "deduplicate",
        "quarantine-orphans",
        "renumber-zones",
        "compact",
        "export",
        "refresh-summary",
    ):
        main([command, warehouse.folder])
    capsys.readouterr()
    main(["superseded", warehouse.folder])

    assert collect_map(warehouse.read(ZONES), "location_id", "ubicacion_id") == {
        1: 1,
        2: 2,
    }
    assert collect_map(warehouse.read(ORPHANS), "viaje_id", "broken_keys") == {
        3: "pago_id"
    }
    assert collect_map(warehouse.read(WIDE_TRIPS), "viaje_id", "dropoff_zone") == {
        1: "Quarter 2",
        3: "Quarter 2",
    }
    assert collect_map(warehouse.read(DAILY_SUMMARY), "location_id", "trips") == {1: 2}
    superseded_folders = [
        folder.removeprefix("file:") for folder in capsys.readouterr().out.splitlines()
    ]
    active_files = " ".join(warehouse.read(FACTS).inputFiles())
    assert superseded_folders and not any(
        folder in active_files for folder in superseded_folders
    )


def test_ingests_external_data(spark, make_warehouse, tmp_path):
    warehouse = make_warehouse(fact_trips=[fact(1, pago_id=9)])
    source_warehouse = make_warehouse(fact_trips=[fact(1)])
    write_csv(tmp_path / "landing" / "a.csv", [csv_line()])
    write_csv(
        tmp_path / "holidays.csv",
        [f'1,{LAST_DAY},"Spring, at last"'],
        header="id,date,name",
    )
    spark.sql("SELECT 2 AS vendorid").write.parquet(str(tmp_path / "typed"))

    main(["repair-orphans", warehouse.folder])
    main(["merge", warehouse.folder, source_warehouse.folder])
    main(["correct", warehouse.folder, str(tmp_path / "landing")])
    main(["append", warehouse.folder, str(tmp_path / "typed")])
    main(["holidays", warehouse.folder, str(tmp_path / "holidays.csv")])
    options = [
        "--period",
        "2019-03-09T10:46",
        "2019-03-09T10:47",
        "--output",
        str(tmp_path / "report"),
    ]
    main(["report", warehouse.folder, "pickup_period_report", *options])

    payments_df = spark.read.parquet(str(tmp_path / "report")).filter(
        "breakdown = 'payment'"
    )
    assert collect_map(payments_df, "code", "trips") == {1: 2, 5: 1}
    assert collect_map(warehouse.read(STAGE), "vendorid", "procesado") == {1: 1, 2: 0}
    assert (
        warehouse.read(CALENDAR).filter("nombre_feriado = 'Spring, at last'").count()
        == 1440
    )


@pytest.mark.parametrize("mistyped", ["landing", "zones"])
def test_mistyped_path_does_not_truncate_warehouse(make_warehouse, tmp_path, mistyped):
    warehouse = make_warehouse(fact_trips=[fact(1)])
    day = str(FIRST_DAY)
    paths = {
        "landing": str(tmp_path),
        "zones": str(tmp_path),
        mistyped: str(tmp_path / "typo"),
    }
    with pytest.raises(SystemExit, match="typo"):
        main(
            [
                "build",
                warehouse.folder,
                paths["landing"],
                day,
                day,
                "--zones",
                paths["zones"],
            ]
        )
    assert warehouse.read(FACTS).count() == 1


def test_lists_reports_with_descriptions(capsys):
    main(["list"])
    assert (
        "  vendor_summary: Trips and mean total per vendor name"
        in capsys.readouterr().out
    )


def test_rejects_unknown_report(tmp_path):
    with pytest.raises(SystemExit):
        main(["report", str(tmp_path), "no_such_report"])
