import gzip

import pytest

from meterhouse.model import ZONE_LIST
from meterhouse.sources.zone_list import read_zone_list, write_zone_list
from tests.support import collect_records


def test_zone_list_round_trips(spark, make_warehouse, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "quoted", name',
        "back\\slash",
        "two\nlines",
        "Añil",
    ]
    zones = [
        dict(zip(ZONE_LIST.columns, (n, text, text, text)))
        for n, text in enumerate(texts)
    ]
    write_zone_list(
        make_warehouse(zone_lookup=zones).read(ZONE_LIST), str(tmp_path / "zones")
    )
    assert (
        collect_records(read_zone_list(spark, str(tmp_path / "zones")), "locationid")
        == zones
    )
