"""Tests for loading CSV files from a directory."""

import gzip
import os
from datetime import datetime

from cubemill.plans.presets import PAYMENT
from cubemill.sources.files import CsvFolder
from cubemill.streaming.deployment import Locations
from cubemill.streaming.file_loader import FileLoader
from tests.made_up import HEADER, line

MIDNIGHT = datetime(2016, 1, 1)
NOON = datetime(2016, 1, 1, 12)
# Synthetic CSV export with a deliberate blank line and malformed number.
EXPORT = "\r\n".join(
    [HEADER, line(), line(pickup=NOON), line(pickup="noon"), "", line(extra="?")]
)


def test_each_file_is_loaded_once_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "drops"
    (input_dir / "depot").mkdir(parents=True)

    def run_loader():
        loader = FileLoader(spark, Locations.under(str(tmp_path / "stores")))
        loader.load(CsvFolder(str(input_dir)))
        return loader

    (input_dir / "a b+c 100%.csv").write_bytes(EXPORT.encode())
    run_loader()
    (input_dir / "depot" / "again.csv.gz").write_bytes(gzip.compress(EXPORT.encode()))
    (input_dir / "header.csv").write_text(f"{HEADER}\n")
    os.utime(input_dir / "header.csv", (1e9, 1e9))
    run_loader()
    loader = run_loader()

    assert sorted(loader.ledger.table.read().collect()) == [
        ("a b+c 100%.csv", 6, 1, 1, 1, 3, MIDNIGHT, NOON),
        ("again.csv.gz", 6, 1, 1, 1, 3, MIDNIGHT, NOON),
        ("header.csv", 1, 1, 0, 0, 0, None, None),
    ]
    assert loader.archive.read().count() == 6
    assert sorted(loader.cubes[PAYMENT].cells().collect()) == [
        (MIDNIGHT, 1, 1, 10.0, 2),
        (NOON, 1, 1, 10.0, 2),
    ]
    rejected_df = loader.quarantine.read().filter("file_name = 'again.csv.gz'")
    assert sorted(row.reason for row in rejected_df.collect()) == [
        "bad_number",
        "field_count",
    ]
