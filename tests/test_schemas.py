"""Declared table schemas agree with the files: same columns, same types."""

import os

import pytest

from eventide.schemas import TABLES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TABLES))
def test_declared_schema_matches_file(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder, f"{name}.parquet")
    on_disk = spark.read.parquet(path).schema
    assert [(f.name, f.dataType) for f in on_disk.fields] == [(f.name, f.dataType) for f in TABLES[name].fields]
