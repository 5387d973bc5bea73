"""Reuse of materialised dimensions follows the identity of the input files."""

import os
import shutil
import tempfile
import time

import pytest

from talentgrid.jobs.context import LABEL_INPUTS, Inputs, _file_signature


@pytest.fixture()
def copied_tables(small_root):
    folder = tempfile.mkdtemp(prefix="talentgrid-ctx-")
    for name in LABEL_INPUTS:
        shutil.copy(os.path.join(small_root, f"{name}.parquet"), folder)
    return folder


def test_signature_changes_when_an_input_file_changes(spark, copied_tables):
    before = _file_signature(spark, copied_tables, LABEL_INPUTS)
    path = os.path.join(copied_tables, "cities.parquet")
    time.sleep(0.01)
    os.utime(path, None)
    assert _file_signature(spark, copied_tables, LABEL_INPUTS) != before


def test_labels_reused_only_while_inputs_are_unchanged(spark, copied_tables):
    first = Inputs(spark, copied_tables).labels
    assert Inputs(spark, copied_tables).labels is first
    time.sleep(0.01)
    os.utime(os.path.join(copied_tables, "county_zones.parquet"), None)
    rebuilt = Inputs(spark, copied_tables).labels
    assert rebuilt is not first
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, first.collect()))


def test_signature_is_the_same_for_a_path_and_its_uri(spark, copied_tables):
    assert (_file_signature(spark, copied_tables, LABEL_INPUTS)
            == _file_signature(spark, f"file://{copied_tables}", LABEL_INPUTS))
