"""Test the batch jobs, using the CLI where available."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tests.helpers import saved
from tillwise.cli import main
from tillwise.operators.cleaning import cleaning_funnel
from tillwise.queries import baskets, customers, ledger
from tillwise.sources.tables import read_table


def fail(*_):
    raise OSError("stopped on purpose")


def test_stage_exits_with_clear_error_on_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", str(tmp_path / "exports"), str(tmp_path), "--start-at", "train"])
    assert "segmented_customers" in capsys.readouterr().err
