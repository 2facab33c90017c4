"""The enforcing model check writes its report before failing."""

import pytest

from casetrace.operators.audits import ModelValidationError
from casetrace.plans.quality import enforce_valid_model
from casetrace.sources.model import read_model
from tests.helpers import data_dir


def test_enforce_writes_report_then_fails(spark, tmp_path):
    path = str(tmp_path / "report")
    with pytest.raises(ModelValidationError):
        enforce_valid_model(read_model(spark, data_dir("odd")), path)
    report = {r.check_name: r.violations for r in spark.read.parquet(path).collect()}
    assert len(report) == 17
    assert any(v > 0 for v in report.values())
