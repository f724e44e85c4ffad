"""Tests for the side outputs written by import jobs."""

from lensgraft.plans import reports
from lensgraft.sources.tables import read_table
from tests.support.compare import assert_same_rows


def test_import_exports_quarantines_malformed_lines(spark, awkward, tmp_path):
    lines_df = read_table(spark, awkward.folder, "export_lines")
    reports.import_exports(
        lines_df, str(tmp_path / "predictions"), str(tmp_path / "rejected")
    )

    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).select(
        "export_id", "line_no", "line"
    )
    expected = [
        (1, 3, '"a, '),
        (1, 4, "a,1"),
        (1, 5, "a,1."),
        (1, 6, "a,b,1.0"),
        (2, 4, "a,-1.0"),
        (2, 5, "a,1.0 "),
    ]
    assert_same_rows(rejected_df, expected)
