"""Tests for building a stored feature table from small synthetic CSV extracts."""

import pytest
from quartercast.quarters import TRAINING, QuarterWindow
from quartercast.sources import feeds
from quartercast.sources.extracts import CsvExtracts, window_files

DECEMBER = QuarterWindow(TRAINING.as_of, months=1)


@pytest.fixture
def extracts(spark, tmp_path):
    """Create extracts for members 1 and 2. The invalid dates include a superseded one and one for a non-member."""
    milestones = [
        f"{key},{date}" + "," * 17
        for key, date in [(1, "old"), (1, "2019-12-30"), (2, "soon"), (3, "?")]
    ]
    files = {
        "aum_m12.csv": ["cust_no,x7", "1,5"],
        "cunkuan_m12.csv": ["cust_no,c1", "1,5"],
        "behavior_m12.csv": ["cust_no,b6", "1,N/A", "1,N/A", "2,"],
        "big_event_Q4.csv": [",".join(feeds.MILESTONES.required), *milestones],
        "cust_info_q4.csv": [
            "cust_no,i1,i2,i3,cards,net.pay,area,label",
            "1,,,,1,,a,x",
            "1,,,,2,0.5, B,x",
        ],
        "cust_avli_Q4.csv": ["cust_no", "1", "2"],
        "y_Q3_3.csv": ["cust_no,label", "1,-1"],
        "y_Q4_3.csv": ["cust_no,label", "1,1"],
    }
    (tmp_path / "raw").mkdir()
    for name, lines in files.items():
        (tmp_path / "raw" / name).write_text("\n".join(lines))
    return CsvExtracts(spark, tmp_path / "raw")


def test_build_reads_only_parquet_copies_of_raw_files(extracts):
    with extracts.parsed(DECEMBER) as parsed:
        input_paths = [
            path
            for files in window_files(DECEMBER).items()
            for path in parsed.raw(*files).inputFiles()
        ]
    assert len(input_paths) >= 7 and all(
        path.endswith(".parquet") for path in input_paths
    )
