"""Tests that CSV files with quoted line breaks are read in parallel splits and round-trip correctly."""

from __future__ import annotations

import csv
import gzip
import random

import pytest

from perpupil.sources import split_csv
from perpupil.sources.delimited import csv_reader
from perpupil.sources.split_csv import read_csv_in_splits
from tests.support import collect_tuples

LAYOUT = {"n": "INT", "a": "STRING", "b": "STRING"}
# Synthetic field fragments, chosen to resemble record boundaries.
FRAGMENTS = [
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    '"',
    '""',
    ",",
    '","',
    '"\n7,"',
    "n,a,b\n",
    " ",
    "é😀",
    "\\",
    "#",
    "007",
]


@pytest.mark.parametrize(
    ("ending", "quoting"), [("\n", csv.QUOTE_STRINGS), ("\r\n", csv.QUOTE_MINIMAL)]
)
def test_reads_records_that_span_split_boundaries(
    spark, tmp_path, configure, monkeypatch, ending, quoting
):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(5))) or None
        for _ in range(4_000)
    ]
    rows = [(n, *texts[2 * n : 2 * n + 2]) for n in range(2_000)]
    rows[900] = (900, "a field that spans many splits\n" * 300, "x" * 5_000)
    with (path := tmp_path / "one [file].csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=ending, quoting=quoting).writerows(
            [LAYOUT, *rows]
        )

    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    monkeypatch.delattr(split_csv, "csv_reader")
    assert (
        split_csv._read_numbered_lines(spark, [str(path)]).rdd.getNumPartitions() > 30
    )
    assert (
        collect_tuples(read_csv_in_splits(spark, [str(path)], [LAYOUT]), *LAYOUT)
        == rows
    )


def test_edge_case_files_match_unsplit_reader(spark, tmp_path):
    contents = {
        "stray.csv": 'n,a,b\n1,5" nails,x\n2,plain,y\n3,7" nails,"two\nlines"\n',
        "hidden_stray.csv": 'n,a,b\n4,5" nails,"two\nlines"\n5,8" nails,y\n',
        "returns.csv": "n,a,b\r6,x,y\r7,x,y\r",
        "marked.csv": "\N{ZERO WIDTH NO-BREAK SPACE}n,a,b\n\n8, x ,\n\n9,no line end,y",
        "header_only.csv": "n,a,b\n",
        "empty.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b'n,a,b\n10,"two\nlines",y\n')
    )
    actual = collect_tuples(
        read_csv_in_splits(spark, list(map(str, tmp_path.iterdir())), [LAYOUT]), *LAYOUT
    )
    unsplit_df = (
        csv_reader(spark, "n INT, a STRING, b STRING")
        .option("nullValue", "")
        .load(str(tmp_path))
    )
    assert actual == collect_tuples(unsplit_df) and len(actual) == 10


@pytest.mark.parametrize(
    "content", ["n,b,a\n1,x,y\n", "n,a,b\none,x,y\n", "n,a,b\n1,x,y,z\n"]
)
def test_raises_on_invalid_header_type_or_field_count(spark, tmp_path, content):
    (tmp_path / "wrong.csv").write_text(content)
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING|FAILED_READ_FILE"):
        read_csv_in_splits(spark, [str(tmp_path / "wrong.csv")], [LAYOUT]).collect()
