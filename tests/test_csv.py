"""Round-trip tests for CSV export, using random strings of special characters."""

import csv
import io
import random
from pathlib import Path

import pytest
from tests.support import create_df, rows_of
from tidemark.sinks.csv_export import export_csv

SPECIAL_CHARACTERS = 'a ,,"""\\\\\n\r\t#\'\x00\x1f\x85 ﻿￿ệ📈'


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    short_texts = [
        "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randint(1, 6)))
        for _ in range(3_000)
    ]
    return [*short_texts, '"long",\n' * 200_000]


def test_export_round_trips_through_spark_and_python_csv_readers(
    spark, texts, tmp_path
):
    rows = [(number, text, text) for number, text in enumerate(texts[:-1])]
    export = export_csv(
        create_df(spark, "number INT, middle STRING, last STRING", rows), str(tmp_path)
    )
    assert rows_of(export.read()) == rows

    parsed_rows = []
    for path in Path(export.folders()[0]).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            parsed_rows += [
                (int(number), *fields) for number, *fields in list(csv.reader(file))[1:]
            ]
    assert sorted(parsed_rows) == rows
