"""Tests for record ingestion, auditing, profiling and upserts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortkit.functions.missing import nan_as_null
from cohortkit.plans import records, records_sql
from cohortkit.protocol import RECORD_COLUMNS
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import read_records
from cohortkit.sources.versions import VersionedTable
from tests.odd_tables import VALID_LINE, HEADER, BOM, write_edge_case_files
from tests.support import (
    assert_same_rows,
    get_query_plan,
    read_rows,
    run_sql,
    read_output_text,
    with_settings,
)

# Synthetic data: values at and just outside each limit, duplicates with the same or a different ID, and missing values.
EDGE_CASES = f"""{HEADER}
1;14610;1;200;80.0;120;80;1;1;0;0;1;0
1;14610;1;200;80.0;120;80;1;1;0;0;1;0
2;14610;1;200;80.0;120;80;1;1;0;0;1;0
3;18000;2;120;30.0;1;1;2;1;1;0;1;1
4;21915;2;220;250.0;250;200;3;3;0;1;0;1
5;18000;1;170;70.0;80;120;1;1;0;0;1;1
6;18000;1;170;70.0;120;0;1;1;0;0;1;0
7;18000;1;170;70.0;251;80;1;1;0;0;1;1
8;18000;1;170;70.0;240;201;1;1;0;0;1;1
9;18000;1;119;70.0;120;80;1;1;0;0;1;0
10;18000;1;221;70.0;120;80;1;1;0;0;1;0
11;18000;1;170;29.9;120;80;1;1;0;0;1;0
12;18000;1;170;250.1;120;80;1;1;0;0;1;1
13;18000;1;170;70.0;;80;1;1;0;0;1;0
14;18000;1;170;70.0;NA;-5;1;1;0;0;1;1
15;;1;170;70.0;130;85;;1;0;0;1;1
16;;1;170;70.0;130;85;;1;0;0;1;1
"""


def test_delimited_file_audit_overwrites_previous_report(spark, sample, tmp_path):
    source = tmp_path / "records.txt"
    source.write_text(BOM + EDGE_CASES)
    records.data_audit_report(spark, sample, tmp_path)
    records.data_audit_report(spark, source, tmp_path)
    assert read_output_text(tmp_path / records.AUDIT_REPORT).splitlines()[1:] == [
        "raw,17,13,6,1,3,8,9,3,",
        "cleaned,7,13,4,1,3,3,4,0,",
        "drop_summary,,,,,,,,,10",
    ]
    assert sorted(
        row.id for row in records.clean_patients(spark, source).collect()
    ) == [1, 1, 2, 3, 4, 15, 16]


def test_error_messages_identify_missing_inputs_and_columns(spark, sample, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_records(spark, tmp_path / "absent.csv")
    with pytest.raises(FileNotFoundError, match="table patients"):
        read_records(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="record files"):
        records.ingest_patient_files(spark, tmp_path)
    with pytest.raises(ValueError, match="ap_lo, cardio"):
        read_records(spark, read_records(spark, sample).drop("cardio", "ap_lo"))


@pytest.mark.parametrize(
    ("column", "good", "bad"),
    [
        ("height", "170", "tall"),
        *(
            ("weight", "70.5", text)
            for text in ("70d", "70f", "0x1p6", "Infinity", "1e999")
        ),
    ],
)
def test_read_records_fails_on_malformed_value(spark, tmp_path, column, good, bad):
    source = tmp_path / "records.csv"
    source.write_text(f"{HEADER}\n{VALID_LINE.replace(good, bad)}")
    with pytest.raises(Exception, match=f"Malformed {column}"):
        read_records(spark, source).collect()


def test_reordered_and_extra_columns_are_resolved_by_name(spark, tmp_path):
    folder = tmp_path / "records.csv"
    lines = [f"{HEADER};pulse;ward", f"{VALID_LINE};61.5;7b"]
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join(lines))
    (folder / "b [1].csv").write_text(
        "\n".join(";".join(reversed(line.split(";"))) for line in lines)
    )
    (folder / "nothing.csv").touch()
    first, second = read_records(spark, folder, ["pulse", "ward"]).collect()
    assert first == second and (first.weight, first.pulse, first.ward) == (
        70.5,
        61.5,
        "7b",
    )


def test_records_round_trip_through_csv(spark, odd, tmp_path):
    records_df = read_records(spark, odd)
    path = str(tmp_path / "export.csv")
    records_df.repartition(3).write.csv(path, sep=";", header=True)
    assert_same_rows(read_records(spark, path), nan_as_null(records_df))


def test_every_input_file_is_ingested_or_quarantined(spark, tmp_path):
    input_dir = write_edge_case_files(tmp_path / "inbox")
    file_statuses = (
        records.validate_patient_files(spark, input_dir)
        .select("status", "good_lines")
        .collect()
    )
    assert sorted(file_statuses) == [
        ("empty", 0),
        ("hidden_name", 0),
        ("ok", 1),
        ("ok", 1),
        ("ok", 1),
    ]
    assert records.ingest_patient_files(spark, input_dir, tmp_path).count() == 3
    quarantined = {
        (row["file_name"], row["reason"]) for row in read_rows(tmp_path, "quarantine")
    }
    assert quarantined == {("empty.csv", "empty"), ("_draft.csv", "hidden_name")}


def test_large_file_is_parsed_in_parallel_and_preserves_line_numbers(spark, tmp_path):
    # Intentionally malformed input. A lone CR is not a line terminator.
    status_by_line = {
        "": None,
        f" {VALID_LINE} ": "ok",
        "1;2\r3": "field_count",
        VALID_LINE[1:].replace("70.5", "70d"): "bad_value",
        VALID_LINE[1:]: "no_id",
    }
    lines = list(status_by_line) * 400
    source = tmp_path / "records"
    source.write_text(
        BOM
        + "".join(
            line + ("\r\n", "\n")[i % 2] for i, line in enumerate([HEADER, *lines])
        )
    )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        actual_df = records.load_large_record_file(spark, source, tmp_path).orderBy(
            "line_number"
        )
    expected = [
        (i, status_by_line[line], None if status_by_line[line] == "ok" else line)
        for i, line in enumerate(lines, 2)
        if line
    ]
    assert actual_df.select("line_number", "status", "raw_line").collect() == expected
    assert len(list((tmp_path / "patients.parquet").glob("part-*"))) > 5
    assert [row.weight for row in read_records(spark, tmp_path).collect()] == [
        70.5
    ] * 400


def test_large_file_load_fails_on_missing_file_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="records.csv"):
        records.load_large_record_file(spark, tmp_path / "records.csv")
    (tmp_path / "records.csv").write_text(
        f"{HEADER.replace('gluc', 'sugar')}\n{VALID_LINE}"
    )
    with pytest.raises(ValueError, match="gluc"):
        records.load_large_record_file(spark, tmp_path / "records.csv")


def test_ingestion_quarantines_invalid_input_with_reasons(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    (input_dir / "late").mkdir(parents=True)
    # Intentionally malformed input.
    lines = [
        HEADER,
        VALID_LINE,
        "1;2",
        VALID_LINE.replace("70.5", "70,5"),
        VALID_LINE[1:],
    ]
    (input_dir / "a.csv").write_text("\n".join(lines))
    (input_dir / "late" / "a.csv").write_text(HEADER.replace("gluc", "age"))
    for _ in range(2):
        records.ingest_patient_files(spark, input_dir, output_dir)
    assert [row["weight"] for row in read_rows(output_dir, "patients")] == [70.5]
    assert {
        (row["line_number"], row["reason"])
        for row in read_rows(output_dir, "quarantine")
    } == {
        (None, "bad_header: age,gluc"),
        (3, "wrong_field_count"),
        (4, "malformed_value: weight"),
        (5, "missing_id"),
    }


def test_cleaning_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_query_plan(records.class_balance(spark, sample))
    assert "LessThanOrEqual(ap_hi,250)" in plan
    assert "cholesterol" not in plan


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_approx_medians_are_within_rank_error_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    unpivoted_pdf = (
        run_sql(data_dir, records_sql.UNPIVOTED_CLEAN_FEATURES).to_pandas().dropna()
    )
    estimates = records.approx_medians(spark, data_dir).collect()
    assert len(estimates) == 13
    for feature, non_null_count, estimate in estimates:
        values = unpivoted_pdf.value[unpivoted_pdf.name == feature].to_numpy()
        assert non_null_count == len(values)
        if not non_null_count:
            assert estimate is None
            continue
        assert estimate in values
        assert (
            max((values < estimate).sum(), (values > estimate).sum())
            <= 0.501 * non_null_count + 1
        )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_approx_cardinality_is_within_tolerance_of_distinct_count(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = read_rows(data_dir, "screenings")
    estimates = records.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == 16 * len({row["clinic"] for row in rows})
    for clinic, column, non_null_count, estimate in estimates:
        values = [
            row[column]
            for row in rows
            if row["clinic"] == clinic and not pd.isna(row[column])
        ]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(
            len(set(values)), rel=0.05, abs=2 if values else 0
        )


def test_upsert_is_idempotent_and_failed_write_leaves_table_unchanged(
    spark, odd, tmp_path
):
    initial_df = records.upsert_patients(spark, odd, tmp_path).select(*RECORD_COLUMNS)
    table = VersionedTable(OutputFolder.at(spark, tmp_path), "study_records")
    with pytest.raises(Exception, match="power cut"):
        table.write(
            initial_df.withColumn("age", F.raise_error("power cut").cast("bigint"))
        )
    assert_same_rows(table.read().select(*RECORD_COLUMNS), initial_df)
    assert_same_rows(
        records.upsert_patients(spark, odd, tmp_path).select(*RECORD_COLUMNS),
        initial_df,
    )
