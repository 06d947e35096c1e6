"""Small input tables covering the edge cases that the jobs must handle.

All rows are synthetic, and the malformed texts are deliberately corrupted.
"""

from __future__ import annotations

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

from cohortkit.protocol import BASELINE, FAMILIES, METRICS, RECORD_COLUMNS, TUNED
from tests.support import sample_data_dir, write_table

NAN, INFINITY = float("nan"), float("inf")
BOM = "\N{BYTE ORDER MARK}"
START_TIME = datetime(2024, 2, 27, 23, 30)
HEADER = ";".join(RECORD_COLUMNS)
VALID_LINE = "1;18000;1;170;70.5;120;80;1;1;0;0;1;0"

# (typical values, edge cases) per column. Edge cases are boundary, just out-of-range, missing or invalid values.
RECORD_VALUE_CHOICES = {
    "age": ([14610, 16000, 18262, 18263, 21915, 23000], [None, -5, 0]),
    "gender": ([1, 2], [None, 3]),
    "height": ([155, 165, 170, 182], [None, 119, 120, 220, 221, 0]),
    "weight": ([55.0, 70.0, 82.5, 101.0], [None, NAN, 29.9, 30.0, 250.0, 250.1]),
    "ap_hi": ([110, 120, 140, 160], [None, -120, 0, 80, 250, 251]),
    "ap_lo": ([70, 80, 90], [None, 0, 1, 200, 201]),
    "cholesterol": ([1, 2, 3], [None]),
    "gluc": ([1], [None]),
    "smoke": ([None], [None]),
    "alco": ([0, 1], [None]),
    "active": ([0, 1], [7]),
    "cardio": ([0, 1], [None, 9]),
}
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "é",
    "é",
    "～",
    "\U0001f600",
    'x,"y";\\',
    "1\n2",
    "3\r\n4\r",
]


def write_edge_case_files(data_dir: Path) -> Path:
    """Write three valid files with unusual names, a zero-byte file and a hidden file."""
    data_dir.mkdir()
    for name in ("a b+100% [é].csv", "B.CSV", "c.txt", "_draft.csv"):
        (data_dir / name).write_text(f"{HEADER}\n{VALID_LINE}")
    (data_dir / "empty.csv").touch()
    return data_dir


def write_edge_case_tables(data_dir: Path) -> str:
    for name, generate_rows in TABLE_GENERATORS.items():
        write_table(data_dir, name, generate_rows(random.Random(name)))
    return add_saved_models(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for name in TABLE_GENERATORS:
        write_table(data_dir, name, [])
    return add_saved_models(data_dir)


def add_saved_models(data_dir: Path) -> str:
    shutil.copyfile(
        Path(sample_data_dir("sf0.001")) / "saved_models.parquet",
        data_dir / "saved_models.parquet",
    )
    return str(data_dir)


def _random_record(dice: random.Random) -> dict:
    return {
        name: dice.choice(edge_cases if dice.random() < 0.08 else typical)
        for name, (typical, edge_cases) in RECORD_VALUE_CHOICES.items()
    }


def _random_timestamp(dice: random.Random) -> datetime:
    return START_TIME + timedelta(hours=dice.choice([0, 1, 24, 25, 48, 200]))


def _with_duplicates(dice: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, repeat the first until it makes up a third of the table, and shuffle."""
    rows = rows + dice.sample(rows, len(rows) // 10)
    rows += [rows[0]] * (len(rows) // 2)
    dice.shuffle(rows)
    return rows


def _make_patients(dice: random.Random) -> list[dict]:
    defaults = {name: values[0] for name, (values, _) in RECORD_VALUE_CHOICES.items()}
    rows = [{"id": patient_id, **defaults} for patient_id in range(5)] + [
        {"id": 900},
        {"id": 900, "weight": NAN},
    ]
    return _with_duplicates(
        dice,
        rows
        + [{"id": dice.randrange(-5, 150), **_random_record(dice)} for _ in range(160)],
    )


def _make_screenings(dice: random.Random) -> list[dict]:
    rows = []
    for screening_id in range(260):
        holdout = screening_id % 5 == 4
        rows.append(
            {
                "screening_id": screening_id,
                "patient_id": dice.choice([None, *range(130, 170)]),
                "examined_at": dice.choice(
                    [None, *(_random_timestamp(dice) for _ in range(5))]
                ),
                "received_at": _random_timestamp(dice),
                "holdout": holdout,
                **_random_record(dice),
                "clinic": dice.choice(
                    [
                        None,
                        "",
                        "north",
                        "north",
                        "north",
                        "North",
                        "unseen" if holdout else "",
                    ]
                ),
                "chest_pain": "only held out" if holdout else None,
                "fasting": dice.choice([None, True, False]),
                "occupation": dice.choice(EDGE_CASE_STRINGS),
            }
        )
    minimal_row = {
        "received_at": START_TIME,
        "holdout": False,
        "clinic": "nothing clean",
    }
    rows += [
        {"screening_id": -i, "weight": weight, **minimal_row}
        for i, weight in enumerate([None, NAN, 0.0, -0.0], 1)
    ]
    return _with_duplicates(dice, rows)


def _make_patient_files(_: random.Random) -> list[dict]:
    raw_values = [
        "",
        "NA",
        "NaN",
        "nan",
        " 7 ",
        "-7",
        "+7",
        "7.",
        ".7",
        "7.25",
        "7,25",
        "1e3",
        "7kg",
        "٧",
        "-",
    ]
    raw_values += ["9" * 18, "9" * 19, "007", "\t7"]
    fields = VALID_LINE.split(";")
    edge_case_lines = [
        ";".join([*fields[:i], value, *fields[i + 1 :]])
        for i in (0, 1, 4, 12)
        for value in raw_values
    ]
    csv_texts = [
        None,
        "",
        BOM,
        "\n",
        HEADER,
        f"\n{HEADER}\n{VALID_LINE}",
        f"{BOM}{HEADER}\r\n{VALID_LINE}\r\n\r\n{VALID_LINE}\r\n",
        f"{HEADER}\n{VALID_LINE};1\n1;2\n \n{HEADER}\n{VALID_LINE}\r",
        f"note; {' ; '.join(reversed(RECORD_COLUMNS))};note\nx;{';'.join(reversed(fields))};y",
        f"{HEADER};age\n{VALID_LINE};1",
        f"{HEADER.upper()}\n{VALID_LINE}",
        f"{HEADER}\n{VALID_LINE}".replace(";", ","),
        "\n".join([HEADER, *edge_case_lines]),
    ]
    return [
        {
            "file_id": i,
            "file_name": "a.csv",
            "received_at": START_TIME,
            "csv_text": text,
        }
        for i, text in enumerate(csv_texts)
    ]


def _make_feature_rows(dice: random.Random) -> list[dict]:
    def make_features(label: int) -> list[float]:
        age = round(dice.gauss(label, 1), 1)
        return [
            age,
            *(dice.choice([-1.0, 0.0, 0.0, 0.0, 2.0]) for _ in range(3)),
            *[0.5] * 7,
            age,
            -0.0,
        ]

    examples = [(i % 2, make_features(i % 2)) for i in range(130)] + [(0, [40.0] * 13)]
    return [
        {
            "row_id": 100 - 3 * i,
            "split": "train" if i % 5 else "test",
            "cardio": label,
            "features": features,
        }
        for i, (label, features) in enumerate(_with_duplicates(dice, examples))
    ]


def _make_scoring_runs(dice: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "study_id": run_id % 2,
            "round": dice.choice([BASELINE, TUNED] * 4 + [None, TUNED.upper()]),
            "model": dice.choice([*FAMILIES[:2]] * 3 + [None]),
        }
        for run_id in range(1, 30)
    ]


def _make_predictions(dice: random.Random) -> list[dict]:
    def make_row(run_id: int, label: int | None, score: float | None) -> dict:
        patient_id = dice.choice([None, 900, 999, *range(12)])
        fold = dice.choice([None, None, None, 0, 1])
        return dict(
            run_id=run_id,
            patient_id=patient_id,
            fold=fold,
            label=label,
            score=score,
            scored_at=_random_timestamp(dice),
        )

    scores = [
        None,
        NAN,
        INFINITY,
        -0.1,
        1.1,
        0.0,
        -0.0,
        0.5,
        1.0,
        5e-324,
        *(i / 10 for i in range(10)),
    ]
    rows = [make_row(0, dice.randrange(2), dice.random()) for _ in range(300)]
    rows += [
        make_row(
            dice.randrange(24),
            dice.choice([0, 1] * 6 + [None, -1]),
            dice.choice(scores),
        )
        for _ in range(700)
    ]
    rows += [
        make_row(24, 1, 0.7),
        make_row(24, 1, 0.2),
        make_row(25, 0, 0.1),
        make_row(26, 0, 0.5),
        make_row(26, 1, 0.5),
        make_row(27, None, NAN),
    ]
    return _with_duplicates(dice, rows)


def _make_metric_files(dice: random.Random) -> list[dict]:
    metric_values = [
        "0.5",
        "0.5",
        "0.75",
        " 0.8 ",
        "8e-1",
        ".5",
        "-0",
        "0",
        "",
        "nan",
        "inf",
        "1e999",
        "high",
        "1d",
    ]
    values_by_column = {
        "model": ["mlp", "mlp", " MLP", ""],
        "round": [BASELINE, TUNED, ""],
        "note": ["x"],
    }

    def make_csv() -> str:
        columns = [name for name in ("model", "round", *METRICS) if dice.random() < 0.7]
        columns += dice.choice([[], ["note"], ["test_auc"], ["Test_AUC"]])
        dice.shuffle(columns)
        lines = [
            ",".join(
                dice.choice(values_by_column.get(name, metric_values))
                for name in columns
            )
            for _ in range(dice.randrange(6))
        ]
        return dice.choice(["", BOM]) + dice.choice(["\n", "\r\n"]).join(
            [" ,".join(columns), *lines, "", "cut"]
        )

    file_names = [f"{name}_metrics.csv" for name in (*FAMILIES, "tuned_model", "MLP")]
    files = [
        (study_id, name, make_csv())
        for study_id in range(14)
        for name in dice.sample(file_names, dice.randrange(1, 6))
    ]
    files += [
        (20, "notes.txt", make_csv()),
        (21, file_names[0], None),
        (21, file_names[1], ""),
    ]
    return [
        dict(file_id=i, study_id=study_id, file_name=name, csv_text=text)
        for i, (study_id, name, text) in enumerate(files)
    ]


def _make_model_results(dice: random.Random) -> list[dict]:
    rows = [
        {
            "result_id": result_id,
            "study_id": dice.choice([0, 0, 0, *range(1, 9)]),
            "model": dice.choice(["mlp", "mlp", "mlp ", "～", "\U0001f600", None]),
            "round": dice.choice([BASELINE, TUNED] * 4 + [None, "pilot"]),
            "reported_at": _random_timestamp(dice),
            **{
                name: dice.choice([None, NAN, 0.0, 0.5, 0.7, 0.7, 0.8])
                for name in METRICS
            },
        }
        for result_id in range(220)
    ]
    singleton_study_row = {
        "result_id": -1,
        "study_id": 99,
        "model": "mlp",
        "round": BASELINE,
        "reported_at": START_TIME,
    }
    return _with_duplicates(dice, [*rows, singleton_study_row])


def _make_search_trials(dice: random.Random) -> list[dict]:
    fold_aucs = [
        None,
        [],
        [0.7, None],
        [0.7, NAN],
        [INFINITY],
        [0.1, 0.2, 0.3],
        [0.3, 0.2, 0.1],
        [0.2],
        [0.15],
    ]
    rows = [
        {
            "trial_id": trial_id,
            "study_id": dice.randrange(12),
            "model": dice.choice(["mlp", "MLP", 'a"b']),
            "candidate": dice.randrange(3),
            "params": dice.choice(
                [None, '{"C": 1', '{"C": 1.0}', '{ "sizes" : [64, 32] }']
            ),
            "fold_auc": dice.choice(fold_aucs),
        }
        for trial_id in range(120)
    ]
    return _with_duplicates(dice, rows)


TABLE_GENERATORS = {
    "patients": _make_patients,
    "screenings": _make_screenings,
    "patient_files": _make_patient_files,
    "feature_rows": _make_feature_rows,
    "scoring_runs": _make_scoring_runs,
    "predictions": _make_predictions,
    "metric_files": _make_metric_files,
    "model_results": _make_model_results,
    "search_trials": _make_search_trials,
}
