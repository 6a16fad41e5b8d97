"""Synthetic school datasets. All rows, including the deliberately malformed text, are generated for testing."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gradewright.schema import FEATURES, RECORD_TYPES, TABLE_TYPES

START = datetime(2024, 1, 1)

HEADER = "StudentId,StudyHours,Attendance,ExamScore,AssignmentCompletion,Discussions,Motivation,StressLevel,FinalGrade"

EDGE_CASE_STRINGS = (
    "",
    " ",
    "  padded  ",
    "NULL",
    "NaN",
    "Good",
    "good",
    'said "no", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nkinds\r\n",
    "\r",
    "#1",
    "tab\there",
    "nul\x00byte",
    "\ufeffmarked",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f393",
    "long " * 5000 + "a",
    "long " * 5000 + "b",
)

# Two strings crafted to collide under xxHash64 for any seed.
HASH_COLLISION_STRINGS = (
    "!!!~~~~!xxxxxxxxxxxxxxxxxxxxxxxx!!!!~!~~xxxxxxxxxxxxxxxxxxxxxxxx",
    '5#j^"SK"xxxxxxxxxxxxxxxxxxxxxxxx!!!!81>gxxxxxxxxxxxxxxxxxxxxxxxx',
)

EDGE_CASE_NUMBERS = (
    *(
        "+1",
        ".5",
        "1.",
        "7e1",
        "-0",
        "007",
        " 12 ",
        "\t3\r\n",
        "1E-400",
        "1e300",
        "-1.7e308",
        "9" * 40,
    ),
    *(
        None,
        "",
        "  ",
        "1,5",
        "80%",
        "nan",
        "inf",
        "1e999",
        "1d",
        "1f",
        "0x10",
        "1_0",
        ".",
        "e5",
        "1e",
        "--1",
        "1 2",
    ),
    *("\u0663", "\u00a07", "7\x00", "5" * 3000 + "x"),
)

_TYPES = {
    **TABLE_TYPES,
    "events": {
        "event_id": "bigint",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_linenumber": "int",
        **dict.fromkeys(
            ("l_quantity", "l_extendedprice", "l_discount", "l_tax"), "double"
        ),
    },
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def add_file(data_dir: str | Path, table: str, rows: Sequence[Mapping]) -> None:
    """Append a Parquet part file to a table, using an atomic rename so a running stream never reads a partial file."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in _TYPES[table].items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path / "_incoming")
    (path / "_incoming").rename(path / f"part-{len(list(path.iterdir()))}.parquet")


def write_tables(
    data_dir: str | Path, tables: Mapping[str, Sequence[Mapping]], files: int = 3
) -> str:
    """Write all tables as Parquet. Omitted tables are empty, except the saved models and scaler, which use defaults."""
    for table in _TYPES:
        rows = {**make_saved_model_tables(), **tables}.get(table, [])
        for part in range(max(1, min(files, len(rows)))):
            add_file(data_dir, table, rows[part::files])
    return str(data_dir)


def make_saved_model_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    models = []
    for run in range(10, 0, -1):
        feature_order = rng.sample(FEATURES, len(FEATURES))
        coefficients = [
            rng.gauss(-0.8 if feature == "exam_score" else 0, 0.02)
            for feature in feature_order
        ]
        names = [f"{feature}_z" for feature in feature_order]
        models.append(
            {
                "run": run,
                "features": names,
                "coefficients": coefficients,
                "intercept": rng.gauss(1.5, 0.02),
            }
        )
    stats = zip(FEATURES, (18, 80, 70, 75, 0.5, 1, 1), (5, 10, 15, 12, 0.5, 0.8, 0.8))
    return {
        "saved_models": models,
        "saved_scaler": [{"feature": f, "mean": m, "std": s} for f, m, s in stats],
    }


def record(rng: random.Random, record_id: int, **overrides: object) -> dict:
    """Generate a typical student record with a reverse-coded final grade."""
    exam_score = round(rng.gauss(70, 15))
    recorded_at = START + timedelta(days=rng.uniform(0, 90))
    return {
        "record_id": record_id,
        "student_id": 2**33 + rng.randrange(150),
        "course_id": rng.choice([1, 1, 1, 1, 2, 3, 4, rng.randrange(5, 60)]),
        "term": rng.choice(["2024-T1", "2024-T2", "2025-T1"]),
        "recorded_at": recorded_at,
        "received_at": recorded_at
        + timedelta(hours=rng.choice([1, 1, 24, 24.001, 900, -5])),
        "study_hours": round(rng.gauss(18, 5), 1),
        "attendance": round(rng.gauss(80, 10), 2),
        "exam_score": exam_score,
        "assignment_completion": round(rng.gauss(exam_score / 4 + 58, 12)),
        "discussions": rng.randrange(2),
        "motivation": rng.randrange(3),
        "stress_level": rng.randrange(3),
        "age": 18 + int(rng.expovariate(0.3)),
        "sleep_hours": rng.gauss(7, 1),
        "platform_minutes": rng.lognormvariate(5, 1),
        "has_internet": int(rng.random() < 0.93),
        "term_weeks": 15,
        "final_grade": min(
            3, max(0, round(1.5 - (exam_score - 70) / 17 + rng.gauss(0, 0.3)))
        ),
        "remark": rng.choice(["fine", "absent twice"]),
        **overrides,
    }


def make_score_request(source: Mapping, request_id: int, **overrides: object) -> dict:
    """Build a scoring request from a record's features, submitted one day before its `recorded_at`."""
    submitted_at = (source["recorded_at"] or START) - timedelta(days=1)
    return {
        "request_id": request_id,
        "student_id": source["student_id"],
        "course_id": source["course_id"],
        "submitted_at": submitted_at,
        "received_at": submitted_at,
        **{feature: str(source[feature]) for feature in FEATURES},
        **overrides,
    }


def to_csv_line(source: Mapping) -> str:
    return ",".join(
        str(source[column]) for column in ("student_id", *FEATURES, "final_grade")
    )


def make_upload_lines(
    file_id: int, lines: Sequence[str], first_line_no: int = 1
) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "uploaded_at": START, "raw_line": line}
        for line_no, line in enumerate(lines, start=first_line_no)
    ]


def make_single_row_tables() -> dict[str, list[dict]]:
    row = record(random.Random(2), 1)
    return {
        "student_records": [row],
        "score_requests": [make_score_request(row, 1)],
        "upload_lines": make_upload_lines(1, [HEADER, to_csv_line(row)]),
        "record_changes": [
            {"change_id": 1, "changed_at": START, "is_removal": True, "record_id": 1}
        ],
        "events": [{"event_id": 1, "value": 2.5}],
        "lineitem": [{"l_orderkey": 1, "l_linenumber": 1, "l_quantity": 3.0}],
    }


def constant_grade_records() -> list[dict]:
    rng = random.Random(4)
    return [
        record(rng, record_id, final_grade=2, attendance=80.1)
        for record_id in range(120)
    ]


def upright_extreme_records() -> list[dict]:
    """Generate records with correctly coded grades, including some with extreme values for their column types."""
    rng = random.Random(5)
    extremes = [
        *(
            {column: value}
            for column in ("motivation", "age")
            for value in (2**31 - 1, -(2**31))
        ),
        *(
            {column: value}
            for column in ("study_hours", "platform_minutes")
            for value in (1e15, -1e12, 5e-324)
        ),
        *(
            {"recorded_at": ts, "received_at": ts}
            for ts in (datetime(1, 1, 20), datetime(9999, 12, 31, 23))
        ),
        {"student_id": -(2**63), "course_id": 2**63 - 1},
    ]
    rows = [
        record(rng, record_id, **overrides)
        for record_id, overrides in enumerate([{}] * 200 + extremes)
    ]
    return [row | {"final_grade": 3 - row["final_grade"]} for row in rows]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables covering data quality edge cases, skewed towards one row, one course, one file and one student."""
    rng = random.Random(3)
    records = _make_edge_case_records(rng)
    subjects = [
        "Maths",
        " maths ",
        "MATHS",
        "\u00c9CONOMIE",
        "\u00e9conomie",
        "\tart",
        "",
        " ",
        None,
        "Unknown",
    ]
    values = [
        *(rng.expovariate(0.1) for _ in range(60)),
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.0,
        -500.0,
    ]
    return {
        "student_records": records,
        "score_requests": _make_edge_case_requests(rng, records),
        "record_changes": _make_edge_case_changes(rng),
        "upload_lines": _make_edge_case_uploads(rng),
        "courses": [
            {"course_id": course, "subject": subjects[course % 10]}
            for course in (*range(1, 40), 999)
        ],
        "events": [
            {"event_id": i // 2, "value": value} for i, value in enumerate(values)
        ]
        * 2,
        "lineitem": [
            {"l_orderkey": 1, "l_tax": 0.05},
            *(
                {"l_orderkey": 1, "l_linenumber": i, "l_quantity": v, "l_discount": 0.1}
                for i, v in enumerate(values)
            ),
        ],
    }


def _make_edge_case_records(rng: random.Random) -> list[dict]:
    rows = [record(rng, record_id) for record_id in range(700)]
    nullable = [
        column for column in RECORD_TYPES if column not in ("record_id", "received_at")
    ]
    doubles = [column for column, dtype in RECORD_TYPES.items() if dtype == "double"]
    edge_cases = [
        *({column: None} for column in nullable * 3),
        *(
            {column: value}
            for column in doubles
            for value in (math.nan, math.inf, -math.inf, -0.0, 0.0, -3.0, 999.5)
        ),
        *({"course_id": 100, "final_grade": 2} for _ in range(6)),
        *(
            {
                "course_id": 101,
                "study_hours": 17.1,
                "attendance": 80.7,
                "term": "2024-T1",
            }
            for _ in range(7)
        ),
        *(
            {"course_id": 102, "exam_score": score, "final_grade": g}
            for score, g in ((60, 2), (70, 0), (80, 1))
        ),
        *({"term": term} for term in ("", " 2024-T1", "2024-t1")),
        *({"final_grade": grade} for grade in (-1, -1, -1, 4, 4, 4)),
        *(
            {"exam_score": 150},
            {"motivation": 9},
            {"course_id": 103, "final_grade": None},
            dict.fromkeys(nullable),
        ),
        *(
            {"recorded_at": ts}
            for ts in (
                START,
                START - timedelta(microseconds=1),
                datetime(1969, 12, 31, 23),
            )
        ),
    ]
    rows += [
        record(rng, 1000 + i, **overrides) for i, overrides in enumerate(edge_cases)
    ]
    rows += [rows[1] | {"remark": text} for text in EDGE_CASE_STRINGS]
    rows += rng.choices(rows, k=80) + [rows[0]] * 450
    return rng.sample(rows, len(rows))


def _make_edge_case_requests(
    rng: random.Random, records: Sequence[Mapping]
) -> list[dict]:
    base_record = record(rng, 0)
    rows = [
        make_score_request(source, i)
        for i, source in enumerate(rng.choices(records, k=400))
    ]
    for source in rng.choices([row for row in records if row["recorded_at"]], k=150):
        ts = source["recorded_at"] + timedelta(microseconds=rng.choice([-1, 0, 1]))
        rows.append(
            make_score_request(
                source, len(rows), submitted_at=ts, exam_score=str(rng.randrange(100))
            )
        )
    for text in EDGE_CASE_NUMBERS * 2:
        rows.append(
            make_score_request(
                base_record, len(rows), **dict.fromkeys(rng.sample(FEATURES, 2), text)
            )
        )
    rows += rng.choices(rows, k=40) + [rows[0]] * 100
    return rng.sample(rows, len(rows))


def _make_edge_case_changes(rng: random.Random) -> list[dict]:
    rows = []
    for change_id, record_id in enumerate(
        [0, 1, *rng.choices(range(690, 720), k=70), *range(1080, 1100)]
    ):
        is_removal = rng.random() < 0.3 or 1080 <= record_id < 1090
        payload = record(rng, record_id, study_hours=rng.choice([12.5, None, math.nan]))
        changed_at = START + timedelta(days=rng.randrange(3))
        metadata = {
            "change_id": change_id,
            "changed_at": changed_at,
            "is_removal": is_removal,
        }
        rows.append(metadata | ({"record_id": record_id} if is_removal else payload))
    rows += rng.choices(rows, k=10)
    return rng.sample(rows, len(rows))


def _make_edge_case_uploads(rng: random.Random) -> list[dict]:
    def make_lines(count: int) -> list[str]:
        return [to_csv_line(record(rng, 0)) for _ in range(count)]

    def reverse_and_quote(line: str) -> str:
        return ",".join(f'"{field}"' for field in reversed(line.split(",")))

    valid_line = "7,18.5,80,70,75,1,1,1,2"
    double_cases = [
        text for text in EDGE_CASE_NUMBERS if text is not None and "\n" not in text
    ]
    int_cases = [
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "+0070",
        "70.0",
        '" 70 "',
        '""',
    ]
    remarks = [
        '"a, b"',
        '"say ""hi"""',
        '"open',
        'mid"quote',
        '"closed" late',
        ' "padded"',
        "",
        "x" * 30000,
        '","',
    ]
    files = [
        [HEADER, *make_lines(300), valid_line, valid_line],
        [
            "\ufeff" + HEADER.upper() + "\r",
            *(line + "\r" for line in make_lines(20)),
            "\r",
            "",
            valid_line + "\r\r",
            " ",
        ],
        [
            "\ufeff" + reverse_and_quote(HEADER),
            *map(reverse_and_quote, [*make_lines(20), valid_line]),
        ],
        [HEADER, *(valid_line.replace("18.5", text) for text in double_cases)],
        [
            HEADER,
            *(valid_line.replace("70", text) for text in int_cases),
            HEADER,
            "7,1",
            valid_line + ",",
            "," * 8,
        ],
        [
            HEADER + ',"Re""mark"',
            *(f"{valid_line},{remark}" for remark in remarks),
            "\ufeff" + valid_line + ",",
        ],
        [HEADER.replace(",", ";"), valid_line.replace(",", ";")],
        [HEADER.removesuffix(",FinalGrade"), valid_line.removesuffix(",2")],
        [HEADER + ",examscore", valid_line + ",1"],
        [HEADER.replace("Motivation", "StressLevel"), valid_line],
        [HEADER.replace(",", ", "), valid_line],
        [HEADER.replace("StudentId", "student_id"), valid_line],
        ['"' + HEADER, valid_line],
        ["", HEADER, valid_line],
        ["\ufeff\r", valid_line],
        [HEADER],
        ["a,,a,b", "1,,3000000000,1", "2, ,1,1e3"],
    ]
    rows = [
        row
        for file_id, file in enumerate(files)
        for row in make_upload_lines(file_id, file)
    ]
    rows += make_upload_lines(
        100, [HEADER, valid_line], first_line_no=2
    ) + make_upload_lines(101, [""], first_line_no=5)
    return rng.sample(rows, len(rows))
