"""Schemas and column roles for the school network's tables."""

LABEL = "final_grade"
LOWEST_GRADE, HIGHEST_GRADE = 0, 3

# Correctly coded grades correlate positively with this column.
ANCHOR = "exam_score"

# Input features of the grade model, in coefficient order.
FEATURES = (
    "study_hours",
    "attendance",
    "exam_score",
    "assignment_completion",
    "discussions",
    "motivation",
    "stress_level",
)

# All student measurement columns, in the order that outlier filters are applied.
MEASURES = (
    *FEATURES,
    "age",
    "sleep_hours",
    "platform_minutes",
    "has_internet",
    "term_weeks",
)

# Inclusive bounds in each column's units: hours per week, percentages, points, codes or grades.
VALID_RANGES = {
    "study_hours": (0, 168),
    "attendance": (0, 100),
    "exam_score": (0, 100),
    "assignment_completion": (0, 100),
    "discussions": (0, 1),
    "motivation": (0, 2),
    "stress_level": (0, 2),
    "final_grade": (LOWEST_GRADE, HIGHEST_GRADE),
}

RECORD_TYPES = {
    "record_id": "bigint",
    "student_id": "bigint",
    "course_id": "bigint",
    "term": "string",
    "recorded_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "study_hours": "double",
    "attendance": "double",
    "exam_score": "int",
    "assignment_completion": "int",
    "discussions": "int",
    "motivation": "int",
    "stress_level": "int",
    "age": "int",
    "sleep_hours": "double",
    "platform_minutes": "double",
    "has_internet": "int",
    "term_weeks": "int",
    "final_grade": "int",
    "remark": "string",
}

# Columns required in the header of every uploaded CSV file.
UPLOAD_TYPES = {
    column: RECORD_TYPES[column] for column in ("student_id", *FEATURES, LABEL)
}

TABLE_TYPES = {
    "student_records": RECORD_TYPES,
    "record_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_removal": "boolean",
        **RECORD_TYPES,
    },
    "drifting_records": {
        name: RECORD_TYPES[name]
        for name in ("record_id", "term", "received_at", *FEATURES, LABEL)
    },
    "upload_lines": {
        "file_id": "bigint",
        "line_no": "int",
        "uploaded_at": "timestamp_ntz",
        "raw_line": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "student_id": "bigint",
        "course_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(FEATURES, "string"),
    },
    "courses": {"course_id": "bigint", "title": "string", "subject": "string"},
    "saved_models": {
        "run": "bigint",
        "features": "array<string>",
        "coefficients": "array<double>",
        "intercept": "double",
    },
    "saved_scaler": {"feature": "string", "mean": "double", "std": "double"},
}
