"""Column names, types and keys for attendance records."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

STUDENT = "student_id"
YEAR = "school_year"
GRADE = "student_grade_level"
GENDER = "student_gender"
DISTRICT = "district_code"
LOCATION = "location_id"
SCHOOL_NAME = "school_name"
ENROLLED = "total_days_enrolled"
PRESENT = "total_days_present"
UNEXCUSED = "total_days_unexcused_absent"
RATE = "attendance_rate"
IS_IMPUTED = "is_imputed"
RECORD_ID = "record_id"
EXTRACT_YEAR = "extract_year"
LABEL = "label"
PREDICTION = "prediction"

# Each record is one enrolment of a student at a school within a school year. Field order matches the merged file.
RECORD_TYPES = {
    STUDENT: "bigint",
    YEAR: "string",
    DISTRICT: "bigint",
    "district_name": "string",
    LOCATION: "bigint",
    SCHOOL_NAME: "string",
    GRADE: "string",
    "curr_grade_ord": "int",
    GENDER: "string",
    "ethnic_code": "string",
    "hispanic_ind": "string",
    "economic_code": "string",
    "special_ed_code": "string",
    "eng_prof_code": "string",
    ENROLLED: "double",
    PRESENT: "double",
    UNEXCUSED: "double",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)

DAY_COUNTS = (ENROLLED, PRESENT, UNEXCUSED)
ATTRIBUTES = (
    DISTRICT,
    "district_name",
    LOCATION,
    SCHOOL_NAME,
    GENDER,
    "ethnic_code",
    "hispanic_ind",
    "economic_code",
    "special_ed_code",
    "eng_prof_code",
)

# Location IDs are only unique within a district, so a school needs a composite key.
SCHOOL_KEY = (DISTRICT, LOCATION)
STUDENT_YEAR_KEY = (STUDENT, YEAR)
# Attendance reporting levels, coarsest first, mapped to the grouping key each level adds.
HIERARCHY = {"district": DISTRICT, "school": LOCATION, "grade": GRADE}

ENCODED_COLUMNS = (STUDENT, YEAR, GRADE, *ATTRIBUTES, *DAY_COUNTS)
PANEL_COLUMNS = (*ENCODED_COLUMNS, RATE)
LONG_COLUMNS = (*PANEL_COLUMNS, IS_IMPUTED)


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of school years, each identified by its starting calendar year."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the year range {self.first}-{self.last} is empty")

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __len__(self) -> int:
        return self.last - self.first + 1

    @property
    def next(self) -> int:
        """The year to forecast."""
        return self.last + 1


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def require_columns(df: DataFrame, columns: Sequence[str], source_name: str) -> None:
    """Fail fast with a ``ValueError`` if ``df`` is missing any of ``columns``."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"{source_name} lacks the columns {', '.join(missing_columns)}"
        )
