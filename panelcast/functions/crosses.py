"""Feature crosses that group students by two attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when

FIRST_MIDDLE_GRADE = 6
FIRST_HIGH_GRADE = 9

# Placeholders used in the feature table for null components of a feature cross.
MISSING_GRADE = "<NA>"
MISSING_GENDER = "nan"


def grade_band(grade: Column) -> Column:
    """Bucket a grade into ``High``, ``Middle`` or ``Elem``. A null grade maps to ``Elem``."""
    return (
        when(grade >= FIRST_HIGH_GRADE, "High")
        .when(grade >= FIRST_MIDDLE_GRADE, "Middle")
        .otherwise("Elem")
    )


def grade_x_gender(grade: Column, gender: Column) -> Column:
    """Cross grade with gender, e.g. ``6_Female``."""
    return concat_ws(
        "_",
        coalesce(grade.cast("string"), lit(MISSING_GRADE)),
        coalesce(gender, lit(MISSING_GENDER)),
    )


def econ_x_grade_band(economic_code: Column, grade: Column) -> Column:
    """Cross economic status (``F`` if receiving support, otherwise ``N``) with grade band, e.g. ``F_Middle``."""
    return concat_ws(
        "_", when(economic_code == 1, "F").otherwise("N"), grade_band(grade)
    )
