"""Tests for missing numeric values in the model's feature vectors."""

import re

from panelcast.models.encoding import FEATURES, MISSING_VALUE
from panelcast.models.forecaster import fit_encoder


def test_elementwise_fill_applies_only_to_rows_that_may_have_missing_values(
    spark, capsys
):
    input_values = [
        (0.5, 3),
        (None, 3),
        (MISSING_VALUE, None),
        (MISSING_VALUE, 3),
        (None, None),
    ]
    df = spark.createDataFrame(
        [
            (student_id, "A", *values, 0.5)
            for student_id, values in enumerate(input_values)
        ],
        "student_id bigint, school_name string, rate double, grade int, label double",
    )
    features_df = fit_encoder(df).for_scoring(df).select("student_id", FEATURES)
    actual = [
        tuple(vector[1:]) for _, vector in features_df.orderBy("student_id").collect()
    ]
    assert actual == [
        tuple(MISSING_VALUE if value is None else value for value in values)
        for values in input_values
    ]
    features_df.explain()
    assert re.search(
        r"if \(+array_contains\(.* else transform\(", capsys.readouterr().out
    )
