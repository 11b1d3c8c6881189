from panelcast.queries import streams
from panelcast.queries.inputs import YEARS, Study
from panelcast.streaming import corrections
from tests.support.compare import collect_sorted_rows
from tests.support.records import make_change, record, write_tables
from tests.support.settings import TINY_MODEL_SETTINGS


def test_only_corrected_students_are_reprocessed_after_training(
    spark, tmp_path, monkeypatch
):
    records = [
        record(99),
        *(record(student_id, year) for student_id in range(10) for year in YEARS),
    ]
    data_dir = write_tables(
        tmp_path, enrolments=records, resubmissions=[make_change(1, 0, 1, record(98))]
    )
    row_counts = []
    real_clean_histories = corrections.clean_histories

    def count_and_clean(df, *args):
        row_counts.append(df.count())
        return real_clean_histories(df, *args)

    monkeypatch.setattr(corrections, "clean_histories", count_and_clean)
    forecasts = streams.stream_refresh_forecasts(
        spark, data_dir, Study(settings=TINY_MODEL_SETTINGS)
    )
    assert collect_sorted_rows(forecasts, "student_id", "source") == [
        *((i, "model") for i in range(10)),
        (98, "blend"),
    ]
    assert row_counts == [1]
