from panelcast.plans import audits
from tests.support.compare import collect_sorted_rows
from tests.support.records import record, table


def test_duplicates_are_prefiltered_by_hash_then_compared_in_full(spark):
    # Hashing skips nulls, so these two distinct records have the same hash.
    collisions = [record(1, days=(None, 5, 0)), record(1, days=(5, None, 0))]
    duplicates = [
        record(2, days=(9, float("nan"), 0.0)),
        record(2, days=(9, float("nan"), -0.0)),
    ]
    records = table(spark, [*collisions, *duplicates, record(3)])
    assert collect_sorted_rows(
        audits._find_duplicate_candidates(records), "record_id"
    ) == [(1,), (2,), (3,), (4,)]
    assert collect_sorted_rows(
        audits.resent_records(records), "first_record_id", "last_record_id", "copies"
    ) == [(3, 4, 2)]
