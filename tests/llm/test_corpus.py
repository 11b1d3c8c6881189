from pyspark.sql.functions import col, spark_partition_id

from panelcast.llm.corpus import repartition_by_index, num_shards_for
from tests.support.compare import collect_sorted_rows


def test_shards_keep_target_size_until_shuffle_blocks_get_too_small():
    assert [
        num_shards_for(num_entries, 10**6)
        for num_entries in (None, 0, 10**6, 10**6 + 1, 10**9)
    ] == [1, 1, 1, 2, 1000]
    assert 30 < 10**13 / num_shards_for(10**13, 10**6) ** 2 < 34


def test_repartition_by_index_is_balanced_and_capped_at_shuffle_partitions(spark):
    for num_indices, num_partitions in ((3, 3), (40, 8)):
        df = repartition_by_index(
            spark.range(120).select((col("id") % num_indices).alias("number")),
            "number",
            num_indices,
        )
        partition_sizes = (
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert (
            collect_sorted_rows(partition_sizes, "count")
            == [(120 // num_partitions,)] * num_partitions
        )
