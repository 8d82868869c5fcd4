"""Tests that corpus job stages scale their partition count with input size."""

from tests.support import settings
from tidemark.llm import stages


def test_shuffle_partitions_scale_with_input_file_size(spark, monkeypatch):
    input_df = stages.stored(spark.range(10_000))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
        ):
            assert len(stages.stored(input_df.distinct()).inputFiles()) == 8
            bytes_per_partition = stages.input_bytes(input_df) // 20 + 1
            monkeypatch.setattr(
                stages, "_FILE_BYTES_PER_PARTITION", bytes_per_partition
            )
            result_df = stages.stored(input_df.distinct())
    assert (len(result_df.inputFiles()), result_df.count()) == (20, 10_000)
    assert spark.conf.get(stages._PARTITIONS_SETTING, None) is None
