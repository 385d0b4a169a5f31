"""Partition sizes of tables that a step holds in memory or reads many times."""

from clusterlens.storage import even_out, partitions_for, spread


def test_large_partitions_are_spread(spark):
    wide = spread(spark.range(0, 1000, 1, 2), rows_per_partition=100)
    sizes = wide.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == 10 and max(sizes) <= 150 and sum(sizes) == 1000
    assert spread(spark.range(0, 1000, 1, 2), rows_per_partition=500).rdd.getNumPartitions() == 2


def test_tables_of_many_passes_keep_all_cores_busy(spark):
    cores = spark.sparkContext.defaultParallelism
    data = spark.range(1000)
    assert even_out(data.repartition(cores + 1)).rdd.getNumPartitions() == 2 * cores
    assert even_out(data.repartition(2 * cores)).rdd.getNumPartitions() == 2 * cores
    assert sorted(r.id for r in even_out(data.repartition(cores + 1)).collect()) == list(range(1000))


def test_partitions_fill_all_cores_in_every_turn(spark):
    cores = spark.sparkContext.defaultParallelism
    assert partitions_for(spark.range(10 * cores + 10), rows_per_partition=10) == 2 * cores
    assert partitions_for(spark.range(10 * cores), rows_per_partition=10) == cores
    assert partitions_for(spark.range(0)) == cores
