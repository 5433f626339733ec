from pyspark.sql import functions as F

from clicklens.llm.bloom import bloom_filter, holds_hash, key_hash


def test_holds_all_keys_and_few_others(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("key"))
    found = bloom_filter(keys, 20_000)
    holds = found.holds
    assert keys.filter(holds(F.col("key"))).count() == 20_000
    others = spark.range(20_000, 120_000).select(F.xxhash64("id").alias("key"))
    assert others.filter(holds(F.col("key"))).count() < 2_000
    assert spark.sql("select cast(null as long) as key").filter(holds(F.col("key"))).isEmpty()
    assert keys.filter(bloom_filter(keys.limit(0), 0).holds(F.col("key"))).isEmpty()
    rows = others.select("key", holds(F.col("key")).alias("held"), key_hash(F.col("key"), 0).alias("hash")).toPandas()
    assert (holds_hash(found.words(), rows["hash"].to_numpy()) == rows["held"]).all()
