from collections import Counter

import pytest

from roadrisk.llm import sharding


@pytest.mark.parametrize("bucket_rows", [7, 20_000])
def test_every_shard_matches_the_mixture(spark, bucket_rows):
    rows = [(k, None if k % 11 == 0 else "hot" if k % 3 else f"s{k % 4}", "x") for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    got = sharding.interleaved_shards(docs, 7, bucket_rows=bucket_rows).collect()
    assert sorted(r.doc_id for r in got) == list(range(500))
    sizes = Counter(r.shard for r in got)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    for source, total in Counter(r.source for r in got).items():
        held = Counter(r.shard for r in got if r.source == source)
        assert all(abs(held[k] - total / 7) <= 2 for k in range(7))


def test_seed_repeated_rows_and_empty_table(spark, documents):
    docs = documents(["t"] * 60)
    place = [{r.doc_id: (r.shard, r.slot) for r in sharding.interleaved_shards(docs, 4, seed=s).collect()}
             for s in (1, 1, 2)]
    assert place[0] == place[1] != place[2]
    twice = docs.union(docs).selectExpr("cast(null as long) doc_id", "text", "source")
    assert Counter(r.shard for r in sharding.interleaved_shards(twice, 4).collect()) == dict.fromkeys(range(4), 30)
    assert not sharding.interleaved_shards(documents([])).collect()
