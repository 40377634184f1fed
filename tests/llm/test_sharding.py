from collections import Counter, defaultdict

import numpy as np

from bookline.llm.sharding import permute, row_at, shuffle_into_shards


def test_permutation_and_inverse():
    for n in (1, 2, 3, 17, 256, 1000):
        places = permute(np.arange(n), n, seed=3)
        assert sorted(places.tolist()) == list(range(n))
        assert (permute(places, n, seed=3, backwards=True) == np.arange(n)).all()
    assert permute(np.arange(1000), 1000, 1).tolist() != permute(np.arange(1000), 1000, 2).tolist()


def test_shards_are_even_and_places_computable(spark):
    ids = [*range(0, 500, 2), None, None, 8, 8]
    table = spark.createDataFrame([(i, "x") for i in ids], "id long, shard_name string")
    placed = shuffle_into_shards(table.repartition(7), ["id"], shards=16, seed=5).collect()
    again = shuffle_into_shards(table.repartition(3), ["id"], shards=16, seed=5).collect()
    assert Counter(placed) == Counter(again)
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())
    sizes = [len(taken) for taken in slots.values()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1
    order = sorted(ids, key=lambda i: (i is not None, i))
    assert all(order[row_at(row.shard, row.slot, 16, len(ids), 5)] == row.id for row in placed)
    assert shuffle_into_shards(table.limit(0), ["id"]).count() == 0
