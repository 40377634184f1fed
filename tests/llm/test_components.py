import random

from bookline.llm.components import connected_components


def test_chains_stars_and_noise(spark):
    draw = random.Random(8)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 1), (5, 4)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)]
    draw.shuffle(links)
    names = {node: node for link in links for node in link if None not in link}
    for _ in names:
        for a, b in links:
            if a is not None:
                names[a] = names[b] = min(names[a], names[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(names) and {row.node: row.component for row in found} == names
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    # Links that turn out to be none only when the job runs.
    assert connected_components(spark.range(20).selectExpr("id AS a", "id + 1 AS b").where("a % 7 = 9")).count() == 0
