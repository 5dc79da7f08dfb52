"""Groups of similar lines hold every similar pair that shares a band."""

from __future__ import annotations

import random

from cardknn.llm.line_dedup import _similar_lines
from cardknn.llm.workspace import Workspace


def test_no_similar_lines_of_a_band_stay_apart(spark):
    # Made up for the test: copies of one line in which four words differ, few of them similar.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))
    first = [word() for _ in range(60)]
    copies = []
    for i in range(300):
        copy = list(first)
        for at in rng.sample(range(60), 4):
            copy[at] = word()
        copies.append((i, " ".join(copy)))
    lines = spark.createDataFrame(copies, "line_id bigint, line string").repartition(4)
    groups = dict(map(tuple, _similar_lines(lines, Workspace(spark, "line-groups")).collect()))
    assert len(groups) == 215
    assert len(set(groups.values())) == 9
