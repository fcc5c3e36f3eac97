"""Near-duplicate vectors against all pairs of a small made-up table."""

import numpy as np

from oddsboard.llm import embeddings


def test_links_against_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + draw.normal(size=16) * draw.choice([0, .05, .1, .3])], int(i % 2)) for i in range(400)]
    rows += [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, [None] * 16, 1), (504, rows[0][1], None), (505, [], 0), (506, [1.0, 2.0], 0), (507, [2.0, 4.0], 0)]
    good = {i: (np.array(v), k) for i, v, k in rows if i < 500 or i > 505}
    linked = {i: [j for j, (y, m) in good.items() if k == m and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= .98] for i, (x, k) in good.items()}
    component = {i: i for i in good}
    for _ in range(30):
        component = {i: min(component[j] for j in linked[i]) for i in good}
    want = {i: (len(linked[i]) - 1, component[i]) if i in good else (0, i) for i, *_ in rows}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(df).collect()} == want
    assert embeddings.near_vectors(df.limit(0)).count() == 0
