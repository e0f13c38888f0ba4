"""Groups of near copies; the texts are made up for the tests."""

import re

from tidepool.llm import shingle_links
from tidepool.llm.stages import Stages


def test_one_join_finds_the_texts_that_stand_for_their_copies(spark, monkeypatch):
    """Segments are brought together in parts, and no part looks for these texts again."""
    plans, keep = [], Stages.keep

    def kept(self, df, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(self, df, *rest)

    monkeypatch.setattr(Stages, "keep", kept)
    one, two = (" ".join(f"{word}{i}" for i in range(60)) for word in ("sea", "tide"))
    rows = [(5, one), (3, one.upper()), (4, f"{one} more"), (7, two), (7, two), (7, one), (8, None), (9, " "), (None, two)]
    got = shingle_links.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Id 7 comes with both texts.
    assert sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got)) == [
        (0, 56, 0), (3, 56, 3), (4, 57, 3), (5, 56, 3), (7, 56, 3), (7, 56, 7), (7, 56, 7), (8, 0, 8), (9, 0, 9),
    ]
    assert sum(bool(re.search(r"Join \[node#\d+L, id#\d+L\]", plan)) for plan in plans) == 1
