"""The chunked JSON-update fold against a sequential fold."""

import json

from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st

from tidepool.operators.documents import deep_merge, fold_json_updates, fold_pair, marked

leaf = st.one_of(st.none(), st.integers(-3, 3), st.sampled_from(["a", "b"]))
value = st.recursive(leaf, lambda inner: st.dictionaries(st.sampled_from(["x", "y", "z"]), inner, max_size=3),
                     max_leaves=6)


def sequential(values):
    state = None
    first = True
    for v in values:
        if first:
            state, first = v, False
        elif isinstance(state, dict) and isinstance(v, dict):
            state = deep_merge(state, v)
        else:
            state = v
    return state


@settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@example(values=[{"x": 1}, 5, {"y": {"z": 2}}, {"y": {"x": None}}, None, {}], chunk=2)
@example(values=[{"x": {"y": 1}}, {"x": 5}, {"x": {"z": 2}}], chunk=2)
@example(values=[{"x": {"y": 1}}, {"x": 3}, {"x": {"z": "a"}}], chunk=1)
@given(st.lists(value, min_size=1, max_size=12), st.integers(1, 4))
def test_chunked_fold_equals_sequential(spark, values, chunk):
    rows = [("d", i, None if v is None else json.dumps(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "doc string, pos long, err string")
    from pyspark.sql import functions as F

    out = fold_json_updates(df, ["doc"], ["pos"], "err", F.floor(F.col("pos") / chunk)).first()
    got = None if out.error_json is None else json.loads(out.error_json)
    assert got == sequential(values)


@settings(max_examples=1500, deadline=None)
@given(st.lists(value, min_size=3, max_size=7), st.data())
def test_any_grouping_equals_sequential(values, data):
    states = [marked(v) for v in values]
    while len(states) > 1:
        at = data.draw(st.integers(0, len(states) - 2))
        states[at : at + 2] = [fold_pair(states[at], states[at + 1])]
    assert states[0][1] == sequential(values)
