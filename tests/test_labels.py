"""Label strings against a plain-Python overlay of dimensions and tags."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reqscope.operators.logs import label_sets
from tests.rows import request, requests_df

NAMES = st.sampled_from(["os", "country", "hostname", "status", "schema", "a"])
# Made-up values, some with quotes, backslashes and line breaks.
VALUES = st.text(alphabet='ab"\\\n x', max_size=4)


def _expected(host, server, script, status, schema, tags):
    pairs = {}
    for name, value in [("hostname", host), ("server_name", server), ("script_name", script),
                        ("status", str(status)), ("schema", schema)] + tags:
        pairs[name] = value
    def esc(v):
        return v.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n")
    return "{" + ",".join(f'{n}="{esc(v)}"' for n, v in pairs.items()) + "}"


@settings(max_examples=2, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(NAMES, VALUES), max_size=5), min_size=30, max_size=30))
def test_labels_overlay_tags_on_dimensions(spark, tag_lists):
    rows = [request("2024-01-31 10:00:00", tags=tags, host=f"h{i}", status=200 + i) for i, tags in enumerate(tag_lists)]
    got = sorted(r["labels"] for r in label_sets(requests_df(spark, rows)).collect())
    want = sorted(_expected(r[0], r[1], r[2], r[6], r[8], list(r[11])) for r in rows)
    assert got == want
