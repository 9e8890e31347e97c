"""Arbitrary bytes never break decoding: every packet is accepted or quarantined."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reqscope.sources.packets import decode_packets
from tests.packets import WORKED, WORKED_AT, encode, packets_df


@settings(max_examples=2, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.binary(max_size=64), min_size=100, max_size=100), st.lists(st.integers(0, 200), min_size=100, max_size=100))
def test_any_bytes_are_accepted_or_rejected(spark, junk, cuts):
    good = encode(**WORKED)
    # Made-up corruptions: random bytes, and truncations or extensions of a valid packet.
    payloads = junk + [good[:c] for c in cuts] + [good + j for j in junk[:20]]
    rows = decode_packets(packets_df(spark, [("php", WORKED_AT, p) for p in payloads])).collect()
    assert len(rows) == len(payloads)
    for r in rows:
        assert r["error"] in (None, "undecodable", "bad id", "short array")
        assert (r["hostname"] is None) == (r["error"] is not None)
