import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reqscope.llm.url_filters import Rule, apply_rules, filter_urls, judge_urls, learn_urls, lexical_features

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]
# Made-up addresses, with odd ones among them.
ODD = ["http://a.example.com/en/1", "HTTP://WWW.Example.COM/en/1?x#y", "x://example.com", "http://example.com?/en/", "http://notexample.com/en/",
       "http://com/", "http://a.net/es/", "http://a.net/es", "http://É.NET/es/", "no address", "", None, "http://", "a://b://c.com/", "http://x.org/\nen/",
       "https://x.org/" + "9/" * 50_000]


def judged_by_hand(url):
    if url is None or "://" not in url:
        return "", "", None, None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_the_longest_rule_decides(spark):
    got = apply_rules(spark.createDataFrame([(u, 1) for u in ODD], "url string, Host int"), RULES).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [judged_by_hand(u) for u in ODD]


def test_features_of_an_address(spark):
    url = "https://my-site.example.org/a1//b?x=1&y=2#top"
    row = spark.createDataFrame([(url,)], "url string").select(*(v.alias(k) for k, v in lexical_features(F.col("url")).items())).first()
    entropy = -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
    assert row.asDict() | {"entropy": 0} == {
        "length": len(url), "host_length": 19, "labels": 2, "depth": 2, "digits": 3 / len(url), "hyphens": 1, "entropy": 0,
        "parameters": 2, "secure": 1, "fragment": 1}
    assert math.isclose(row.entropy, entropy)


def made_up(n):
    """Addresses of which the blocked ones have hyphens and numbers in their hosts."""
    rng = random.Random(n)
    word = lambda: "".join(rng.choices("abcdefghijkl", k=rng.randint(3, 9)))
    good = [(f"https://{word()}.{rng.choice(['org', 'com'])}/{word()}/{word()}", "allow") for _ in range(n)]
    bad = [(f"http://{word()}-{word()}{rng.randint(10, 99)}.{rng.choice(['top', 'com'])}/?{word()}=1&b=2", "block") for _ in range(n // 3)]
    return good + bad


def test_trees_judge_unseen_addresses(spark):
    schema = "url string, truth string"
    model = learn_urls(spark.createDataFrame(made_up(300), schema).withColumnRenamed("truth", "verdict"), trees=5, depth=3)
    unseen = made_up(200)
    got = judge_urls(spark.createDataFrame(unseen + [(u, "odd") for u in ODD], schema), model).collect()
    assert len(got) == len(unseen) + len(ODD) and all(0 <= r.risk <= 1 for r in got)
    assert sum(r.truth == r.verdict for r in got) / len(unseen) > 0.95


def test_labels_of_one_kind_or_none(spark):
    urls = spark.createDataFrame([(u, 5) for u in ODD], "url string, risk int")
    assert {r.verdict for r in filter_urls(urls, []).collect()} == {"allow"}
    assert {r.verdict for r in filter_urls(urls, RULES[3:]).collect()} == {"block"}
    assert filter_urls(urls.limit(0), RULES).count() == 0
