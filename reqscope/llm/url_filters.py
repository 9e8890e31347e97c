"""Allowing and blocking web addresses by rules, and by boosted trees where no rule fits.

The trees see only how an address is built: its length and depth, its share of
digits, its entropy, its parameters, and how often labelled addresses with the
same ending of the host were blocked.  Features are column expressions, and
Spark's own gradient-boosted trees are trained on a bounded sample.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqscope.llm.common import stage

ENDINGS = 4096


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(urls: DataFrame, rules: list[Rule], source: str = "url") -> DataFrame:
    """``urls`` with host, path, rule and verdict of the longest rule that fits; rule and verdict are null where none does.

    Of two rules of one length the one with the longer host wins.  The rules
    become one expression, so this suits some hundreds of them.
    """
    new = ("host", "path", "rule", "verdict")
    urls = urls.select(*(f"`{c}`" for c in urls.columns if c.lower() not in new))
    found = urls.withColumn("host", url_host(F.col(source))).withColumn("path", url_path(F.col(source)))
    longest_first = sorted(set(rules), key=lambda r: (len(r.host) + len(r.path), len(r.host)), reverse=True)
    names = {}
    for r in longest_first:
        if names.setdefault((r.host, r.path), r.verdict) != r.verdict:
            raise ValueError(f"both verdicts for {r.host}{r.path}")
    host, path = F.col("host"), F.col("path")
    fits = [((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)) for r in longest_first]
    none = F.lit(None).cast("string")
    for column, values in (("rule", [r.host + r.path for r in longest_first]), ("verdict", [r.verdict for r in longest_first])):
        found = found.withColumn(column, F.coalesce(*(F.when(fit, value) for fit, value in zip(fits, values)), none))
    return found


def _ending(host: Column) -> Column:
    """The slot of a host's last label: endings may be without number, slots are not."""
    return F.pmod(F.crc32(F.substring_index(host, ".", -1).cast("binary")), F.lit(ENDINGS)).cast("int")


def lexical_features(url: Column) -> dict[str, Column]:
    """What the trees see of an address by itself; a null address is an empty one."""
    url = F.coalesce(url, F.lit(""))
    host, path = url_host(url), url_path(url)
    length = F.length(url)

    def times(text: Column, part: str) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))

    def surprise(total: Column, character: Column) -> Column:
        share = (length - F.length(F.replace(url, character, F.lit("")))) / length
        return total - share * F.log2(share)

    characters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")

    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return {
        "length": length,
        "host_length": F.length(host),
        "labels": times(host, "."),
        "depth": F.regexp_count(path, F.lit("[^/]++")),
        "digits": (length - F.length(F.translate(url, "0123456789", ""))) / F.greatest(length, F.lit(1)),
        "hyphens": times(host, "-"),
        "entropy": F.aggregate(characters, F.lit(0.0), surprise),
        "parameters": F.when(query == "", 0).otherwise(times(query, "&") + 1),
        "secure": F.startswith(url, F.lit("https://")).cast("int"),
        "fragment": F.contains(url, F.lit("#")).cast("int"),
    }


class UrlModel(NamedTuple):
    """Boosted trees, and what is known of each slot of host endings: (slot, share blocked, labelled addresses).

    Without labels of both kinds there are no trees, and every address gets ``usual``.
    """

    trees: GBTClassificationModel | None
    endings: list[tuple[int, float, float]]
    usual: str


def _with_features(urls: DataFrame, endings: list[tuple[int, float, float]], source: str) -> DataFrame:
    """``urls`` with the column ``_features``; endings without labels have the share of all."""
    url = F.coalesce(F.col(source), F.lit(""))
    table = urls.sparkSession.createDataFrame(endings, "_slot int, _rate double, _known double")
    everywhere = sum(r * n for _, r, n in endings) / max(1.0, sum(n for *_, n in endings))
    # At most one row for each of the slots, so every executor can hold the table.
    joined = urls.withColumn("_slot", _ending(url_host(url))).join(F.broadcast(table), "_slot", "left")
    values = lexical_features(url) | {"rate": F.coalesce("_rate", F.lit(everywhere)), "known": F.log1p(F.coalesce("_known", F.lit(0.0)))}
    features = joined.withColumns({f"_x_{k}": v.cast("double") for k, v in values.items()})
    made = VectorAssembler(inputCols=[f"_x_{k}" for k in values], outputCol="_features").transform(features)
    return made.select(*(f"`{c}`" for c in urls.columns), "_features")


def learn_urls(labelled: DataFrame, sample_rows: int = 20_000, trees: int = 20, depth: int = 4, source: str = "url") -> UrlModel:
    """Train on about ``sample_rows`` addresses of each verdict, ``allow`` or ``block``, chosen by a hash of their rows.

    Rows without an address or a verdict are left out.  Without any labels, everything is allowed.
    """
    labelled = labelled.where(F.col(source).isNotNull() & F.col("verdict").isin("allow", "block"))
    counts = {r.verdict: r["count"] for r in labelled.groupBy("verdict").count().collect()}
    if len(counts) < 2:
        return UrlModel(None, [], next(iter(counts), "allow"))
    lot = F.pmod(F.xxhash64(*(f"`{c}`" for c in labelled.columns)), F.lit(1 << 62)) / float(1 << 62)
    share = F.when(F.col("verdict") == "block", sample_rows / counts["block"]).otherwise(sample_rows / counts["allow"])
    blocked = (F.col("verdict") == "block").cast("double")
    sample = stage(labelled.where(lot < share).select(F.col(source).alias("_url"), blocked.alias("_blocked")), "labelled-urls")
    of_slot = sample.groupBy(_ending(url_host(F.col("_url"))).alias("slot")).agg(F.sum("_blocked").alias("b"), F.count("*").alias("n"))
    # Few labels say little: every slot starts with one allowed and one blocked address.
    endings = [(r.slot, (r.b + 1) / (r.n + 2), float(r.n)) for r in of_slot.orderBy("slot").collect()]
    classifier = GBTClassifier(featuresCol="_features", labelCol="_blocked", maxIter=trees, maxDepth=depth, seed=1)
    return UrlModel(classifier.fit(_with_features(sample, endings, "_url")), endings, "allow")


def judge_urls(urls: DataFrame, model: UrlModel, source: str = "url") -> DataFrame:
    """``urls`` with verdict, ``allow`` or ``block``, and risk, the probability of ``block`` (0 or 1 without trees).

    Columns of ``urls`` with these names are replaced.
    """
    urls = urls.select(*(f"`{c}`" for c in urls.columns if c.lower() not in ("verdict", "risk")))
    if model.trees is None:
        return urls.withColumn("verdict", F.lit(model.usual)).withColumn("risk", F.lit(float(model.usual == "block")))
    trees = model.trees.setRawPredictionCol("_raw").setPredictionCol("_prediction").setProbabilityCol("_probability")
    judged = trees.transform(_with_features(urls, model.endings, source))
    risk = vector_to_array("_probability")[1]
    return judged.select(*(f"`{c}`" for c in urls.columns), F.when(risk >= 0.5, "block").otherwise("allow").alias("verdict"), risk.alias("risk"))


def filter_urls(urls: DataFrame, rules: list[Rule], model: UrlModel | None = None, source: str = "url") -> DataFrame:
    """``urls`` with host, path, rule, verdict and risk: the rule's verdict, else that of the trees.

    Without a model, the trees learn from the addresses that the rules decide.
    """
    ruled = apply_rules(urls, rules, source)
    model = model or learn_urls(ruled, source=source)
    judged = judge_urls(ruled.withColumnRenamed("verdict", "_ruled"), model, source)
    return judged.withColumn("verdict", F.coalesce("_ruled", "verdict")).drop("_ruled")
