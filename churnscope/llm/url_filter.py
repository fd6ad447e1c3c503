"""URL filter: rules first, boosted trees on the look of the address for the rest.

A rule allows or blocks a host with its subdomains below a path. URLs that no rule
fits are judged by boosted trees that were trained on labelled URLs. The trees see
lengths, depth, digits, character entropy and parameters of the address, and how
often labelled URLs with the same host suffix or the same words in the host were
unwanted; training leaves a URL's own label out of these shares. The trees lean on
them: of hosts whose words no labelled URL has, few are blocked, so give labelled URLs
of the kind that a crawl meets.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rule (host, then path) and verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TREES = dict(maxIter=40, maxDepth=3, stepSize=0.2, minInstancesPerNode=3, seed=5)
#: Labelled URLs used for training; of more, a random part is drawn.
MAX_LABELLED = 100_000
#: Labelled URLs that the general share of unwanted ones counts for.
PRIOR_URLS = 1.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str = "url") -> Column:
    """The host, A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: str = "url") -> Column:
    """The path with its first slash; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def fitting_rule(rules: Mapping[str, str], host: str = "host", path: str = "path") -> Column:
    """Struct of length, rule and verdict of the longest rule that fits; null if
    none does. Of equally long ones, the last in the alphabet."""
    fits = []
    for rule, verdict in rules.items():
        name, slash, below = rule.partition("/")
        inside = (F.col(host) == name) | F.col(host).endswith(f".{name}")
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(inside & F.col(path).startswith(slash + below), found))
    return F.array_max(F.array_compact(F.array(*fits))).cast("struct<length: int, rule: string, verdict: string>")


def _host_parts(host: str) -> tuple[list[str], list[str]]:
    """Suffixes of a host, longest first, and the words in it."""
    labels = host.split(".")
    return [".".join(labels[i:]) for i in range(len(labels))], [f"word {w}" for w in set(re.findall("[^\\W\\d_]+", host))]


@dataclass
class Shares:
    """Labelled URLs, and the unwanted ones of them, by host suffix and word."""

    seen: Counter
    unwanted: Counter
    prior: float

    def share(self, part: str, own: float | None) -> float:
        """Share of unwanted URLs; ``own`` is the label of the URL itself."""
        n, bad = self.seen[part], self.unwanted[part]
        if own is not None:
            n, bad = n - 1, bad - own
        return (bad + PRIOR_URLS * self.prior) / (n + PRIOR_URLS)


def _split(url: str | None) -> tuple[str, str, str]:
    """Host, path and what follows it."""
    found = re.match(_ADDRESS, url or "")
    return (found[1].lower(), found[2], url[found.end() :]) if found else ("", "", "")


def features(url: str | None, shares: Shares, own: float | None = None) -> list[float]:
    """What the trees see of one URL; null counts as empty."""
    host, path, query = _split(url)
    text = host + path + query
    counts = np.array(list(Counter(text).values()), float) / max(1, len(text))
    suffixes, words = _host_parts(host)
    known = next((s for s in suffixes if shares.seen[s] > (own is not None)), suffixes[-1])
    found = [
        len(text),
        len(host),
        len(path),
        path.rstrip("/").count("/"),
        host.count("."),
        host.count("-"),
        sum(c.isdigit() for c in host),
        sum(c.isdigit() for c in text) / max(1, len(text)),
        float(-(counts * np.log2(counts)).sum()),
        query.count("="),
        len(query),
        shares.share(known, own),
        max((shares.share(w, own) for w in words), default=shares.prior),
    ]
    return [float(v) for v in found]


def example_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the library: url, unwanted."""
    lines = files(__package__).joinpath("url_examples.txt").read_text("utf-8").splitlines()
    rows = [line.split(" ", 1) for line in lines if not line.startswith("#")]
    return spark.createDataFrame([(url, verdict == "block") for verdict, url in rows], "url string, unwanted boolean")


def train(labelled: DataFrame) -> tuple[GBTClassificationModel, Shares]:
    """Boosted trees and host shares from rows of url and unwanted. At most
    ``MAX_LABELLED`` rows are used; repeated ones count as often."""
    rows = labelled.where("unwanted is not null").select("url", F.col("unwanted").cast("double"))
    drawn = rows.orderBy(F.xxhash64("url")).limit(MAX_LABELLED).collect()
    shares = Shares(Counter(), Counter(), sum(r[1] for r in drawn) / max(1, len(drawn)))
    for url, unwanted in drawn:
        for group in _host_parts(_split(url)[0]):
            shares.seen.update(group)
            shares.unwanted.update({part: unwanted for part in group})
    table = labelled.sparkSession.createDataFrame([(features(u, shares, y), y) for u, y in drawn], "x array<double>, label double")
    model = GBTClassifier(**TREES).fit(table.select(array_to_vector("x").alias("features"), "label").coalesce(1))
    return model, shares


def score(urls: DataFrame, model: GBTClassificationModel, shares: Shares) -> DataFrame:
    """``urls`` with ``p_unwanted``, the probability that ``url`` is unwanted."""
    shared = urls.sparkSession.sparkContext.broadcast(shares)

    @F.pandas_udf("array<double>")
    def seen(url: pd.Series) -> pd.Series:
        return url.map(lambda u: features(u if isinstance(u, str) else None, shared.value))

    scored = model.transform(urls.withColumn("_seen", array_to_vector(seen("url"))).withColumnRenamed("_seen", model.getFeaturesCol()))
    made = [model.getFeaturesCol(), model.getRawPredictionCol(), model.getProbabilityCol(), model.getPredictionCol()]
    return scored.withColumn("p_unwanted", vector_to_array(model.getProbabilityCol())[1]).drop(*made)


def judge(pages: DataFrame, labelled: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and p_unwanted of every page.

    The longest rule that fits decides, else the trees. A URL that is null or has
    no ``://`` has an empty host and path and is judged as an empty address.
    """
    rows = pages.select("page_id", "url", host_of().alias("host"), path_of().alias("path")).withColumn("found", fitting_rule(rules))
    by_trees = F.when(F.col("p_unwanted") > 0.5, "block").otherwise("allow")
    return score(rows, *train(labelled)).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_trees).alias("verdict"), "p_unwanted"
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages of the ``pages`` table a crawl may keep, by their URLs."""
    return judge(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"), example_urls(spark))
