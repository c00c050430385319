"""Filter URLs by rules, and by character language models where no rule fits.

Two variable-order Markov models, one of accepted and one of rejected URLs,
predict each character from the longest context they know, smoothed by the
shorter ones. A URL's score is the difference of its log-likelihoods divided by
its length; a threshold calibrated on URLs kept out of the counts turns it into
a verdict.

All labelled URLs are counted exactly. The counts are a table with one row for
each context and character, which grows with the URLs; scores come from joining
the characters of the URLs to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx.llm.words import text_bytes, text_slices
from aerowx.session import job_folder
from aerowx.sources.tables import read_table

ORDER = 5
PRIOR = 2.0
SCORE_STEP = 0.01
MAX_SCORE = 10.0
# Grams that make up more than one in so many of all are broadcast; so there can't be more of them.
_FREQUENT = 10_000
_BYTE_BITS = 9
# Whole multiples of this add up to the same sum in any order.
_UNIT = 2.0 ** -30

RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z lower-cased, and the path up to ``?`` or ``#``.

    Both are empty for a null URL or one without ``://``.
    """
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits columns ``host`` and ``path``.

    A rule is a host and the start of a path, as in ``net/``; it fits the host
    and its subdomains. Of equally long rules that fit, the first one wins.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    cases = None
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        cases = F.when(fits, value) if cases is None else cases.when(fits, value)
    return found if cases is None else cases.otherwise(found)


def _grams(text: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte and the ``ORDER`` bytes before it as one number; and the row offsets.

    The byte itself takes the lowest nine bits. Bytes count from 1; 0 stands for
    places before the URL's start.
    """
    data, offsets = text_bytes(text)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    codes = data.astype(np.int64) + 1
    grams = codes.copy()
    for back in range(1, ORDER + 1):
        known = np.flatnonzero(place >= back)
        grams[known] |= codes[known - back] << _BYTE_BITS * back
    return grams, offsets


@dataclass
class UrlModel:
    """Table ``gram, accepted, rejected`` of how often each gram occurs in such URLs, and the threshold."""

    counts: DataFrame
    threshold: float = 0.0


def _kept_for_calibration(url: str) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(5)) == 0


def _stored(table: DataFrame, name: str) -> DataFrame:
    folder = job_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _count(labelled: DataFrame) -> UrlModel:
    """Count the grams of all labelled URLs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "url"):
            grams, offsets = _grams(part.column("url"))
            accepted = np.repeat(part.column("accepted").to_numpy(zero_copy_only=False).astype(bool), np.diff(offsets))
            own, place = np.unique(grams, return_inverse=True)
            counts = [np.bincount(place[accepted == y], minlength=len(own)) for y in (True, False)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (own, *counts)], ["gram", "accepted", "rejected"])

    counts = (labelled.select("url", "accepted").mapInArrow(run, "gram long, accepted long, rejected long")
              .groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
    return UrlModel(_stored(counts, "url-counts"))


def _gram_probabilities(counts: DataFrame) -> DataFrame:
    """``gram`` and the probabilities ``p_accepted`` and ``p_rejected`` of its last byte after the others.

    Rows of one gram add up. From the empty context on, each longer one is
    smoothed by the one before it. No join or window has more than 257 rows of
    one key, as only one byte differs among them.
    """
    labels = ("accepted", "rejected")
    shorter = None
    for order in range(ORDER + 1):
        last = F.col("gram").bitwiseAND(F.lit((1 << _BYTE_BITS * (order + 1)) - 1))
        context = Window.partitionBy(F.shiftright("gram", _BYTE_BITS))
        level = (counts.groupBy(last.alias("gram")).agg(*(F.sum(y).alias(y) for y in labels))
                 .select("gram", *labels, *(F.sum(y).over(context).alias(f"all_{y}") for y in labels)))
        if shorter is None:
            level = level.select("*", *(F.lit(1 / 256).alias(f"p_{y}") for y in labels))
        else:
            suffix = F.col("gram").bitwiseAND(F.lit((1 << _BYTE_BITS * order) - 1))
            level = level.withColumn("suffix", suffix).join(shorter.withColumnRenamed("gram", "suffix"), "suffix")
        shorter = level.select("gram", *(
            ((F.col(y) + PRIOR * F.col(f"p_{y}")) / (F.col(f"all_{y}") + PRIOR)).alias(f"p_{y}") for y in labels))
    return shorter


def score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """``urls`` with the model's ``score`` of column ``url`` as last column.

    The score is the log-likelihood as an accepted URL less that as a rejected
    one, per byte; 0 for an empty or null URL. It replaces a column of that name.
    Grams that most URLs share, as in ``https://``, meet their values by a
    broadcast, so only the others are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "url"):
            grams, offsets = _grams(part.column("url"))
            rows = np.repeat(part.column("row").to_numpy(), np.diff(offsets))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(grams)], ["row", "gram"])

    # Stored, so that every row keeps its number.
    given = _stored(urls.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")), "urls")
    grams = given.select("row", "given.url").mapInArrow(run, "row long, gram long")
    # Grams that the model has not seen are scored by their shorter contexts.
    uses = _stored(grams.groupBy("gram").agg(F.count("*").alias("uses")), "url-gram-uses")
    unseen = uses.select("gram", F.lit(0).cast("long"), F.lit(0).cast("long"))
    known = _gram_probabilities(_stored(model.counts.union(unseen), "url-grams"))
    units = F.round((F.log("p_accepted") - F.log("p_rejected")) / _UNIT).cast("long")
    values = _stored(known.select("gram", units.alias("units")), "url-values")
    total = uses.agg(F.sum("uses")).first()[0] or 0
    frequent = F.broadcast(values.join(F.broadcast(uses.where(F.col("uses") > total / _FREQUENT)), "gram", "left_semi"))
    others = grams.join(frequent, "gram", "left_anti").join(values, "gram")
    scores = (grams.join(frequent, "gram").unionByName(others).groupBy("row")
              .agg((F.sum("units") * _UNIT / F.count("*")).alias("score")))
    kept = [F.col("given")[name].alias(name) for name in urls.columns if name.lower() != "score"]
    return given.join(scores, "row", "left").select(*kept, F.coalesce("score", F.lit(0.0)).alias("score"))


def _threshold(scored: DataFrame) -> float:
    """The threshold that fits ``scored(accepted, score)`` best; 0 without both labels."""
    clipped = F.greatest(F.least("score", F.lit(MAX_SCORE)), F.lit(-MAX_SCORE))
    histogram = (scored.groupBy(F.round(clipped / SCORE_STEP).cast("int").alias("bin"))
                 .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
                 .orderBy("bin").toPandas())
    if not len(histogram) or not histogram.good.sum() or not histogram.bad.sum():
        return 0.0
    # Rejecting every bin before i: right are the bad ones below and the good ones from i on.
    right = (histogram.bad.cumsum().shift(fill_value=0) / histogram.bad.sum()
             + 1 - histogram.good.cumsum().shift(fill_value=0) / histogram.good.sum())
    best = int(right.argmax())
    # Halfway between the highest rejected and the lowest accepted score.
    return float(histogram.bin[max(best - 1, 0):best + 1].mean() * SCORE_STEP)


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Fit to ``labelled(url, accepted)`` and calibrate the threshold.

    A fifth of the URLs, chosen by their hash, stay out of the counts. Among
    them the threshold makes the shares of rightly accepted and rightly rejected
    URLs largest in sum; without both labels there it stays 0.
    """
    labelled = labelled.where("url is not null and accepted is not null").select("url", "accepted")
    model = _count(labelled.where(~_kept_for_calibration("url")))
    model.threshold = _threshold(score_urls(labelled.where(_kept_for_calibration("url")), model))
    return model


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page.

    The longest fitting rule decides. URLs that rules decide also teach the
    models, which judge the rest: a URL is allowed if its score reaches the
    threshold. A null or empty URL scores 0. Every row gives one row.
    """
    host, path = host_and_path("url")
    ruled = (pages.select("page_id", "url").withColumn("host", host).withColumn("path", path)
             .withColumn("match", matching_rule(rules))
             .select("page_id", "url", "host", "path", "match.rule", "match.verdict"))
    accepted = (F.col("verdict") == "allow").alias("accepted")
    labelled = F.col("url").isNotNull() & F.col("verdict").isNotNull()
    model = _count(ruled.where(labelled & ~_kept_for_calibration("url")).select("url", accepted))
    # As in fit_url_model, but all URLs are scored at once.
    scored = _stored(score_urls(ruled, model), "url-scores")
    threshold = _threshold(scored.where(labelled & _kept_for_calibration("url")).select(accepted, "score"))
    own = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
