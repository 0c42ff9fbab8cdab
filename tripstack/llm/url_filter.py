"""Blocks or allows web addresses by rules, and by a classifier where no rule fits.

A rule is a host with its subdomains and the start of a path; the longest rule that fits
decides.  The addresses that rules decide are the labelled examples for gradient-boosted
trees on lexical features and on how often a host or path suffix is blocked, which judge
all others.  A page's own label never counts in the suffix shares it is trained with.
Rules choose pages by host, so what they say of a few pages of a host suffix does not
hold for the rest: its share counts only where rules decide most of its pages.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled addresses that the trees are trained on, at most.
TRAINING_URLS = 20_000
#: Host and path suffixes are counted in so many groups, by hash.
SUFFIX_GROUPS = 1024
#: One labelled address in so many is held out from training, by hash, to measure on.
HELD_OUT = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
_LEXICAL = ("length", "host_depth", "path_depth", "digit_ratio", "hyphens", "parameters", "entropy")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _fits(rule: str) -> Column:
    host, _, path = rule.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")


def _longest(rules: dict[str, str], result) -> Column:
    """What the longest fitting rule gives; of equally long ones, the first in alphabetical order."""
    found = F
    for rule in sorted(rules, key=lambda x: (-len(x), x)):
        found = found.when(_fits(rule), F.lit(result(rule)))
    return F.lit(None).cast("string") if found is F else found


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _lexical(url: Column) -> list[Column]:
    """Length, depths, digit ratio, hyphens, parameters and entropy of the characters in bits."""
    size = F.greatest(F.length(url), F.lit(1))
    characters = F.array_distinct(F.split(url, ""))

    def bits(total: Column, character: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, character, F.lit("")))) / size
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    entropy = F.aggregate(characters, F.lit(0.0), bits)
    query = F.regexp_extract(url, r"(?s)\?([^#]*+)", 1)
    parameters = F.when(query == "", 0).otherwise(_count(query, "&") + 1)
    columns = [F.length(url), _count(F.col("host"), "."), _count(F.col("path"), "/"), _count(url, "0123456789") / size, _count(F.col("host"), "-"), parameters, entropy]
    return [column.cast("double").alias(name) for column, name in zip(columns, _LEXICAL)]


def _suffix_share(urls: DataFrame, name: str, mean: float) -> DataFrame:
    """The addresses with the share of blocked ones among the training addresses of the same suffix.

    Training addresses are in two halves, and each takes its share from the other half.
    """
    counts = [F.count_if(F.col("half") == half).alias(f"n{half}") for half in (0, 1)]
    blocked = [F.count_if((F.col("half") == half) & (F.col("judged") == "block")).alias(f"blocked{half}") for half in (0, 1)]
    groups = urls.groupBy(name).agg(*counts, *blocked, F.count("judged").alias("n_judged"), F.count("*").alias("n_pages"))
    if name == "host_suffix":
        groups = groups.filter("2 * n_judged >= n_pages")

    def seen(count: str) -> Column:
        return F.when(F.col("half") == 0, F.col(f"{count}1")).when(F.col("half") == 1, F.col(f"{count}0")).otherwise(F.col(f"{count}0") + F.col(f"{count}1"))

    joined = urls.join(F.broadcast(groups), name, "left")
    share = F.coalesce((seen("blocked") + mean) / (seen("n") + 1), F.lit(mean))
    return joined.select(*urls.columns, share.alias(f"{name}_share"))


def _learned(pages: DataFrame, rules: dict[str, str], id_col: str, url_col: str) -> DataFrame:
    """Every page with what its rule says (``judged``), what the trees say (``learned``) and ``held_out``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    urls = pages.select(F.col(id_col), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    urls = urls.withColumns({"rule": _longest(rules, lambda x: x), "judged": _longest(rules, rules.get)})
    groups = {
        "host_suffix": F.regexp_extract("host", r"([^.]*)$", 1),
        "path_suffix": F.regexp_extract("path", r"\.([^/.]*)/?$", 1),
    }
    urls = urls.withColumns({name: F.pmod(F.xxhash64(suffix), F.lit(SUFFIX_GROUPS)) for name, suffix in groups.items()})
    part = F.pmod(F.xxhash64("url", F.lit(1)), F.lit(2 * HELD_OUT))
    urls = urls.withColumn("held_out", F.col("judged").isNotNull() & (part < 2))
    urls = urls.withColumn("half", F.when(F.col("judged").isNotNull() & (part >= 2), part % 2))

    blocked = (F.col("judged") == "block").cast("double")
    mean = urls.filter("half is not null").agg(F.avg(blocked)).first()[0]
    if mean in (None, 0.0, 1.0):
        return urls.withColumn("learned", F.lit("allow"))
    for name in groups:
        urls = _suffix_share(urls, name, mean)

    inputs = [*_LEXICAL, *(f"{name}_share" for name in groups)]
    features = VectorAssembler(inputCols=inputs, outputCol="features")
    sample = urls.filter("half is not null").orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS)
    sample = features.transform(sample.select("*", *_lexical(F.col("url")))).select("features", blocked.alias("label"))
    model = GBTClassifier(maxIter=12, maxDepth=4, maxBins=32, seed=1).fit(sample)
    scored = model.transform(features.transform(urls.select("*", *_lexical(F.col("url")))))
    return scored.withColumn("learned", F.when(F.col("prediction") == 1, "block").otherwise("allow"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` maps rules such as ``example.net/en/`` to ``allow`` or ``block``.  A null
    address, or one without ``://``, has an empty host and path and fits no rule.  All
    labelled addresses that are not held out count in the suffix statistics; of more than
    ``TRAINING_URLS``, those with the smallest hashes train the trees.  If these labels are
    all the same, the trees have nothing to tell apart and the rest is allowed.
    """
    learned = _learned(pages, rules, id_col, url_col)
    return learned.select(id_col, "host", "path", "rule", F.coalesce("judged", "learned").alias("verdict"))


def held_out_verdicts(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Number of held-out labelled pages by what their rule says (``judged``) and what the trees say (``learned``)."""
    return _learned(pages, rules, id_col, url_col).filter("held_out").groupBy("judged", "learned").count()
