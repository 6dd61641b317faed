"""Judge URLs by host and path: explicit rules first, then a model learned from labelled URLs.

The model is a logistic regression on hashed character n-grams of the host and
the path. It runs in the JVM like the rest of the plan, and nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIZES = (3, 4)
FEATURES = 1 << 13

#: (host, path, whether such URLs are wanted)
RULES = [
    ("org", "/", True),
    ("example.org", "/es/", False),
    ("example.org", "/en/1", False),
    ("com", "/fr/", True),
    ("com", "/de/", False),
]

#: Site names of kinds that a text corpus wants, and of kinds that it does not want.
WANTED_SITES = """
city-library morningpost gardener museum recipes open-data university traveller history weather software cyclists
thestar health-office science teacher theatre letters thornton northern thunder tension stationer mention other
nation there whether another them earth month strength north tooth birth hither station question
""".split()
UNWANTED_SITES = """
casino-royal online-casino win-jackpot free-spins best-bets sports-bets free-money cheap-loans cheap-meds diet-pills
blue-pills adult-chat adult-video xxx-adult ads-server popup-ads click-track track-clicks spam-links link-farm
seo-spam content-farm fake-watches free-download casino-games lucky-casino big-win win-prizes poker-night bet-now
cheap-flights-now pills-online adult-dating ad-banner tracker-pixel spam-mail
""".split()
#: Every site appears in all of these shapes, so that the model learns names and not where they stand.
SHAPES = (
    "http://{}.example.com/en/{}",
    "https://www.{}.example.net/de/{}.html",
    "https://m.{}.example.org/fr/{}/",
    "http://blog.{}.example.com/es/{}",
    "https://{}.example.net/en/{}/",
)


def _lower(x: Column) -> Column:
    return F.translate(x, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A to Z in lower case; empty without ://."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(host: Column, path: Column) -> Column:
    """Distinct marked n-grams; digits count as equal, since they number pages."""

    def of(mark: str, text: Column) -> list[Column]:
        plain = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$"))
        return [
            F.when(F.length(plain) >= n, F.transform(F.sequence(F.lit(1), F.greatest(F.length(plain) - n + 1, F.lit(1))), lambda i, n=n: F.concat(F.lit(mark), F.substring(plain, i, F.lit(n))))).otherwise(
                F.array().cast("array<string>")
            )
            for n in SIZES
        ]

    return F.array_distinct(F.concat(*of("h", host), *of("p", path)))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, bool]]) -> Column:
    """A struct of the `rule`, like `net/`, and its `wanted`, or null.

    A rule fits its host and every subdomain where the path begins as its own.
    The longest fitting rule counts, and of equally long ones that with the longer host.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0]), r))
    if not ordered:
        return F.lit(None).cast("struct<rule: string, wanted: boolean>")

    def fits(r: tuple[str, str, bool]) -> Column:
        return ((host == r[0]) | F.endswith(host, F.lit(f".{r[0]}"))) & F.startswith(path, F.lit(r[1]))

    def told(r: tuple[str, str, bool]) -> Column:
        return F.struct(F.lit(r[0] + r[1]).alias("rule"), F.lit(r[2]).alias("wanted"))

    return reduce(lambda found, r: found.when(fits(r), told(r)), ordered[1:], F.when(fits(ordered[0]), told(ordered[0])))


def _vectors(df: DataFrame) -> DataFrame:
    """`df` with `vector` for its host and path."""
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="vector").transform(df.withColumn("grams", _grams(F.col("host"), F.col("path"))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small built-in table of (url, wanted)."""
    sites = [(x, True) for x in WANTED_SITES] + [(x, False) for x in UNWANTED_SITES]
    return spark.createDataFrame([(shape.format(x, len(x)), wanted) for x, wanted in sites for shape in SHAPES], "url string, wanted boolean")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Learn from labelled URLs (url, wanted); rows with a null are left out."""
    rows = labelled.where("url is not null and wanted is not null").select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("wanted").cast("double").alias("label"))
    return LogisticRegression(featuresCol="vector", labelCol="label", regParam=0.02, maxIter=50).fit(_vectors(rows))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: list[tuple[str, str, bool]] = RULES, url: str = "url") -> DataFrame:
    """`pages` with `host`, `path`, `rule`, `score` and `verdict`, replacing columns of these names.

    `score` is the model's probability from 0 to 1 that the URL is wanted; the
    verdict is `allow` or `block` by the rule, or else by the score. A null URL,
    or one without ://, has an empty host and path and is judged by the model.
    """
    new = ("host", "path", "rule", "score", "verdict")
    parted = pages.select(F.struct(*[f"`{c}`" for c in pages.columns]).alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    scored = model.transform(_vectors(parted)).withColumn("score", vector_to_array("probability")[1])
    scored = scored.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.coalesce("found.wanted", F.col("score") >= 0.5), "allow").otherwise("block")
    kept = [F.col(f"page.`{c}`").alias(c) for c in pages.columns if c not in new]
    return scored.select(*kept, "host", "path", "found.rule", "score", verdict.alias("verdict"))


def url_report(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL and the rule behind it, if any."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, train(labelled_urls(spark))).select("page_id", "host", "path", "rule", "verdict", "score")
