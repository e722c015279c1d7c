"""Allow or block URLs by rules, and by a learned judge where no rule fits.

A rule names a host, all its subdomains, and the start of a path; the longest one that fits
decides.  For other URLs, a logistic regression looks at hashed character n-grams of host and
path.  It learns from a small table of labelled URLs, yours or the one below.  Everything runs as DataFrame operations and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenvec.sources.tables import table_path

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
FEATURES = 1 << 14
GRAMS = (3, 4)

#: Invented URLs of the kinds that a text corpus leaves out: gambling, pills, adult content,
#: advertising and tracking, link farms, pirated software and payday loans.
BLOCKED_URLS = """
http://casino-royal.test/en/88 http://www.best-casino.test/en/slots http://m.online-casino-bonus.test/de/14 http://poker-win.test/en/play http://casino.test/fr/3
http://free-slots.test/en/jackpot http://bets-today.test/en/70 http://www.free-bet-tips.test/es/12 http://sport-bets.test/en/551 http://win-money-now.test/en/6
http://cheap-viagra.test/en/buy http://pills-online.test/en/12 http://www.cheap-meds.test/de/pills http://m.diet-pills.test/fr/order http://cheap-drugs.test/en/9
http://adult-video.test/en/41 http://www.xxx-tube.test/en/watch http://porn-free.test/de/2 http://m.adult-dating.test/fr/join http://adult-chat.test/es/18
http://sex-x.test/en/5 http://blog.adult.test/en/7 http://www.adult-pics.test/en/33 http://ads-server.test/en/banner http://track-ads.test/en/1 http://ads.test/de/8
http://pixel-track.test/en/20 http://www.ad-track.test/fr/77 http://m.ads-popup.test/es/3 http://click-track.test/en/64 http://spam-links.test/en/10
http://link-farm.test/en/seo http://www.seo-spam.test/de/5 http://content-farm.test/en/312 http://click-spam.test/fr/9 http://m.spam.test/en/27
http://crack-keygen.test/en/download http://free-warez.test/en/crack http://torrent-free-movies.test/de/4 http://payday-loans.test/en/apply http://fast-cash-loan.test/es/2
""".split()
#: Invented URLs of ordinary sites.
ALLOWED_URLS = """
http://www.city-library.test/en/catalogue http://news.morningpost.test/2021/05/article http://university.test/courses/history http://museum.test/de/ausstellung
http://blog.gardenfriend.test/roses http://recipes.kitchen.test/soup http://www.weather.test/today http://forum.woodwork.test/thread/812 http://school.test/fr/classe
http://en.encyclopedia.test/wiki/River http://travel.test/es/madrid http://www.parliament.test/debates http://science.test/papers/1044 http://health.test/advice/sleep
http://m.localnews.test/en/4411 http://www.theatre.test/programme http://books.test/novel/77 http://football.test/results http://trains.test/timetable
http://bakery.test/en/910 http://www.hospital.test/contact http://music.test/concerts http://language.test/de/5120 http://www.farming.test/wheat
http://docs.python-guide.test/tutorial http://hiking-club.test/routes http://www.tennis.test/en/22 http://history-of-art.test/renaissance http://physics.test/lectures/3
http://m.island.test/en/8123 http://www.thinking.test/en/1187 http://nation.test/en/70 http://other.test/fr/991 http://heron.test/es/34 http://www.western.test/de/620
http://street.test/en/1 http://nordsee.test/de/81 http://lumiere.test/fr/17 http://camino.test/es/52 http://letters.test/en/65 http://www.mention.test/en/303
http://m.tradition.test/en/9 http://inherit.test/en/44 http://shelter.test/en/710 http://northern.test/de/15 http://www.orchard.test/en/6 http://station.test/fr/28
http://tracks-in-snow.test/en/5 http://adventure.test/en/12 http://address.test/en/31 http://better-farming.test/en/77 http://winter.test/en/4 http://casing.test/en/18
http://youth-growth.test/en/2 http://m.the-path.test/en/61 http://thirteenth.test/de/3 http://truth.test/en/9 http://m.smith.test/en/14 http://the-hearth.test/fr/50
http://www.earth.test/en/8 http://month.test/es/7 http://that-thing.test/en/90 http://both.test/de/12 http://thoughts.test/en/5 http://whither.test/en/36
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path, without query and fragment.

    Both are empty for a NULL and for a text without ``://``.
    """
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or NULL."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        name, slash, rest = rule.partition("/")
        own = (host == name) | host.endswith("." + name)
        fits.append(F.when(own & path.startswith(slash + rest), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _grams(text: Column, mark: str) -> Column:
    """All character n-grams of a text, marked with the part of the URL that they come from."""
    chars = F.split(text, "")
    runs = lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(chars) - (n - 1), F.lit(1))), lambda i: F.concat(F.lit(mark), F.array_join(F.slice(chars, i, n), ""))
    )
    return F.concat(*map(runs, GRAMS))


def _features(urls: DataFrame) -> DataFrame:
    grams = F.concat(_grams(F.concat(F.lit("^"), F.col("host"), F.lit("$")), "h:"), _grams(F.concat(F.lit("^"), F.col("path")), "p:"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(urls.withColumn("grams", grams)).drop("grams")


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: Sequence[tuple[str, str]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every row.

    ``labelled`` has ``url`` and ``blocked`` (boolean) and should be small; the default is the
    table of invented URLs above.  ``block_score`` is the judge's chance that the
    URL is to be blocked; from 0.5 it blocks.

    Defined results: a NULL URL or one without ``://`` has an empty host and path and is judged
    like any other; if all labelled URLs have one label, or there are none, the judge gives that
    label, or allows; repeated rows stay; an empty table gives an empty result; extra columns
    are ignored.
    """
    host, path = host_and_path(F.col(url).cast("string"))
    split = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path")).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        rows = [(u, True) for u in BLOCKED_URLS] + [(u, False) for u in ALLOWED_URLS]
        labelled = pages.sparkSession.createDataFrame(rows, "url string, blocked boolean")
    host, path = host_and_path(F.col("url").cast("string"))
    examples = labelled.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label"))
    examples = examples.where("label is not null")
    kinds = [r["label"] for r in examples.select("label").distinct().collect()]
    if len(kinds) == 2:
        model = LogisticRegression(regParam=1e-3, maxIter=50, standardization=False).fit(_features(examples))
        judged = model.transform(_features(split)).withColumn("block_score", vector_to_array("probability")[1])
    else:
        judged = split.withColumn("block_score", F.lit(kinds[0] if kinds else 0.0))
    verdict = F.coalesce("found.verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(key), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "block_score")


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every row of the whole ``pages`` table."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")))
