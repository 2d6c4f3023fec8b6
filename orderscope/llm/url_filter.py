"""Allow or block web pages by URL: rules for known hosts, a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path.  It is trained on a small table of labelled URLs that the caller gives or
that this module holds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
N_FEATURES = 1 << 16

# Made-up addresses, written for this table by what a site of each kind is usually called:
# shops for fake goods, gambling, adult pages, link farms and pirated files against
# everyday sites.  None is taken from a crawl, and both have the same endings.
LABELLED_URLS = {
    BLOCK: """
        cheap-pills-now.net/buy/viagra buyviagra24.com/order/online best-casino-bonus.org/free-spins slots-jackpot777.net/play
        royal-poker-club.com/bonus/deposit onlinebetting365.net/odds/live xxx-free-videos.com/watch/hot hotgirls-cams.org/live
        adult-dating-tonight.net/join/free sexy-singles.com/chat/now replica-watches-sale.net/rolex/cheap fake-designer-bags.com/gucci
        payday-loans-fast.org/apply/instant easycash-loans.net/no-credit-check win-free-iphone.com/claim/prize
        youwon-prizes.net/claim/reward torrent-movies-hd.com/download/full freefullmovies.org/watch/online crack-keygen.net/serial/download
        warez-downloads.com/cracked/software seo-backlinks-cheap.net/buy/links linkfarm-directory.com/links/page/99
        weightloss-miracle.org/diet/pills enlarge-pills.net/order/discount getrichquick-crypto.com/invest/double
        bitcoin-doubler.net/invest/now free-casino-chips.com/slots/bonus viagra-cialis-shop.org/cheap/pills hot-xxx-dating.net/join
        betting-tips-sure-win.com/bet/today cheapmeds-noprescription.net/order/pills nude-celebs-videos.com/watch
        free-porn-tube.org/videos/latest poker-slots-casino.net/bonus/code replica-shoes-outlet.com/cheap/sale
        instant-loan-approval.net/apply/cash free-gift-cards-generator.com/claim/code download-cracked-games.org/torrent/full
        spam-links-exchange.net/links/add casino-no-deposit.com/free/bonus
    """.split(),
    ALLOW: """
        cityhall-services.net/permits/building public-library.com/catalogue/search riverside-school.org/calendar/autumn
        www.gardening-guide.net/tomatoes/pruning bakery-recipes.com/bread/sourdough mountain-weather.net/forecast/week
        history-museum.com/exhibitions/bronze-age www.university-physics.org/courses/optics localnews-daily.net/politics/council-meeting
        train-timetables.com/stations/north open-source-docs.net/guide/install linux-howto.com/articles/file-permissions
        childrens-hospital.org/visitors/parking botany-society.net/journal/ferns www.language-learning.com/grammar/verbs
        woodworking-projects.net/tables/oak bird-watchers.com/species/kingfisher astronomy-club.org/events/meteor-shower
        family-doctor-advice.net/colds/children the-evening-post.com/sport/football/report science-magazine.net/biology/cells
        www.national-park.com/trails/lake software-engineering-blog.org/posts/testing classical-music.net/composers/haydn
        farmers-market.com/vegetables/season economics-institute.net/papers/inflation www.cycling-routes.com/coast/map
        village-theatre.org/programme/spring chess-lessons.net/openings/english cooking-at-home.com/soups/lentil
        environment-agency.net/rivers/levels maths-for-students.com/algebra/equations travel-journal.org/portugal/lisbon
        fire-brigade.net/safety/smoke-alarms pet-care-advice.com/dogs/feeding www.court-records.net/decisions/2019
        poetry-archive.com/authors/sonnets knitting-patterns.org/scarves/wool sailing-school.net/courses/beginners
        museum-of-trains.com/visit/opening-hours
    """.split(),
}


@dataclass(frozen=True)
class Rule:
    """Fits a host with its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""

    def option(rule: Rule) -> Column:
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = rule.host + rule.path
        return F.when(fits, F.struct(F.lit(name).alias("rule"), F.lit(rule.verdict).alias("verdict")))

    ranked = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*map(option, ranked), none)


def _features(df: DataFrame) -> DataFrame:
    """Adds the hashed n-grams of ``host`` and ``path``, with marks at both ends."""
    address = F.concat(F.lit("^"), "host", "path", F.lit("$"))

    def grams(n: int) -> Column:
        last = F.length(address) - n + 1
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(address, i, F.lit(n)))).otherwise(
            F.array().cast("array<string>")
        )

    all_grams = reduce(lambda a, b: F.concat(a, b), map(grams, GRAM_SIZES))
    hashing = HashingTF(numFeatures=N_FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(df.withColumn("grams", all_grams)).drop("grams")


def built_in_labels(spark: SparkSession) -> DataFrame:
    rows = [("https://" + address, verdict) for verdict, many in LABELLED_URLS.items() for address in many]
    return spark.createDataFrame(rows, "url string, verdict string")


def train_url_classifier(labelled: DataFrame) -> LogisticRegressionModel:
    """Fits on a table of url and verdict (allow or block); rows with another verdict are left out."""
    known = labelled.where(F.col("verdict").isin(ALLOW, BLOCK))
    rows = known.select(
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), (F.col("verdict") == BLOCK).cast("double").alias("label")
    )
    # Unscaled, because scaling would let n-grams seen once outweigh the telling ones.
    return LogisticRegression(regParam=0.01, maxIter=100, standardization=False).fit(_features(rows))


def judge_urls(
    pages: DataFrame,
    classifier: LogisticRegressionModel,
    rules: tuple[Rule, ...] = RULES,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict and block_probability.

    One row for every input row.  The longest fitting rule decides; pages without
    one get the classifier's verdict.  A null URL, or one without ``://``, has an
    empty host and path and is judged by the classifier like any other.
    """
    parts = pages.select(pages[page_id].alias("page_id"), pages[url].cast("string").alias("url")).select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    scored = classifier.transform(_features(parts)).withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    probability = vector_to_array("probability")[1]
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("found")["rule"].alias("rule"),
        F.coalesce(F.col("found")["verdict"], F.when(probability > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
        probability.alias("block_probability"),
    )
