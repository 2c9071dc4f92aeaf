"""URL verdicts from host rules and from a logistic regression on character n-grams.

Everything runs as DataFrame expressions: n-grams of host and path are hashed
to a fixed number of weights, which gradient descent fits to a small table of
labelled URLs.  The weights then stand in the scoring expression as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WEIGHTS = 4096
GRAM = 4  # characters in an n-gram
STEPS = 20
RATE = 8.0
DECAY = 0.002

#: Invented hosts to block: gambling, pornography, medicine without prescription, pirated software, fraud.
UNWANTED_HOSTS = """
royalcasino.com casinoplanet.net online-casino-slots.com mycasino777.org pokerstakes.net texas-poker-room.com
jackpotcity-slots.net megaslots.com luckyroulette.org blackjack-bonus.com sportsbetting-odds.net betking365.com
bestbet-tips.org bingo-jackpots.com lotto-winners.net
pornvideos.com hotporn.net free-porn-tube.org xxxmovies.com xxx-clips.net sexcams.com live-sex-chat.org
sexshop-toys.net adultdating.com adult-movies.org nudegirls.net nude-webcams.com escorts-city.com erotic-stories.net
viagra-online.com buyviagra.net cialis-discount.org generic-pills.com diet-pills-shop.net no-prescription-pharmacy.com
pharmacy-discount-meds.org tramadol-overnight.net weightloss-miracle.com
warez-downloads.com crackedsoftware.net keygen-serials.org torrent-movies.com full-crack-download.net nulled-scripts.org
replica-watches.com fake-rolex.net cheapreplicabags.org payday-loans-now.com fast-cash-loans.net get-rich-quick.org
bitcoin-doubler.com crypto-giveaway.net free-iphone-winner.com claim-your-prize.org buy-backlinks.com seo-link-building.net
buy-followers-likes.com account-verify-login.net
""".split()

#: Invented hosts to allow.
ORDINARY_HOSTS = """
citynews.com dailyherald.net the-evening-post.com weatherforecast.org public-library.org university-press.com
historymuseum.org art-gallery.net townhall.org primaryschool.net science-journal.org physics-lectures.com
mathforum.net gardening-tips.com tomato-recipes.net bakery-blog.com slowcooking.org restaurant-guide.com
cycling-club.org football-results.net chess-openings.com mountain-hiking.org railway-station.com travel-diary.net
hotel-reviews.com airport-maps.org software-docs.com python-tutorials.net opensource-project.org database-handbook.com
health-advice.org hospital-info.net childrens-books.com poetry-archive.org film-reviews.net classical-music.com
guitar-lessons.org photography-forum.net architecture-today.com furniture-makers.org car-repair.net electric-bikes.com
bird-watching.org wildlife-park.net ocean-research.com climate-data.org farmers-market.com village-church.net
law-review.org parliament-records.com economics-letters.net small-business-help.com job-interviews.org knitting-patterns.net
dog-training.com veterinary-clinic.org language-courses.net dictionary-online.com encyclopedia-pages.org family-history.com
""".split()

#: Paths that both kinds share: the host has to tell.
PATHS = ["/", "/index.html", "/en/articles/12", "/2024/05/today", "/page?id=7", "/fr/contact", "/blog/post-3.html"]

#: Labelled URLs, 1 for those to block; the model learns from these alone.
LABELLED_URLS = [(f"https://{start}{host}{PATHS[i % len(PATHS)]}", label)
                 for label, hosts in ((1, UNWANTED_HOSTS), (0, ORDINARY_HOSTS)) for i, host in enumerate(hosts) for start in ("", "www.")]

#: Host (with all its subdomains), beginning of the path, verdict.
Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def best_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    out: Column | None = None
    for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, found) if out is None else out.when(fits, found)
    return out if out is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def grams(host: Column, path: Column) -> Column:
    """Places of the n-grams among the weights, from 0, each place once."""
    # Numbers in a URL say nothing: all look alike.
    text = F.regexp_replace(F.concat(F.lit("^"), host, F.lit("|"), F.lower(path), F.lit("$")), "[0-9]+", "0")
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (GRAM - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.pmod(F.xxhash64(F.substring(text, i, F.lit(GRAM))), F.lit(WEIGHTS)).cast("int")))


def margin(places: Column, weights: list[float]) -> Column:
    """Bias plus the mean-scaled sum of the weights of the n-grams."""
    table = F.split(F.lit(" ".join(map(repr, weights[:WEIGHTS]))), " ").cast("array<double>")
    total = F.aggregate(places, F.lit(0.0), lambda s, g: s + F.element_at(table, g + 1))
    return total / F.sqrt(F.size(places).cast("double")) + F.lit(weights[WEIGHTS])


def train(spark: SparkSession, labelled: list[tuple[str, int]]) -> list[float]:
    """Weights and bias after full-batch gradient descent over the labelled URLs."""
    url = F.col("url")
    rows = spark.createDataFrame(labelled, "url string, label int").coalesce(1)
    rows = rows.select("label", grams(host_of(url), path_of(url)).alias("places")).cache()
    weights = [0.0] * (WEIGHTS + 1)
    for _ in range(STEPS):
        error = F.lit(1.0) / (1 + F.exp(-margin(F.col("places"), weights))) - F.col("label")
        wrong = rows.select("places", error.alias("error"))
        each = wrong.select(F.explode(F.concat("places", F.array(F.lit(WEIGHTS)))).alias("place"),
                            F.when(F.col("place") == WEIGHTS, F.col("error"))
                            .otherwise(F.col("error") / F.sqrt(F.size("places").cast("double"))).alias("slope"))
        weights = [w * (1 - DECAY) for w in weights]
        for r in each.groupBy("place").agg(F.sum("slope").alias("slope")).collect():
            weights[r["place"]] -= RATE * r["slope"] / len(labelled) * (1 if r["place"] == WEIGHTS else 8)
    rows.unpersist()
    return weights


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: list[tuple[str, int]] | None = None,
               id_col: str = "page_id", url_col: str = "url", threshold: float = 0.8) -> DataFrame:
    """Verdict ``allow`` or ``block`` of every URL.

    The longest rule whose host and path begin the URL decides; else the model
    blocks likelihoods of at least ``threshold``.  A null URL or one without
    ``://`` has an empty host and path, which no rule fits; the model judges
    them too.  Repeated rows are judged alike.  Returns ``id_col``, ``host``,
    ``path``, ``rule``, ``verdict`` and ``score``, the likelihood of a block.
    """
    weights = train(pages.sparkSession, LABELLED_URLS if labelled is None else labelled)
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("page"), host_of(url).alias("host"), path_of(url).alias("path"))
    scored = parts.withColumn("found", best_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "score", 1 / (1 + F.exp(-margin(grams(F.col("host"), F.col("path")), weights))))
    verdict = F.coalesce(F.col("found.verdict"), F.when(F.col("score") >= threshold, "block").otherwise("allow"))
    return scored.select(F.col("page").alias(id_col), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "score")
