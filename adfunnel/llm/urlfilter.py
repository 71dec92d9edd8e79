"""Allow or block URLs: listed rules first, else a logistic regression on hashed character n-grams.

The model is trained from a small table of labelled URLs, a parameter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.text import lower_ascii

#: Host and path prefix, and the verdict for URLs under them. The longest rule that fits wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Made-up hosts for training: unwanted ones sell, gamble, track or are not safe for work.
BLOCKED_HOSTS = """
spam-links.example spamfarm.example link-farm.example seo-spam.example cheap-meds.example
pills-online.example cheap-viagra.example discount-pills.example casino-royal.example
online-casino.example win-jackpot.example casino-bonus.example free-bets.example bets-win.example
poker-slots.example sports-betting.example adult-video.example xxx-adult.example adult-cams.example
porn-tube.example sexy-chat.example ads-server.example ad-track.example track-ads.example
tracker-pixel.example click-ads.example adserver.example popup-ads.example free-money.example
fast-loans.example payday-loan.example crack-warez.example free-torrents.example keygen-crack.example
fake-watches.example replica-bags.example get-rich-quick.example win-prize.example
""".split()

#: Made-up hosts for training: ordinary sites.
ALLOWED_HOSTS = """
news.example dailynews.example library.example university.example history-museum.example
weather.example recipes.example cooking.example gardening.example docs.example developer.example
python-guide.example science.example journal.example research.example health-info.example
hospital.example city-council.example government.example school.example teachers.example
travel-notes.example mountain-hikes.example photography.example musicians.example orchestra.example
bookshop.example publishing.example encyclopedia.example forum.example community.example
engineering.example open-data.example statistics.example football-club.example theatre.example
restaurant.example familytree.example
""".split()

_PAGES = ("/en/17.html", "/de/2301/", "/fr/845", "/es/77", "/", "/about", "/blog/12")
_PREFIXES = ("", "www.", "blog.", "m.")


def labelled_urls() -> list[tuple[str, str, int]]:
    """The default training table: host, path and 1 to block or 0 to allow. Both kinds of host are
    given the same subdomains and paths, so that only what tells them apart is learned."""
    return [(_PREFIXES[i % len(_PREFIXES)] + host, page, label)
            for label, hosts in ((1, BLOCKED_HOSTS), (0, ALLOWED_HOSTS))
            for host in hosts for i, page in enumerate(_PAGES)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty for NULL and without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain of it and whose path starts
    ``path``; NULL if none fits."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, prefix = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain))
                           & path.startswith(slash + prefix), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def ngram_slots(host: str, path: str, slots: int) -> list[int]:
    """Hash slots of the distinct 3- to 5-character pieces of host and path."""
    pieces = set()
    for kind, text in (("h", f".{host}."), ("p", re.sub(r"\d+", "0", path))):
        pieces |= {kind + text[i:i + n] for n in (3, 4, 5) for i in range(len(text) - n + 1)}
    return [crc32(x.encode()) % slots for x in sorted(pieces)]


def fit(urls: list[tuple[str, str, int]], slots: int = 1 << 15, steps: int = 400,
        penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression weights (the last is the intercept), by gradient descent on unit-length
    feature vectors. ``urls`` is the small labelled table."""
    seen = [ngram_slots(host, path, slots) for host, path, _ in urls]
    row = np.repeat(np.arange(len(seen)), [len(x) for x in seen])
    column = np.concatenate([np.asarray(x, dtype=np.int64) for x in seen])
    value = np.repeat([1 / max(len(x), 1) ** 0.5 for x in seen], [len(x) for x in seen])
    label, weights = np.array([x[2] for x in urls], dtype=float), np.zeros(slots + 1)
    for _ in range(steps):
        margin = np.bincount(row, value * weights[column], len(seen)) + weights[-1]
        error = (1 / (1 + np.exp(-margin)) - label) / len(seen)
        weights[:-1] -= 20 * (np.bincount(column, value * error[row], slots)
                              + penalty * weights[:-1] / len(seen))
        weights[-1] -= 20 * error.sum()
    return weights


def judge_urls(pages: DataFrame, url: str = "url", rules: dict[str, str] | None = None,
               training: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``block_score`` (0 to 1, from the model) and
    ``verdict`` (``allow`` or ``block``: the rule's, else block from a score of 0.5). Columns of
    those names are replaced. URLs without a host are scored from no features but the intercept."""
    rules = RULES if rules is None else rules
    weights = fit(labelled_urls() if training is None else training)
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        w = shared.value
        for hosts, paths in batches:
            margins = []
            for host, path in zip(hosts, paths):
                found = ngram_slots(host, path, len(w) - 1) if host or path else []
                margins.append(w[found].sum() / max(len(found), 1) ** 0.5 + w[-1])
            yield pd.Series(1 / (1 + np.exp(-np.array(margins, dtype=float))))

    host, path = host_and_path(F.col(url))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("block_score", score("host", "path"))
    model = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(verdicts[F.col("rule")], model) if rules else model)
