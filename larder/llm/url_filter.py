"""URL filter: host and path rules first, then a weighted vocabulary.

One Aho-Corasick pass finds all vocabulary terms of a whole URL, from its
scheme to its fragment. A term counts only where no letter or digit touches it. One strict term rejects
a URL, and so do several different soft terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.common import lower_ascii

#: Terms that reject a URL on their own.
STRICT_TERMS = (
    "blowjob", "bukkake", "camgirls", "camsex", "casino", "casinos", "creampie", "cumshot", "deepthroat", "escorts",
    "fickfilme", "gangbang", "gluecksspiel", "hardcore", "hentai", "milf", "milfs", "nsfw", "porn", "porno", "pornhub",
    "pornos", "redtube", "sexcam", "sexcams", "sexkontakte", "sexshop", "slots", "tragaperras", "upskirt", "viagra",
    "warez", "xhamster", "xnxx", "xvideos", "xxx", "youporn",
)
#: Terms that reject a URL together with another one.
SOFT_TERMS = (
    "ads", "adult", "apuestas", "bet", "bets", "betting", "bingo", "blackjack", "bonus", "cams", "cheap", "cialis",
    "clicks", "crack", "cracked", "dating", "desnuda", "desnudas", "drogen", "drogue", "drugs", "erotic", "erotica",
    "erotik", "erotique", "escort", "farm", "fetish", "free", "gambling", "hot", "jackpot", "keygen", "kinky", "levitra",
    "loans", "nackt", "naked", "nude", "nudes", "payday", "pharmacy", "pills", "poker", "popup", "replica", "roulette",
    "serialz", "sex", "sexe", "sexo", "sexy", "singles", "spam", "spins", "sportwetten", "steroids", "strip", "torrent",
    "torrents", "track", "tracker", "webcam", "win",
)
SOFT_LIMIT = 2


class Rule(NamedTuple):
    """``verdict`` for ``host``, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as (rule, verdict), or NULL."""
    fits = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*fits) if len(fits) else F.lit(None).cast("struct<rule: string, verdict: string>")


@lru_cache(maxsize=4)
def term_automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, term)
    found.make_automaton()
    return found


def terms_in(text: str, terms: tuple[str, ...]) -> set[str]:
    """The different ``terms`` that stand in ``text`` with no letter or digit beside them."""
    if not text or not terms:
        return set()
    return {
        term
        for last, term in term_automaton(terms).iter(text)
        if not text[last - len(term) : last - len(term) + 1].isalnum() or last + 1 == len(term)
        if not text[last + 1 : last + 2].isalnum()
    }


def url_terms(url: Column, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> Column:
    """(strict, soft): how many different terms of each kind the URL holds; none for NULL."""
    strict, soft = tuple(strict), tuple(soft)

    @F.arrow_udf("struct<strict: int, soft: int>")
    def count(urls: pa.Array) -> pa.Array:
        hits = [(len(terms_in(text, strict)), len(terms_in(text, soft))) for text in urls.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([a for a, _ in hits], pa.int32()), pa.array([b for _, b in hits], pa.int32())], ["strict", "soft"]
        )

    return count(lower_ascii(url))


def vocabulary_verdict(terms: Column, soft_limit: int = SOFT_LIMIT) -> Column:
    """``block`` for one strict term or ``soft_limit`` different soft ones, else ``allow``."""
    rejected = (terms["strict"] > 0) | (terms["soft"] >= soft_limit)
    return F.when(rejected, F.lit("block")).otherwise(F.lit("allow"))
