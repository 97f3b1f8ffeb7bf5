"""Following server searches through recorded answers.

A search begins at a url and goes on along its pages' ``next`` links. Which page
follows which is a property of the answers alone, so all searches are followed
together by pointer jumping: after k joins every search has taken 2^k steps. A
live server is read by ``fhir_server`` instead, one task per search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.plans.scratch import saved
from carelake.schemas import STRICT_JSON_OPTIONS
from carelake.sources import bundles

C = F.col


def answers(responses: DataFrame, only_good: bool = False) -> DataFrame:
    """The first answer (or first good page) recorded for each url, parsed, with the url that a good page names as next."""
    usable = bundles.parse_pages(responses).where(C("reason").isNull()) if only_good else responses
    first = usable.groupBy("url").agg(F.min("response_seq").alias("response_seq"))
    parsed = bundles.parse_pages(responses.join(first.select("response_seq"), "response_seq", "left_semi"))
    links = F.transform("bundle.link", lambda x: F.from_json(x, "relation string, url string", STRICT_JSON_OPTIONS))
    following = F.get(F.filter(links, lambda x: x.relation == "next"), F.lit(0)).getField("url")
    return saved(parsed.select("url", "response_seq", "reason", "bundle", following.alias("next_url")), "server-answers")


def follow_searches(searches: DataFrame, responses: DataFrame, seen: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The pages that each search visits, and the searches that broke off.

    Pages: search_seq, resource_type, page_no and the answer's columns. A search ends where there is no
    next url, where it has been before, at a url without an answer, or after a bad page; the last two are
    breaks: search_seq, resource_type, url, reason (``no_answer`` or the page's). Earlier pages stay.
    To take up broken searches, start them where they stopped and name the pages (search_seq, url) that they have
    ``seen``, where they end too; a url's answer is then its first good page.
    """
    pages = answers(responses, only_good=seen is not None)
    jump = pages.where(C("next_url").isNotNull() & C("reason").isNull()).select("url", C("next_url").alias("to"))
    reached = saved(searches.select("search_seq", "resource_type", "url", F.lit(0).alias("page_no")), "server-visits")
    steps, known = 1, reached.count()
    while True:
        ahead = reached.join(jump, "url").select("search_seq", "resource_type", C("to").alias("url"), (C("page_no") + steps).alias("page_no"))
        # A url that a search meets again is where it ends; its first visit counts.
        reached = saved(reached.unionByName(ahead).groupBy("search_seq", "resource_type", "url").agg(F.min("page_no").alias("page_no")), "server-visits")
        now = reached.count()
        if now == known:
            break
        known, steps = now, 2 * steps
        jump = saved(jump.alias("a").join(jump.alias("b"), C("a.to") == C("b.url")).select("a.url", "b.to"), "server-jumps")
    if seen is not None:
        ends = reached.join(seen, ["search_seq", "url"]).groupBy("search_seq").agg(F.min("page_no").alias("_end"))
        reached = reached.join(ends, "search_seq", "left").where(C("_end").isNull() | (C("page_no") < C("_end"))).drop("_end")
    visits = reached.join(pages, "url", "left")
    breaks = visits.where(C("response_seq").isNull() | C("reason").isNotNull()).select(
        "search_seq", "resource_type", "url", F.coalesce("reason", F.lit("no_answer")).alias("reason"))
    return visits.where(C("response_seq").isNotNull()), breaks


def found_resources(visits: DataFrame) -> DataFrame:
    """One row per resource on the visited good pages, as JSON text with its place in the search."""
    return bundles.entries_of(visits, ("search_seq", "page_no", "response_seq"))
