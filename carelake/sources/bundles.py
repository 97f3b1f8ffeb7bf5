"""Search Bundle pages: keep good pages, report bad ones.

A page is good if its HTTP status is 200 and its body is exactly one JSON object.
Good pages are exploded to one row per ``entry`` carrying a resource, with the
arrival order (page_seq, entry position). A resource stays JSON text until its
type is known and is then parsed with that type's schema, so a field of an
unexpected kind is NULL in its own record and costs no other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.resources import ResourceSpec
from carelake.schemas import STRICT_JSON_OPTIONS

C = F.col
PAGE_COLUMNS = ("page_seq", "search_id", "page_no", "http_status")
BUNDLE_FIELDS = "entry array<string>, link array<string>"
HEAD_FIELDS = "resourceType string, id string"


def single_object(text: Column) -> Column:
    """The text of a JSON object; NULL unless ``text`` is exactly one.

    It is read as the first element of an array whose second and last one is the text's hash. A second object
    or other trailing data gives more elements, and text that closes the array itself lacks that last one.
    """
    end = F.xxhash64(text).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), "array<string>", STRICT_JSON_OPTIONS)
    # An array around the items lets several conditions use them, while the text is parsed once.
    one = lambda x: F.when((F.size(x) == 2) & (F.get(x, 1) == end) & F.get(x, 0).startswith("{"), F.get(x, 0))
    return F.get(F.transform(F.array(items), one), 0)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with their Bundle (``bundle``: entries and links as JSON text) and a bad-page reason (NULL if good)."""
    body = F.when(C("http_status") == 200, single_object(C("body")))
    return pages.withColumn("bundle", F.from_json(body, BUNDLE_FIELDS, STRICT_JSON_OPTIONS)).withColumn(
        "reason",
        F.when(C("http_status").isNull() | (C("http_status") != 200), F.lit("http_error")).when(
            C("bundle").isNull(), F.lit("unparseable")
        ),
    )


def bad_pages(pages: DataFrame) -> DataFrame:
    """One row per failed or unparseable page: page_seq, search_id, page_no, http_status, reason."""
    return parse_pages(pages).where(C("reason").isNotNull()).select(*PAGE_COLUMNS, "reason")


def page_rows(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per entry of the pages that ``parse_pages`` gives; a bad page, or one without entries, has one row without a resource.

    Columns: ``keep``, entry_pos, resource (JSON text), resourceType, id. The text of each page and entry is parsed
    once: filters on columns that come out of an explode do not repeat the work that made them.
    """
    resources = F.transform("bundle.entry", lambda e: F.from_json(e, "resource string", STRICT_JSON_OPTIONS).getField("resource"))
    found = F.transform(resources, lambda r: F.struct(r.alias("resource"), F.from_json(r, HEAD_FIELDS, STRICT_JSON_OPTIONS).alias("h")))
    rows = parsed.select(*keep, F.posexplode_outer(F.when(C("reason").isNull(), found)).alias("entry_pos", "e"))
    return rows.select(*keep, "entry_pos", "e.resource", "e.h.*")


def entries_of(parsed: DataFrame, keep: Sequence[str] = ("page_seq",)) -> DataFrame:
    """The rows of ``page_rows`` that carry a resource. A page fetched twice yields its entries twice."""
    return page_rows(parsed, keep).where(C("resource").startswith("{"))


def typed(resources: DataFrame, spec: ResourceSpec, keep: Sequence[str]) -> DataFrame:
    """Rows of one type with the type's declared fields, parsed from the ``resource`` text.

    The type itself is known, so a filter by it does not parse the text again.
    """
    rows = resources.where(C("resourceType") == F.lit(spec.resource_type))
    parsed = rows.select(*keep, "resourceType", F.from_json("resource", spec.fields_ddl, STRICT_JSON_OPTIONS).alias("r"))
    return parsed.select(*keep, "r.*", C("resourceType").alias("_type")).drop("resourceType").withColumnRenamed("_type", "resourceType")


def bundle_scan(pages: DataFrame) -> DataFrame:
    """(page_seq, entry_pos, resource_type, resource_id) for every entry with a resource."""
    return entries_of(parse_pages(pages)).select(
        "page_seq",
        "entry_pos",
        C("resourceType").alias("resource_type"),
        C("id").alias("resource_id"),
    )
