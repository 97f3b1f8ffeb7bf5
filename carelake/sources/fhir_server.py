"""Paged FHIR search as a partitioned Spark source (Python Data Source API).

Each search (``Type`` or ``Type?param=value``) is one input partition: an
executor requests ``{base_url}/{search}&_count={page_size}``, emits one row per
Bundle entry, and follows the page's ``next`` link until there is none, a link
repeats, a page fails, or ``max_records`` resources have been read. Search
parameters go on the first request only; later pages use the server's link.
Disjoint searches (for example one per ``_lastUpdated`` slice) run in parallel.

A failed page (non-200 status, unreadable body) ends its chain with one row
whose ``resource`` is NULL and whose ``http_status``, ``error`` and ``url`` say why and
where, so the rows read before it stay usable and the search can be taken up there. The resource is kept as JSON text;
``plans.ingest.ingest_fetched`` loads it into a store.

Options: ``base_url`` (required), ``searches`` (one per line, required),
``page_size`` (default 20), ``max_records`` (per search, default none) and
``timeout`` (seconds, default 30).
"""

from __future__ import annotations

import http.client
import json
import re
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = (
    "search_no int, search string, page_no int, entry_pos int, http_status int, "
    "resource_type string, resource_id string, resource string, error string, url string"
)
# transport(url, timeout) -> (http_status, body text or None)
Transport = Callable[[str, float], tuple[int | None, str | None]]


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """GET a FHIR JSON page; returns (status, body), both None if there was no answer."""
    req = urllib.request.Request(url, headers={"Accept": "application/fhir+json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace") if err.fp else None
    except (OSError, http.client.HTTPException):  # refused, timed out or cut off
        return None, None


class SearchPartition(InputPartition):
    def __init__(self, search_no: int, search: str):
        super().__init__(search_no)
        self.search_no = search_no
        self.search = search


def first_url(base_url: str, search: str, page_size: int) -> str:
    """Where a search begins; one given as a whole url is taken up there."""
    if re.match("https?://", search):
        return search
    sep = "&" if "?" in search else "?"
    return f"{base_url.rstrip('/')}/{search}{sep}_count={page_size}"


class FhirSearchReader(DataSourceReader):
    def __init__(self, options: dict, transport: Transport = http_get):
        self.base_url = options["base_url"]
        self.searches = [s.strip() for s in options["searches"].splitlines() if s.strip()]
        self.page_size = int(options.get("page_size", 20))
        cap = options.get("max_records")
        self.max_records = int(cap) if cap not in (None, "") else None
        self.timeout = float(options.get("timeout", 30))
        self.transport = transport

    def partitions(self) -> list[SearchPartition]:
        return [SearchPartition(i, s) for i, s in enumerate(self.searches)]

    def read(self, partition: SearchPartition) -> Iterator[tuple]:
        url = first_url(self.base_url, partition.search, self.page_size)
        seen, page_no, emitted = set(), 0, 0
        while url and url not in seen:
            seen.add(url)
            status, body = self.transport(url, self.timeout)
            bundle = None
            if status == 200 and body is not None:
                try:
                    bundle = json.loads(body)
                except ValueError:
                    bundle = None
            if not isinstance(bundle, dict):
                error = "http_error" if status != 200 else "unparseable"
                yield (partition.search_no, partition.search, page_no, None, status,
                       None, None, None, error, url)
                return
            for pos, entry in enumerate(bundle.get("entry") or []):
                resource = entry.get("resource") if isinstance(entry, dict) else None
                if not isinstance(resource, dict):
                    continue
                if self.max_records is not None and emitted >= self.max_records:
                    return
                rid = resource.get("id")
                yield (partition.search_no, partition.search, page_no, pos, status,
                       resource.get("resourceType"), None if rid is None else str(rid),
                       json.dumps(resource, ensure_ascii=False), None, url)
                emitted += 1
            links = bundle.get("link") or []
            url = next((lk.get("url") for lk in links
                        if isinstance(lk, dict) and lk.get("relation") == "next"), None)
            page_no += 1


class FhirSearchDataSource(DataSource):
    """``spark.read.format("fhir_search").option("base_url", ..).option("searches", ..).load()``."""

    @classmethod
    def name(cls) -> str:
        return "fhir_search"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FhirSearchReader:
        return FhirSearchReader(self.options)


def with_transport(transport: Transport, name: str = "fhir_search_custom") -> type[DataSource]:
    """A source class that fetches pages through ``transport`` (e.g. an authenticated client)."""

    class _Bound(FhirSearchDataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def reader(self, schema) -> FhirSearchReader:
            return FhirSearchReader(self.options, transport)

    return _Bound
