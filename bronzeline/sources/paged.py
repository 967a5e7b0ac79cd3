"""Paged JSON sources read in parallel, one partition per object.

``paged_source(fetch)`` builds a Spark Python data source. Each object named
in the ``objects`` option becomes one input partition; its task follows the
next-page link of every page until a page has none, yielding one row per
page. The caller supplies ``fetch(url) -> (status, body)``, so any transport
(HTTP client, signed requests, a test double) plugs in, and its state ships
to executors with the source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "object_name STRING, page_no INT, request_url STRING, http_status INT, body STRING"


def paged_source(fetch: Callable[[str], tuple[int, str]], name: str = "paged_api") -> type[DataSource]:
    """A data source class reading paged responses through ``fetch``.

    Options: ``objects`` (comma-separated object names), ``url_template``
    (first-page URL with ``{object}``), ``base_url`` (prefix for relative
    next links), ``next_key`` (default ``nextRecordsUrl``). A reply whose
    status is not 200 is yielded and ends its object's chain, as does a link back
    to a page that was read before. Every class is
    built inside this function, so the source ships to executors by value and
    the package need not be installed there.
    """

    class ObjectPartition(InputPartition):
        def __init__(self, object_name: str, first_url: str):
            super().__init__((object_name, first_url))
            self.object_name = object_name
            self.first_url = first_url

    def next_link(body: str, key: str) -> str | None:
        import json

        try:
            page = json.loads(body)
        except (ValueError, TypeError):
            return None
        return page.get(key) if isinstance(page, dict) else None

    class PagedReader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def partitions(self):
            objects = [o.strip() for o in self.options.get("objects", "").split(",") if o.strip()]
            template = self.options["url_template"]
            return [ObjectPartition(o, template.replace("{object}", o)) for o in objects]

        def read(self, partition):
            key = self.options.get("next_key", "nextRecordsUrl")
            base = self.options.get("base_url", "")
            url, page_no, read = partition.first_url, 0, set()
            while url and url not in read:
                read.add(url)
                status, body = fetch(url)
                yield (partition.object_name, page_no, url, int(status), body)
                if int(status) != 200:
                    return
                link = next_link(body, key)
                url = (link if link is None or "://" in link else base + link)
                page_no += 1

    class PagedSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return PagedReader(self.options)

    return PagedSource


def read_paged_source(spark, fetch, objects: list[str], url_template: str, base_url: str = "",
                      next_key: str = "nextRecordsUrl", name: str = "paged_api"):
    """Pages of every object as a DataFrame: object_name, page_no, request_url, http_status, body."""
    spark.dataSource.register(paged_source(fetch, name))
    return (
        spark.read.format(name)
        .option("objects", ",".join(objects))
        .option("url_template", url_template)
        .option("base_url", base_url)
        .option("next_key", next_key)
        .load()
    )
