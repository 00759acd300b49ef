"""Reference implementations of the page snapshot jobs, processing pages and runs sequentially.

Each public method returns the expected result of the query with the same name.
"""

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from operator import itemgetter
from statistics import fmean

from homesift import schemas
from homesift.queries.statements import load_statement
from tests.helpers import Row, create_arrow_table, run_duckdb_sql, read_parquet_rows
from tests.plain import pages
from tests.plain.markup import parse

_SNAPSHOT_KEY = ("crawl_id", "url", "fetched_at")
_AD_COLUMNS = (*schemas.FIELDS, "name", "description", "lat", "lon")
_LISTING_COLUMNS = ("ad_key", "url", "fetched_at", *_AD_COLUMNS, "negotiable")

_SnapshotsByCrawl = dict[int, list[Row]]


def select_columns(row: Row, *names: str) -> Row:
    return {name: row.get(name) for name in names}


def group_rows_by(
    rows: Iterable[Row], key: Callable[[Row], Hashable]
) -> dict[Hashable, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _select_preferred_snapshot(snapshots: list[Row]) -> Row:
    fetched = [snapshot for snapshot in snapshots if snapshot["fetched"]]
    return min(fetched or snapshots, key=itemgetter("fetched_at", "crawl_id", "url"))


def _extract_links(page: Row) -> list[Row]:
    cards = enumerate(pages.extract_card_urls(page["html"]))
    page_fields = {
        **select_columns(page, "crawl_id", "fetched_at", "page_no"),
        "page_url": page["url"],
    }
    return [
        {**page_fields, "link_pos": position, "url": url}
        for position, url in cards
        if url is not None
    ]


def _group_crawls_by_day(crawls: _SnapshotsByCrawl) -> list[_SnapshotsByCrawl]:
    ids_by_day = group_rows_by(
        crawls,
        lambda crawl_id: min(page["fetched_at"] for page in crawls[crawl_id]).date(),
    )
    return [
        {crawl_id: crawls[crawl_id] for crawl_id in ids_by_day[day]}
        for day in sorted(ids_by_day)
    ]


@dataclass
class _Walk:
    """The consecutive index pages covered by one crawl and the reason pagination stopped."""

    pages: list[Row]
    stop_reason: str

    @classmethod
    def through(cls, snapshots: list[Row]) -> "_Walk":
        by_page_no = group_rows_by(snapshots, itemgetter("page_no"))
        covered_pages = []
        while candidates := by_page_no.get(len(covered_pages) + 1):
            page = _select_preferred_snapshot(candidates)
            if not page["fetched"]:
                return cls(covered_pages, "page_failed")
            if not pages.extract_card_urls(page["html"]):
                return cls(covered_pages, "end_of_list")
            covered_pages.append(page)
        return cls(covered_pages, "page_missing" if snapshots else "not_run")

    @property
    def links(self) -> list[Row]:
        return [link for page in self.pages for link in _extract_links(page)]

    @property
    def urls(self) -> set[str]:
        return {link["url"] for link in self.links}


@dataclass
class _Store:
    seen: set[str]
    listings: dict[str, Row]
    outcomes: dict[str, str] = field(default_factory=dict)
    runs: list[Row] = field(default_factory=list)


class ReferenceCrawls:
    def __init__(self, folder: str) -> None:
        self._folder = folder
        deduplicated = {
            itemgetter(*_SNAPSHOT_KEY)(row): row
            for row in read_parquet_rows(folder, "page_snapshots")
        }
        self._snapshots = [
            {
                **row,
                "record_id": record_id,
                "page_no": pages.page_no(row["url"]),
                "fetched": row["status"] == 200 and row["html"] is not None,
            }
            for record_id, row in enumerate(deduplicated.values())
        ]
        self._ads = [row for row in self._snapshots if row["page_no"] is None]
        self._fetched_ads = [row for row in self._ads if row["fetched"]]
        self._crawls = group_rows_by(self._snapshots, itemgetter("crawl_id"))
        self._plan = read_parquet_rows(folder, "crawl_plan")
        self._ledger = self._sql("ledger_lines")
        self._stored = sorted(self._sql("keyed_listings"), key=itemgetter("listing_id"))
        labels = sorted(
            read_parquet_rows(folder, "field_labels"), key=itemgetter("precedence")
        )
        self._fields = {row["label"]: row["field"] for row in labels}

    def html_to_text(self) -> list[Row]:
        fetched = [row for row in self._snapshots if row["fetched"]]
        return [
            {
                **select_columns(row, *_SNAPSHOT_KEY),
                "page_text": parse(row["html"]).text,
            }
            for row in fetched
        ]

    def extract_links(self) -> list[Row]:
        index_pages = [
            row for row in self._snapshots if row["page_no"] and row["fetched"]
        ]
        return [link for page in index_pages for link in _extract_links(page)]

    def extract_cells(self) -> list[Row]:
        return [
            {
                **select_columns(ad, *_SNAPSHOT_KEY),
                "cell_pos": position,
                "section": section,
                "cell_text": text,
            }
            for ad in self._fetched_ads
            for position, (section, text) in enumerate(
                (name, text)
                for name, texts in pages.cells(ad["html"]).items()
                for text in texts
            )
        ]

    def collect_attributes(self) -> list[Row]:
        rows = []
        for ad in self._fetched_ads:
            pairs = pages.pairs(ad["html"]) or []
            counts = Counter(label for label, _ in pairs)
            for label, value in dict(pairs).items():
                attribute = {
                    "label": label,
                    "label_value": value,
                    "n_pairs": counts[label],
                }
                rows.append(
                    {
                        **select_columns(ad, *_SNAPSHOT_KEY),
                        **attribute,
                        "field": self._fields.get(label),
                    }
                )
        return rows

    def extract_ad_details(self) -> list[Row]:
        return [
            {**select_columns(ad, *_SNAPSHOT_KEY), **pages.details(ad["html"])}
            for ad in self._fetched_ads
        ]

    def extract_with_profile(self) -> list[Row]:
        page_rows = read_parquet_rows(self._folder, "pages")
        return [
            {"page_id": row["page_id"], **pages.extract_page_outline(row["html"])}
            for row in page_rows
        ]

    def parse_listings(self) -> list[Row]:
        return [
            select_columns(
                self._record(ad),
                *_SNAPSHOT_KEY,
                "reject_reason",
                *_AD_COLUMNS,
                "n_extra",
            )
            for ad in self._ads
        ]

    def extraction_health(self) -> list[Row]:
        metric_columns = {
            "price": "price",
            "heading": "name",
            "text": "description",
            "map": "lat",
        }
        ads_by_day = group_rows_by(
            map(self._record, self._fetched_ads), lambda ad: ad["fetched_at"].date()
        )
        return [
            {
                "fetch_day": day,
                "n_pages": len(ads),
                "paired_share": fmean("reject_reason" not in ad for ad in ads),
                **{
                    f"{metric}_share": fmean(ad.get(column) is not None for ad in ads)
                    for metric, column in metric_columns.items()
                },
            }
            for day, ads in ads_by_day.items()
        ]

    def unknown_labels(self) -> list[Row]:
        unmapped_attributes = [
            row for row in self.collect_attributes() if row["field"] is None
        ]
        result = []
        for label, rows in group_rows_by(
            unmapped_attributes, itemgetter("label")
        ).items():
            url_counts = Counter(
                value for value, _ in {(r["label_value"], r["url"]) for r in rows}
            )
            result.append(
                {
                    "label": label,
                    "n_urls": len({row["url"] for row in rows}),
                    "n_values": len(url_counts),
                    "first_seen": min(row["fetched_at"] for row in rows),
                    "last_seen": max(row["fetched_at"] for row in rows),
                    "top_value": max(sorted(url_counts), key=url_counts.get),
                }
            )
        return result

    def pagination_cutoff(self) -> list[Row]:
        return [
            {
                **select_columns(page, "crawl_id", "page_no", "fetched_at"),
                "n_cards": len(pages.extract_card_urls(page["html"])),
            }
            for crawl_id in self._crawls
            for page in self._walk(crawl_id).pages
        ]

    def discover_new_urls(self) -> list[Row]:
        return self._discover(self._crawls, self._first_store().seen)

    def attach_pages(self) -> list[Row]:
        by_url = group_rows_by(self._snapshots, itemgetter("url"))
        rows = []
        for link in self.discover_new_urls():
            page = (
                _select_preferred_snapshot(by_url[link["url"]])
                if link["url"] in by_url
                else {}
            )
            states = {None: "pending", True: "fetched", False: "fetch_failed"}
            rows.append(
                {
                    "url": link["url"],
                    "state": states[page.get("fetched")],
                    "page_crawl_id": page.get("crawl_id"),
                    **select_columns(page, "fetched_at", "status"),
                    "html_chars": (
                        None if page.get("html") is None else len(page["html"])
                    ),
                }
            )
        return rows

    def append_ledger(self) -> list[Row]:
        entries = read_parquet_rows(self._folder, "url_ledger")
        run_id = max((entry["run_id"] for entry in entries), default=0) + 1
        outcomes = self._after_one_run.outcomes.items()
        return [
            {"url": url, "outcome": outcome, "run_id": run_id}
            for url, outcome in outcomes
        ]

    def ingest_run(self) -> list[Row]:
        return [
            select_columns(ad, "listing_id", *_LISTING_COLUMNS)
            for ad in self._after_one_run.listings.values()
        ]

    def ingest_restart(self) -> list[Row]:
        store = self._after_one_run
        [run] = store.runs
        before = (len(self._stored), len(self._first_store().seen), 0, 0, 0)
        n_seen = len({url.strip() for url in store.seen})
        after = (
            len(store.listings),
            n_seen,
            len(store.outcomes),
            run["rejected"],
            run["inserted"],
        )
        columns = ("n_listings", "n_seen_urls", "n_attempts", "n_rejects", "n_inserted")
        phases = {
            "before": before,
            "stopped": before,
            "resumed": after,
            "repeated": after,
        }
        return [
            {"phase": phase, **dict(zip(columns, counts))}
            for phase, counts in phases.items()
        ]

    def restore_listings(self) -> list[Row]:
        columns = ("n_listings", "n_seen_urls", "n_attempts", "n_rejects")
        before, _, after, _ = (
            select_columns(row, *columns) for row in self.ingest_restart()
        )
        n_runs = {
            "before": 0,
            "ingested": 1,
            "restored": 0,
            "restored_again": 0,
            "reingested": 1,
        }
        return [
            {"phase": phase, **(after if n else before), "n_runs": n}
            for phase, n in n_runs.items()
        ]

    def offers_as_of(self) -> list[Row]:
        columns = ("code", "transaction", "location", "price", "area")
        versions_by_url = defaultdict(list)
        for ad in self._stored:
            versions_by_url[ad["url"]].append(
                ((ad["fetched_at"], 0, ad["listing_id"]), "stored", ad)
            )
        for page in self._ads:
            if ad := self._cleaned.get(page["record_id"]):
                versions_by_url[page["url"]].append(
                    ((page["fetched_at"], 1, page["crawl_id"]), "page", ad)
                )
        rows = []
        for crawl_id, snapshots in self._crawls.items():
            as_of = max(snapshot["fetched_at"] for snapshot in snapshots)
            for url in self._walk(crawl_id).urls:
                candidates = [
                    version
                    for version in versions_by_url[url]
                    if version[0][0] <= as_of
                ]
                _, source, ad = max(
                    candidates, key=itemgetter(0), default=(None, None, {})
                )
                observation = {
                    "source": source,
                    "observed_at": ad.get("fetched_at"),
                    **select_columns(ad, *columns),
                }
                rows.append(
                    {"crawl_id": crawl_id, "url": url, "as_of": as_of, **observation}
                )
        return rows

    def ingest_scheduled_runs(self) -> list[Row]:
        existing_rows = self._stored + read_parquet_rows(self._folder, "url_ledger")
        first_id = max((row["run_id"] for row in existing_rows), default=0) + 1
        runs = enumerate(self._after_daily_runs.runs, first_id)
        return [{**run, "run_id": run_id} for run_id, run in runs]

    def export_run_log(self) -> list[Row]:
        templates = (
            "{run_stamp} : Got {new_urls} new urls.",
            "{run_stamp} : Scraped {accepted} entities.",
        )
        return [
            {
                "run_id": run["run_id"],
                "line_no": line_no,
                "log_text": template.format(**run),
            }
            for run in self.ingest_scheduled_runs()
            for line_no, template in enumerate(templates, start=1)
        ]

    def ingest_stream(self) -> list[Row]:
        listings = self._after_daily_runs.listings.values()
        return [
            select_columns(ad, "run_day", *_LISTING_COLUMNS)
            for ad in listings
            if "run_day" in ad
        ]

    def recover_store(self) -> list[Row]:
        return self.ingest_scheduled_runs()

    def rewind_stream(self) -> list[Row]:
        return self._undone_and_resumed(1, "restored")

    def roll_back_stream(self) -> list[Row]:
        days = [run["run_day"] for run in self._after_daily_runs.runs]
        return self._undone_and_resumed(
            sum((days[-1] - day).days < 2 for day in days), "withdrawn"
        )

    def _undone_and_resumed(self, n_runs: int, rollback_phase: str) -> list[Row]:
        rolled_back_store = self._first_store()
        for crawls in _group_crawls_by_day(self._crawls)[:-n_runs]:
            self._run(rolled_back_store, crawls)
        final_store = self._after_daily_runs
        return [
            {
                "phase": phase,
                "n_added": sum(run["inserted"] for run in store.runs),
                "n_attempts": len(store.outcomes),
                "n_rejects": sum(run["rejected"] for run in store.runs),
                "last_day": max((run["run_day"] for run in store.runs), default=None),
            }
            for phase, store in (
                ("streamed", final_store),
                (rollback_phase, rolled_back_store),
                ("resumed", final_store),
            )
        ]

    def ingest_crawl_pieces(self) -> list[Row]:
        batches = group_rows_by(
            self._snapshots, lambda page: zlib.crc32(page["url"].encode()) % 3
        )
        store = self._first_store()
        received_pages = defaultdict(list)
        for batch_id in sorted(batches):
            for page in batches[batch_id]:
                received_pages[page["crawl_id"]].append(page)
            updated_crawls = {
                page["crawl_id"]: received_pages[page["crawl_id"]]
                for page in batches[batch_id]
            }
            for crawls in _group_crawls_by_day(updated_crawls):
                self._run(store, crawls)

        index_pages = (page for page in self._snapshots if page["page_no"] is not None)
        index_pages = map(
            _select_preferred_snapshot,
            group_rows_by(index_pages, itemgetter("crawl_id", "page_no")).values(),
        )
        linked_urls = (
            link["url"]
            for page in index_pages
            if page["fetched"]
            for link in _extract_links(page)
        )
        states = dict.fromkeys((ad["url"] for ad in self._ads), "unmatched_page")
        states |= dict.fromkeys(linked_urls, "pending_link")
        states = {
            url: states[url] for url in states.keys() - store.seen
        } | store.outcomes
        inserted_keys = {
            ad["url"]: key for key, ad in store.listings.items() if "run_day" in ad
        }
        return [
            {"url": url, "state": states[url], "ad_key": inserted_keys.get(url)}
            for url in states
        ]

    def rebuild_offers(self) -> list[Row]:
        offers = {}
        for page in sorted(self._ads, key=itemgetter("fetched_at", "crawl_id", "url")):
            if ad := self._cleaned.get(page["record_id"]):
                offers.setdefault(ad["ad_key"], ad)
        numeric_columns = ("price", "area", "price_per_sqm")
        columns = (
            "ad_key",
            "url",
            "fetched_at",
            "code",
            "transaction",
            "location",
            *numeric_columns,
        )
        return [select_columns(ad, *columns) for ad in offers.values()]

    def recover_rejected_ads(self) -> list[Row]:
        processed_entries = [
            entry for entry in self._ledger if entry["outcome"] is not None
        ]
        valid_pages = [page for page in self._ads if page["record_id"] in self._cleaned]
        valid_pages = group_rows_by(valid_pages, itemgetter("url"))
        stored_keys = {ad["ad_key"] for ad in self._stored}
        rows = []
        for url, entries in group_rows_by(processed_entries, itemgetter("url")).items():
            if url in valid_pages and all(
                entry["outcome"] != "accepted" for entry in entries
            ):
                page = min(valid_pages[url], key=itemgetter("fetched_at", "crawl_id"))
                ad = self._cleaned[page["record_id"]]
                rows.append(
                    {
                        **select_columns(
                            ad,
                            "url",
                            "fetched_at",
                            "code",
                            "transaction",
                            "price",
                            "area",
                        ),
                        "old_outcome": min(
                            (-entry["run_id"], entry["outcome"]) for entry in entries
                        )[1],
                        "is_new": ad["ad_key"] not in stored_keys,
                    }
                )
        return rows

    def crawl_health(self) -> list[Row]:
        regions = {crawl["crawl_id"]: crawl["pref"] for crawl in self._plan}
        return [
            {
                "crawl_id": crawl_id,
                "pref": regions.get(crawl_id),
                "stop_reason": self._walk(crawl_id).stop_reason,
                "n_pages": len(self._walk(crawl_id).pages),
                "n_urls": len(self._walk(crawl_id).urls),
                "n_fetches": len(self._crawls.get(crawl_id, [])),
                "n_failed": sum(
                    not page["fetched"] for page in self._crawls.get(crawl_id, [])
                ),
            }
            for crawl_id in {*regions, *self._crawls}
        ]

    def inventory_churn(self) -> list[Row]:
        rows = []
        for crawls in group_rows_by(self._complete_crawls, itemgetter("pref")).values():
            previous_id = None
            previous_urls = set()
            seen_urls = set()
            for crawl in sorted(crawls, key=itemgetter("planned_at", "crawl_id")):
                current_urls = self._walk(crawl["crawl_id"]).urls
                rows.append(
                    {
                        **select_columns(crawl, "crawl_id", "pref"),
                        "prev_crawl_id": previous_id,
                        "n_listed": len(current_urls),
                        "n_added": len(current_urls - previous_urls),
                        "n_removed": len(previous_urls - current_urls),
                        "n_returned": len((current_urls - previous_urls) & seen_urls),
                    }
                )
                previous_id = crawl["crawl_id"]
                previous_urls = current_urls
                seen_urls = seen_urls | current_urls
        return rows

    def ad_lifetimes(self) -> list[Row]:
        crawl_times_by_ad = defaultdict(list)
        for crawl in self._plan:
            for url in self._walk(crawl["crawl_id"]).urls:
                crawl_times_by_ad[crawl["pref"], url].append(crawl["planned_at"])
        complete_by_pref = group_rows_by(self._complete_crawls, itemgetter("pref"))
        rows = []
        for (pref, url), crawl_times in crawl_times_by_ad.items():
            first_seen, last_seen = min(crawl_times), max(crawl_times)
            later_times = [
                crawl["planned_at"]
                for crawl in complete_by_pref[pref]
                if crawl["planned_at"] > last_seen
            ]
            gone_at = min(later_times, default=None)
            rows.append(
                {
                    "pref": pref,
                    "url": url,
                    "first_seen": first_seen,
                    "last_seen": last_seen,
                    "n_crawls": len(crawl_times),
                    "gone_at": gone_at,
                    "days_listed": (
                        (gone_at or last_seen).date() - first_seen.date()
                    ).days,
                }
            )
        return rows

    def time_on_market_curve(self) -> list[Row]:
        rows = []
        for pref, ads in group_rows_by(self.ad_lifetimes(), itemgetter("pref")).items():
            at_risk, survival = len(ads), 1.0
            for days, exiting_ads in sorted(
                group_rows_by(ads, itemgetter("days_listed")).items()
            ):
                n_delisted = sum(ad["gone_at"] is not None for ad in exiting_ads)
                survival *= (at_risk - n_delisted) / at_risk
                counts = {
                    "n_at_risk": at_risk,
                    "n_gone": n_delisted,
                    "n_open": len(exiting_ads) - n_delisted,
                }
                rows.append(
                    {
                        "pref": pref,
                        "days_listed": days,
                        **counts,
                        "still_listed": survival,
                    }
                )
                at_risk -= len(exiting_ads)
        return rows

    def stream_link_fetch_delay(self) -> list[Row]:
        join_key = itemgetter("crawl_id", "url")
        fetches = group_rows_by(
            (page for page in self._snapshots if page["fetched"]), join_key
        )
        rows = []
        for (crawl_id, url), links in group_rows_by(
            self.extract_links(), join_key
        ).items():
            linked_at = min(link["fetched_at"] for link in links)
            delays = [page["fetched_at"] - linked_at for page in fetches[crawl_id, url]]
            if delays_in_window := [
                delay for delay in delays if timedelta(0) <= delay <= timedelta(1)
            ]:
                timestamps = {
                    "linked_at": linked_at,
                    "page_at": linked_at + min(delays_in_window),
                }
                seconds = min(delays_in_window).total_seconds()
                rows.append(
                    {
                        "crawl_id": crawl_id,
                        "url": url,
                        **timestamps,
                        "delay_seconds": seconds,
                    }
                )
        return rows

    def _sql(self, name: str, **tables) -> list[Row]:
        return run_duckdb_sql(load_statement(name), self._folder, **tables)

    def _walk(self, crawl_id: int) -> _Walk:
        return _Walk.through(self._crawls.get(crawl_id, []))

    @cached_property
    def _complete_crawls(self) -> list[Row]:
        return [
            c
            for c in self._plan
            if self._walk(c["crawl_id"]).stop_reason == "end_of_list"
        ]

    def _record(self, page: Row) -> Row:
        key_fields = select_columns(page, *_SNAPSHOT_KEY, "record_id")
        if not page["fetched"]:
            return {**key_fields, "reject_reason": "fetch_failed"}
        if (pairs := pages.pairs(page["html"])) is None:
            return {**key_fields, "reject_reason": "odd_cells"}
        values = dict(pairs)
        details = pages.details(page["html"])
        return {
            **key_fields,
            **{
                name: values[label]
                for label, name in self._fields.items()
                if label in values
            },
            **details,
            "coordinates": select_columns(details, "lat", "lon"),
            "n_extra": len(values.keys() - self._fields.keys()),
        }

    @cached_property
    def _records(self) -> list[Row]:
        return [self._record(page) for page in self._snapshots]

    def _on_records(self, name: str) -> dict[int, Row]:
        records = create_arrow_table(schemas.RAW_LISTINGS, self._records)
        return {row["record_id"]: row for row in self._sql(name, raw_listings=records)}

    @cached_property
    def _cleaned(self) -> dict[int, Row]:
        return self._on_records("keyed_records")

    @cached_property
    def _outcomes(self) -> list[str]:
        validation_results = self._on_records("validate_listings")
        return [
            record.get("reject_reason")
            or validation_results[record_id]["reject_reason"]
            or "accepted"
            for record_id, record in enumerate(self._records)
        ]

    def _first_store(self) -> _Store:
        listings = {ad["ad_key"]: ad for ad in reversed(self._stored)}
        return _Store({entry["url"] for entry in self._ledger}, listings)

    def _discover(self, crawls: _SnapshotsByCrawl, seen_urls: set[str]) -> list[Row]:
        first_links = {}
        for crawl_id in sorted(crawls):
            for link in _Walk.through(crawls[crawl_id]).links:
                first_links.setdefault(
                    link["url"],
                    select_columns(link, "url", "crawl_id", "page_no", "link_pos"),
                )
        return [link for url, link in first_links.items() if url not in seen_urls]

    def _run(self, store: _Store, crawls: _SnapshotsByCrawl) -> None:
        snapshots = [page for crawl in crawls.values() for page in crawl]
        by_url = group_rows_by(snapshots, itemgetter("url"))
        started_at = min((page["fetched_at"] for page in snapshots), default=None)
        run_day = started_at and started_at.date()
        counts = dict.fromkeys(
            ("new_urls", "pending", "rejected", "accepted", "inserted"), 0
        )
        for url in map(itemgetter("url"), self._discover(crawls, store.seen)):
            counts["new_urls"] += 1
            if url not in by_url:
                counts["pending"] += 1
                continue
            record_id = _select_preferred_snapshot(by_url[url])["record_id"]
            store.seen.add(url)
            store.outcomes[url] = self._outcomes[record_id]
            ad = self._cleaned.get(record_id)
            counts["accepted" if ad else "rejected"] += 1
            if ad and ad["ad_key"] not in store.listings:
                store.listings[ad["ad_key"]] = {**ad, "run_day": run_day}
                counts["inserted"] += 1
        run_stamp = started_at and f"{started_at:%d-%m-%Y %H:%M}"
        store.runs.append({"run_day": run_day, "run_stamp": run_stamp, **counts})

    @cached_property
    def _after_one_run(self) -> _Store:
        store = self._first_store()
        self._run(store, self._crawls)
        return store

    @cached_property
    def _after_daily_runs(self) -> _Store:
        store = self._first_store()
        for crawls in _group_crawls_by_day(self._crawls):
            self._run(store, crawls)
        return store
