"""Random source tables that satisfy only the guaranteed key constraints and are otherwise full of edge cases.

Values are drawn from small pools to produce key collisions, rank ties and timestamps on day and month boundaries.
All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.tables import TableFolder

COMPANIES = [7, 7, 7, 8, 9]
NAMES = [
    "Alba",
    "alba ",
    "ALBA",
    "Éclair",
    "éclair  ",
    "星河",
    "😀 tv",
    "～",
    "unknown",
    "Other",
    "TOTAL",
    "",
    " ",
    "o'neil-x",
]
COUNTRIES = [
    "ATLANTIS",
    "atlantis ",
    "D'OR-ÉTÉ",
    "MU, REPUBLIC OF",
    "",
    "UNKNOWN",
    *(f"LAND {n}" for n in range(9)),
]
CHANNELS = [
    "ugc",
    "UGC",
    "ugc",
    "hybrid",
    "Hybrid",
    "cyberlocker",
    "Cyberlocker",
    "p2p",
    "P2P",
    "searchEngine",
    "ugc ",
]
URLS = [
    "",
    "None",
    "http://a.test/1",
    "http://A.test/1",
    "tab\there",
    *(f"http://b.test/{n}" for n in range(400)),
]
TORRENT_URLS = [
    "",
    "magnet:?x",
    "HTTP://H.test/a/b",
    "udp://h.test:80/x",
    *(f"https://h{n}.test/t" for n in range(14)),
]
DAYS = [
    "2015-02-28",
    "2015-03-01",
    "2015-08-23",
    "2015-10-31",
    "2015-11-01",
    "2015-12-27",
    "2016-01-01",
    "2016-02-29",
]
DAYS += [
    "2016-03-01",
    "2016-05-01",
    "2016-05-27",
    "2016-05-30",
    "2016-06-01",
    "2016-06-05",
    "2016-06-06",
]
FLAGS = ["true", "false", "false", "false", "TRUE"]
EXTRACT_HEADER = (
    "id\tcompany_id\ttitle_id\tsite_id\tview_count\tcount_send_notice\tfirst_send_notice_date\ttakeoff_time\t"
    "hide_flag\tclip_duration\tfile_id\tclip_title\tcreated_at\tupdated_at"
)
MATCHES = 2500
SITES = 70
TITLES = 40
CHILDREN = 2000


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, folder: TableFolder) -> str:
        table_specs = {
            "sites": (self.site, SITES),
            "titles": (self.title, TITLES),
            "matched_videos": (self.match, MATCHES),
            "file_items": (self.file_item, 600),
            "link_urls": (self.pointer, CHILDREN),
            "search_hits": (self.pointer, CHILDREN),
            "notice_items": (self.notice_item, CHILDREN),
            "p2p_sightings": (self.sighting, CHILDREN),
            "view_history": (self.reading, 3 * CHILDREN),
            "daily_views": (self.delivery, CHILDREN),
            "query_tasks": (self.task, 500),
            "inbox_files": (self.file, 270),
            "title_history": (self.title_save, 4 * TITLES),
        }
        tables = {
            name: [{"id": n, **make_row(n)} for n in range(count)]
            for name, (make_row, count) in table_specs.items()
        }
        for name in ("notice_items", "p2p_sightings", "view_history", "daily_views"):
            tables[name] += tables[name][::9]
        return folder.set(**tables)

    def one(self, *values):
        return self.random.choice(values)

    def maybe(self, *values):
        return None if self.random.random() < 0.08 else self.random.choice(values)

    def some(self, make_item, max_length: int = 4):
        return self.maybe(
            [self.maybe(make_item()) for _ in range(self.random.randint(0, max_length))]
        )

    def day(self) -> date:
        return date.fromisoformat(self.one(*DAYS))

    def moment(self) -> datetime:
        offset = timedelta(
            hours=self.one(0, 5, 7, 8, 9, 12), seconds=self.one(-1, 0, 0, 1)
        )
        return datetime.fromisoformat(self.one(*DAYS)) + offset

    def after(self, timestamp: datetime) -> datetime | None:
        offset = timedelta(
            days=self.one(0, 0, 0, 1, 3, 5, 7, 40),
            seconds=self.one(-3601, -80, -1, 0, 0, 30, 80, 10800, 10801),
        )
        return self.maybe(timestamp + offset, timestamp + offset, None)

    def count(self):
        return self.maybe(-3, 0, 1, 2, 5, 100, 3_000_000_000)

    def owner(self, key: int | None) -> int:
        """Return a company id, usually derived from the key so that most parent and child rows share a tenant."""
        return (
            COMPANIES[key % len(COMPANIES)]
            if key is not None and self.random.random() < 0.9
            else self.one(7, 8, 99)
        )

    def titled(self, key: int) -> dict:
        title_id = self.maybe(*range(key % len(COMPANIES), TITLES + 5, len(COMPANIES)))
        return {
            "company_id": self.owner(key),
            "title_id": title_id,
            "site_id": self.site_id(),
        }

    def site_id(self):
        return self.maybe(1, *[self.random.randrange(SITES + 3)] * 5)

    def child(self) -> dict:
        match_id = self.random.randrange(self.one(20, MATCHES + 50))
        return {"match_id": match_id, "company_id": self.owner(match_id)}

    def torrent(self):
        return self.maybe("", "abc", "ABC", *(f"h{n}" for n in range(12)))

    def site(self, n: int) -> dict:
        def make_rank():
            return {
                "create_date": self.maybe(self.day()),
                "site_rank": self.count(),
                "top_country": self.maybe(*COUNTRIES),
            }

        return {
            "website_name": self.one(*filter(None, NAMES), *[f"site{n}"] * 9),
            "display_name": self.one(self.maybe(*NAMES), None),
            "map_name": self.one(self.maybe(*NAMES), None),
            "website_type": "ugc" if n == 1 else self.maybe(*CHANNELS),
            "website_domain": self.maybe(
                "a_ugc.test", "b_cyberlocker", "c__ugccy", "d_CY_Cy", ""
            ),
            "country_name": self.maybe(*COUNTRIES),
            "is_focus": self.maybe(True, False),
            "listed_from": self.day() if n % 9 == 1 else None,
            "ranks": self.some(make_rank, 12),
        }

    def title(self, n: int) -> dict:
        return {
            "company_id": COMPANIES[n % len(COMPANIES)],
            "meta_type": self.maybe("TV", "tv", "Movie", "Music", "TV "),
            "meta_title": self.maybe(*NAMES, "Alba Season 2", "Alba: Episode 10"),
            "map_title": self.one(self.maybe(*NAMES), None),
            "meta_duration": self.count(),
            "is_valid": self.maybe("true", "true", "false", "delete", "DELETE"),
            "priority_type": self.maybe(
                "tier 1", "Tier 2", "TIER 3", "tier 1 ", "", "normal"
            ),
            "tracking_setting_id": self.maybe(0, 4, 4, 4, -1),
            "release_date": self.maybe(self.day()),
            "start_at": self.maybe(self.moment(), None),
            "stop_at": self.maybe(self.moment(), None),
            "created_at": self.maybe(self.moment()),
            "tracking_lists": self.some(lambda: self.one("daily", "series", "Daily")),
            "instances": self.some(
                lambda: {
                    "instance_duration": self.count(),
                    "created_at": self.maybe(self.moment()),
                }
            ),
        }

    def title_save(self, _: int) -> dict:
        title_id = self.random.randrange(TITLES)
        return {
            **self.title(title_id),
            "title_id": title_id,
            "changed_at": self.maybe(self.moment()),
        }

    def match(self, n: int) -> dict:
        created_at = self.moment()
        first_notice_at = self.after(created_at)
        seconds = (-5, 0, 1, 8, 29, 30, 200, 300, 599, 600, 601, 601, 400_000)
        duration_columns = (
            "clip_duration",
            "matched_duration",
            "matched_video_duration",
            "matched_audio_duration",
        )
        flag_columns = (
            "is_in_takedown_queue",
            "is_content_rule_applied",
            "is_poster_whitelist_filtered",
        )
        return {
            **self.titled(n),
            **{name: self.maybe(*seconds) for name in duration_columns},
            **{name: self.maybe(*FLAGS) for name in flag_columns},
            **{
                name: self.maybe(*NAMES, 'a\t"b"\r\n\\c', "NULL", "#x")
                for name in ("clip_title", "notes", "poster")
            },
            "file_id": self.maybe(0, self.random.randrange(-2, 400)),
            "key_id": self.torrent(),
            "content_type": self.maybe("TV", "movie", "Music", "tv "),
            "hide_flag": self.maybe(2, 2, 2, 2, 23, 63, 0),
            "view_count": self.count(),
            "count_send_notice": self.maybe(-1, 0, 1, 1, 2),
            "clip_size": self.count(),
            "clip_url": self.maybe(*URLS[:12]),
            "download_url": self.maybe(*URLS[:5]),
            "torrent_urls": self.some(lambda: self.one(*TORRENT_URLS)),
            "created_at": self.maybe(created_at),
            "first_send_notice_date": first_notice_at,
            "last_send_notice_date": self.after(created_at),
            "takeoff_time": self.after(first_notice_at or created_at),
            "updated_at": self.after(created_at),
            "is_archived": self.one(False, False, True),
        }

    def file_item(self, _: int) -> dict:
        return {
            "file_id": self.maybe(self.random.randrange(-2, self.one(10, 400))),
            "file_size": self.count(),
            "clip_url": self.maybe(*URLS[:12]),
            "takeoff_time": self.after(self.moment()),
        }

    def pointer(self, n: int) -> dict:
        match_id = n * 7 % (MATCHES + 50) if n % 3 else n % 20
        created_at = self.moment()
        return {
            "match_id": match_id,
            "company_id": self.owner(match_id),
            "site_id": self.site_id(),
            "link_url": self.maybe(self.one(*URLS[:5]), *[self.one(*URLS)] * 9),
            "item_count": self.maybe(-1, 0, 1, 4),
            "hit_store": self.one("live", "sent"),
            "link_id": self.maybe(0, 0, n, n + 1),
            "item_id": self.maybe(0, n),
            "count_send_notice": self.maybe(0, 1),
            "created_at": self.maybe(created_at),
            "first_send_notice_date": self.after(created_at),
            "takeoff_time": self.after(created_at),
        }

    def notice_item(self, _: int) -> dict:
        subjects = ("DMCA x", "  dmca", "\tDMCA", "2ND notice", "3rd", "re: 2nd", "")
        return {
            **self.child(),
            "notice_id": self.random.randrange(4),
            "created_at": self.maybe(self.moment()),
            "send_at": self.maybe(self.moment()),
            "notice_status": self.maybe(
                "sent", "SAVED", "removed", "submitted", "failed"
            ),
            "mail_subjects": self.some(lambda: self.one(*subjects), 2),
        }

    def sighting(self, n: int) -> dict:
        created_at = self.moment()
        return {
            **self.titled(n),
            "id": n * 2_500 - 1_000_001,
            "protocol_hash": self.torrent(),
            "peer_ip_address": self.maybe("", "::1", f"192.0.2.{n % 200}"),
            "isp_name": self.maybe(
                "Korvane ", "x BRUMERA", "M&Q halvix", "pelnor", *NAMES
            ),
            "country_code": self.maybe(233, 1),
            "country_name": self.maybe(*COUNTRIES),
            "created_at": self.maybe(created_at),
            "first_notice_send_time": self.after(created_at),
        }

    def reading(self, _: int) -> dict:
        return {
            **self.child(),
            "created_at": self.maybe(self.moment()),
            "view_count": self.count(),
        }

    def delivery(self, n: int) -> dict:
        day = self.day()
        return {
            **self.titled(n),
            **{
                name: self.maybe(-3, 0, 1, 5, 100)
                for name in ("view_count", "cms_count", "cms_views")
            },
            "match_id": self.maybe(n % 60, n, None),
            "report_at": day,
            "hide_flag": self.maybe(2, 2, 0),
            "estimated_viewcount": self.maybe(
                Decimal("-1.5"), Decimal("0.00000001"), Decimal("1234.56789012")
            ),
            "loaded_at": datetime.fromisoformat(str(day))
            + timedelta(days=self.one(-1, 1, 11), seconds=self.one(-1, 0)),
        }

    def task(self, _: int) -> dict:
        created_at = self.moment()
        return {
            "data_center": self.one("east", "west"),
            "account_id": self.one(1, 2),
            "task_status": self.maybe("new", "QUERY", "query_success", "Query_Failed"),
            "clip_duration": self.count(),
            "query_count": self.maybe(1, 2),
            "created_at": self.maybe(created_at),
            "end_query_time": self.after(created_at),
            "fetch_time": self.after(created_at),
            "task_results": self.some(
                lambda: {
                    "content_type": self.maybe("tv", "Movie", "x"),
                    "created_at": self.after(created_at),
                }
            ),
        }

    def file(self, n: int) -> dict:
        line_generators = {
            "match_extract": self.extract_line,
            "estimate_documents": self.estimate_line,
            "rank_page": self.rank_line,
            "inventory": self.inventory_line,
            "cpu_payload": self.payload,
            "alert_page": lambda: self.one(
                "已响应未响应", "<b>未响应</b>", "Active down", "active down", "响应"
            ),
            "ticket_stats": lambda: self.one(
                *["7", " 12 ,note", "3\r"] * 20, "9" * 19, "-1", " ", "\r"
            ),
            "run_log": self.log_line,
            "corrections": lambda: "\t".join(
                self.one(*NAMES) for _ in range(self.one(1, 2, 2, 2, 3))
            ),
        }
        kind = list(line_generators)[n % len(line_generators)]
        n_lines = 1 if kind == "cpu_payload" else self.one(0, 3, 13, 15)
        header = [EXTRACT_HEADER] if kind == "match_extract" else []
        body = "\n".join(
            [*header, *(line_generators[kind]() for _ in range(n_lines))]
        ) + self.one("", "\n", "\n\n")
        return {
            "file_path": f"{self.one('a', 'B', 'é')}/{n}",
            "file_kind": kind,
            "file_day": self.day(),
            "body": body,
        }

    def time_text(self) -> str:
        invalid = (
            "NULL",
            "0000-00-00 00:00:00",
            "2015-02-29 00:00:00",
            "2016-1-1 00:00:00",
            "2016-01-01 24:00:00",
            "",
        )
        return self.one(*invalid, *[str(min(self.moment(), datetime(2016, 3, 1)))] * 50)

    def extract_line(self) -> str:
        def fuzz_int(value: int) -> str:
            return self.one(
                "NULL",
                "",
                "+1",
                " 1",
                "1.0",
                "٣",
                "9223372036854775808",
                "-007",
                *[str(value)] * 200,
            )

        key = self.random.randrange(60) * 50
        fields = [
            *map(fuzz_int, (key, self.owner(key), 1, 1, self.random.randrange(99), 1)),
            self.time_text(),
            self.time_text(),
        ]
        fields += [
            *map(fuzz_int, (2, 30, 0)),
            self.one(*NAMES, "NULL", '"q\\', "a\tb"),
            self.time_text(),
            self.time_text(),
        ]
        return "\t".join(fields[: self.one(5, *[14] * 15)]) + self.one("\r", *[""] * 20)

    def estimate_line(self) -> str:
        document = {
            "match_id": self.one(1, 1, 1, "2", 2**63, 1.5, None),
            "title_id": self.one(1, "1", -4),
            "site_id": self.one(1, 1, 1, "x", [1], True),
            "website_type": self.one("UGC", "cyberlocker", "cyberlocker", "", 5),
            "report_at": self.one(
                "2016-02-29", "2016-03-01", "2016-03-01", "2015-02-29", "2016-3-1"
            ),
            "estimated_viewcount": self.one(
                0.123456785, "2.000000004", 3, -1.5e-7, "n/a", "1,5", {"a": 1}
            ),
            "more": {"nested": [1]},
        }
        text = json.dumps(document)
        return self.one(
            *[text] * 9,
            text[:-1],
            text + " x",
            f"[{text}]",
            text.replace('"', "'"),
            "  ",
        )

    def rank_line(self) -> str:
        return self.one(
            *("<h1> WWW.a.Test </h1>", "<h1>a.test\n</h1>", "<h1></h1>", "<h1>open"),
            *(
                '<strong class="rank">1,2\n3</strong>',
                f'<strong class="rank">{"9" * 20}</strong>',
                '<strong class="rank">',
            ),
            *(
                '{title:"côte d\'OR-été 2x: 5%"}',
                '{title:":',
                '<span class="host"> Mu </span>',
                "filler",
            ),
        )

    def inventory_line(self) -> str:
        size = self.one("a.large", "a.10xlarge", "a.Large", "a", "a.nano.x", "")
        service = self.one(
            "SCANX", "x-SCAN-INDEX", "recover", "Crawler Harvest", "Harvest", ""
        )
        fields = [
            "r",
            "z",
            self.one("m1", "m2", "M1", ""),
            size,
            service,
            self.one("10.0.0.1", "10.0.0.2"),
            "",
            "d",
            "d",
        ]
        return "\t".join(fields[: self.one(8, 9, 9, 9)])

    def payload(self) -> str:
        def make_data_point():
            seconds = int((self.moment() - datetime(1970, 1, 1)).total_seconds())
            return {
                "timestamp": self.maybe(seconds),
                "value": self.maybe(-1, 12.5, 100, 100.5),
            }

        def make_series():
            host = self.maybe("ip-10-0-0-1", "ip-10-0-0-2", "other")
            return {
                "endpoint": host,
                "counter": self.maybe("cpu.busy", "cpu.busy", "cpu.idle"),
                "Values": self.some(make_data_point, 9),
            }

        text = json.dumps(self.some(make_series))
        return self.one(text, text, text, text[:-2], text + "]")

    def log_line(self) -> str:
        message = self.one("", "ok", "Error: x", "ERRORS: 0", "errors: 0")
        return "\t".join(
            [
                self.one("a", "A", ""),
                self.time_text(),
                self.one("0", "0", "02", "-1", "-0", "x"),
                message,
            ]
        )
