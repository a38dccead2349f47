"""Plain Python reference implementations of the HTML parsing jobs, computed page by page.

Each public property of `ReferencePages` and `ReferenceBuilds` returns the expected rows of the
job with the same name.
"""

import re
from collections import Counter, defaultdict
from decimal import Decimal
from functools import cached_property
from itertools import groupby, pairwise

from tests.support.compare import run_sql, run_reference_query
from tests.support.site import list_url
from tests.support.tree import Node, parse
from wakeline.functions.urls import DEFAULT_SITE
from wakeline.schemas import BET_TYPES, ENTRY_COLUMNS, LANES

FULL_WIDTH_LANES = dict(zip("１２３４５６", LANES))
FINISH_RANKS = FULL_WIDTH_LANES | dict(zip(LANES, LANES))
WEATHER_CSS_CLASSES = {
    "temp": "is-direction",
    "weather": "is-weather",
    "wind_speed": "is-wind",
    "water_temp": "is-waterTemperature",
    "wave_height": "is-wave",
}


def find(pattern: str, text: str, group: int = 0) -> str:
    match = re.search(pattern, text)
    return match[group] if match else ""


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def group_rows(rows, *key_columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in key_columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def get_latest_per_lane(rows) -> list[dict]:
    return [group[-1] for group in group_rows(rows, "race_id", "waku").values()]


def is_result_table(node: Node) -> bool:
    return "is-w495" in node.classes


def class_contains(substring: str):
    return lambda node: substring in " ".join(node.classes)


def extract_table_cells(tree: Node, table_index: int) -> list[list[str]]:
    rows = tree.nth(table_index, "table", is_result_table).all("tr")
    return [[cell.glued for cell in row.all("td")] for row in rows]


def extract_finish_results(tree: Node) -> dict[str, tuple[str, str]]:
    rows = (cells for cells in extract_table_cells(tree, 0) if len(cells) >= 4)
    return {
        c[1]: (FINISH_RANKS[c[0]], c[3])
        for c in rows
        if c[0] in FINISH_RANKS and c[1] in LANES
    }


class ReferencePages:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.routes = {
            row["url"]: row for row in run_reference_query(data_dir, "page_routes")
        }
        self.current = {
            row["url"]: row | self.routes[row["url"]] | {"tree": parse(row["html"])}
            for row in run_reference_query(data_dir, "current_pages")
        }
        attempts_sql = "SELECT DISTINCT * FROM race_pages ORDER BY fetched_at, page_id"
        self.attempts = group_rows(run_sql(data_dir, attempts_sql), "url")

    def _of_kind(self, *kinds: str) -> list[dict]:
        return [page for page in self.current.values() if page["kind"] in kinds]

    @staticmethod
    def _hrefs(page: dict) -> list[str]:
        links = page["tree"].all("a", lambda node: "href" in node.attributes)
        return [link.attributes["href"] for link in links]

    @property
    def decode_responses(self):
        for row in run_sql(self.data_dir, "SELECT DISTINCT * FROM raw_responses"):
            body, candidates = row["body"], []
            for encoding in (
                ("utf-8", "euc-jp", "shift_jis") if body is not None else ()
            ):
                if body.decode(encoding, "ignore") == body.decode(encoding, "replace"):
                    candidates.append(
                        (encoding, body.decode(encoding).removeprefix("\ufeff"))
                    )
            encoding, html = candidates[0] if candidates else (None, None)
            yield select_columns(row, "response_id", "url") | {
                "encoding": encoding,
                "html": html,
            }

    @property
    def page_links(self):
        for page in self.current.values():
            for link_no, href in enumerate(self._hrefs(page), 1):
                yield select_columns(page, "page_id", "url") | {
                    "link_no": link_no,
                    "href": href,
                }

    @property
    def page_table_cells(self):
        for page in self._of_kind("racelist", "raceresult"):
            tables = enumerate(page["tree"].all("table", is_result_table))
            table_no_by_row = {
                row: table_no for table_no, table in tables for row in table.all("tr")
            }
            for row_no, row in enumerate(page["tree"].all("tr"), 1):
                for cell_no, cell in enumerate(row.all("td"), 1):
                    position = {
                        "row_no": row_no,
                        "cell_no": cell_no,
                        "table_no": table_no_by_row.get(row),
                    }
                    text = {"glued": cell.glued, "spaced": cell.spaced}
                    yield select_columns(page, "page_id") | position | text

    @cached_property
    def _entrant_cells(self) -> list[dict]:
        return get_latest_per_lane(
            {
                "race_id": page["race_id"],
                "waku": FULL_WIDTH_LANES[cells[0].glued],
                "cells": cells,
            }
            for page in self._of_kind("racelist")
            for cells in (row.all("td") for row in page["tree"].all("tr"))
            if len(cells) >= 8
            and cells[0].glued in FULL_WIDTH_LANES
            and cells[2].all("div")
        )

    @property
    def race_card(self):
        for row in self._entrant_cells:
            licence, name, origin = (row["cells"][2].nth(i, "div") for i in range(3))
            yield select_columns(row, "race_id", "waku") | {
                "reg_no": find(r"\d{4}", licence.spaced),
                "player_name": name.glued,
                "branch": find(r"(\S+)/\S+\s+(\d+)歳", origin.spaced, 1),
                "age": find(r"(\S+)/\S+\s+(\d+)歳", origin.spaced, 2),
                "grade": find(r"[A-Ba-b]\d", licence.spaced).upper(),
                "motor_no": find(r"^\d+", row["cells"][6].spaced),
                "boat_no": find(r"^\d+", row["cells"][7].spaced),
            }

    @property
    def card_form_figures(self):
        def parse_count(prefix: str, text: str) -> int | None:
            is_valid = re.fullmatch(f"{prefix}[0-9]+", text) and int(text[1:]) < 2**31
            return int(text[1:]) if is_valid else None

        def parse_rate(text: str) -> Decimal | None:
            is_valid = (
                re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", text) and Decimal(text) < 1000
            )
            return round(Decimal(text), 2) if is_valid else None

        for row in self._entrant_cells:
            starts, national, local, motor, boat = (
                c.pieces + [""] * 3 for c in row["cells"][3:8]
            )
            yield select_columns(row, "race_id", "waku") | {
                "f_count": parse_count("F", starts[0]),
                "l_count": parse_count("L", starts[1]),
                "mean_st": parse_rate(starts[2]),
                "national_rate": parse_rate(national[0]),
                "national_top2": parse_rate(national[1]),
                "local_rate": parse_rate(local[0]),
                "local_top2": parse_rate(local[1]),
                "motor_top2": parse_rate(motor[1]),
                "motor_top3": parse_rate(motor[2]),
                "boat_top2": parse_rate(boat[1]),
                "boat_top3": parse_rate(boat[2]),
            }

    @property
    def race_finish(self):
        for page in self._of_kind("raceresult"):
            for waku, (rank, time) in extract_finish_results(page["tree"]).items():
                yield {
                    "race_id": page["race_id"],
                    "waku": waku,
                    "rank": rank,
                    "result_time": time,
                }

    @property
    def race_start(self):
        def parse_start(race_id: str, div: Node) -> dict:
            timing = div.nth(
                0, "span", lambda n: "table1_boatImage1TimeInner" in n.classes
            ).glued
            return {
                "race_id": race_id,
                "waku": find(
                    r"img_boat2_(\d)", div.nth(0, "img").attributes.get("src", ""), 1
                ),
                "course": div.nth(
                    0, "span", class_contains("table1_boatImage1Number")
                ).glued,
                "st": find(r"\.\d+", timing),
                "st_flag": find("^[FL]", timing),
            }

        rows = (
            parse_start(
                page["race_id"], row.nth(0, "div", class_contains("table1_boatImage1"))
            )
            for page in self._of_kind("raceresult")
            for row in page["tree"].nth(1, "table", is_result_table).all("tr")
        )
        return get_latest_per_lane(
            row for row in rows if row["course"] and row["waku"] in LANES
        )

    @property
    def race_payouts_long(self):
        for page in self._of_kind("raceresult"):
            rows = [
                ([""] + c)[-4:]
                for c in extract_table_cells(page["tree"], 2)
                if len(c) in (3, 4)
            ]
            bet_type_counts = Counter()
            for position, (_, combo, amount, _) in enumerate(rows):
                labels = [row[0] for row in rows[: position + 1] if row[0]]
                amount = "".join(ch for ch in amount if ch not in "¥￥,").strip()
                if labels and combo and amount:
                    bet_type_counts[labels[-1]] += 1
                    bet = {"bet_type": labels[-1], "seq": bet_type_counts[labels[-1]]}
                    yield select_columns(page, "race_id") | bet | {
                        "combo": combo,
                        "amount": amount,
                    }

    @property
    def race_payouts_wide(self):
        payouts_by_bet = group_rows(self.race_payouts_long, "race_id", "bet_type")
        for page in self._of_kind("raceresult"):
            row = select_columns(page, "race_id")
            for label, combo_col, amount_col in BET_TYPES.values():
                payouts = payouts_by_bet[page["race_id"], label][
                    : None if amount_col.endswith("s") else 1
                ]
                row[combo_col] = "|".join(payout["combo"] for payout in payouts)
                row[amount_col] = "|".join(payout["amount"] for payout in payouts)
            yield row

    @property
    def race_conditions(self):
        for page in self._of_kind("raceresult"):
            divs = page["tree"].all("div")
            first_text = {tuple(div.classes): div.glued for div in reversed(divs)}
            texts = {
                n: first_text.get(("weather1_bodyUnit", c), "")
                for n, c in WEATHER_CSS_CLASSES.items()
            }
            row = {name: find(r"[\d.]+", text) for name, text in texts.items()}
            blocks = [div for div in divs if "table1" in div.classes and div.all("td")]
            winning_moves = [
                b.nth(0, "td").glued
                for b in blocks
                if "決まり手" in b.nth(0, "th").glued
            ]
            temp_prefix = (
                texts["temp"].partition(row["temp"])[0]
                if row["temp"].strip(".")
                else ""
            )
            yield row | {
                "race_id": page["race_id"],
                "weather": texts["weather"],
                "kimari_te": winning_moves[-1] if winning_moves else "",
                "below_zero": temp_prefix.endswith("-"),
            }

    @cached_property
    def race_entries(self) -> list[dict]:
        venues = {
            row["jcd"]: row["venue"] for row in run_sql(self.data_dir, "FROM venues")
        }
        by_lane = group_rows(
            [*self.race_card, *self.race_finish, *self.race_start], "race_id", "waku"
        )
        by_race = group_rows(
            [*self.race_payouts_wide, *self.race_conditions], "race_id"
        )
        rows = []
        for race_id, (page, *_) in group_rows(
            self._of_kind("racelist", "raceresult"), "race_id"
        ).items():
            for waku in LANES:
                row = dict.fromkeys(ENTRY_COLUMNS, "") | select_columns(
                    page, "race_id", "jcd"
                )
                row["date"] = re.sub("(....)(..)(..)", r"\1-\2-\3", page["hd"])
                row["venue"] = venues.get(page["jcd"], page["jcd"])
                row |= {"waku": waku, "race_no": page["rno"]}
                for fields in [*by_lane[race_id, waku], *by_race[race_id]]:
                    row |= fields
                rows.append(select_columns(row, *ENTRY_COLUMNS))
        return rows

    @property
    def page_layout_audit(self):
        cards, finishes, starts, payouts, conditions = (
            group_rows(getattr(self, f"race_{name}"), "race_id")
            for name in ("card", "finish", "start", "payouts_long", "conditions")
        )
        for page in self._of_kind("racelist", "raceresult"):
            race_id = page["race_id"]
            n_tables = len(page["tree"].all("table", is_result_table))
            issues = {"cut_off": "</html>" not in page["html"].lower()}
            if page["kind"] == "racelist":
                issues |= {
                    "no_entrants": not cards[race_id],
                    "few_entrants": 0 < len(cards[race_id]) < 6,
                }
            elif not n_tables:
                issues["no_tables"] = True
            else:
                issues |= {
                    "few_tables": n_tables < 3,
                    "no_finish": not finishes[race_id],
                    "no_start": not starts[race_id],
                    "no_payouts": not payouts[race_id],
                    "weather_gap": ""
                    in select_columns(
                        conditions[race_id][0], *WEATHER_CSS_CLASSES
                    ).values(),
                }
            for issue in filter(issues.get, issues):
                yield select_columns(page, "page_id", "race_id") | {"issue": issue}

    @property
    def result_revisions(self):
        for page in self._of_kind("raceresult"):
            attempts = self.attempts[page["url"]]
            versions = [
                a for a in attempts if a["http_status"] == 200 and a["html"] is not None
            ]
            for older, newer in pairwise(versions):
                before, after = extract_finish_results(
                    parse(older["html"])
                ), extract_finish_results(parse(newer["html"]))
                for waku in (
                    lane for lane in LANES if before.get(lane) != after.get(lane)
                ):
                    values = before.get(waku, ("", "")) + after.get(waku, ("", ""))
                    change = dict(
                        zip(("old_rank", "old_time", "new_rank", "new_time"), values)
                    )
                    entry_key = {"race_id": page["race_id"], "waku": waku}
                    yield select_columns(
                        newer, "page_id", "fetched_at"
                    ) | entry_key | change

    @cached_property
    def month_meetings(self) -> list[dict]:
        meetings_by_month = defaultdict(dict)
        meeting_pattern = r"jcd=([0-9]{2}).*?hd=([0-9]{8})"
        for page in sorted(self._of_kind("index"), key=lambda page: page["hd"]):
            meeting_numbers = meetings_by_month[page["hd"][:6]]
            for href in self._hrefs(page):
                preferred = re.findall(rf"resultlist\?.*?{meeting_pattern}", href)
                for meeting in (preferred + re.findall(meeting_pattern, href))[:1]:
                    meeting_numbers.setdefault(meeting, len(meeting_numbers) + 1)
        return [
            {"scan_month": f"{month[:4]}-{month[4:]}", "jcd": jcd, "hd": hd}
            | {"meeting_no": meeting_no, "in_month": hd.startswith(month)}
            for month, meeting_numbers in meetings_by_month.items()
            for (jcd, hd), meeting_no in meeting_numbers.items()
        ]

    @property
    def meeting_races(self):
        has_own_link = defaultdict(bool)
        for page in self._of_kind("resultlist"):
            meeting = page["jcd"], page["hd"]
            for href in self._hrefs(page):
                for rno, *linked_meeting in re.findall(
                    "rno=([0-9]+)&jcd=([0-9]+)&hd=([0-9]+)", href
                )[:1]:
                    has_own_link[*meeting, int(rno)] |= tuple(linked_meeting) == meeting
        for (jcd, hd, rno), own_link in sorted(has_own_link.items()):
            if rno < 10**9:
                yield {"jcd": jcd, "hd": hd, "rno": rno, "own_link": own_link}

    @cached_property
    def race_worklist(self) -> list[dict]:
        races = group_rows(self.meeting_races, "jcd", "hd")
        counts = Counter()
        rows = []
        for meeting in (m for m in self.month_meetings if m["in_month"]):
            month, jcd, hd = meeting["scan_month"], meeting["jcd"], meeting["hd"]
            for rno in (race["rno"] for race in races[jcd, hd]):
                counts[month] += 1
                url = f"{DEFAULT_SITE}/owpc/pc/race/%s?rno={rno}&jcd={jcd}&hd={hd}"
                rows.append(
                    {
                        "race_id": f"{hd}{jcd}{rno:02}",
                        "file_month": month,
                        "jcd": jcd,
                        "hd": hd,
                    }
                    | {
                        "rno": rno,
                        "work_no": counts[month],
                        "batch_no": (counts[month] + 49) // 50,
                    }
                    | {"card_url": url % "racelist", "result_url": url % "raceresult"}
                )
        return rows

    def _fetch_again(self, url: str, reason_if_fetched: str) -> dict:
        attempts = self.attempts[url]
        if not attempts:
            reason = "never_fetched"
        elif url not in self.current:
            reason = "not_found" if attempts[-1]["http_status"] == 404 else "failed"
        else:
            reason = reason_if_fetched
        last_fetched_at = attempts[-1]["fetched_at"] if attempts else None
        return {
            "url": url,
            "reason": reason,
            "attempts": len(attempts),
            "last_fetched_at": last_fetched_at,
        }

    @property
    def refetch_worklist(self):
        for race in self.race_worklist:
            for kind, url in (
                ("racelist", race["card_url"]),
                ("raceresult", race["result_url"]),
            ):
                page = self.current.get(url)
                if page and (
                    kind == "racelist" or page["tree"].all("table", is_result_table)
                ):
                    continue
                yield select_columns(race, "race_id") | {
                    "kind": kind
                } | self._fetch_again(url, "no_result")

    @property
    def unlisted_meetings(self):
        races_by_meeting = group_rows(self.race_worklist, "jcd", "hd")
        for meeting in (m for m in self.month_meetings if m["in_month"]):
            month = meeting["scan_month"]
            jcd = meeting["jcd"]
            hd = meeting["hd"]
            if not races_by_meeting[jcd, hd]:
                fetch_status = self._fetch_again(list_url(jcd, hd), "no_races")
                yield {"file_month": month, "jcd": jcd, "hd": hd} | fetch_status

    @property
    def link_depth(self):
        depths = {page["url"]: 0 for page in self._of_kind("index")}
        queue = list(depths)
        for url in queue:
            for href in self._hrefs(self.current[url]):
                target = DEFAULT_SITE + href if href.startswith("/") else href
                if target in self.current and target not in depths:
                    depths[target] = depths[url] + 1
                    queue.append(target)
        for url, page in self.current.items():
            yield {"url": url, "kind": page["kind"], "depth": depths.get(url)}


def count_races_and_rows(rows: list[dict]) -> dict:
    return {"race_count": len({row["race_id"] for row in rows}), "row_count": len(rows)}


class ReferenceBuilds:
    def __init__(self, pages: ReferencePages):
        self.pages, self.data_dir = pages, pages.data_dir
        self.entries = group_rows(pages.race_entries, "race_id")
        self.worklists = group_rows(pages.race_worklist, "file_month")
        self.ledgers = group_rows(
            run_reference_query(self.data_dir, "checkpoint_ledger"), "file_month"
        )
        days = [
            page["hd"] for page in pages.current.values() if page["kind"] == "index"
        ]
        self.indexed = sorted({f"{day[:4]}-{day[4:6]}" for day in days})
        self.with_meetings = {
            m["scan_month"] for m in pages.month_meetings if m["in_month"]
        }
        restored_rows = run_reference_query(self.data_dir, "partial_csv_restore")
        restored_rows.sort(key=lambda row: (row["file_id"], row["line_no"]))
        self.partial = group_rows(restored_rows, "file_month")
        self.coverage = {
            r["file_month"]: r
            for r in run_reference_query(self.data_dir, "month_coverage")
        }

    def race_list(self, month: str, resume: bool) -> list[str]:
        cached = sorted(
            (r["list_pos"], r["race_id"]) for r in self.ledgers[month] if r["listed"]
        )
        scanned = [race["race_id"] for race in self.worklists[month]]
        return [race_id for _, race_id in cached] if resume and cached else scanned

    def _done(self, month: str) -> set[str]:
        return {race["race_id"] for race in self.ledgers[month] if race["done"]}

    def _rows(self, month: str, resume: bool) -> list[dict]:
        done_ids = self._done(month) if resume else set()
        rows = get_latest_per_lane(
            row for row in self.partial[month] if row["race_id"] in done_ids
        )
        for race_id in set(self.race_list(month, resume)) - done_ids:
            rows += self.entries[race_id]
        return [
            {"file_month": month} | select_columns(row, *ENTRY_COLUMNS) for row in rows
        ]

    @property
    def month_build(self):
        return [
            row for month in self.indexed for row in self._rows(month, resume=False)
        ]

    @property
    def month_resume(self):
        for month in self.indexed:
            done_ids = self._done(month)
            for row in self._rows(month, resume=True):
                yield row | {
                    "origin": "restored" if row["race_id"] in done_ids else "built"
                }

    @property
    def month_half_run(self):
        for month in self.indexed:
            race_ids, done_ids = self.race_list(month, resume=True), self._done(month)
            pending_ids = [race_id for race_id in race_ids if race_id not in done_ids]
            done_before = len(race_ids) - len(pending_ids)
            selected_ids = pending_ids[
                : max(max(len(race_ids) // 2, 1) - done_before, 0) or None
            ]
            if race_ids:
                yield {
                    "file_month": month,
                    "total": len(race_ids),
                    "done_before": done_before,
                    "taken": len(selected_ids),
                    "first_race_id": selected_ids[0] if selected_ids else None,
                    "last_race_id": selected_ids[-1] if selected_ids else None,
                    "rows_built": sum(
                        len(self.entries[race_id]) for race_id in selected_ids
                    ),
                    "complete": selected_ids == pending_ids,
                }

    @property
    def time_budget_run(self):
        for month in self.indexed:
            total = len(self.race_list(month, True))
            row_count = len(self._rows(month, True))
            yield {
                "file_month": month,
                "total": total,
                "done": total,
                "row_count": row_count,
            } | {
                "complete": total > 0 or month in self.with_meetings,
                "remaining": 0,
                "budget_minutes": 310.0,
            }

    @property
    def build_restart(self):
        fetched_urls = {
            url for url, page in self.pages.current.items() if page["race_id"]
        }
        for race in self.pages.race_worklist:
            has_card, has_result = (
                race[column] in fetched_urls for column in ("card_url", "result_url")
            )
            yield select_columns(race, "race_id", "file_month", "batch_no") | {
                "run_no": min(race["batch_no"], 2),
                "pages": [["none", "result_only"], ["card_only", "both"]][has_card][
                    has_result
                ],
                "n_rows": 6 * (has_card or has_result),
            }

    @property
    def year_build(self):
        for year, indexed_months in groupby(self.indexed, lambda month: month[:4]):
            month_numbers = [int(month[5:]) for month in indexed_months]
            status, rows = "complete", []
            for month in (
                f"{year}-{number:02}"
                for number in range(month_numbers[0], month_numbers[-1] + 1)
            ):
                if status != "complete":
                    status = "skipped"
                elif month not in self.with_meetings:
                    status = "incomplete"
                counts = count_races_and_rows(
                    self._rows(month, False) if status == "complete" else []
                )
                rows.append({"file_month": month, "status": status} | counts)
            total = sum(row["row_count"] for row in rows)
            year_rows = (
                total if status == "complete" and len(rows) > 1 and total else None
            )
            yield from (row | {"year_rows": year_rows} for row in rows)

    @property
    def backfill_all_months(self):
        months = sorted(
            m for m, row in self.coverage.items() if row["status"] != "complete"
        )
        remaining, total_races = len(months), 0
        for run_no, month in enumerate(months, 1):
            resumed = self.coverage[month]["status"] == "partial"
            counts = count_races_and_rows(self._rows(month, resumed))
            remaining -= counts["row_count"] > 0
            total_races += counts["race_count"]
            run = {"file_month": month, "run_no": run_no, "resumed": resumed}
            yield run | counts | {
                "remaining_months": remaining,
                "races_so_far": total_races,
            }

    @property
    def scheduled_run(self):
        runs = list(self.backfill_all_months)
        for run in runs[:1]:
            month, resumed = run["file_month"], run["resumed"]
            is_complete = self.race_list(month, resumed) or month in self.with_meetings
            common_fields = {
                "target_month": f"{month[:4]}年{int(month[5:])}月",
                "resumed": resumed,
            }
            start = {
                "step": "start",
                "status": "running",
                "remaining_months": len(runs),
            }
            end = {"step": "end", "status": "done" if is_complete else "running"}
            yield common_fields | start | count_races_and_rows([])
            yield common_fields | end | select_columns(
                run, "race_count", "row_count", "remaining_months"
            )

    @property
    def schedule_notices(self):
        runs = list(self.backfill_all_months)
        n_months = len(self.coverage)
        summary_columns = ("total_months", "estimated_races", "stored_races")
        notices, remaining = [], len(runs)
        for run in runs:
            year, month = map(int, run["file_month"].split("-"))
            notices.append(("start", f"{year}年{month}月", remaining, None, None, None))
            remaining = run["remaining_months"]
        archived = [
            r
            for r in run_reference_query(self.data_dir, "month_summary")
            if r["file_month"] in self.coverage
        ]
        total_races = sum(month["race_count"] for month in runs + archived)
        if not remaining:
            notices += [
                ("all_done", None, 0, n_months, n_months * n, total_races)
                for n in (1500, 288)
            ]
        for notice_no, notice in enumerate(notices, 1):
            yield dict(
                zip(
                    ("kind", "target_month", "remaining_months", *summary_columns),
                    notice,
                ),
                notice_no=notice_no,
            )

    @property
    def forced_month_run(self):
        by_month = group_rows(
            run_reference_query(self.data_dir, "archive_repair"), "file_month"
        )
        has_checkpoint = self.coverage["2026-05"]["remaining"] is not None
        for _ in range(2):
            by_month["2026-05"] = self._rows(
                "2026-05", has_checkpoint and not by_month["2026-05"]
            )
        for month in filter(by_month.get, by_month):
            yield {
                "file_month": month,
                "forced": month == "2026-05",
            } | count_races_and_rows(by_month[month])

    @property
    def archive_upsert(self):
        existing = group_rows(
            run_reference_query(self.data_dir, "archive_repair"), "race_id"
        )
        for row in self.pages.race_entries:
            yield row | {
                "action": "replaced" if row["race_id"] in existing else "inserted"
            }
        for race_id, rows in existing.items():
            if not self.entries[race_id]:
                yield from (
                    select_columns(row, *ENTRY_COLUMNS) | {"action": "kept"}
                    for row in rows
                )
