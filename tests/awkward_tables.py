"""Small synthetic input tables covering the edge cases that the schemas allow.

Includes nulls, duplicates, negative counts, timestamps off the quarter hour and on every boundary,
three calendar months, ties, strings that sort differently by code point and in UTF-16, and a
skewed customer key with a third of all rows.
"""

from __future__ import annotations

from datetime import timedelta
from random import Random
from typing import Any

from tests.support import Flow, at, epoch_seconds_at

Rows = list[tuple[Any, ...]]

MAX_ID = 2**63 - 1
CUSTOMER_IDS = [7] * 6 + [-1, 0, 2, 3, 4, 5, 6, 9, 10, 11, 7_000_000_000_001, MAX_ID]
REASONS = [""] * 4 + [
    "CFG",
    "SVC",
    "SVC_2",
    "SVC_3",
    "SVC_4",
    "APP",
    "ORG",
    "POL",
    "BOTH",
    "TWICE",
]
REASONS += ["OTHER", "BLANK", "svc ", " ", None, "a\tb\\n", "～", "\U0001f600", "\\N"]
MODULES = [
    "proxy",
    "proxy,TLSD",
    " tlsd , dns,dns,",
    "mtlsdiag,proxy,dns",
    "É,é",
    ",",
    "",
    None,
]
REGION_CODES = [
    "1",
    "1",
    "1",
    "2",
    "2",
    "7",
    "10",
    "07",
    "",
    "7\n",
    "～",
    "\U0001f600",
    None,
]

CUSTOMERS = [
    (7, 'Big "Co"'),
    (7, 'Big "Co"'),
    (7, "～"),
    (7, "\U0001f600"),
    (2, ""),
    (2, None),
    (2, "2"),
    (3, "tab\there\\n\r\nnew\r"),
    (4, "NA"),
    (5, "NA"),
    (6, " "),
    (9, "\\N"),
    (10, "100%s"),
    (99, "Idle"),
    (None, "Nobody"),
]

DROP_REASONS = [
    ("CFG", "customer configuration NOT complete"),
    ("SVC", "ETP Issues"),
    ("SVC_2", "etp issues (Prüfung)"),
    ("SVC_3", "ETP Issues"),
    ("SVC_4", "ETP Issues"),
    ("APP", "Client/Application Issues"),
    ("APP", "Origin Issues"),
    ("ORG", " upstream ORIGIN issues"),
    ("POL", "Valid Policy Drops 100%"),
    ("BOTH", "ETP Issues; Origin Issues"),
    ("TWICE", "Origin Issues"),
    ("TWICE", "Origin Issues"),
    ("TWICE", None),
    ("OTHER", "Origin  Issues"),
    ("BLANK", ""),
    ("", "Valid Policy Drops"),
    ("", "Not Classified"),
    (None, "Origin Issues"),
]

REGIONS = [
    (1, "One", "North"),
    (2, "Two", "South"),
    (2, "Two", "East"),
    (7, None, None),
    (10, "Ten", "unknown"),
    (11, "Unused", "North"),
    (None, "Nowhere", "North"),
]

METRIC_RULES = [
    (1, "a", "Any failure", None, None, None),
    (-2, "a", "Any category", "", None, None),
    (3, "a", "Any modules", None, None, ""),
    (4, "b", "Percent sign", "0%", None, None),
    (5, "b", "Underscore", "origin_issues", None, None),
    (6, "b", "Umlaut", "PRÜFUNG", None, "é"),
    (MAX_ID, "b", "Umlaut", "policy", "", "TLSD"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    rng = Random(seed)
    flows = _flows(rng)
    drafts = _generate_drafts(rng)
    return {
        "flow_agg": flows,
        "customers": CUSTOMERS,
        "drop_reasons": DROP_REASONS,
        "regions": REGIONS,
        "metric_rules": METRIC_RULES,
        "report_requests": _generate_report_requests(rng),
        "breakdown_requests": _generate_breakdown_requests(rng),
        "flow_exports": _generate_exports(rng, flows),
        "flow_records": _generate_records(rng),
        "comment_drafts": drafts,
        "post_attempts": _generate_attempts(rng, drafts),
    }


def _flows(rng: Random) -> list[Flow]:
    """Generate bursts of flows around several midnights, with some hours of global failures."""
    flows = []
    for day in (0, 1, 8, 14, 15, 23, 27, 31):
        for hour in range(day * 24 - 8, day * 24 + 8):
            failure_probability = rng.choice([0.02] * 5 + [0.3, 0.95])
            for _ in range(rng.choice([0, 20, 50, 70])):
                offset_seconds = rng.choice([0] * 12 + [1e-6, 0.5, 1, 899.999999])
                bucket_ts = at(
                    hours=hour, minutes=15 * rng.randrange(4), seconds=offset_seconds
                )
                flow = Flow(
                    bucket_ts,
                    rng.choice(CUSTOMER_IDS),
                    rng.choice([-40, 0, 1, 10, 10, 10, 50, 50, 100, 100]),
                    rng.random() < failure_probability
                    or rng.choice([False] * 9 + [None]),
                    rng.choice(REASONS),
                    rng.choice(MODULES),
                    rng.choice(REGION_CODES),
                    bucket_ts
                    + timedelta(hours=rng.choice([0.25] * 6 + [-30, 1, 2, 70])),
                )
                flows += [flow] * rng.choice([1] * 15 + [2, 3])
    return flows + [
        Flow(at(days=3), 20, 5, True),
        Flow(at(days=3), 20, -5),
        Flow(at(days=3), 21, 3, True, "ORG"),
        Flow(at(days=3), 21, -90_000),
        Flow(at(days=-20_000, seconds=-0.5), 22, 1, True, "OLD", region_code="lab"),
    ]


def _generate_windows(rng: Random, count: int) -> list[tuple[int, int]]:
    def generate_boundary() -> int:
        day = rng.choice([0, 1, 8, 15, 27])
        quarter_hour = rng.randrange(-20, 20)
        return epoch_seconds_at(
            days=day,
            minutes=15 * quarter_hour,
            seconds=rng.choice([0, 0, 0, 1, -1, 450]),
        )

    windows = [
        tuple(sorted((generate_boundary(), generate_boundary()))) for _ in range(count)
    ]
    midnight = epoch_seconds_at(days=1)
    return [
        *windows,
        windows[0],
        (midnight, midnight),
        (midnight + 1, midnight),
        (0, 9_999_999_999),
    ]


def _generate_report_requests(rng: Random) -> Rows:
    time_zones = [None, "UTC", "America/Denver", "Australia/Adelaide", "Asia/Kathmandu"]
    requests = [
        (str(start), str(end), "T-1", rng.choice(time_zones))
        for start, end in _generate_windows(rng, 12)
    ]
    requests += [
        ("1710061199", "1710061200", " ", "America/Denver"),
        ("0005", "6", "T-2", "EST"),
    ]
    for invalid_ts in (
        None,
        "",
        "1e9",
        "-5",
        " 5",
        "5\n",
        "٥",
        "17041536000",
        "5 OR 1=1",
    ):
        requests += [
            (invalid_ts, "1704153600", "T-3", "UTC"),
            ("1704153600", invalid_ts, "T-3", "local"),
        ]
    for time_zone in (
        "",
        "utc",
        "+01:00",
        "IST",
        "Z",
        "UTC ",
        "SystemV/EST5",
        "localtime",
    ):
        requests.append(("0", "1", "T-4", time_zone))
    requests += [("0", "1", "", None), ("x", "1", None, None)]
    return [(index - 3, *request) for index, request in enumerate(requests)]


def _generate_breakdown_requests(rng: Random) -> Rows:
    id_lists = [
        None,
        "-1",
        " -1",
        "-1,7",
        "0",
        "7",
        "007, 7 ,2",
        "123456",
        f"3,{MAX_ID}",
        "-0",
    ]
    malformed_lists = [
        "",
        " ",
        "7,",
        "7;2",
        "+7",
        "7\n",
        "\t7",
        "1.0",
        "7 2",
        str(MAX_ID + 1),
    ]
    windows = [*_generate_windows(rng, 8), (-MAX_ID - 1, MAX_ID), (None, 5), (5, None)]
    requests = [(*window, ids) for window in windows for ids in id_lists]
    requests += [(0, 2_000_000_000, ids) for ids in malformed_lists]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _generate_exports(rng: Random, flows: list[Flow]) -> Rows:
    string_values = [
        "",
        "\\N",
        "\\\\N",
        "NA",
        "007",
        '"q',
        "a\\tb\\n",
        "\\\\t\\\\\\n",
        "\\r\\x\\",
        "\\t/\\tn",
    ]
    # Deliberately malformed values, keyed by field index.
    malformed_values = {
        0: [
            "2024-02-30 00:00:00",
            "2024-1-1 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01",
            "\\N",
        ],
        1: ["+7", " 7", "7.0", "", "\\N", str(MAX_ID + 1)],
        2: ["1e3", "٥", "-", "5\n", "\\N"],
        3: ["TRUE", "1", "", "t"],
    }
    lines = ["", "\r", "notice: export done"]
    for flow in rng.choices(flows[:400] + [Flow(at(days=40), 77)] * 20, k=300):
        error_flag = rng.choice(["true", "false", "\\N"])
        fields = [
            f"{flow.bucket_ts:%Y-%m-%d %H:%M:%S}",
            str(flow.customer_id),
            str(flow.flows),
            error_flag,
        ]
        fields += rng.choices(string_values, k=rng.choice([3] * 20 + [2, 4]))
        if rng.random() < 0.25:
            field_index = rng.randrange(4)
            fields[field_index] = rng.choice(malformed_values[field_index])
        line = "\t".join(fields) + rng.choice(["", "", "\r", "\r\r"])
        lines += [line] * rng.choice([1, 1, 2])
    file_names = ["a.tsv", "b.tsv", "B.tsv", "～.tsv", "\U0001f600.tsv"]
    exports = [
        (line_id, rng.choice(file_names), line) for line_id, line in enumerate(lines)
    ]
    return [*exports, (-1, "only bad.tsv", "no fields")]


def _generate_records(rng: Random) -> Rows:
    records = []
    for _ in range(900):
        minutes = 5 * rng.randrange(-30, 30)
        jitter_ms = rng.choice([0, 0, 0, 1, -1, 100_000])
        record = (
            rng.randrange(60),
            rng.choice(
                [at(days=rng.randrange(1, 3), minutes=minutes, milliseconds=jitter_ms)]
                * 30
                + [None]
            ),
            rng.choice([7] * 20 + [2] * 5 + [None]),
            rng.choice([True] * 5 + [False, None]),
            rng.choice(["", None, None, "SVC"]),
            rng.choice(["proxy", None]),
            rng.choice(["1", None]),
        )
        records += [
            (*record, at(days=rng.randrange(9))) for _ in range(rng.choice([1, 1, 3]))
        ]
    return records


def _generate_drafts(rng: Random) -> Rows:
    contents = [
        None,
        "",
        "\n\n",
        "\nnote \n\n",
        "a\r\n\r\n",
        '"q" \\ \x00\x1f  \U0001f600\n',
    ]
    return [
        (
            draft_id,
            rng.choice(["T-1", "T-1", "T-2", " ", "", None]),
            at(days=rng.randrange(1, 4), minutes=30 * rng.randrange(-3, 3)),
            rng.choice(contents),
        )
        for draft_id in range(80)
    ]


def _generate_attempts(rng: Random, drafts: Rows) -> Rows:
    attempts = [(-1, 999, at(days=1), 201)]
    for attempt_id in range(150):
        draft_id, _, saved_ts, _ = rng.choice(drafts)
        delay = timedelta(
            seconds=rng.choice([-1e-6, 0, 60, 3_600, 3_600.000001, 90_000])
        )
        attempt = (
            attempt_id,
            draft_id,
            saved_ts + delay,
            rng.choice([201, 399, 400, 500, None]),
        )
        attempts += [attempt] * rng.choice([1, 1, 2])
    return attempts
