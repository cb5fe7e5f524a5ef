"""Small synthetic tables of edge-case values. The data is intentionally malformed for testing."""

import json
import random
from datetime import datetime, timedelta

from tests.support import make_task

INT64_MAX = 2**63 - 1
INT64_MIN = -(2**63)

_USER_IDS = [None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 15, -4, 5_000_000_000, INT64_MAX]
_IDS = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 112, -7, INT64_MAX, INT64_MIN]
_KEYWORDS = [
    "",
    " ",
    "tea",
    "Tea",
    " tea\t pot ",
    "tea,pot",
    "a|b=c",
    "café",
    "café",
    "～",
    "\U0001f375",
]
_KEYWORDS += ["it's", 'say "hi"', "back\\slash", "line\nbreak", "null", "long" * 10_000]
_TEXTS = [None, "", "Aby", "aby", "Aby ", "Bo", "unknown", "x|y=z"]
_INVALID_TIMES = [
    None,
    "",
    "0000-00-00 00:00:00",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00",
]
_INVALID_TIMES += [
    "2024-03-01T10:00:00",
    " 2024-03-01 10:00:00",
    "2024-03-01 10:00:00\n",
    "2024-03-01 10:00:60",
]
_EXTREME_TIMES = ["1969-12-31 23:59:59", "1582-10-10 1:00:00", "2999-01-01 00:00:00"]
_MALFORMED_DATES = [
    None,
    "",
    "soon",
    "2024/03/01",
    "2024-03-01 ",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
]
_EDGE_CASE_ID_ENTRIES = [
    "",
    " 3 ",
    "+4",
    "007",
    "x",
    "1.0",
    "\t5",
    "2 2",
    "٣",
    "9223372036854775808",
    "6\n",
]
_START_TIMES = [
    datetime(2024, *parts)
    for parts in [(2, 28, 23, 50), (3, 1, 9), (3, 5, 7), (3, 10, 1, 55)]
]
_GAP_SECONDS = [0, 0, 1, 2, 5, 30, 59, 60, 300, 1799, 1800, 1801, 7200]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    actions = _generate_actions(rng)
    users = [
        {"user_id": user_id, **_generate_profile(rng)}
        for user_id in _USER_IDS
        if user_id not in (None, 8)
    ]
    return {
        "user_visit_action": _add_duplicates(rng, actions),
        "user_info": _add_duplicates(
            rng,
            users
            + [
                {"user_id": 100 + offset, **_generate_profile(rng)}
                for offset in range(86)
            ],
        ),
        "analysis_task": _generate_tasks(),
        "user_info_change": _add_duplicates(rng, _generate_changes(rng)),
        "action_upload": _add_duplicates(rng, _generate_uploads(rng, actions)),
        "session_archive": [
            {"record_id": record_id, "aggr_info": text}
            for record_id, text in enumerate(_generate_records(rng))
        ],
    }


def _add_duplicates(rng, rows):
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))


def _choose_with_probability(rng, probability, choices, default=None):
    return rng.choice(choices) if rng.random() < probability else default


def _generate_id_list(rng, probability):
    entries = [
        _choose_with_probability(rng, 0.2, _EDGE_CASE_ID_ENTRIES, str(rng.choice(_IDS)))
        for _ in range(rng.randrange(6))
    ]
    return _choose_with_probability(rng, probability, [",".join(entries)])


def _generate_actions(rng):
    session_sizes = {"robot": 300, None: 20, "": 5, "\U0001f375": 6, "～": 6}
    session_sizes |= {
        f"s{i}": rng.choice([1, 1, 2, 3, 5, 8, 13, 35]) for i in range(70)
    }
    actions = []
    for session_id, size in session_sizes.items():
        user_id = rng.choice(_USER_IDS)
        event_time = rng.choice(_START_TIMES) + timedelta(
            seconds=rng.choice(_GAP_SECONDS)
        )
        for _ in range(size):
            event_time += timedelta(
                seconds=rng.choice(_GAP_SECONDS[: rng.choice([4, len(_GAP_SECONDS)])])
            )
            time_str = _choose_with_probability(
                rng,
                0.3,
                [f"{event_time:%Y-%m-%d} {event_time.hour}:{event_time:%M:%S}"],
                str(event_time),
            )
            actions.append(
                {
                    "date": _choose_with_probability(
                        rng, 0.05, _MALFORMED_DATES, str(event_time.date())
                    ),
                    "user_id": _choose_with_probability(rng, 0.02, _USER_IDS, user_id),
                    "session_id": session_id,
                    "page_id": _choose_with_probability(
                        rng, 0.9, _IDS[: rng.choice([3, len(_IDS)])]
                    ),
                    "action_time": _choose_with_probability(
                        rng,
                        0.08,
                        _INVALID_TIMES,
                        _choose_with_probability(rng, 0.01, _EXTREME_TIMES, time_str),
                    ),
                    "search_keyword": _choose_with_probability(rng, 0.3, _KEYWORDS),
                    "click_category_id": _choose_with_probability(rng, 0.3, _IDS),
                    "click_product_id": _choose_with_probability(rng, 0.5, _IDS),
                    "order_category_ids": _generate_id_list(rng, 0.12),
                    "order_product_ids": _generate_id_list(rng, 0.15),
                    "pay_category_ids": _generate_id_list(rng, 0.12),
                    "pay_product_ids": _generate_id_list(rng, 0.15),
                }
            )
    return actions + [actions[0]] * 70


def _generate_profile(rng):
    return {
        **{
            name: rng.choice(_TEXTS)
            for name in ("username", "name", "professional", "city")
        },
        "age": rng.choice([None, -1, 0, 17, 18, 30, 40, 41, 124]),
        "sex": rng.choice([None, "", "male", "Male", "female"]),
    }


def _generate_tasks():
    invalid_params = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '{"sex":',
        "{} {}",
        '{"sex":"male"} x',
    ]
    return [
        make_task(1),
        make_task(
            2, startDate="2024-02-29", endDate="2024-03-05", startAge=-1, endAge=" 124 "
        ),
        make_task(3, endDate="2024-03-01", cities="Aby,, Bo,x|y=z", startAge="x"),
        make_task(4, startDate="2024-03-01", keywords="pot,it's,back\\slash,café, ,"),
        make_task(5, categoryIds=f"01, 2,+3,-0,12,{INT64_MIN},99999999999999999999"),
        make_task(
            6,
            startAge="18",
            endAge="40",
            sex="",
            professionals="Bo,aby,unknown",
            note={"a": [1]},
        ),
        make_task(7, startAge="40", endAge="18"),
        make_task(8, startAge="1", endAge="2147483648"),
        make_task(9, cities=",", StartDate="2030-01-01"),
        make_task(INT64_MIN, startDate="2030-01-01", endDate="2020-01-01"),
        {"task_id": INT64_MAX, "task_name": "quoted", "task_param": "{'sex':'male'}"},
        *[
            {"task_id": 20 + i, "task_param": text}
            for i, text in enumerate(invalid_params)
        ],
    ]


def _generate_changes(rng):
    changes = []
    for change_id in rng.sample(range(-20, 100), 50):
        op = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        changed_at = rng.choice(_START_TIMES) + timedelta(
            seconds=rng.choice([0, 0.5, 1, 300])
        )
        profile = {} if op == "delete" else _generate_profile(rng)
        user_id = rng.choice(_USER_IDS[1:])
        changes.append(
            {
                "change_id": change_id,
                "changed_at": changed_at,
                "op": op,
                "user_id": user_id,
                **profile,
            }
        )
    return changes


def _generate_uploads(rng, actions):
    def generate_event():
        row = rng.choice(actions)
        fields = {
            name: value
            for name, value in row.items()
            if value is not None or rng.random() < 0.2
        }
        edge_case_ids = [
            {"page_id": value}
            for value in ("7", " +7 ", "", "seven", 1.5, 2**63, True, [1], {"id": 1})
        ]
        return {
            **fields,
            **_choose_with_probability(
                rng,
                0.3,
                [*edge_case_ids, {"device": {"os": [1, {"session_id": "no"}]}}],
                {},
            ),
        }

    payloads = [
        None,
        "",
        " ",
        "[]",
        " [ ] ",
        "[{}]",
        "[null]",
        "[1]",
        "[[{}]]",
        '["x"]',
        '[""]',
        "[{}, 2]",
    ]
    payloads += ["null", "oops"]
    payloads += [
        json.dumps(generate_event()),
        json.dumps([generate_event()])[:-1],
        json.dumps([generate_event()]) + "]",
        "[{}],[{}]",
    ]
    payloads += [
        json.dumps([generate_event() for _ in range(rng.randrange(1, 7))])
        for _ in range(50)
    ]
    received_times = [*_START_TIMES, datetime(1969, 7, 1)]
    return [
        {
            "upload_id": upload_id,
            "received_at": rng.choice(received_times)
            + timedelta(seconds=rng.choice([0, 600.999999])),
            "sent_time": rng.choice(
                [
                    *_INVALID_TIMES,
                    *_EXTREME_TIMES,
                    *map(str, _START_TIMES),
                    "2024-03-10 2:05:00",
                ]
            ),
            "payload": payload,
        }
        for upload_id, payload in enumerate(payloads)
    ]


def _generate_records(rng):
    names = [
        "sessionid",
        "searchKeywords",
        "visitLength",
        "stepLength",
        "age",
        "city",
        "City",
        "xcity",
        "sex",
        "",
    ]
    suffixes = [
        "",
        "=",
        "==",
        "=7",
        "= 7 ",
        "=7=",
        "==7",
        "=a=b",
        "=null",
        "=a,b,",
        "=3000000000",
        "=$1\\",
        "=x\n",
    ]
    fields = [name + suffix for name in names for suffix in suffixes]
    records = [
        "|".join(rng.choices(fields, k=rng.randrange(12))) + rng.choice(["", "|", "||"])
        for _ in range(150)
    ]
    return [None, "", "|", "||", "city", "|city=a||city=b||", *records]
