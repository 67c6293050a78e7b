"""Small fuzz inputs with ties, nulls, hot keys, extreme numbers and malformed JSON.

All data is synthetic, and the malformed records are intentional.
"""

from __future__ import annotations

import json
import random
import re
from datetime import datetime, timezone

from lyceum.sources.schemas import DIMENSIONS
from tests.support import T0

MISSING = object()

EDGE_CASE_IDS = [
    "",
    " 1",
    "01",
    "A",
    "a",
    "é",
    "é",
    "ﬁ",
    "😀",
    "a:b",
    "bootstrap-1",
    None,
]
EDGE_CASE_SECONDS = [
    None,
    0,
    -1,
    -86_401,
    -15_000_000_000,
    200_000_000_000,
    300_000_000_000,
]
EDGE_CASE_NUMBERS = [
    "",
    " 30 ",
    "30\n",
    "-3",
    "12.5",
    "NaN",
    "1e2",
    "+5",
    "88,5",
    ".5",
    "5.",
    "٣٠",
    "1234567890",
    None,
]
MALFORMED_VALUES = [
    None,
    7,
    "text",
    "",
    '{"mid":"m1"}',
    [],
    [1],
    [{"mid": "m1"}],
    {},
    True,
]
TABLES = [name.removeprefix("dim_") for name in DIMENSIONS]


class RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate: float = 0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, max_id: int = 6) -> str | None:
        """Return a random ID, skewed so that about a third are the hot key '1'."""
        return self.mostly(
            "1" if self.random() < 1 / 3 else str(self.randint(2, max_id)),
            EDGE_CASE_IDS,
        )

    def second(self) -> int | None:
        """Return epoch seconds near a day boundary, a week boundary or one of the warehouse's time thresholds."""
        offset = self.choice([0, 60, 180, 540, 600, 1800, 3600, 57_600]) + self.choice(
            [-1, 0, 0, 1]
        )
        return self.mostly(
            T0 + 86_400 * self.choice([0, 0, 0, 1, 2, 7, 8, 16, 31, 69]) + offset,
            EDGE_CASE_SECONDS,
            0.04,
        )

    def millisecond(self) -> int | None:
        epoch_seconds = self.second()
        return (
            None
            if epoch_seconds is None
            else self.extreme(epoch_seconds * 1000 + self.choice([-1, 0, 0, 1, 500]))
        )

    def extreme(self, ts: int | None) -> int | None:
        return self.mostly(ts, [2**63 - 1, -(2**63)], 0.01)

    def score(self) -> str | None:
        return self.mostly(
            self.choice(
                ["0", "60.50", "74.99", "75", "75.0", "94.9999999", "95", "110.0"]
            ),
            EDGE_CASE_NUMBERS,
        )

    def played(self) -> str | None:
        return self.mostly(
            self.choice(["0", "5", "20", "20", "21", "30", "030", "7200"]),
            EDGE_CASE_NUMBERS,
        )

    def payload(self, record: dict) -> str | None:
        """Serialize a record as JSON with random formatting, often unquoting numeric strings and sometimes corrupting it."""
        separators = self.choice([(",", ":"), (", ", ": "), (" ,\t", " : ")])
        text = json.dumps(
            self._shuffled(record),
            ensure_ascii=self.random() < 0.5,
            separators=separators,
        )
        if self.random() < 0.7:
            text = re.sub(
                r'(: ?)"(-?(0|[1-9][0-9]*)(\.[0-9]+)?(e[0-9]+)?)"', r"\1\2", text
            )
        escaped = (
            text.replace("test_", "test\\u005f")
            .replace("_info", "\\u005Finfo")
            .replace('"up', '"\\u0075p')
        )
        malformed = [
            None,
            "",
            "null",
            "words",
            text[:-1],
            text[:40],
            f"[{text}]",
            text + text,
            f"{text},",
            f"{text}}}",
        ]
        nonstandard = [
            text.replace('"', "'"),
            text[:-1] + ",}",
            text[:-1] + ',"x":NaN}',
            text[:-1] + ',"x":{"y":01}}',
        ]
        return self.mostly(
            self.mostly(text, [escaped, f" {text}\n"], 0.2), malformed + nonstandard
        )

    def _shuffled(self, value):
        if isinstance(value, list):
            return [self._shuffled(element) for element in value]
        if not isinstance(value, dict):
            return value
        present_keys = [name for name in value if value[name] is not MISSING]
        return {
            name: self._shuffled(value[name])
            for name in self.sample(present_keys, len(present_keys))
        }

    def part(self, presence_rate: float, value):
        return (
            self.mostly(value, MALFORMED_VALUES)
            if self.random() < presence_rate
            else MISSING
        )

    def log_line(self) -> dict:
        common = {
            "mid": self.mostly(self.key(25), ["mid_000000", MISSING]),
            "uid": self.mostly(MISSING, [str(self.randint(1, 80))]),
            "is_new": self.mostly(self.choice("011"), [None, MISSING, "true", "1.0"]),
            "channel": self.choice(["web", "Web", None]),
            "app_version": self.choice(["3.1.0", "3.10", MISSING]),
            "item": self.mostly(MISSING, ["from common", None]),
        }
        search_query = self.choice(
            [
                "Spark  spark_SQL",
                "数据库入门 4k",
                "Émile-émile",
                "?!",
                "1.50",
                "java基础",
            ]
        )
        page = {
            "page_id": self.mostly(
                self.choice(["course_detail", "cart", "checkout", "payment"]),
                [None, "", "home"],
            ),
            "last_page_id": self.choice(["home", None, MISSING]),
            "during_time": self.played(),
            "mid": self.mostly(MISSING, ["from page"]),
            **self.mostly(
                {"item_type": "course_id", "item": self.key(2)},
                [{"item_type": "keyword", "item": search_query}],
            ),
        }

        def make_element(**fields):
            element_ts = self.choice([MISSING, 5, "soon", None])
            return self.mostly(
                {"item": self.key(3), "ts": element_ts, **fields}, MALFORMED_VALUES
            )

        return {
            "common": self.mostly(common, MALFORMED_VALUES, 0.03),
            "ts": self.mostly(
                self.millisecond(),
                ["soon", f"{T0}000", f"{T0}000.0", 2**70, MISSING],
                0.04,
            ),
            "start": self.part(
                0.15,
                {"entry": self.choice(["icon", None]), "loading_time": self.played()},
            ),
            "page": self.part(0.7, page),
            "err": self.part(
                0.3,
                {
                    "code": self.choice(["500", "500", "404", "1.10", None]),
                    "msg": 'a\n":1.50,"',
                },
            ),
            "appVideo": self.part(
                0.5, {"video_id": self.key(), "play_sec": self.played()}
            ),
            "displays": self.part(
                0.4,
                [
                    make_element(item_type=self.mostly("course_id", ["ad"], 0.2))
                    for _ in range(3)
                ],
            ),
            "actions": self.part(
                0.4,
                [
                    make_element(action_id=self.choice(["click", "share"]))
                    for _ in range(2)
                ],
            ),
            "extra": self.part(0.1, {"depth": [1, {"on": True}]}),
        }

    def fields(self, table: str) -> dict:
        if table == "test_exam":
            foreign_keys = {name: self.key() for name in ("user_id", "paper_id")}
            return {
                "id": self.key(150),
                **foreign_keys,
                "score": self.score(),
                "duration_sec": self.played(),
            }
        if table == "test_exam_question":
            return {"id": self.key(), **self.answer()}
        row = {
            name: self.key(6 if name.endswith("id") else 2)
            for name in DIMENSIONS[f"dim_{table}"].names
        }
        birthday = self.choice(
            [
                "2000-02-29",
                "1900-02-29",
                "1582-10-10",
                "0000-01-01",
                "2000-1-1",
                "2000/01/01",
                "",
            ]
        )
        overrides = {
            "birthday": birthday,
            "during_sec": self.mostly(
                self.choice(["45", "100"]), ["0", "1.5", None], 0.3
            ),
        }
        return {name: overrides.get(name, value) for name, value in row.items()}

    def answer(self) -> dict:
        exam_id = self.randint(1, 40)
        return {
            "exam_id": self.mostly(str(exam_id), EDGE_CASE_IDS),
            "paper_id": self.mostly(str(exam_id % 2), EDGE_CASE_IDS, 0.02),
            "user_id": self.mostly(str(exam_id % 7), EDGE_CASE_IDS, 0.02),
            "question_id": self.key(9),
            "answer": self.mostly(
                self.choice(["A", "a", " a "]),
                ["B", "", " ", "\ta", "É", "long " * 300, None],
            ),
            "is_correct": self.mostly(self.choice("0001"), ["true", "1 ", None]),
            "score": self.mostly(
                self.choice(["0", "0", "75.005", "60.494"]), EDGE_CASE_NUMBERS
            ),
        }

    def change_line(self) -> dict:
        table = self.choice(
            ["test_exam"] * 3 + ["test_exam_question", "user_info", *TABLES]
        )
        data = {
            **self.fields(table),
            "Name": self.mostly(MISSING, ["1.0", {"price": "12.5"}, [True]]),
        }
        change_types = ["insert"] * 4 + [
            "update",
            "update",
            "delete",
            "bootstrap-insert",
        ]
        return {
            "database": self.mostly("edu", ["EDU", "bootstrap-edu", None]),
            "table": self.mostly(
                table, [None, "", "Test_Exam", "../up", f"bootstrap-{table}"], 0.03
            ),
            "type": self.mostly(
                self.choice(change_types),
                ["INSERT", "bootstrap-start", "bootstrap-update", MISSING],
            ),
            "ts": self.mostly(
                self.extreme(self.second()), ["soon", str(T0), f"{T0}.0", MISSING], 0.04
            ),
            "data": self.part(0.97, data),
            "old": self.part(0.2, {"score": self.score()}),
        }

    def feedback_line(self) -> dict:
        data = {"id": self.key(60), "user_id": self.key(), "course_id": self.key(12)}
        data["deleted"] = self.choice(["0", "0", "1", None, MISSING])
        data["review_stars"] = self.mostly(
            self.choice("12345"), ["0", "6", "4.0", "", None], 0.2
        )
        return {
            **self.change_line(),
            "table": self.choice(["cart_info", "favor_info", "review_info"]),
            "data": data,
        }

    def config_line(self, table: str, op: str) -> dict:
        columns = ",".join(DIMENSIONS[f"dim_{table}"].names)
        edge_case_rate = 0.0 if op == "r" else 0.3
        config_row = {
            "source_table": table,
            "source_type": self.mostly("ALL", ["insert"], edge_case_rate),
            "sink_table": self.mostly(
                f"dim_{table}", ["Shared/../Sink", "_7"], edge_case_rate
            ),
            "sink_type": self.mostly("dim", ["dwd"], edge_case_rate),
            "sink_columns": self.mostly(
                columns, [f"{columns},Name,name, id,id,_key,a.b,", None], edge_case_rate
            ),
            "sink_pk": self.mostly("id", [None, "course_id"], edge_case_rate),
        }
        return {
            "op": op,
            "before": config_row if op in "ud" else None,
            "after": None if op == "d" else config_row,
        }

    def arrivals(self, rows: list[dict]) -> list[dict]:
        """Add increasing ``seq`` values with gaps, and arrival times that often tie across topics."""
        sequence_numbers = sorted(self.sample(range(10**12), len(rows)))
        arrival_times = sorted(self.choices(range(T0, T0 + 6000, 100), k=len(rows)))
        arrival_metadata = zip(
            sequence_numbers,
            (datetime.fromtimestamp(ts + 0.75, timezone.utc) for ts in arrival_times),
        )
        return [
            {**row, "seq": seq, "arrived_at": arrived_at}
            for row, (seq, arrived_at) in zip(rows, arrival_metadata)
        ]


def generate_fuzz_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, in arrival order."""
    rng = RandomDataGenerator(seed)
    config_changes = [rng.config_line(table, "r") for table in TABLES]
    config_changes += [
        rng.config_line(rng.choice(TABLES), rng.choice("ccuudr")) for _ in range(12)
    ]
    topics = {
        "config_changes": config_changes,
        "ods_log": [rng.log_line() for _ in range(1200)],
        "ods_db": [rng.change_line() for _ in range(1200)],
    }
    exams = [rng.fields("test_exam") for _ in range(600)]
    playback_events = [
        {
            **{
                "mid": rng.key(12),
                "uid": rng.key(),
                "video_id": rng.key(12),
                "ts": rng.millisecond(),
            },
            **{
                "play_sec": rng.played(),
                "position_sec": rng.mostly(str(rng.randint(0, 120)), EDGE_CASE_NUMBERS),
            },
        }
        for _ in range(900)
    ]
    dimension_ids = ["1", "2", "3", "4", "5", "8", "9", "10", "", "a", "😀", "ﬁ"]
    tables = {
        **{
            name: rng.arrivals(
                [{"payload": rng.payload(record)} for record in topics[name]]
            )
            for name in topics
        },
        **{
            f"dim_{table}": [{**rng.fields(table), "id": key} for key in dimension_ids]
            for table in TABLES
        },
        "exam_paper_feed": rng.arrivals(
            [
                {**exam, "exam_id": exam["id"], "ts": rng.extreme(rng.second())}
                for exam in exams
            ]
        ),
        "exam_question_feed": [
            {
                **rng.answer(),
                "ts": rng.mostly(
                    T0 + 60 * rng.randint(0, 12), [rng.extreme(rng.second())]
                ),
            }
            for _ in range(900)
        ],
        "video_feed": rng.arrivals(playback_events),
    }
    for record in tables["ods_db"][::4]:
        tables["ods_db"].append(
            {
                **record,
                "seq": record["seq"] + 1,
                "payload": rng.payload(rng.feedback_line()),
            }
        )
    tables["ods_db"].sort(key=lambda record: record["seq"])
    return tables
