"""Edge-case rows for every table. All names, patients and malformed texts are synthetic."""

import json
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import arrow_table, timestamp_at, millis

DAY = 86_400

GAME_LINES = [
    f"ann,red,5,{millis(0)}",
    f'"lee, jo",red,-3,{millis(299.999)},x',
    f'"a ""b"" c"d,"red",+7,{millis(300)},x,y',
    f",,5,{millis(1)}",
    f"a: 1,red: 2, 7 , {millis(2)} ",
    f'ann,red,"8",{millis(2)}',
    f'a"b,back\\slash,9,{millis(2)}',
    f"\ufeffann,red,5,{millis(3)}",
    "ann,red,5,0",
    "ann,red,5,253402300799999",
    "ann,red,5,253402300800000",
    "ann,red,5,9223372036854775807",
    "ann,red,5,-1",
    "ann,red,9223372036854775808,1000",
    "ann,red,7.0,1000",
    "ann,red,1_0,1000",
    "ann,red,\t7,1000",
    "ann,red,٧,1000",
    "ann,red,5,soon",
    '"ann,red,5,1000',
    "ann,red,5",
    "",
]


def reading(seconds=0, **changes):
    nanos = millis(seconds) * 1_000_000
    defaults = {
        "Creation_Time": nanos,
        "Device": "d",
        "Model": "m",
        "User": "u",
        "gt": "sit",
    }
    return json.dumps({**defaults, "x": 1, "y": 0.5, "z": -2e-1, **changes})


ACTIVITY_LINES = [
    reading(0),
    reading(120),
    reading(240.001),
    reading(240.001, gt="walk"),
    reading(240.001, gt="null"),
    reading(360.001, gt="null"),
    reading(360.002, gt="null"),
    reading(User="a_b", gt="c"),
    reading(User="a", gt="b_c"),
    reading(User='é\n"😀', gt="NULL"),
    reading(gt="", Device=None, Model=None),
    reading(Creation_Time=" +1999 "),
    reading(Creation_Time=2**63 - 1),
    reading(Creation_Time=2**63),
    reading(Creation_Time=-1),
    reading(Creation_Time=1000.0),
    reading(Creation_Time="1e3"),
    reading(Creation_Time=None),
    reading(x="1"),
    reading(y=True),
    reading(z=[1]),
    reading(User=17),
    reading(User="17", Device="true", Model="[1]", gt="-1"),
    reading(User=True),
    reading(Model=["m"]),
    reading(User="a}"),
    reading(x="NaN"),
    reading(x=10**25, Creation_Time=True),
    reading(y=10**25),
    reading(gt=None),
    reading(Device={"name": "d"}),
    reading(extra={"gt": "null", "list": [1, {"User": 2}]}),
    f" \t{reading()} ",
    reading().replace('"User"', '"\\u0055ser"'),
    reading().replace('"User"', '"user"'),
    reading().replace('"', "'"),
    reading().replace("0.5", "NaN"),
    reading()[:-1],
    reading()[:-1] + ",}",
    reading() + " x",
    reading() + "]",
    reading() + "," + reading(),
    reading() * 2,
    f"[{reading()}]",
    "{}",
    "null",
    "",
]

TEXT_LINES = [
    "It's it's ' a_b 42",
    "l'été x² Ⅷ e\u0301a l’a Ärger 'a",
    '\ufeffquote " back\\slash \t \b \f \x7f \x00 😀 \u2028 𝐀b',
    "--",
    "",
    "Banana " * 3_000,
]

PATIENT_LINES = [
    "1,85,66,29,0,26.6,0.351,31,0",
    ' 1 ,"85",+66,2.9e1,-0,.5,1.,31,1.0,extra',
    "1,,  ,29,0,26.6,0.351,31,1",
    '1,NaN,7d,"3,5",Infinity,1e999,0x1,\t3,2',
    "1,85,66,29,0,26.6,0.351,31,maybe",
    "1,85",
    "  ",
    "",
    "2",
]

REQUEST_BODIES = [
    "[]",
    "[{}]",
    ' [\n{"age": 5e1, "BMI": 3, "pgc": null, "id": 9} ,\t{"\\u0061ge": -0.5, "class": 1}\r\n] ',
    '[{"ntp": 123456789012345678901234567890}]',
    json.dumps(
        [{"pgc": 100 + index % 90, "bmi": 30, "age": 40} for index in range(1_500)]
    ),
    '{"age": 1}',
    '[{"age": "1"}]',
    '[{"age": true}]',
    '[{"other": {"age": 1}}]',
    '[{"age": 01}]',
    '[{"age": NaN}]',
    '[{"age": 1},]',
    '[{"age": 1}, null]',
    '[{"age": 1}] x',
    "[{'age': 1}]",
    '[{"age": 1}',
    "",
    None,
]

TABLE_REQUESTS = [
    ("GET", "select", None),
    (
        "POST",
        "select",
        '{"columns": ["age", "from", "class", "index", "records"], "note": 1}',
    ),
    *(("PUT", "select", body) for body in REQUEST_BODIES),
    ("POST", "select", '{"columns": ["other"]}'),
    ("POST", "again", '{"columns": ["a"]}'),
    ("PUT", "again", '[{"a": 1}, {"a": 1}]'),
    ("DELETE", "again", "ignored"),
    ("DELETE", "again", None),
    ("PUT", "again", '[{"a": 2}]'),
    ("POST", "again", '{"columns": ["b", "a"]}'),
    ("PUT", "again", '[{"a": 3, "A": 4}]'),
    ("GET", "again", None),
    ("get", "again", None),
    ("POST", "Again", '{"columns": ["a"]}'),
    ("POST", "bad\n", '{"columns": ["a"]}'),
    *(
        ("POST", "bad", json.dumps({"columns": columns}))
        for columns in (
            [],
            ["id"],
            ["a", "a"],
            ["a", None],
            [True],
            ["a b"],
            "a",
            '["a"]',
            None,
        )
    ),
]

FAN_FILES = {
    1: {
        1: " club ,name,,salary,name,Job",
        2: 'Bayern,first,x, 10 ,"last, really",y,beyond',
        3: "REALMADRID b,a,,1e1,",
        5: " barcelona,b,,NaN,c",
        6: "",
        7: "ÉTOILE ,short",
    },
    2: {2: "no,header,at,all"},
    3: {1: "name,club"},
    4: {1: "", 2: "ann,barcelona"},
    5: {1: "\ufeffname,club", 2: "ann,barcelona"},
}


def _make_game_events():
    edge_cases = [
        ("ann", "*", 4, 300, 300),
        ("ann", "", -4, 599.999999, 600),
        ("", "red", 2**40, 300, 1_199.999999),
        ("", "red", 1, 300, 1_200),
        ('a,"b"', " red", 0, 600, 1_200),
        ("gap", "red", 1, 0, 1),
        ("gap", "red", 1, 600, 601),
        ("gap", "blue", 1, 300, 800),
        ("gap", "red", 1, 900.000001, 901),
        ("old", "red", 1, -timestamp_at(0).timestamp() - 0.0005, 5),
        (None, "red", 1, 10, 11),
        ("ann", None, 1, 10, 11),
        ("ann", "red", None, 10, 11),
    ]
    events = [
        (i, *row[:3], timestamp_at(row[3]), timestamp_at(row[4]))
        for i, row in enumerate(edge_cases)
    ]
    chain_events = [
        (
            100 + 2 * i + offset,
            f"link{i}",
            f"chain{(i + offset) * 7 % 41}",
            1,
            timestamp_at(i),
            timestamp_at(i),
        )
        for i in range(40)
        for offset in (0, 1)
    ]
    duplicates = [
        (99, "copy", "red", 3, timestamp_at(2_000), timestamp_at(2_400))
    ] * 1_200
    return [
        *events,
        *chain_events,
        *duplicates,
        (98, "ann", "red", 1, None, timestamp_at(12)),
    ]


def _make_messages():
    lines_by_topic = {
        "game": GAME_LINES,
        "activity": ACTIVITY_LINES,
        "words": TEXT_LINES,
    }
    line_endings = [b"", b"\n", b"\r\n", b"\n\n"]
    messages = [
        (index, topic, timestamp_at(index), payload)
        for topic, lines in lines_by_topic.items()
        for index, payload in enumerate(
            [line.encode() + line_endings[i % 4] for i, line in enumerate(lines)]
            + [None, b"a\xff", b"\n"]
        )
    ]
    duplicate_message = (90, "activity", timestamp_at(5), reading(User="a: 1").encode())
    return messages + messages[:1] * 25 + [duplicate_message] * 210


def make_edge_case_rows():
    """Return the edge-case rows to append, keyed by table name."""
    requests = [
        (10 * index + offset, timestamp_at(seconds), model_name, body)
        for index, body in enumerate(REQUEST_BODIES)
        for offset, (seconds, model_name) in enumerate(
            [(-9 * DAY, "mlp"), (-15 * 3_600, "mlp"), (0, "MLP"), (DAY, None)]
        )
    ]
    return {
        "game_events": _make_game_events(),
        "game_lines": [
            (i, timestamp_at(i * 50), line) for i, line in enumerate(GAME_LINES)
        ],
        "activity_lines": [
            (i, timestamp_at(i), line) for i, line in enumerate(ACTIVITY_LINES)
        ],
        "topic_messages": _make_messages(),
        "text_lines": [
            (1, i, timestamp_at(7_200), line) for i, line in enumerate(TEXT_LINES, 1)
        ],
        "fan_lines": [
            (f, n, line) for f, lines in FAN_FILES.items() for n, line in lines.items()
        ],
        "patient_lines": list(enumerate(PATIENT_LINES * 2)),
        "intake_lines": [
            (f, f + i, line) for f in (1, 3) for i, line in enumerate(PATIENT_LINES)
        ],
        "patient_records": [
            (1, nan, inf, -inf, None, -0.0, 1.0, 1.0, 1.0, 1.0),
            (2, 1.0, 9e3, 1.0, 1.0, -0.0, 1.0, 1.0, 1.0, 0.0),
            (3, 1.0, 9e3, 1.0, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0),
            (4, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, nan),
            (5, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1e30),
            (6, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, -0.0),
        ],
        "scoring_requests": requests + requests[:9],
        "table_requests": [
            (i, timestamp_at(i // 2), *request)
            for i, request in enumerate(TABLE_REQUESTS)
        ],
        "saved_models": [],
        "documents": [(-1, None, "en"), (-2, "word", None), (-3, "a b a", "")],
    }


def write_with_edge_case_rows(source_dir, target_dir):
    """Copy each table from `source_dir` to `target_dir`, appending its edge-case rows."""
    for table_name, edge_case_rows in make_edge_case_rows().items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        combined = pa.concat_tables([table, arrow_table(edge_case_rows, table.schema)])
        pq.write_table(combined, target_dir / f"{table_name}.parquet")
