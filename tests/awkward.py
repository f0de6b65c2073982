"""Small synthetic test feeds with many ties, nulls, duplicates and invalid values.

Traffic is concentrated on a few phones and cells near hour and day boundaries, so that most calls
match several bearer activations or deactivations and most groups span more than one time bucket.
"""

import random
from datetime import UTC, datetime

from celltrail.schemas import ACTIVATE, CALLS, DEACTIVATE, EVENTS

_MIDNIGHT = 1_696_204_800
_HOTSPOT_TIMESTAMPS = [
    0,
    _MIDNIGHT - 86_400,
    _MIDNIGHT - 68_000,
    _MIDNIGHT - 64_800,
    _MIDNIGHT,
]
_EDGE_CASE_INTEGERS = [0, -1, -(2**63), 2**63 - 1]

_PHONES = ["+111", "+111", "+222", "+333", "+444", "0111", " +222 ", "+0333", "555"]
_INVALID_VALUES = {
    "msisdn": ["", "+", "000", "anonymous", "++1", "１２"],
    "event_id": ["", "L_BEARER_ACTIVATE", f"{DEACTIVATE} "],
    "date_hour": [
        "",
        "2023-10-01-05",
        "2023-02-30-5",
        "2023-10-01-24",
        "2023-10-01-5\n",
        "007",
    ],
    "call_type": ["", "mt", " MT", "FWD"],
    "stop_reason": ["drop", "", 'said "hello, there"', "～", "\U0001f4f6"],
    "part_date": ["", " 2023-10-01"],
    "part_hour": [24, -1],
}
_INVALID_VALUES["date_hour"] += ["__HIVE_DEFAULT_PARTITION__", "x" * 300]
_INVALID_VALUES["to_phone_enc"] = _INVALID_VALUES["from_phone_enc"] = _INVALID_VALUES[
    "msisdn"
]
_EDGE_CASE_PARTITIONS = [
    ("a/b=c%20 'd'", 7),
    ("", 5),
    ("2023-10-01", -1),
    ("2023-10-01", 24),
    ("2023-10-01", 2**63 - 1),
    ("2023-10-01", -(2**63)),
    ("long é" * 50, 5),
    ("__HIVE_DEFAULT_PARTITION__", 5),
]


def _corrupt_rows(
    rng: random.Random, rows: list[dict], protected_columns=()
) -> list[dict]:
    for row in rows:
        for name, value in row.items():
            if name not in protected_columns and rng.random() < 0.04:
                invalid_values = _INVALID_VALUES.get(
                    name, _EDGE_CASE_INTEGERS if isinstance(value, int) else [None]
                )
                row[name] = rng.choice([None, rng.choice(invalid_values)])
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_traffic(
    rng: random.Random, num_calls: int
) -> tuple[list[dict], list[dict]]:
    legs, events = [], []
    for _ in range(num_calls):
        start = rng.choice(_HOTSPOT_TIMESTAMPS) + rng.choice(
            [1, 1, 1, 15]
        ) * rng.randint(-60, 60)
        end = start + rng.choice([0, 1, 2, 5, 20, 61, 130, 4_000])
        start_dt = datetime.fromtimestamp(start, UTC)
        day, hour = rng.choice(
            [(f"{start_dt:%Y-%m-%d}", start_dt.hour)] * 45 + _EDGE_CASE_PARTITIONS
        )
        caller, callee = rng.choices(_PHONES, k=2)
        for call_type, phone in rng.sample(
            [("MO", caller), ("MT", callee)], rng.randint(1, 2)
        ):
            values = (
                rng.randint(1, num_calls),
                start + rng.randint(0, 4) * (call_type == "MT"),
                *(start + rng.randint(0, 3) + offset for offset in (0, 2, 3)),
                end,
                "BYE",
                rng.choice(["NORMAL", "NORMAL", "DROP"]),
                callee,
                caller,
                rng.choice(["SUCCESS", "FAILED"]),
                call_type,
                day,
                hour,
            )
            legs.append(dict(zip(CALLS.columns, values, strict=True)))
            candidate_events = [
                (ACTIVATE, start),
                ("request", rng.randint(start, end)),
                (DEACTIVATE, end),
            ]
            imsi = _PHONES.index(phone) * 10 + rng.choice([0, 0, 0, 1, 20])
            for event_type, event_time in rng.choices(candidate_events, k=5):
                eci = rng.choice([-257, -1, 1, 2, 255, 256, 300])
                values = (
                    event_type,
                    phone,
                    imsi,
                    eci,
                    event_time + rng.randint(-5, 5),
                    f"{day}-{hour}",
                )
                events.append(dict(zip(EVENTS.columns, values, strict=True)))
    return legs, events


def _generate_csv_lines(rng: random.Random, rows: list[dict]) -> list[dict]:
    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", "")
        must_quote = '"' in text or "," in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    edge_case_fields = [
        '"open',
        'in"side',
        '"early"end',
        "1,2",
        "N/A",
        "12.0",
        "+5",
        " 5",
        "9" * 19,
        "-007",
    ]
    lines = [",".join(rows[0]), ""]
    for row in rows:
        fields = [format_field(value) for value in row.values()]
        if rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(edge_case_fields)
        lines.append(",".join(fields))
    return [
        {
            "file_name": f"export-{index // 100}.csv",
            "line_no": index % 100 + 1,
            "line": line,
        }
        for index, line in enumerate(lines)
    ]


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every feed, keyed by feed name."""
    rng = random.Random(seed)

    def make_user(user_id: int) -> dict:
        name, email = rng.choices([None, "", "a", "B", "～", "\U0001f4f6"], k=2)
        return {
            "user_id": user_id,
            "name": name,
            "email": email,
            "ts": rng.choice([None, 1, 2, 3]),
        }

    def assign_batch_numbers(rows: list[dict]) -> list[dict]:
        return [{**row, "batch_no": rng.choice([2, 10])} for row in rows]

    legs, events = _generate_traffic(rng, 220)
    new_legs, late_events = _generate_traffic(rng, 40)
    legs_to_update = rng.choices(legs[:20], k=60)
    corrections = [
        {**leg, "ts": rng.randint(1, 2)} for leg in new_legs + legs_to_update
    ]
    exported_legs, exported_events = _generate_traffic(rng, 60)
    return {
        "sip_invite": _corrupt_rows(rng, legs),
        "ebs": _corrupt_rows(rng, events),
        "sip_invite_updates": _corrupt_rows(
            rng, assign_batch_numbers(corrections), ["batch_no"]
        ),
        "ebs_late": _corrupt_rows(
            rng, assign_batch_numbers(late_events[:40] + events[:10]), ["batch_no"]
        ),
        "sip_invite_csv": _generate_csv_lines(rng, _corrupt_rows(rng, exported_legs)),
        "ebs_csv": _generate_csv_lines(rng, _corrupt_rows(rng, exported_events)),
        "user_profiles": [make_user(user_id) for user_id in range(60)],
        "user_updates": assign_batch_numbers(
            [make_user(rng.randint(10, 80)) for _ in range(250)]
        ),
    }
