"""Generate a small synthetic hospital dataset with deliberately dirty data.

Values are drawn from low-cardinality domains, so ties, duplicates, nulls, orphaned foreign keys
and boundary timestamps are common. Keys are skewed: one note, one user and one visit each account
for about a third of the rows.
"""

import random
from datetime import datetime, timedelta

from chartcue.sources.schemas import SOURCE_SCHEMAS
from tests.support.hospital import DAY_START, RUN_TIME, MICROSECOND, Hospital

_NON_NULL_COLUMNS = {"patient_id"}
_UNKEYED_TABLES = (
    "provider_ids",
    "user_groups",
    "note_history",
    "observations",
    "observation_values",
)
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "Éa",
    "éA ",
    " ea",
    "Zed",
    "zed  ",
    'a,"b"\\',
    "x\ty\r\nz\n",
    "再診",
    "𝒜",
]
_BASE_TIMES = [
    *(
        DAY_START - timedelta(days=days_ago)
        for days_ago in (0, 0, 0, 0, 1, 2, 3, 6, 29, -1)
    ),
    RUN_TIME,
    RUN_TIME - timedelta(days=2),
    # The DST gap and overlap in New York, and a month boundary.
    datetime(2023, 3, 12, 2),
    datetime(2023, 11, 5, 1),
    datetime(2023, 12, 31, 23, 55),
]
_TIME_OFFSETS = [
    *(timedelta(minutes=minutes) for minutes in (0, 0, 2, 5, 10, 15, 30, 60, 120, 720)),
    *(timedelta(seconds=seconds) for seconds in (-1, 86399)),
]


def _random_timestamp(rng):
    return (
        rng.choice(_BASE_TIMES)
        + rng.choice(_TIME_OFFSETS)
        + MICROSECOND * rng.choice([0, 0, 0, 1, -1])
    )


def _random_time_near_run(rng, days_before=0):
    days = days_before + rng.choice([-1, 0, 1, 2, 3, 4, 7])
    return RUN_TIME - timedelta(days=days) + MICROSECOND * rng.choice([0, 0, 1])


def _random_recent_or_old_time(rng):
    return (
        _random_time_near_run(rng, 365)
        if rng.random() < 0.3
        else _random_timestamp(rng)
    )


def _skewed_choice(rng, rows):
    return rows[0] if rng.random() < 1 / 3 else rng.choice(rows)


def _add_catalogs(hospital, rng):
    for group_id, name in enumerate(
        ["ALL physicians ", None, "Équipe", "surgery", "No Division"], 5
    ):
        hospital.add("signature_groups", group_id=group_id, description=name)
    item_names = [
        "PAIN level",
        "mobility ",
        "Discharge Plan",
        " attestation statement",
        None,
    ]
    for item_id, name in enumerate([*item_names, "service topic"], 4):
        hospital.add("observation_items", item_id=item_id, item_name=name)
    for key in range(2, 9):
        hospital.add("note_templates", template_id=key, category_id=key + key // 8)
        hospital.add(
            "review_categories",
            category_id=key,
            sub_category=rng.choice([None, rng.choice(_EDGE_CASE_TEXTS)]),
            master_category=rng.choice([None, rng.choice(_EDGE_CASE_TEXTS)]),
            active=rng.choice([1, 1, 0]),
        )


def _add_provider(hospital, rng):
    occupations = ["Attending", "ATTENDING ", "Resident", "resident"] * 3
    provider_id = hospital.provider(
        rng.choice([*occupations, "Physician", " Resident", "Clerk"]),
        code=rng.choice(["001", "002", "003", "a", " OUTREF", "outref1"]),
        display_name=rng.choice(_EDGE_CASE_TEXTS),
        account_expires_at=rng.choice([None, None, _random_time_near_run(rng)]),
    )
    for _ in range(rng.choice([0, 0, 1, 2])):
        id_type = rng.choice(["PRIMARY id ", "Pager"])
        hospital.code(provider_id, rng.choice(["009", "A "]), id_type=id_type)
    for _ in range(rng.randrange(5)):
        expires_at = rng.choice(
            [None, _random_time_near_run(rng), _random_time_near_run(rng)]
        )
        group_id = rng.randint(1, 10)
        hospital.add(
            "user_groups", user_id=provider_id, group_id=group_id, expires_at=expires_at
        )
    return provider_id


def _add_visit(hospital, rng):
    return hospital.visit(
        patient_id=rng.randrange(-3, 70),
        mrn=rng.choice(["", "  ", "m1", "M1 ", " m1", *(f"0{n}" for n in range(60))]),
        patient_name=rng.choice(_EDGE_CASE_TEXTS),
        visit_status=rng.choice(["ADM", "adm ", "DSC", "CLS", " ADM"]),
        discharged_at=rng.choice(
            [None, _random_recent_or_old_time(rng), _random_timestamp(rng)]
        ),
        closed_at=rng.choice([None, _random_recent_or_old_time(rng)]),
        archive_type=rng.choice([0, 0, 0, 0, 99, 99, 1]),
    )


def _add_note(hospital, rng, visits, provider_ids):
    return hospital.note(
        _skewed_choice(rng, visits),
        _skewed_choice(rng, provider_ids),
        template_id=rng.choice([1, 1, rng.randint(1, 9)]),
        note_name=rng.choice(_EDGE_CASE_TEXTS),
        authored_at=_random_recent_or_old_time(rng),
        service_at_utc=rng.choice(_BASE_TIMES),
        archive_type=rng.choice([0] * 12 + [1, 99]),
        is_canceled=rng.choice([0] * 15 + [1, 2]),
        entry_type=rng.choice([1, 4] * 8 + [2, 3]),
        to_be_signed=rng.choice([0, 0, 0, 1, 2]),
    )


def _add_records(hospital, rng, notes, provider_ids):
    for _ in range(8000):
        history_at = _random_timestamp(rng)
        change = hospital.change(
            _skewed_choice(rng, notes),
            _skewed_choice(rng, provider_ids),
            history_at,
            created_at=rng.choice([history_at, history_at, _random_timestamp(rng)]),
            status_code=rng.choice([7, 7, 5, 5, rng.randint(-1, 10)]),
            signature_status=rng.choice([4, 4, 1]),
        )
        if rng.random() < 0.06:
            change[rng.choice(["note_id", "patient_id", "archive_type"])] = rng.randint(
                1, 3
            )
    for _ in range(2500):
        observation = hospital.observation(
            _skewed_choice(rng, notes),
            rng.choice([1, 2, 2, rng.randint(1, 10)]),
            *rng.sample(_EDGE_CASE_TEXTS, rng.randrange(3)),
            active=rng.choice([1] * 9 + [0]),
            observation_id=rng.randrange(300),
            recorded_at=_random_recent_or_old_time(rng),
            is_canceled=rng.choice([0] * 9 + [1]),
        )
        if rng.random() < 0.06:
            observation[rng.choice(["note_id", "patient_id", "chart_id"])] = (
                rng.randint(1, 3)
            )


def _inject_dirty_data(hospital, rng):
    for name in ("providers", "visits", "notes", *_UNKEYED_TABLES):
        rows = hospital.tables[name]
        nullable_columns = [
            c for c in SOURCE_SCHEMAS[name].names[1:] if c not in _NON_NULL_COLUMNS
        ]
        for row in rows[1:]:
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.03}
            )
        if name in _UNKEYED_TABLES:
            rows.extend(rng.choices(rows, k=len(rows) // 8))
        rng.shuffle(rows)


def make_edge_case_hospital(seed):
    rng = random.Random(seed)
    hospital = Hospital.with_catalogs()
    _add_catalogs(hospital, rng)
    provider_ids = [
        hospital.provider("Attending"),
        *(_add_provider(hospital, rng) for _ in range(30)),
    ]
    unknown_provider_id = hospital.new_id()
    hospital.code(unknown_provider_id, "404")
    provider_ids.append(unknown_provider_id)
    visits = [hospital.visit(), *(_add_visit(hospital, rng) for _ in range(120))]
    notes = [hospital.note(visits[0], provider_ids[0])]
    notes += [_add_note(hospital, rng, visits, provider_ids) for _ in range(1000)]
    _add_records(hospital, rng, notes, provider_ids)
    _inject_dirty_data(hospital, rng)
    return hospital
