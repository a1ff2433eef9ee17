"""Test each of the report's business rules against hand-computed results.

Every case starts from one open visit, one note by a Surgery resident, and one change at noon by a
Cardiology attending. All cases share one synthetic hospital dataset, so the report runs only once.
"""

from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import pytest

from chartcue import PINNED_RUN, plans
from chartcue.sources.schemas import ACTIVITY_SCHEMA, REPORT_SCHEMA
from tests.support.compare import assert_same_rows
from tests.support.hospital import (
    ANESTHESIA,
    ATTESTATION_ITEM,
    CARDIOLOGY,
    DAY_START,
    NOON,
    OLD_SERVICE_ITEM,
    RUN_TIME,
    SERVICE_ITEM,
    SURGERY,
    MICROSECOND,
    UMBRELLA_GROUP,
    Hospital,
)

DAY, HOUR = timedelta(days=1), timedelta(hours=1)
LAST_SECOND = DAY_START + timedelta(seconds=86399)
YEAR_AGO = RUN_TIME - 365 * DAY
ONE_ROW, NO_ROW = [{}], []


class Case:
    def __init__(self, hospital, visit=(), note=(), change=(), author=(), attending=()):
        self.hospital = hospital
        self.author = hospital.provider(
            **{"occupation": "Resident", "code": "R1", "groups": [SURGERY]}
            | dict(author)
        )
        self.attending = hospital.provider(
            **{"occupation": "Attending", "code": "A1", "groups": [CARDIOLOGY]}
            | dict(attending)
        )
        self.visit = hospital.visit(**dict(visit))
        self.note = hospital.note(self.visit, self.author, **dict(note))
        self.change(**dict(change))

    def change(self, **overrides):
        self.hospital.change(self.note, self.attending, **overrides)

    def observe(self, item, *values, **overrides):
        self.hospital.observation(self.note, item, *values, **overrides)

    def join_group(self, group, until):
        self.hospital.add(
            "user_groups", user_id=self.attending, group_id=group, expires_at=until
        )

    def categorize(self, **category):
        key = self.note["template_id"] = self.hospital.new_id()
        self.hospital.add("note_templates", template_id=key, category_id=key)
        if category:
            self.hospital.add("review_categories", category_id=key, **category)

    def visit_again(self):
        self.hospital.visit(
            patient_id=self.visit["patient_id"], chart_id=self.visit["chart_id"]
        )


def case(expected, *steps, **setup):
    return expected, steps, setup


CASES = {
    "the plain case": case(
        [
            {
                "signed_at": NOON,
                "note_type": "Progress",
                "author_code": "R1",
                "attending_code": "A1",
                "attending_name": "The Attending",
                "resident_involvement": "Yes",
                "status_label": "Final",
                "attestation_present": "No",
                "service": None,
                "window_start": DAY_START,
                "window_end": LAST_SECOND,
                "division": "Cardiology",
            }
        ]
    ),
    "changed at midnight": case(ONE_ROW, change={"at": DAY_START}),
    "changed just before midnight": case(
        NO_ROW, change={"at": DAY_START - MICROSECOND}
    ),
    "changed at 23:59:59": case(ONE_ROW, change={"at": LAST_SECOND}),
    "changed within the last second": case(
        NO_ROW, change={"at": LAST_SECOND + MICROSECOND}
    ),
    "changed at the next midnight": case(NO_ROW, change={"at": DAY_START + DAY}),
    "written outside the window": case(
        [{"signed_at": NOON + 9 * DAY}], change={"created_at": NOON + 9 * DAY}
    ),
    "never written": case(NO_ROW, change={"created_at": None}),
    "a tie between statuses": case(
        [{"status_label": "Complete"}, {"status_label": "Final"}],
        lambda c: c.change(status_code=6),
    ),
    "an identical second change": case(ONE_ROW, Case.change),
    "latest goes by written time": case(
        [{"status_label": "Incomplete"}],
        lambda c: c.change(at=NOON - HOUR, created_at=NOON + HOUR, status_code=5),
    ),
    "a later change outside the window": case(
        [{"status_label": "Final"}], lambda c: c.change(at=NOON + DAY, status_code=5)
    ),
    "changed by someone else": case(
        [{"attending_code": "R1", "attending_name": "The Resident", "division": None}],
        attending={"occupation": "Physician"},
    ),
    "an attending with no current division": case(
        [{"division": "Surgery"}],
        lambda c: c.join_group(CARDIOLOGY, until=RUN_TIME),
        attending={"groups": [UMBRELLA_GROUP, 404]},
    ),
    "nobody has a division": case(
        [{"division": "No Division"}], attending={"groups": []}, author={"groups": []}
    ),
    "an attending in two divisions": case(
        [{"division": "Anesthesia"}],
        lambda c: c.join_group(ANESTHESIA, until=RUN_TIME + MICROSECOND),
    ),
    "an attending without a name": case(
        [{"attending_code": "A1", "attending_name": "The Resident"}],
        attending={"display_name": None},
    ),
    "an author with two primary codes": case(
        [{"author_code": "R1"}, {"author_code": "R2"}],
        lambda c: c.hospital.code(c.author, "R2"),
    ),
    "an author without a code": case(NO_ROW, author={"code": None}),
    "an outside referrer": case(NO_ROW, author={"code": "outREF7"}),
    "an inactive author": case(NO_ROW, author={"account_active": 0}),
    "an author who is no resident": case(
        [{"resident_involvement": "No"}], author={"occupation": "nurse PRACTITIONER  "}
    ),
    "a leading space in the occupation": case(
        NO_ROW, author={"occupation": " Resident"}
    ),
    "an author expired an hour ago": case(
        ONE_ROW, author={"account_expires_at": RUN_TIME - HOUR}
    ),
    "an author expired a day ago": case(
        NO_ROW, author={"account_expires_at": RUN_TIME - DAY}
    ),
    "a second visit on the chart": case(ONE_ROW, Case.visit_again),
    "a visit in archive 99": case(ONE_ROW, visit={"archive_type": 99}),
    "everything in archive 99": case(
        NO_ROW, visit={"archive_type": 99}, note={"archive_type": 99}
    ),
    "a change in another archive": case(NO_ROW, change={"archive_type": 1}),
    "written exactly a year ago": case(NO_ROW, note={"authored_at": YEAR_AGO}),
    "written just under a year ago": case(
        ONE_ROW, note={"authored_at": YEAR_AGO + MICROSECOND}
    ),
    "a flowsheet": case(NO_ROW, note={"entry_type": 3}),
    "a cancelled note": case(NO_ROW, note={"is_canceled": 1}),
    "an unknown template": case(NO_ROW, note={"template_id": 404}),
    "an ended visit without end times": case(NO_ROW, visit={"visit_status": "DSC"}),
    "an old discharge but a recent closing": case(
        ONE_ROW,
        visit={"visit_status": "CLS", "discharged_at": YEAR_AGO, "closed_at": NOON},
    ),
    "a missing category": case([{"note_type": "A Note"}], Case.categorize),
    "an inactive category": case(
        [{"note_type": "A Note"}], lambda c: c.categorize(sub_category="Old", active=0)
    ),
    "only a master category": case(
        [{"note_type": "Ward"}],
        lambda c: c.categorize(master_category="Ward", active=1),
    ),
    "a cancelled status": case(
        [{"status_label": "Cancelled"}], change={"status_code": 8}
    ),
    "an unknown status": case(
        [{"status_label": PINNED_RUN.unknown_status_label}],
        lambda c: c.change(status_code=None),
        change={"status_code": 10},
    ),
    "two live attestations": case(
        [{"attestation_present": "Yes"}], *[lambda c: c.observe(ATTESTATION_ITEM)] * 2
    ),
    "attestations that do not count": case(
        [{"attestation_present": "No"}],
        lambda c: c.observe(ATTESTATION_ITEM, is_canceled=1),
        lambda c: c.observe(ATTESTATION_ITEM, recorded_at=YEAR_AGO),
        lambda c: c.observe(ATTESTATION_ITEM, chart_id=404),
    ),
    "several services": case(
        [{"service": "Renal"}],
        lambda c: c.observe(SERVICE_ITEM, "cardiac", None),
        lambda c: c.observe(SERVICE_ITEM, "Renal", "Trauma"),
    ),
    "services that do not count": case(
        [{"service": None}],
        lambda c: c.observe(SERVICE_ITEM, "Renal", active=0),
        lambda c: c.observe(OLD_SERVICE_ITEM, "Renal"),
        lambda c: c.observe(ATTESTATION_ITEM, "Agreed"),
    ),
    "a signature is still awaited": case(ONE_ROW, note={"to_be_signed": 1}),
    "final but not signed in full": case(ONE_ROW, change={"signature_status": 1}),
}


@pytest.fixture(scope="module")
def by_case(spark, tmp_path_factory):
    """Return a function that runs a query over all cases and groups its rows by case title."""
    hospital = Hospital.with_catalogs()
    title_by_note_id = {}
    for title, (_, steps, setup) in CASES.items():
        scenario = Case(hospital, **setup)
        for step in steps:
            step(scenario)
        title_by_note_id[scenario.note["note_id"]] = title
    source = hospital.write(tmp_path_factory.mktemp("cases"))

    def run_query(query, *args, **kwargs):
        rows_by_case = defaultdict(list)
        for row in query(spark, source, *args, **kwargs).collect():
            rows_by_case[title_by_note_id[row.note_id]].append(row)
        return rows_by_case

    return run_query


@pytest.fixture(scope="module")
def report(by_case):
    return by_case(plans.daily_notes_report)


@pytest.mark.parametrize("title", CASES)
def test_report_rule(report, title):
    expected = CASES[title][0]
    columns = expected[0] if expected else ()
    actual = [{column: row[column] for column in columns} for row in report[title]]
    assert sorted(actual, key=repr) == expected


def test_activity_retains_duplicates_and_null_timestamps(by_case):
    activity = by_case(plans.note_activity)
    assert len(activity["an identical second change"]) == 2
    assert [row.signed_at for row in activity["never written"]] == [None]


def test_finalized_filter_applies_before_selecting_latest_change(by_case):
    finalized = by_case(plans.finalized_notes_report)
    assert [row.signed_at for row in finalized["latest goes by written time"]] == [NOON]
    assert [row.status_label for row in finalized["a tie between statuses"]] == [
        "Finalized"
    ]
    assert not finalized["a signature is still awaited"]
    assert not finalized["final but not signed in full"]
    assert not finalized["a cancelled status"]


def test_multi_day_window_covers_midnight_gap_and_keeps_only_latest_change(by_case):
    rerun = by_case(plans.report_for_window, start=DAY_START, end=DAY_START + 2 * DAY)
    assert len(rerun["changed within the last second"]) == 1
    (latest,) = rerun["a later change outside the window"]
    assert latest.status_label == "Incomplete"


def test_explicit_default_window_matches_daily_report(by_case, report):
    rerun = by_case(plans.report_for_window, start=DAY_START, end=LAST_SECOND)
    for title in CASES:
        assert_same_rows(rerun[title], report[title])


def test_roster_excludes_accounts_expired_by_future_window_start(spark, tmp_path):
    hospital = Hospital.with_catalogs()
    start = RUN_TIME + DAY
    hospital.provider("Resident", account_expires_at=start)
    unexpired_id = hospital.provider("Resident", account_expires_at=start + MICROSECOND)
    config = replace(PINNED_RUN, window=(start, start + DAY))
    roster = plans.provider_roster(spark, hospital.write(tmp_path), config)
    assert [row.provider_id for row in roster.collect()] == [unexpired_id]


def test_site_config_overrides_report_rules(by_case):
    config = replace(
        PINNED_RUN,
        entry_types=(1, 3),
        lookback_days=366,
        service_item="SERVICE topic old",
    )
    site_report = by_case(plans.daily_notes_report, config)
    assert site_report["a flowsheet"] and site_report["written exactly a year ago"]
    assert [row.service for row in site_report["services that do not count"]] == [
        "Renal"
    ]


@pytest.mark.parametrize(
    "query",
    [plans.daily_notes_report, plans.report_for_window, plans.finalized_notes_report],
)
def test_report_sort_order(spark, tangled, query):
    def get_sort_key(row):
        texts = [
            text and text.rstrip(" ").lower()
            for text in (row.patient_name, row.note_type)
        ]
        return [(key is not None, key) for key in (*texts, row.service_at, row.note_id)]

    sort_keys = [get_sort_key(row) for row in query(spark, tangled).collect()]
    assert len(sort_keys) > 20 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("query", "schema"),
    [(plans.note_activity, ACTIVITY_SCHEMA), (plans.daily_notes_report, REPORT_SCHEMA)],
)
def test_output_matches_declared_schema(spark, empty, query, schema):
    assert query(spark, empty).schema.simpleString() == schema.simpleString()
