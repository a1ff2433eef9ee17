"""Row-by-row builder for small source datasets. All people and records are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chartcue.config import PINNED_RUN
from chartcue.sources.schemas import SOURCE_SCHEMAS

RUN_TIME = PINNED_RUN.run_time
DAY_START = datetime(2024, 1, 15)
NOON = DAY_START + timedelta(hours=12)
MICROSECOND = timedelta(microseconds=1)

TEMPLATE, CATEGORY = 1, 1
UMBRELLA_GROUP = 1
CARDIOLOGY = 2
SURGERY = 3
ANESTHESIA = 4
ATTESTATION_ITEM = 1
SERVICE_ITEM = 2
OLD_SERVICE_ITEM = 3


def write_rows(path, table, rows):
    """Write dicts to a single Parquet file with the table's schema. Omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(SOURCE_SCHEMAS[table])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class Hospital:
    """Builder for the twelve source tables, held as lists of dicts. Rows are valid by default."""

    def __init__(self):
        self.tables = {name: [] for name in SOURCE_SCHEMAS}
        # Start above 2^53 so that an accidental cast to double shows up as precision loss.
        self._last_id = 9_100_000_000_000_000

    @classmethod
    def read(cls, source):
        hospital = cls()
        for name in SOURCE_SCHEMAS:
            hospital.tables[name] = pq.read_table(
                f"{source}/{name}.parquet"
            ).to_pylist()
        return hospital

    @classmethod
    def with_catalogs(cls):
        hospital = cls()
        hospital.add("note_templates", template_id=TEMPLATE, category_id=CATEGORY)
        hospital.add(
            "review_categories", category_id=CATEGORY, sub_category="Progress", active=1
        )
        for group_id, name in enumerate(
            ["All Physicians", "Cardiology", "Surgery", "Anesthesia"], 1
        ):
            hospital.add("signature_groups", group_id=group_id, description=name)
        item_names = ["Attestation Statement 2", "Service Topic ", "service topic old"]
        for item_id, name in enumerate(item_names, 1):
            hospital.add("observation_items", item_id=item_id, item_name=name)
        return hospital

    def new_id(self):
        self._last_id += 1
        return self._last_id

    def add(self, table, **row):
        assert row.keys() <= set(SOURCE_SCHEMAS[table].names), row
        self.tables[table].append(row)
        return row

    def provider(self, occupation, code="P1", groups=(), **overrides):
        provider_id = self.new_id()
        self.code(provider_id, code)
        for group_id in groups:
            self.add("user_groups", user_id=provider_id, group_id=group_id)
        defaults = {
            "display_name": f"The {occupation}",
            "active": 1,
            "account_active": 1,
        }
        self.add(
            "providers",
            provider_id=provider_id,
            occupation=occupation,
            **defaults | overrides,
        )
        return provider_id

    def code(self, provider_id, code, **overrides):
        defaults = {"id_type": "Primary ID", "active": 1}
        return self.add(
            "provider_ids",
            provider_id=provider_id,
            id_code=code,
            **defaults | overrides,
        )

    def visit(self, **overrides):
        defaults = {
            "visit_id": self.new_id(),
            "patient_id": self.new_id(),
            "chart_id": self.new_id(),
            "visit_number": "0001",
            "mrn": "0002",
            "patient_name": "A Patient",
            "visit_status": "ADM",
            "archive_type": 0,
        }
        return self.add("visits", **defaults | overrides)

    def note(self, visit, author_id, **overrides):
        defaults = {
            key: visit[key] for key in ("visit_id", "patient_id", "chart_id")
        } | {
            "note_id": self.new_id(),
            "template_id": TEMPLATE,
            "note_name": "A Note",
            "authored_at": DAY_START - timedelta(days=20),
            "archive_type": 0,
            "is_canceled": 0,
            "entry_type": 1,
            "to_be_signed": 0,
        }
        return self.add("notes", author_id=author_id, **defaults | overrides)

    def change(self, note, user_id, at=NOON, **overrides):
        defaults = {
            key: note[key] for key in ("note_id", "patient_id", "archive_type")
        } | {
            "history_at": at,
            "created_at": at,
            "status_code": 7,
            "signature_status": 4,
        }
        return self.add("note_history", user_id=user_id, **defaults | overrides)

    def observation(self, note, item_id, *values, active=1, **overrides):
        doc_keys = {
            "observation_doc_id": self.new_id(),
            "patient_id": note["patient_id"],
        }
        for value in values:
            self.add("observation_values", **doc_keys, item_value=value, active=active)
        defaults = {key: note[key] for key in ("note_id", "chart_id")} | {
            "observation_id": self.new_id(),
            "recorded_at": NOON,
            "is_canceled": 0,
        }
        return self.add(
            "observations", item_id=item_id, **doc_keys | defaults | overrides
        )

    def write(self, folder, folders=()):
        """Write all tables to `folder` and return its path. Those in `folders` are directories."""
        for name, rows in self.tables.items():
            part_suffix = "/part-0.parquet" if name in folders else ""
            write_rows(f"{folder}/{name}.parquet{part_suffix}", name, rows)
        return str(folder)
