"""Test reading source tables and persisting intermediate and final results."""

import csv
import itertools
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chartcue import audits, plans, streaming
from chartcue.operators.joins import join_skew_aware
from chartcue.sources.clustered import write_clustered
from chartcue.sources.delimited import read_delimited, write_delimited
from chartcue.sources.published import PublishedTable
from chartcue.sources.schemas import DATE, ID, SOURCE_SCHEMAS, TEXT, TIME, build_schema
from chartcue.sources.scratch import (
    SCRATCH_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
    stage_result,
)
from chartcue.sources.tables import SchemaError, scan_table
from tests.support.compare import assert_matches_spec, assert_same_rows, final_plan
from tests.support.hospital import Hospital, write_rows
from tests.support.work import measured_work

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


class TestSourceTables:
    def test_schema_error_lists_all_missing_and_mistyped_columns(self, spark, tmp_path):
        source = Hospital().write(tmp_path)
        mistyped = pa.table({"user_id": [1.0], "group_id": [1]})
        pq.write_table(mistyped, f"{source}/user_groups.parquet")
        message = "user_groups.user_id is double, not bigint; user_groups.expires_at is missing"
        with pytest.raises(SchemaError, match=message):
            plans.daily_notes_report(spark, source)

    @pytest.mark.parametrize(
        ("column", "stored_as", "problem"),
        [
            ("archive_type", None, "note_history.archive_type is missing"),
            ("created_at", None, "note_history.created_at is missing"),
            ("user_id", pa.string(), "note_history.user_id is string, not bigint"),
        ],
    )
    def test_schema_drift_in_one_file_fails_run(
        self, spark, tmp_path, column, stored_as, problem
    ):
        hospital = Hospital.with_catalogs()
        hospital.change(hospital.note(hospital.visit(), None), 1)
        source = hospital.write(tmp_path / "a source", folders=["note_history"])
        history = pq.read_table(f"{source}/note_history.parquet")
        drifted = history.drop_columns(column)
        if stored_as:
            drifted = drifted.append_column(column, history[column].cast(stored_as))
        pq.write_table(drifted, f"{source}/note_history.parquet/part-1.parquet")
        for query in (plans.daily_notes_report, audits.source_schema_check):
            with pytest.raises(SchemaError, match=f"{problem} in .*part-1.parquet"):
                query(spark, source)
        with pytest.raises(StreamingQueryException, match=f"note_history.*{column}"):
            streaming.stream_current_status(spark, source)

    def test_schema_validation_reads_only_parquet_footers(self, spark, tmp_path):
        for part in range(3):
            groups = [{"group_id": part, "description": "A Group"}]
            write_rows(
                tmp_path / f"signature_groups.parquet/{part}.parquet",
                "signature_groups",
                groups,
            )
        with measured_work(spark) as metrics:
            table = scan_table(spark, str(tmp_path), "signature_groups")
        assert metrics.read == 0 and table.count() == 3
        pq.write_table(
            pa.table({"group_id": [3]}), tmp_path / "signature_groups.parquet/3.parquet"
        )
        with pytest.raises(
            SchemaError, match="signature_groups.description is missing"
        ):
            scan_table(spark, str(tmp_path), "signature_groups")

    def test_scan_prunes_date_partitions(self, spark, tmp_path):
        for day, count in ((MONDAY, 2), (TUESDAY, 1000)):
            path = tmp_path / f"note_history.parquet/history_date={day}/0.parquet"
            write_rows(path, "note_history", [{"note_id": 1}] * count)
        with measured_work(spark) as metrics:
            assert (
                scan_table(spark, str(tmp_path), "note_history", [MONDAY]).count() == 2
            )
        assert metrics.read < 10

    def test_scan_ignores_extra_columns_and_column_name_case(self, spark, tmp_path):
        table = pa.table({"extra": ["x"], "CATEGORY_ID": [2], "Template_Id": [1]})
        pq.write_table(table, tmp_path / "note_templates.parquet")
        (row,) = scan_table(spark, str(tmp_path), "note_templates").collect()
        assert row.asDict() == {"template_id": 1, "category_id": 2}

    def test_reads_from_catalog_database(self, spark, tangled):
        spark.sql("CREATE DATABASE ward")
        for name in ("providers", "user_groups", "signature_groups"):
            scan_table(spark, tangled, name).write.saveAsTable(f"ward.{name}")
        divisions = plans.provider_division(spark, "catalog:ward")
        assert_matches_spec(divisions, tangled, "provider_division")

    def test_schema_check_counts_nulls_and_blanks_per_column(self, spark, tangled):
        expected = []
        for table, rows in Hospital.read(tangled).tables.items():
            for column in SOURCE_SCHEMAS[table].names:
                values = [row[column] for row in rows]
                blanks = sum(
                    isinstance(value, str) and not value.strip(" ") for value in values
                )
                expected.append((table, column, len(rows), values.count(None), blanks))
        assert_same_rows(audits.source_schema_check(spark, tangled).collect(), expected)

    def test_key_check_counts_null_and_duplicate_ids(self, spark, tmp_path):
        hospital = Hospital()
        for note_id in (1, 1, 1, 2, None, None):
            hospital.add("notes", note_id=note_id)
        actual = audits.source_key_check(spark, hospital.write(tmp_path)).filter(
            "row_count > 0"
        )
        assert_same_rows(actual.collect(), [("notes", 6, 2, 1)])


class TestScratch:
    @pytest.fixture
    def scratch_root(self, spark, monkeypatch):
        """Return a function that patches the scratch directory, which is fixed at Spark startup."""
        overrides, conf_get = {}, spark.conf.get
        monkeypatch.setattr(
            spark.conf,
            "get",
            lambda key, *args: overrides.get(key, conf_get(key, *args)),
        )
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        return lambda root: overrides.update({SCRATCH_SETTING: root})

    def test_materialize_writes_to_configured_scratch_dir(
        self, spark, scratch_root, tmp_path
    ):
        scratch_root(str(tmp_path))
        files = materialize(spark.range(3)).inputFiles()
        assert files and all(str(tmp_path) in path for path in files)

    def test_scratch_dir_is_optional_only_in_local_mode(
        self, spark, scratch_root, monkeypatch
    ):
        scratch_root(None)
        assert scratch_folder(spark, "test") != scratch_folder(spark, "test")
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        with pytest.raises(RuntimeError, match=SCRATCH_SETTING):
            scratch_folder(spark, "test")

    def test_scope_cleans_up_only_its_own_tables(self, spark, scratch_files):
        outer_df = materialize(spark.range(3))
        files_before = scratch_files()
        with pytest.raises(ZeroDivisionError), scratch_scope():
            materialize(outer_df)
            assert len(scratch_files() - files_before) == 1
            raise ZeroDivisionError
        assert scratch_files() == files_before and outer_df.count() == 3

    def test_stage_result_replaces_stale_view_and_cleans_up_on_failure(self, spark):
        stale_df = spark.range(11).persist()
        new_df = spark.range(22)
        stale_df.createOrReplaceTempView("stage")
        with pytest.raises(ZeroDivisionError), stage_result(new_df, "stage"):
            assert not stale_df.storageLevel.useMemory and spark.catalog.isCached(
                "stage"
            )
            assert spark.table("stage").count() == 22
            raise ZeroDivisionError
        assert not new_df.storageLevel.useMemory and not spark.catalog.tableExists(
            "stage"
        )


class TestPublishedTable:
    SCHEMA = build_schema(day=DATE, value=ID)

    @pytest.fixture
    def reopen(self, spark, tmp_path):
        return lambda: PublishedTable(
            spark, str(tmp_path / "a table"), self.SCHEMA, "day"
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda *rows: spark.createDataFrame(list(rows), self.SCHEMA)

    def test_overwrites_only_listed_partitions_even_with_empty_input(
        self, reopen, rows
    ):
        reopen().replace(rows((MONDAY, 1), (TUESDAY, 2)))
        reopen().replace(rows(), [TUESDAY])
        assert_same_rows(reopen().read().collect(), [(MONDAY, 1)])
        assert reopen().partitions == {"2024-01-15", "2024-01-16"}
        (superseded,) = reopen().superseded_folders()
        assert "day=2024-01-16" in superseded and Path(superseded).is_dir()

    def test_failed_write_leaves_table_unchanged(self, reopen, rows):
        reopen().replace(rows((MONDAY, 1)))
        failing_df = rows((MONDAY, 2), (MONDAY, 0)).withColumn(
            "value", F.lit(4) % F.col("value")
        )
        with pytest.raises(Exception, match="BY_ZERO"):
            reopen().replace(failing_df, [MONDAY])
        with pytest.raises(ValueError, match="outside"):
            reopen().replace(rows((MONDAY, 3)), [TUESDAY])
        reopen().replace(rows((TUESDAY, 5)), [TUESDAY])
        assert_same_rows(reopen().read().collect(), [(MONDAY, 1), (TUESDAY, 5)])

    def test_rejects_concurrent_writer(self, reopen, rows):
        first, second = reopen(), reopen()
        first.replace_partition(MONDAY, rows((MONDAY, 1)))
        with pytest.raises(FileExistsError):
            second.replace_partition(TUESDAY, rows((TUESDAY, 2)))
        assert_same_rows(reopen().read().collect(), [(MONDAY, 1)])


class TestDelimitedText:
    SCHEMA = build_schema(first=TEXT, key=ID, at=TIME, last=TEXT)

    def test_edge_case_values_round_trip(self, spark, tmp_path):
        # Synthetic strings chosen to exercise quoting, escaping and encoding.
        tokens = [
            "",
            " ",
            ",",
            '"',
            "\\",
            "\t",
            "\n",
            "\r",
            "#",
            "é",
            "\0",
            "\ufeff",
            "𝒜",
        ]
        texts = {"".join(triple) for triple in itertools.product(tokens, repeat=3)}
        texts |= {None, "NULL", "null", "\\N", "007", "x" * 100_000}
        times = [None, datetime(2023, 3, 12, 2, 30, 0, 1), datetime.min, datetime.max]
        rows = [
            (text, 2**63 - 1 - n, times[n % 4], text) for n, text in enumerate(texts)
        ]
        rows.append((None, None, None, None))
        write_delimited(spark.createDataFrame(rows, self.SCHEMA), str(tmp_path / "out"))
        assert_same_rows(
            read_delimited(spark, str(tmp_path / "out"), self.SCHEMA).collect(), rows
        )

        csv_reader_values = []
        for path in tmp_path.glob("out/*.csv"):
            with path.open(newline="", encoding="utf-8") as csv_file:
                csv_reader_values += [
                    record["last"] for record in csv.DictReader(csv_file)
                ]
        assert sorted(csv_reader_values) == sorted(row[-1] or "" for row in rows)

    @pytest.mark.parametrize(
        "content",
        [
            "first,key,at,last\na,1\n",
            "first,key,at,last\na,1,,b,extra\n",
            "first,key,at,last\na,one,,b\n",
            'first,key,at,last\n"a"b",1,,b\n',
            "last,key,at,first\na,1,,b\n",
        ],
    )
    def test_malformed_file_fails_load(self, spark, tmp_path, content):
        # Synthetic records, deliberately malformed for this test.
        (tmp_path / "part-0.csv").write_text(content)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_delimited(spark, str(tmp_path), self.SCHEMA).collect()


class TestClusteredTables:
    def test_join_avoids_shuffle_and_second_write_overwrites(
        self, spark, settings, tmp_path
    ):
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        write_clustered(spark.range(7), "lefts", str(tmp_path), ["id"])
        left_df = write_clustered(spark.range(50), "lefts", str(tmp_path), ["id"])
        right_df = write_clustered(spark.range(30), "rights", str(tmp_path), ["id"])
        joined = join_skew_aware(left_df, right_df, ["id"])
        assert len(joined.collect()) == 30 and "Exchange" not in final_plan(joined)

    def test_does_not_overwrite_managed_table(self, spark, tmp_path):
        spark.range(3).write.saveAsTable("managed")
        with pytest.raises(ValueError, match="managed"):
            write_clustered(spark.range(5), "managed", str(tmp_path), ["id"])
        assert spark.table("managed").count() == 3
