"""Data quality checks to run on the source tables before a report."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.codes import decode_code, is_true
from chartcue.functions.text import normalize_text
from chartcue.operators.filters import filter_not_null
from chartcue.operators.joins import join_role
from chartcue.plans.activity import HISTORY_KEYS
from chartcue.plans.scope import VISIT_KEYS
from chartcue.sources.schemas import NOTE_KEYS, TEXT, UNIQUE_KEYS
from chartcue.sources.tables import read_tables

# Foreign keys that the report joins on, each mapped to the column it references.
FOREIGN_KEYS = {
    "provider_ids.provider_id": "providers.provider_id",
    "user_groups.user_id": "providers.provider_id",
    "user_groups.group_id": "signature_groups.group_id",
    "notes.author_id": "providers.provider_id",
    "notes.visit_id": "visits.visit_id",
    "notes.template_id": "note_templates.template_id",
    "note_templates.category_id": "review_categories.category_id",
    "note_history.user_id": "providers.provider_id",
    "note_history.note_id": "notes.note_id",
    "observations.note_id": "notes.note_id",
    "observations.item_id": "observation_items.item_id",
    "observation_values.observation_doc_id": "observations.observation_doc_id",
}

# Text columns whose values are often entered with inconsistent case or trailing spaces.
SPELLING_VARIANT_COLUMNS = (
    "providers.occupation",
    "provider_ids.id_type",
    "visits.visit_status",
    "notes.note_name",
    "observation_values.item_value",
)


def source_schema_check(spark: SparkSession, source: str) -> DataFrame:
    """Count rows, nulls and blank strings for each declared column, in one scan per table.

    Raises:
        SchemaError: If a column is missing or has the wrong type.
    """

    def profile_column(table: str, field: StructField) -> Column:
        is_blank = F.rtrim(field.name) == "" if field.dataType == TEXT else F.lit(False)
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
            F.count_if(is_blank).alias("blank_count"),
        )

    profiles = [
        df.agg(
            F.array([profile_column(name, field) for field in df.schema]).alias(
                "columns"
            )
        )
        for name, df in read_tables(spark, source).items()
    ]
    return reduce(DataFrame.union, profiles).select(F.inline("columns"))


def source_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Count null and duplicate keys in each table that requires a unique key."""
    profiles = [
        df.groupBy(F.col(UNIQUE_KEYS[name]).alias("key"))
        .count()
        .select(
            F.lit(name).alias("table_name"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.isnull("key"), F.col("count")))).alias(
                "null_count"
            ),
            F.count_if(F.isnotnull("key") & (F.col("count") > 1)).alias(
                "repeated_keys"
            ),
        )
        for name, df in read_tables(spark, source, *UNIQUE_KEYS).items()
    ]
    return reduce(DataFrame.union, profiles)


def broken_references(spark: SparkSession, source: str) -> DataFrame:
    """For each foreign key, count the orphaned rows that the report's joins would drop."""
    tables = read_tables(spark, source)

    def select_keys(fk: str, column_path: str, is_child: bool) -> DataFrame:
        table, column = column_path.split(".")
        return tables[table].select(F.lit(fk), column, F.lit(is_child))

    # A null placeholder row keeps each foreign key in the output even if its tables are empty.
    key_dfs = [
        spark.range(1).select(
            F.explode(F.lit(list(FOREIGN_KEYS))), F.lit(None), F.lit(False)
        )
    ]
    for fk, parent_key in FOREIGN_KEYS.items():
        key_dfs += [
            select_keys(fk, fk, is_child=True),
            select_keys(fk, parent_key, is_child=False),
        ]

    is_orphan = F.col("key").isNotNull() & ~F.col("found")
    return (
        reduce(DataFrame.union, key_dfs)
        .toDF("link_name", "key", "referring")
        .groupBy("link_name", "key")
        .agg(
            F.count_if("referring").alias("uses"),
            F.bool_or(~F.col("referring")).alias("found"),
        )
        .groupBy("link_name")
        .agg(
            F.sum("uses").alias("row_count"),
            F.sum(F.when(F.isnull("key"), F.col("uses")).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(F.when(is_orphan, F.col("uses")).otherwise(0)).alias("broken_count"),
            F.count_if(is_orphan).alias("missing_keys"),
        )
    )


def key_disagreements(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Count child rows whose patient, chart or archive type differs from their parent row's.

    The report uses all of these as join keys, so it drops such rows even though the foreign key is
    valid. A null on either side counts as a mismatch.
    """
    tables = read_tables(
        spark, source, "visits", "notes", "note_history", "observations"
    )
    archive_type = F.col("archive_type")
    remapped_archive_type = decode_code(
        archive_type, config.archive_remap, archive_type
    )
    visits = tables["visits"].withColumn("archive_type", remapped_archive_type)
    parents = {
        "notes": (visits, (*VISIT_KEYS, "archive_type")),
        "note_history": (tables["notes"], HISTORY_KEYS),
        "observations": (tables["notes"], NOTE_KEYS),
    }

    def count_mismatches(child_table: str) -> DataFrame:
        parent_df, (join_key, *denormalized_keys) = parents[child_table]
        counts = [
            F.struct(
                F.lit(f"{child_table}.{key}").alias("copied_key"),
                F.count("*").alias("linked_count"),
                F.count_if(~is_true(F.col(key) == F.col(f"parent_{key}"))).alias(
                    "differ_count"
                ),
            )
            for key in denormalized_keys
        ]
        joined_df = join_role(
            tables[child_table], parent_df, join_key, join_key, "parent", "inner"
        )
        return joined_df.agg(F.array(counts).alias("counts"))

    return reduce(DataFrame.union, map(count_mismatches, parents)).select(
        F.inline("counts")
    )


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Return normalized values that have multiple raw spellings, with the most frequent one."""
    columns = {path: path.split(".") for path in SPELLING_VARIANT_COLUMNS}
    tables = read_tables(spark, source, *(table for table, _ in columns.values()))
    spellings = [
        filter_not_null(tables[table], column).select(F.lit(path), column)
        for path, (table, column) in columns.items()
    ]
    most_frequent_first = F.struct(-F.col("count"), "spelling")
    return (
        reduce(DataFrame.union, spellings)
        .toDF("source", "spelling")
        .groupBy("source", "spelling")
        .count()
        .groupBy("source", normalize_text("spelling").alias("text_key"))
        .agg(
            F.count("*").alias("spelling_count"),
            F.sum("count").alias("row_count"),
            F.min_by("spelling", most_frequent_first).alias("usual_spelling"),
        )
        .filter(F.col("spelling_count") > 1)
    )
