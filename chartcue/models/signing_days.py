"""Days on which an attending signed unlike themselves."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.times import day_of
from chartcue.operators.filters import filter_not_null
from chartcue.operators.joins import join_left_lookup, mark_membership
from chartcue.plans.observations import ATTESTATION_TABLES, get_ever_attested_notes
from chartcue.plans.signing import get_attending_signatures, resident_notes
from chartcue.sources.scratch import materialize
from chartcue.sources.tables import Tables, read_tables

# Six hours each, from midnight.
_DAY_PARTS = ("night", "morning", "afternoon", "evening")
# Each habit is a daily count, with the count that it is a share of.
_RATE_DENOMINATORS = {
    **dict.fromkeys(_DAY_PARTS, "signature_count"),
    "rushed_count": "signature_count",
    "unattested_count": "cosignature_count",
}
# An attending with a short record is compared with their colleagues, who count as this many of the
# attending's own signatures and days.
_PRIOR_SIGNATURES = 20
_PRIOR_DAYS = 5
# The least spread assumed of the logarithm of daily volume, for colleagues who never vary.
_MIN_VOLUME_VARIANCE = 0.05


def _aggregate_daily_signatures(tables: Tables, config: ReportConfig) -> DataFrame:
    """What each attending did on each day. A signature is rushed if its minute has an earlier."""
    signatures = (
        filter_not_null(get_attending_signatures(tables, config), "history_at")
        .select(F.col("user_id").alias("attending_id"), "note_id", "history_at")
        .distinct()
    )
    supervised = mark_membership(
        resident_notes(tables, config).select("note_id"),
        "note_id",
        get_ever_attested_notes(tables, config),
        "attested",
    )
    minute = F.hour("history_at") * 60 + F.minute("history_at")
    day_part = F.floor(F.hour("history_at") / 6)
    return (
        join_left_lookup(signatures, supervised, ["note_id"])
        .groupBy("attending_id", day_of("history_at").alias("signing_date"))
        .agg(
            F.count("*").alias("signature_count"),
            (F.count("*") - F.count_distinct(minute)).alias("rushed_count"),
            F.count("attested").alias("cosignature_count"),
            F.count_if(~F.col("attested")).alias("unattested_count"),
            *[
                F.count_if(day_part == index).alias(part)
                for index, part in enumerate(_DAY_PARTS)
            ],
        )
    )


def _leave_one_out_sum(value: Column) -> Column:
    """The attending's total without the day itself, so that an odd day cannot excuse itself."""
    # An attending has at most one row per calendar day.
    return F.sum(value).over(Window.partitionBy("attending_id")) - value


def _rate_anomaly_score(hits: Column, tries: Column, colleagues_share: float) -> Column:
    """How far a share exceeds the usual one: the root of the binomial likelihood ratio test."""
    usual = (_leave_one_out_sum(hits) + colleagues_share * _PRIOR_SIGNATURES) / (
        _leave_one_out_sum(tries) + _PRIOR_SIGNATURES
    )

    def surprise(seen: Column, chance: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (tries * chance))).otherwise(0.0)

    deviance = 2 * (surprise(hits, usual) + surprise(tries - hits, 1 - usual))
    return F.when(hits > tries * usual, F.sqrt(F.abs(deviance))).otherwise(0.0)


def _volume_anomaly_score(colleagues_mean: float, colleagues_variance: float) -> Column:
    """How many standard deviations the day's log volume lies above the usual one."""
    volume = F.log("signature_count") - colleagues_mean
    days = _leave_one_out_sum(F.lit(1)) + _PRIOR_DAYS
    mean = _leave_one_out_sum(volume) / days
    squares = _leave_one_out_sum(volume * volume) + colleagues_variance * _PRIOR_DAYS
    return F.greatest(
        (volume - mean) / F.sqrt(squares / days - mean * mean), F.lit(0.0)
    )


def unusual_signing_days(
    spark: SparkSession,
    source: str,
    config: ReportConfig = PINNED_RUN,
    threshold: float = 4.0,
) -> DataFrame:
    """Score every day on which an attending signed notes in full against their other days.

    The four scores are roughly standard deviations above the attending's normal: for signing at
    other hours, for signing several notes within a minute, for the number of signatures, and for
    co-signing residents' notes that lack an attestation. A day `is_unusual`, and worth a look by
    compliance, if a score reaches `threshold`; `reason` then names the highest.
    """
    tables = read_tables(
        spark, source, "providers", "note_history", *ATTESTATION_TABLES
    )
    days = materialize(_aggregate_daily_signatures(tables, config))
    colleagues = days.select(
        F.zeroifnull(F.avg(F.log("signature_count"))).alias("mean"),
        F.greatest(
            F.var_pop(F.log("signature_count")), F.lit(_MIN_VOLUME_VARIANCE)
        ).alias("var"),
        *[
            ((F.zeroifnull(F.sum(hits)) + 1) / (F.zeroifnull(F.sum(tries)) + 2)).alias(
                hits
            )
            for hits, tries in _RATE_DENOMINATORS.items()
        ],
    ).first()

    def score(habit: str) -> Column:
        return _rate_anomaly_score(
            F.col(habit), F.col(_RATE_DENOMINATORS[habit]), colleagues[habit]
        )

    scores = {
        "hours": F.greatest(*map(score, _DAY_PARTS)),
        "pace": score("rushed_count"),
        "volume": _volume_anomaly_score(colleagues["mean"], colleagues["var"]),
        "attestation": score("unattested_count"),
    }
    top = F.greatest(*[f"{name}_score" for name in scores])
    highest = F.coalesce(
        *[F.when(F.col(f"{name}_score") == top, name) for name in scores]
    )
    return (
        days.withColumns({f"{name}_score": value for name, value in scores.items()})
        .withColumns(
            {
                "is_unusual": top >= threshold,
                "reason": F.when(top >= threshold, highest),
            }
        )
        .drop(*_DAY_PARTS)
    )
