"""Line accounting and quarantine: what each job counted, defaulted or rejected.

The three jobs read the same lines under different rules, so their totals
can disagree. These views make the difference explicit: every record is
counted, sent to 'default' (second-generation hour job only) or rejected,
and every rejected record can be listed with a reason instead of failing the
batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchboard.functions import lines as L
from searchboard.operators._keyed import derive_once

JOBS = ("topics", "hours_v1", "hours_v2")


def rejection_reasons(line: Column) -> dict[str, Column]:
    """Reason each job rejects ``line``, NULL when the job accepts it."""
    f = line
    null_value = line.isNull()
    return {
        "topics": F.when(null_value, "null_value").when(
            L.field_count(f) < L.MIN_TOPIC_FIELDS, "too_few_fields"
        ),
        "hours_v1": F.when(null_value, "null_value").when(
            F.instr(L.field(f, 1), ":") == 0, "no_colon"
        ),
        "hours_v2": F.when(null_value, "null_value").when(
            (L.field_count(f) == L.LINE_WIDTH) & (F.instr(L.trimmed_time(f), ":") == 0),
            "no_colon",
        ),
    }


def _outcomes(lines: DataFrame, once_per: str | None) -> DataFrame:
    line = F.col("line")
    reasons = rejection_reasons(line)
    f = line
    defaulted = line.isNotNull() & (L.field_count(f) != L.LINE_WIDTH)
    return derive_once(
        lines,
        once_per,
        *(reasons[job].isNotNull().alias(f"{job}_rejected") for job in JOBS),
        defaulted.alias("hours_v2_default"),
    )


def line_accounting(lines: DataFrame, once_per: str | None = "rec_id") -> DataFrame:
    """One row per job: records, counted, default_lines and rejected.

    counted + default_lines + rejected = records for every job. One pass
    over the records and one global aggregate, then three rows.
    """
    o = _outcomes(lines, once_per)
    totals = o.agg(
        F.count("*").alias("records"),
        *(F.count_if(F.col(f"{job}_rejected")).alias(f"{job}_rejected") for job in JOBS),
        F.count_if(F.col("hours_v2_default")).alias("hours_v2_default"),
    )
    rows = []
    for job in JOBS:
        default = F.col("hours_v2_default") if job == "hours_v2" else F.lit(0).cast("bigint")
        rejected = F.col(f"{job}_rejected")
        rows.append(
            F.struct(
                F.lit(job).alias("job"),
                F.col("records").alias("records"),
                (F.col("records") - rejected - default).alias("counted"),
                default.alias("default_lines"),
                rejected.alias("rejected"),
            )
        )
    return totals.select(F.inline(F.array(*rows)))


def quarantine(
    lines: DataFrame, once_per: str | None = "rec_id", keys: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (record, job) the job rejects: the record key, job, reason and line.

    ``keys`` names further columns that identify a line (such as file name
    and line number for collected log files).
    """
    line = F.col("line")
    reasons = rejection_reasons(line)
    tagged = F.filter(
        F.array(*(F.struct(F.lit(job).alias("job"), reasons[job].alias("reason")) for job in JOBS)),
        lambda r: r["reason"].isNotNull(),
    )
    keep = ([once_per] if once_per else []) + list(keys)
    rejected = lines.where(F.size(tagged) > 0)
    rows = derive_once(rejected, once_per, *[F.col(k) for k in keys], line)
    return rows.select(*keep, F.inline(tagged), "line")


def quarantine_for(
    lines: DataFrame, job: str, once_per: str | None = "rec_id", keys: tuple[str, ...] = ()
) -> DataFrame:
    """Rejected records of one job; only that job's rule is applied to the lines."""
    line = F.col("line")
    reason = rejection_reasons(line)[job]
    keep = ([once_per] if once_per else []) + list(keys)
    rows = derive_once(lines.where(reason.isNotNull()), once_per, *[F.col(k) for k in keys], line)
    return rows.select(*keep, F.lit(job).alias("job"), reason.alias("reason"), "line")


def fail_on_rejects(lines: DataFrame, job: str) -> DataFrame:
    """Pass ``lines`` through, raising an error in the task on the first rejected line.

    For callers that prefer a failed batch to a quarantine table.
    """
    reason = rejection_reasons(F.col("line"))[job]
    failure = F.raise_error(F.concat(F.lit(f"{job} rejects a line: "), reason))
    return lines.where(F.when(reason.isNotNull(), failure).isNull())
