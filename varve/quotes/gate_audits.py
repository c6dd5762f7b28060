"""Standalone, read-only audits that run each quote quality gate against stored data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from varve.lake.lake import Lake
from varve.lake.runs import utc_now
from varve.operators.frames import literal_frame
from varve.quotes.bronze import FAILURE_COUNT_COLUMNS, quality_counts
from varve.quotes.datasets import latest_bronze_partitions, read_latest_bronze
from varve.quotes.raw import Delivery, find_raw_faults
from varve.quotes.years import extract_file_year, year_range

PASSED = "passed"

SUMMARY_SCHEMA = "gate string, year int, status string, records bigint, faults bigint, failed_checks string"


@dataclass(frozen=True)
class YearAudit:
    """A quality gate's result for one year: the record count (None if no file exists) and failure count per check."""

    year: int
    records: int | None
    failed: Mapping[str, int]

    @property
    def status(self) -> str:
        return (
            "missing" if self.records is None else "failed" if self.failed else PASSED
        )

    def __str__(self) -> str:
        checks = ", ".join(
            f"{count} {name}" if count else name
            for name, count in sorted(self.failed.items())
        )
        return f"{self.year} {self.status}" + (f" ({checks})" if checks else "")


@dataclass(frozen=True)
class GateAudit:
    """A quality gate's results for all requested years. `findings` stays a DataFrame because it can be large."""

    gate: str
    years: list[YearAudit]
    findings: DataFrame

    @property
    def passed(self) -> bool:
        """Whether every requested year is present and passed all checks."""
        return not self.problems()

    def problems(self) -> list[str]:
        return [
            f"{self.gate} {audit}" for audit in self.years if audit.status != PASSED
        ]

    def summary(self) -> DataFrame:
        """Return one row per year with its `status`, `records`, `faults` and the names of its `failed_checks`."""

        def to_row(audit: YearAudit) -> tuple:
            fault_count = sum(audit.failed.values())
            check_names = " | ".join(sorted(audit.failed))
            return (
                self.gate,
                audit.year,
                audit.status,
                audit.records or 0,
                fault_count,
                check_names,
            )

        return literal_frame(
            self.findings.sparkSession, map(to_row, self.years), SUMMARY_SCHEMA
        )


def audit_raw(
    spark: SparkSession, raw_dir: str, first_year: int, last_year: int
) -> GateAudit:
    """Validate the structure of the files in `raw_dir`.

    `records` counts lines, and each finding includes its file and line number. A year with an empty file is
    reported as failed, and a year with no file as missing.
    """
    years = year_range(first_year, last_year)
    delivery = Delivery.from_folder(spark, raw_dir, years, utc_now())
    file_year = extract_file_year("source_file")
    findings = find_raw_faults(delivery).select(
        file_year.alias("year"), "fault", "source_file", "line_no", "width"
    )
    per_file = delivery.lines.groupBy("source_file").count()
    line_counts = dict.fromkeys(delivery.listed_years(), 0) | dict(
        per_file.groupBy(file_year).sum("count").collect()
    )
    failed = {year: {} for year in years}
    for year, fault, count in findings.groupBy("year", "fault").count().collect():
        failed[year][fault] = count
    return GateAudit(
        "raw",
        [YearAudit(year, line_counts.get(year), failed[year]) for year in years],
        findings,
    )


def audit_bronze(lake: Lake, first_year: int, last_year: int) -> GateAudit:
    """Validate each year's latest Bronze snapshot.

    `records` counts trades, and each finding is a failed check with its failure count.
    """
    years = year_range(first_year, last_year)
    audits = {year: YearAudit(year, None, {}) for year in years}
    for counts in quality_counts(
        read_latest_bronze(lake, audits.keys() & latest_bronze_partitions(lake))
    ).collect():
        failed = (
            {name: counts[name] for name in FAILURE_COUNT_COLUMNS if counts[name]}
            if counts.total
            else {"no_trades": 0}
        )
        audits[counts.year] = YearAudit(counts.year, counts.total, failed)
    findings = [
        (audit.year, *check)
        for audit in audits.values()
        for check in audit.failed.items()
    ]
    return GateAudit(
        "bronze",
        list(audits.values()),
        literal_frame(lake.spark, findings, "year int, fault string, trades bigint"),
    )
