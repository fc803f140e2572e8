"""Human-readable report output: CSV folders and console previews."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from eventlens.sources.folders import replacing

# Use standard CSV quoting and preserve whitespace. Nulls are written as empty cells and empty strings as "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


def write_csv(report: DataFrame, path: str, name: str) -> None:
    """Write the report as CSV to the folder ``path``, overwriting a previous report with the same ``name``."""
    with replacing(report.sparkSession, path, name):
        report.write.save(path, "csv", mode="overwrite", **CSV_OPTIONS)


def write_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """Write each report to a CSV subfolder named after it, overwriting the previous version."""
    for name, report in reports.items():
        write_csv(report, f"{folder}/{name}", name)


def preview_reports(reports: Mapping[str, DataFrame], num_rows: int = 20) -> None:
    """Print the first ``num_rows`` rows of each report, sorted by its first column."""
    for name, report in reports.items():
        print(name)
        report.orderBy(report.columns[0]).show(num_rows, truncate=False)
