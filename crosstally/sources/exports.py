"""Export reports to files in a results directory."""

from pyspark.sql import DataFrame

from crosstally.support import files

# Reader and writer options that let a report round-trip losslessly.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


def export_report(
    report_df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a report to a new directory and return it as read back from there.

    Fails if the directory already exists, so an export never overwrites data.
    """
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMAT_OPTIONS)}"
        )
    options = FORMAT_OPTIONS[file_format]
    report_df.write.save(path, file_format, **options)
    return report_df.sparkSession.read.load(
        files.literal(path), file_format, report_df.schema, **options
    )
