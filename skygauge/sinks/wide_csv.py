"""Write preformatted lines as CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.operators.joins import deal_out

# Each line is written as a single field, so the CSV writer must not quote or trim it.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\n",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 0,
}


def write_line_files(lines: DataFrame, partition_by: Sequence[str], path: str) -> None:
    """Write one file per partition, sorted by ``line_no``. ``path`` must not already exist.

    The ``partition_by`` columns become nested directories with URL-encoded values.
    """
    (
        deal_out(lines, partition_by)
        .withColumns(
            {name: F.url_encode(F.col(name).cast("string")) for name in partition_by}
        )
        .sortWithinPartitions(*partition_by, "line_no")
        .select(*partition_by, "line")
        .write.partitionBy(*partition_by)
        .options(**_VERBATIM_CSV_OPTIONS)
        .csv(path)
    )
