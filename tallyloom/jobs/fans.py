"""Job that builds a roster of fans for each club."""

from pyspark.sql import SparkSession

from tallyloom.jobs.common import Report, write_and_read_back
from tallyloom.operators.fans import label_clubs, paginate_rosters, merge_roster_pages
from tallyloom.sources.files import Paths, read_csv_columns


def club_roster(
    spark: SparkSession,
    source: Paths,
    output: str,
    paged: bool = False,
    multi_line: bool = False,
) -> Report:
    """Read CSV files of fans and write each club's sorted names as one JSON line.

    A line is limited to 2 GB. For larger clubs, `paged` writes one line per page of names, so no
    task processes more than a page. With `multi_line`, quoted fields may span lines.
    """
    pages = paginate_rosters(
        label_clubs(read_csv_columns(spark, source, ["name", "club"], multi_line))
    )
    return Report(
        {
            "rosters": write_and_read_back(
                pages if paged else merge_roster_pages(pages), output
            )
        }
    )
