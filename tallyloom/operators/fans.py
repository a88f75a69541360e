"""Fan rosters and salary statistics per club."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
)

from tallyloom.functions.numbers import parse_number, integer_divide
from tallyloom.functions.text import PrefixRules, prefix_label
from tallyloom.operators.ordered import prepare_ordered_rows
from tallyloom.operators.ranking import value_at, rank_distinct_values
from tallyloom.operators.scores import filter_not_null
from tallyloom.storage import materialize_lookup_table

FAN_COLUMNS = ("name", "job", "department", "club", "gender", "salary")

# (prefix, label) rules for the roster. Any club starting with "b" is labelled "barcelona".
CLUB_RULES = (("realmadrid", "realmadrid"), ("b", "barcelona"))

NAME_SEPARATOR = ", "
NAMES_PER_PAGE = 100_000


def label_clubs(fans: DataFrame, rules: PrefixRules = CLUB_RULES) -> DataFrame:
    """Return the `club` label and `name` of each fan whose club matches a prefix rule."""
    return filter_not_null(
        fans.select(prefix_label("club", rules).alias("club"), "name"), "club", "name"
    )


def paginate_rosters(
    labelled_fans: DataFrame, names_per_page: int = NAMES_PER_PAGE
) -> DataFrame:
    """Split each club's sorted fan names into pages, numbered from 1 and built in parallel."""
    fans = labelled_fans.withColumn("row_id", monotonically_increasing_id())
    numbered = prepare_ordered_rows(fans, ["club"], ["name", "row_id"]).running_sum(
        {"before": lit(1)}, inclusive=False
    )
    page = integer_divide(col("before"), names_per_page) + 1
    return (
        numbered.frame()
        .groupBy("club", page.alias("page"))
        .agg(
            F.count("*").alias("fan_count"),
            array_join(sort_array(collect_list("name")), NAME_SEPARATOR).alias("names"),
        )
    )


def merge_roster_pages(pages: DataFrame) -> DataFrame:
    """Merge roster pages into one row per club. A club's names must fit in a single string."""
    ordered_names = sort_array(collect_list(struct("page", "names")))["names"]
    return pages.groupBy("club").agg(
        F.sum("fan_count").alias("fan_count"),
        array_join(ordered_names, NAME_SEPARATOR).alias("names"),
    )


def compute_salary_stats(fans: DataFrame) -> DataFrame:
    """Compute the fan count and the mean and exact median salary per trimmed, lowercased club."""
    cleaned = fans.select(
        F.lower(trim("club")).alias("club"), parse_number(col("salary")).alias("salary")
    ).filter(col("club") != "")
    # Sort descending so that null salaries come last and do not shift the median position.
    salary_ranks = rank_distinct_values(cleaned, ["club"], "salary", descending=True)
    non_null_count = F.sum(when(isnotnull("salary"), col("tied")).otherwise(0))
    club_stats = salary_ranks.groupBy("club").agg(
        F.sum("tied").alias("fan_count"),
        non_null_count.alias("salary_count"),
        try_divide(F.sum(col("salary") * col("tied")), non_null_count).alias(
            "mean_salary"
        ),
    )
    count = col("salary_count")
    upper, lower = (
        value_at(integer_divide(count + offset, 2), "salary") for offset in (1, 2)
    )
    return (
        salary_ranks.join(materialize_lookup_table(club_stats, "clubs"), "club")
        .groupBy(*club_stats.columns)
        .agg(((upper + lower) / 2).alias("median_salary"))
    )
