"""Data quality checks to run on the raw logs before a refresh."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import moment
from bannercast.operators.combine import union_all
from bannercast.operators.skew import splittable_join
from bannercast.rules import AD_TYPES, DEFAULT_AS_OF
from bannercast.sources.schemas import SCHEMAS, time_column
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import new_shared_path
from bannercast.storage.table import VersionedTable

_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def get_quarantine_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Return the quarantine table: each failing ``row`` as JSON, with its ``copies`` per check."""
    schema = "table_name string, check_name string, copies bigint, row string"
    return VersionedTable(spark, f"{base_dir}/bad_rows", schema)


class LogValidator:
    """Data quality checks for one log table, initialized with the checks common to all logs.

    The first column is treated as a foreign key to ``parent_table``. Duplicate rows are grouped and
    counted first, so each distinct row is checked once.
    """

    def __init__(
        self, sources: Sources, table: str, parent_table: str, as_of: datetime
    ):
        self.table = table
        self._sources = sources
        self._log = sources.table(table)
        self._rows = self._log.groupBy(*self._log.columns).count()
        foreign_key = self._log.columns[0]
        timestamp = F.col(time_column(table))
        is_unmatched = self.missing_from(parent_table, foreign_key)
        self.failing = {
            "null_key": F.col(foreign_key).isNull(),
            "orphan": F.col(foreign_key).isNotNull() & is_unmatched,
            "null_time": timestamp.isNull(),
            "future": timestamp > moment(as_of),
            "repeat": F.col("count") > 1,
        }

    def missing_from(self, lookup_table: str, column: str) -> Column:
        """Join to ``lookup_table`` and return a predicate for a null or unmatched ``column``."""
        match_flag = f"found_in_{lookup_table}"
        key = F.col(SCHEMAS[lookup_table].names[0])
        lookup_keys = self._sources.table(lookup_table).select(
            key.alias(column), F.lit(True).alias(match_flag)
        )
        self._rows = splittable_join(self._rows, lookup_keys, [column], "left")
        return F.col(match_flag).isNull()

    def failures(self) -> DataFrame:
        """Return the rows to quarantine. A row's first occurrence is not counted as a duplicate."""
        failed_checks = F.array(
            *(F.when(condition, name) for name, condition in self.failing.items())
        )
        return (
            self._rows.filter(reduce(or_, self.failing.values()))
            .withColumn("check_name", F.explode(failed_checks))
            .filter("check_name IS NOT NULL")
            .select(
                F.lit(self.table).alias("table_name"),
                "check_name",
                F.expr("if(check_name = 'repeat', count - 1, count) AS copies"),
                F.to_json(F.struct(*self._log.columns), _ROW_JSON_OPTIONS).alias("row"),
            )
        )

    def totals(self) -> DataFrame:
        """Return one row per check with the log's total row count."""
        return self._log.agg(F.count("*").alias("total_rows")).select(
            F.lit(self.table).alias("table_name"),
            F.explode(F.lit(list(self.failing))).alias("check_name"),
            "total_rows",
        )


def build_validators(sources: Sources, as_of: datetime) -> list[LogValidator]:
    """Build validators for the ad log, the click log and each platform's samples."""
    ad_validator = LogValidator(sources, "campaign_log", "creator_info", as_of)
    ad_validator.failing["bad_type"] = F.col("ad_type").isNull() | ~F.col(
        "ad_type"
    ).isin(*AD_TYPES)
    validators = [
        ad_validator,
        LogValidator(sources, "click_tracking", "creator_info", as_of),
    ]
    for platform in sources.platforms:
        sample_validator = LogValidator(
            sources, platform.samples.table, platform.broadcasts.table, as_of
        )
        viewer = F.col(platform.samples.columns["viewer"])
        sample_validator.failing["bad_viewer"] = viewer.isNull() | (viewer < 0)
        sample_validator.failing["bad_category"] = sample_validator.missing_from(
            platform.categories.table, platform.samples.columns["game_id"]
        )
        validators.append(sample_validator)
    return validators


def validate(
    sources: Sources, as_of: datetime, quarantine: VersionedTable
) -> DataFrame:
    """Overwrite the quarantine with the failing rows and return counts per table and check."""
    validators = build_validators(sources, as_of)
    quarantine.replace(union_all(validator.failures() for validator in validators))
    return (
        union_all(
            [quarantine.read(), *(validator.totals() for validator in validators)]
        )
        .groupBy("table_name", "check_name")
        .agg(
            F.max("total_rows").alias("total_rows"),
            F.zeroifnull(F.sum("copies")).alias("bad_rows"),
        )
    )


def source_validation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the logs' schemas and rows, quarantine invalid rows and report the counts.

    Returns one row per log and check, including checks with no failures. A row may fail several
    checks. The source logs are not modified.
    """
    quarantine = get_quarantine_table(
        spark, output_dir or new_shared_path(spark, "validation")
    )
    return validate(Sources.parquet(spark, data_dir, exact=True), as_of, quarantine)
