"""Jobs that clean and write the raw feeds, and loaders for the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from skylull.operators.cleaning import (
    CLEAN_FILED_SCHEMA,
    CLEAN_TRACKED_SCHEMA,
    clean_filed,
    clean_tracked,
)
from skylull.session import prepare_session
from skylull.sources.inputs import Inputs
from skylull.sources.storage import Storage
from skylull.sources.tables import TableFormat, read_committed_table, write_table
from skylull.study import DEFAULT_STUDY, Study

# An externally cleaned filed table may still use the feed's original headers for its code columns.
FEED_HEADER_ALIASES = {"ADEP": "origin", "ADES": "destination", "AC Type": "typecode"}


def store_clean_tracked(
    inputs: Inputs,
    output: str,
    study: Study = DEFAULT_STUDY,
    table_format: TableFormat = "csv",
    *,
    whole_days: bool = False,
) -> DataFrame:
    """Write the cleaned tracked feed to a new path and return the stored rows."""
    Storage(inputs.spark).refuse_existing(output)
    scope = inputs.scope(study)
    lockdowns = inputs.lockdowns()
    clean_df = clean_tracked(
        inputs.raw_tracked(), scope, lockdowns, whole_days=whole_days
    )
    return write_table(clean_df, output, table_format)


def store_clean_filed(
    inputs: Inputs,
    output: str,
    study: Study = DEFAULT_STUDY,
    table_format: TableFormat = "csv",
) -> DataFrame:
    """Write the cleaned filed feed to a new path and return the stored rows."""
    Storage(inputs.spark).refuse_existing(output)
    return write_table(
        clean_filed(inputs.raw_filed(), inputs.scope(study)), output, table_format
    )


def load_clean_tracked(spark: SparkSession, path: str) -> DataFrame:
    """Load the cleaned tracked table. Raises if it is missing or uncommitted."""
    df = read_committed_table(prepare_session(spark), path, CLEAN_TRACKED_SCHEMA)
    return df.fillna({"filename": "", "lockdown_name": ""})


def load_clean_filed(spark: SparkSession, path: str) -> DataFrame:
    """Load the cleaned filed table. Raises if it is missing or uncommitted."""
    df = read_committed_table(
        prepare_session(spark), path, CLEAN_FILED_SCHEMA, FEED_HEADER_ALIASES
    )
    return df.fillna({"filename": ""})
