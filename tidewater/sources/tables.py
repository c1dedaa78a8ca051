"""Schemas and readers for the source Parquet tables, each stored as `NAME.parquet` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "prices": "seq bigint, id bigint, ts_ms bigint, bid double, ask double, feed_date date",
    "trades": "seq bigint, id bigint, ts_ms bigint, price double, quantity double, feed_date date",
    "broker_messages": "msg_offset bigint, msg_partition int, msg_time timestamp, msg_key binary, msg_value binary",
    "forums": "forumid bigint, channel_name string, channel_type string, base_url string",
    "forum_topics": "topic_id bigint, forumid bigint, topic_title string, created_at timestamp",
    "forum_posts": """
        forumpostormessageid bigint, forumid bigint, topic_id bigint, threat_actor_id bigint, handle string,
        reply_to_id bigint, posted_at timestamp, loaded_at timestamp, forumpostormessagecontent string""",
    "actor_contacts": """
        sighting_id bigint, threat_actor_id bigint, handle string, contact_type string, contact_value string,
        seen_at timestamp""",
    "api_responses": """
        response_id bigint, extract_no int, request_path string, fetched_at timestamp, response_body string""",
    "batch_calls": "call_id bigint, batch_name string, task_name string, call_flag string, called_at timestamp",
    "dataset_refreshes": """
        refresh_id bigint, group_id bigint, dataset_id bigint, report_name string, refresh_status string,
        start_time timestamp, end_time string""",
    "breach_counts": """
        row_id bigint, district_id bigint, sector string, region string, breach_month_end_date string,
        count_victims bigint""",
    "farm_survey": """
        id bigint, survey_date date, interviewtime double, info_gew string, info_resul string, region string,
        farmtype string, educ string, age int, farmsize double, workforce double, cons_general int, cons_farm int,
        perc_drought int, perc_hail int, wave int, remarks string, net_name1 string, net_name2 string,
        uses_legum int, uses_conc int, uses_add int, uses_lact int, uses_breed int, uses_covman int, uses_comp int,
        uses_drag int, uses_cov int, uses_plow int, uses_solar int, uses_biog int, uses_ecodr int""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_with_file_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with its Parquet file schema, exposing new or missing columns that a declared schema would hide."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are fewer partitions. Use before expensive per-row work."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def get_stream_path(data_dir: str, table_name: str) -> str:
    """Return a table's streaming source path as a glob, so that it matches either a single file or a folder."""
    return f"{data_dir}/{{{table_name}.parquet}}"


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream of its existing files and any files added to its folder later."""
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(
        get_stream_path(data_dir, table_name)
    )


def with_file_position(df: DataFrame, output_col: str) -> DataFrame:
    """Add a hash of the file path and row index, which distinguishes duplicate rows and is stable across reads."""
    return df.withColumn(
        output_col, F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
