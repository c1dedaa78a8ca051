"""Jobs over the crawl tables: `forums`, `forum_topics`, `forum_posts` and `actor_contacts`.

Some jobs replay history in two steps: first the data that arrived before a `cutoff`, then the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import as_instant
from tidewater.operators.columns import union_by_name
from tidewater.operators.documents import result_to_json
from tidewater.operators.keyed import compare_counts, latest_per_key
from tidewater.operators.periods import split_by_month
from tidewater.plans.forum import loads, lookups, views
from tidewater.plans.forum.accounts import AccountTable
from tidewater.plans.forum.export import CrawlTables, export_indexes
from tidewater.plans.forum.handle_activity import HandleActivity
from tidewater.session import map_concurrently
from tidewater.sinks.files import write_csv
from tidewater.sinks.staging import truncate_and_load
from tidewater.sources.files import scan_json
from tidewater.sources.literal import create_dataframe
from tidewater.sources.tables import read_table, stream_table
from tidewater.storage.scratch import new_scratch_path
from tidewater.storage.tables import JsonExport, StoredTable
from tidewater.streaming.sinks import finish

POSTS_CUTOFF = "2024-06-01 00:00:00"
ACCOUNTS_CUTOFF = "2024-04-01 00:00:00"


def _read_crawl(spark: SparkSession, data_dir: str) -> CrawlTables:
    table_names = ("forums", "forum_topics", "forum_posts", "actor_contacts")
    return CrawlTables(*(read_table(spark, data_dir, name) for name in table_names))


def _filter_loaded_before(posts: DataFrame, cutoff: str) -> DataFrame:
    return posts.filter(F.col("loaded_at") < as_instant(cutoff))


def forum_index_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batch_name: str = "forum_export",
) -> DataFrame:
    """Run the export batch once over the full crawl, reusing any existing indexes and control row under `root`."""
    return export_indexes(
        _read_crawl(spark, data_dir),
        batch_name,
        root or new_scratch_path(spark, "forum-export"),
    )


def forum_index_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batch_name: str = "forum_export",
    cutoff: str = POSTS_CUTOFF,
) -> DataFrame:
    """Build the six document indexes in two runs of the export batch: one as of the cutoff, and one as of now."""
    crawl = _read_crawl(spark, data_dir)
    root = root or new_scratch_path(spark, "forum-export")
    crawl_at_cutoff = crawl._replace(posts=_filter_loaded_before(crawl.posts, cutoff))
    first_run = export_indexes(
        crawl_at_cutoff, batch_name, root, clock=lambda: as_instant(cutoff)
    )
    return first_run.union(export_indexes(crawl, batch_name, root))


def topic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search document per topic, with its channel and activity."""
    crawl = _read_crawl(spark, data_dir)
    return views.topic_documents(
        views.get_latest_messages(crawl.posts), crawl.topics, crawl.forums
    )


def channel_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search document per forum, with its topic, message and actor counts."""
    crawl = _read_crawl(spark, data_dir)
    return views.channel_documents(
        views.get_latest_messages(crawl.posts), crawl.topics, crawl.forums
    )


def actor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per channel name, date, hour, handle and actor."""
    posts = read_table(spark, data_dir, "forum_posts")
    forums = read_table(spark, data_dir, "forums")
    return views.actor_activity(views.get_latest_messages(posts), forums)


def topic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per channel, topic and actor, flagging each topic's author."""
    crawl = _read_crawl(spark, data_dir)
    return views.topic_activity(
        views.get_latest_messages(crawl.posts), crawl.topics, crawl.forums
    )


def contact_info_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per actor with all observed handles and contact details."""
    return views.build_contact_documents(read_table(spark, data_dir, "actor_contacts"))


def channel_distinct_actors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active actors in each channel, per month and over all time."""
    return views.estimate_distinct_actors(read_table(spark, data_dir, "forum_posts"))


def activity_view_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: str = POSTS_CUTOFF,
) -> DataFrame:
    """Refresh the materialized actor activity view and return the diff. A new view is initialized as of the cutoff."""
    posts = read_table(spark, data_dir, "forum_posts")
    forums = read_table(spark, data_dir, "forums")
    view = StoredTable(
        spark, f"{root or new_scratch_path(spark, 'forum-views')}/actor_activity/view"
    )
    if view.is_new():
        view.replace(
            views.actor_activity(
                views.get_latest_messages(_filter_loaded_before(posts, cutoff)), forums
            )
        )
    before = view.read()
    after = view.replace(
        views.actor_activity(views.get_latest_messages(posts), forums)
    ).read()
    return compare_counts(before, after, views.ACTOR_ACTIVITY_KEY, "message_count")


def stream_handle_activity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the persisted message counts per channel and handle from a stream of new posts, duplicates and edits."""
    activity = HandleActivity(spark, root or new_scratch_path(spark, "handle-activity"))
    finish(activity.follow(stream_table(spark, data_dir, "forum_posts")))
    return activity.read()


def forum_posts_lookup(
    spark: SparkSession, data_dir: str, forum_id: str = "1"
) -> DataFrame:
    """Register the posts in the catalog and return all rows for one forum."""
    read_table(spark, data_dir, "forum_posts").createOrReplaceTempView("forum_posts")
    return lookups.get_forum_posts(spark, "forum_posts", forum_id)


def message_content_lookup(
    spark: SparkSession, data_dir: str, message_id: str | None = None
) -> DataFrame:
    """Look up the text of one message or, by default, of every message that has a reply."""
    posts = read_table(spark, data_dir, "forum_posts")
    return lookups.lookup_message_texts(
        posts, posts.select("reply_to_id") if message_id is None else message_id
    )


def lookup_answers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the JSON response for each actor's sightings, so that serving a lookup takes a single read."""
    columns = ["sighting_id", "handle", "contact_type", "contact_value"]
    sightings = read_table(spark, data_dir, "actor_contacts").filter(
        "threat_actor_id IS NOT NULL"
    )
    return result_to_json(sightings, ["threat_actor_id"], ["sighting_id"], columns)


def message_index_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert posts into the message index in monthly batches, replacing existing documents by id."""
    index = loads.message_index(
        spark, f"{root or new_scratch_path(spark, 'forum-loads')}/message_index"
    )
    posts_by_month = split_by_month(
        read_table(spark, data_dir, "forum_posts"), "loaded_at"
    )
    for month, posts in posts_by_month.items():
        loads.upsert_messages(index, posts, month, complete=month < max(posts_by_month))
    return index.read().drop("last_load")


def message_incremental_unload(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    watermark: str | None = POSTS_CUTOFF,
    single_file: bool = False,
) -> DataFrame:
    """Export the posts loaded since the watermark as JSON Lines, then read back and return the exported rows."""
    posts = read_table(spark, data_dir, "forum_posts")
    export_dir = loads.unload_posts(
        posts,
        f"{root or new_scratch_path(spark, 'forum-loads')}/unloaded",
        watermark,
        single_file,
    )
    return scan_json(spark, export_dir, posts.schema)


def csv_staging_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: str = POSTS_CUTOFF,
) -> DataFrame:
    """Truncate and load a staging table via CSV twice: first with the posts as of the cutoff, then with all posts."""
    posts = read_table(spark, data_dir, "forum_posts")
    root = root or new_scratch_path(spark, "forum-loads")
    staging = StoredTable(spark, f"{root}/staging")
    for batch in (_filter_loaded_before(posts, cutoff), posts):
        write_csv(batch, f"{root}/csv")
        truncate_and_load(staging, f"{root}/csv", batch.schema)
    return staging.read()


def stored_outputs_replace(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[str] = ("2024-05-01 00:00:00", POSTS_CUTOFF),
) -> DataFrame:
    """Overwrite a view, its JSON export and a staging table at each cutoff and at the end, expiring old versions.

    The view holds the latest version of each message, and staging holds the posts loaded since the previous cutoff.
    The result reports row counts read from storage after each run, for the current version and across all retained
    versions. Versions left under `root` by an earlier invocation are not expired and count towards `kept_rows`.
    """
    posts, root = read_table(spark, data_dir, "forum_posts"), root or new_scratch_path(
        spark, "forum-outputs"
    )
    output_classes = {"view": StoredTable, "export": JsonExport, "staging": StoredTable}
    outputs = {
        name: cls(spark, f"{root}/{name}", posts.schema, expire=True)
        for name, cls in output_classes.items()
    }

    def collect_stats(name: str) -> tuple:
        (current,) = (
            outputs[name]
            .read()
            .selectExpr("count(*) AS n", "max(loaded_at) AS last")
            .toArrow()
            .to_pylist()
        )
        return (
            name,
            current["n"],
            outputs[name].read_all_versions().count(),
            current["last"],
        )

    report, is_unprocessed = [], F.lit(True)
    cutoff_filters = [F.col("loaded_at") < as_instant(cutoff) for cutoff in cutoffs]
    for run_no, is_loaded in enumerate([*cutoff_filters, F.lit(True)], 1):
        view = outputs["view"].replace(
            latest_per_key(posts.filter(is_loaded), [views.MESSAGE_ID], ["loaded_at"])
        )
        outputs["export"].replace(view.read())
        outputs["staging"].replace(posts.filter(is_loaded & is_unprocessed))
        report += [
            (run_no, *stats)
            for stats in map_concurrently(spark, collect_stats, outputs)
        ]
        is_unprocessed = ~is_loaded
    schema = "run_no int, output_name string, current_rows bigint, kept_rows bigint, last_loaded_at timestamp"
    return create_dataframe(spark, report, schema)


def account_bulk_register(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: str = ACCOUNTS_CUTOFF,
) -> DataFrame:
    """Request an account for every observed handle: in load 1 if it was seen before the cutoff, otherwise in load 2."""
    accounts = AccountTable(
        spark, f"{root or new_scratch_path(spark, 'accounts')}/accounts"
    )
    load_no = (
        F.when(F.col("seen_at") < as_instant(cutoff), 1).otherwise(2).alias("load_no")
    )
    sightings = read_table(spark, data_dir, "actor_contacts")
    requests = sightings.select(
        F.expr("sighting_id AS request_id"), load_no, F.expr("handle AS username")
    )
    outcomes = [
        accounts.register(requests.filter(f"load_no = {number}")) for number in (1, 2)
    ]
    return union_by_name(outcomes).withColumnRenamed("request_id", "sighting_id")
