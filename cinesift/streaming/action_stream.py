"""Structured Streaming jobs over the raw action stream.

All of them share one pattern, which makes every micro-batch replay-safe:

* the batch is validated against the static users and movies tables and cut to events whose
  log_id was never seen in an earlier batch (replays count once);
* a batch adds only its own changes, as ``<out>/<table>/batch_id=<N>`` with dynamic partition
  overwrite, so a retried batch N replaces exactly what its failed attempt wrote. Changes are
  combined when a table is read, and now and then folded into one part;
* a batch is published by a mark that is written last. Readers see published batches only, so all
  tables of a batch appear together. A published part that has gone missing is an error.

Spark records a batch as done only after ``foreachBatch`` returns, so progress moves after the
write. No watermark is set: a rating may arrive at any later time and must still count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinesift.operators import events as ev
from cinesift.operators import ratings as rt
from cinesift.operators.ids import assign_ids, max_id
from cinesift.sources.tables import SCHEMAS, conform

BatchHook = Callable[[int], None]


def read_action_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw action log as a stream of Parquet files under ``path`` (a folder or a single file).

    The file source watches folders; a single file is watched through a glob that matches only it.
    """
    reader = spark.readStream.schema(SCHEMAS["action_log"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


# Layout of the history a stream keeps: each batch's files are sorted by log_id, or rating history by a
# bucket of (user, movie), so that Parquet skips what a later batch doesn't touch. Folders by id range or
# bucket would make a file per task and range, and ids may be far apart.
PAIR_BUCKETS = 64


def pair_bucket() -> Column:
    return F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(PAIR_BUCKETS)).cast("int")


def _write_part(df: DataFrame, path: str, batch_id: int, sort_by: str | None = None) -> None:
    keys = ["batch_id"] + ([sort_by] if sort_by else [])
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).sortWithinPartitions(*keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


#: Above every batch id: reads all published batches.
ALL_BATCHES = 1 << 62


def publish(spark: SparkSession, out: str, batch_id: int, tables: Sequence[str], marks: str = "published") -> None:
    """Mark a batch as complete, naming those of its tables that got rows."""
    written = [(t,) for t in tables if _exists(spark, f"{out}/{t}/batch_id={batch_id}")]
    if written:
        _write_part(spark.createDataFrame(written, "name string").coalesce(1), f"{out}/{marks}", batch_id)


def _last_mark(spark: SparkSession, out: str, table: str, before: int, marks: str = "published") -> int | None:
    """The latest batch before ``before`` that is published with rows of ``table``."""
    if not _exists(spark, f"{out}/{marks}"):
        return None
    found = spark.read.schema("name string, batch_id bigint").parquet(f"{out}/{marks}")
    last = found.where((F.col("name") == table) & (F.col("batch_id") < before)).agg(F.max("batch_id")).first()[0]
    if last is not None and not _exists(spark, f"{out}/{table}/batch_id={last}"):
        raise RuntimeError(f"{out}/{table} has lost what batch {last} wrote")
    return last


def read_batches(spark: SparkSession, out: str, table: str, schema: str, before: int = ALL_BATCHES) -> DataFrame:
    """Rows (``schema`` and ``batch_id``) that published batches before ``before`` wrote to a table.

    From the latest folded part on, when there is one. Batches run one after another, so all up to the
    last published one are complete.
    """
    schema = f"{schema}, batch_id bigint"
    last = _last_mark(spark, out, table, before)
    if last is None:
        return spark.createDataFrame([], schema)
    parts = spark.read.schema(schema).parquet(f"{out}/{table}").where(F.col("batch_id") <= last)
    fold = _last_mark(spark, out, f"{table}_folded", before, "folds")
    if fold is None:
        return parts
    folded = spark.read.schema(schema).parquet(f"{out}/{table}_folded").where(F.col("batch_id") == fold)
    return folded.unionByName(parts.where(F.col("batch_id") > fold))


def fold_batches(spark: SparkSession, out: str, table: str, batch_id: int, combined: DataFrame) -> None:
    """Store ``combined``, a table's state after ``batch_id``, so that readers start from it."""
    _write_part(combined, f"{out}/{table}_folded", batch_id)
    publish(spark, out, batch_id, [f"{table}_folded"], "folds")


@dataclass
class StreamConfig:
    """Where a stream keeps its outputs and progress, and how often it fires."""

    out: str
    checkpoint: str
    trigger_seconds: int = 20
    available_now: bool = False
    on_batch_written: BatchHook | None = None
    fold_every: int = 200

    def start(self, stream: DataFrame, handler: Callable[[DataFrame, int], None], name: str, table: str,
              state: Callable[[SparkSession, str], DataFrame]) -> StreamingQuery:
        """Run ``handler`` on every batch; ``state`` reads the combined ``table``, which is folded at times."""
        def run(batch: DataFrame, batch_id: int) -> None:
            handler(batch, batch_id)
            if batch_id % self.fold_every == self.fold_every - 1:
                fold_batches(stream.sparkSession, self.out, table, batch_id, state(stream.sparkSession, self.out))
            if self.on_batch_written is not None:
                self.on_batch_written(batch_id)

        w = stream.writeStream.queryName(name).option("checkpointLocation", self.checkpoint).foreachBatch(run)
        w = w.trigger(availableNow=True) if self.available_now else w.trigger(
            processingTime=f"{self.trigger_seconds} seconds")
        return w.start()


def _unseen(spark: SparkSession, events: DataFrame, out: str, tables: Sequence[str], batch_id: int) -> DataFrame:
    """Events whose log_id no earlier batch wrote to ``tables``, of which only the id range of the batch is read."""
    lo, hi = events.agg(F.min("log_id"), F.max("log_id")).first()
    if lo is None:
        return events
    for table in tables:
        seen = read_batches(spark, out, table, "log_id bigint", batch_id)
        events = events.join(seen.where(F.col("log_id").between(lo, hi)).select("log_id"), "log_id", "left_anti")
    return events


def _new_accepted(spark: SparkSession, batch: DataFrame, users: DataFrame, movies: DataFrame, out: str,
                  batch_id: int) -> DataFrame:
    """Accepted events of a micro-batch whose log_id no earlier batch delivered (cached); their ids are recorded."""
    acc = ev.accepted_events(conform(batch, SCHEMAS["action_log"]), users, movies).cache()
    new = _unseen(spark, acc, out, ["seen_ids"], batch_id).cache()
    if not new.isEmpty():
        _write_part(new.select("log_id"), f"{out}/seen_ids", batch_id, sort_by="log_id")
    acc.unpersist()
    return new


EVENT_SCHEMA = ("log_id bigint, user_id bigint, movie_id bigint, action_type string, rating_value double, "
                "genres string, logged_at timestamp_ntz")


def _rating_history_before(spark: SparkSession, out: str, batch_id: int, new_ratings: DataFrame) -> DataFrame:
    """Earlier accepted RATING events of the (user, movie) pairs that ``new_ratings`` touch."""
    buckets = [r[0] for r in new_ratings.select(pair_bucket()).distinct().collect()]  # at most PAIR_BUCKETS
    stored = read_batches(spark, out, "rating_history", f"{EVENT_SCHEMA}, pair_bucket int", batch_id)
    return (stored.where(F.col("pair_bucket").isin(buckets)).select(*ev.EVENT_COLUMNS)
            .join(new_ratings.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"], "left_semi")
            .select(*ev.EVENT_COLUMNS))


def _record_ratings(out: str, batch_id: int, new_ratings: DataFrame) -> None:
    _write_part(new_ratings.select(*ev.EVENT_COLUMNS).withColumn("pair_bucket", pair_bucket()),
                f"{out}/rating_history", batch_id, sort_by="pair_bucket")


# --- genre weights ------------------------------------------------------------------------------

def genre_weight_deltas(new: DataFrame, old_ratings: DataFrame) -> DataFrame:
    """Change of per-(user, genre) weight caused by ``new`` accepted events.

    ``old_ratings`` are the earlier RATING events of the (user, movie) pairs that ``new`` rates. The
    change is the scores over old and new events minus the scores over the old ones alone. This also
    corrects the score of an earlier event that a late rating now precedes, so the running sum equals
    the batch answer for any cut and arrival order.
    """
    cols = ["user_id", "genre_name", "score"]
    if old_ratings.isEmpty():
        return ev.genre_weights(ev.scored_events(new).select(*cols))
    after = ev.scored_events(new.unionByName(old_ratings))
    before = ev.scored_events(old_ratings).withColumn("score", -F.col("score"))
    return ev.genre_weights(after.select(*cols).unionByName(before.select(*cols)))


def weights_table(spark: SparkSession, out: str) -> DataFrame:
    """Running weight per (user, genre): the sum of every batch's change, stamped by the last one."""
    parts = read_batches(spark, out, "weights", "user_id bigint, genre_name string, weight double, updated_at timestamp_ntz")
    return parts.groupBy("user_id", "genre_name").agg(F.sum("weight").alias("weight"), F.max("updated_at").alias("updated_at"))


def stream_genre_weights(stream: DataFrame, users: DataFrame, movies: DataFrame, cfg: StreamConfig) -> StreamingQuery:
    """Running weight per (user, genre) from the action stream; see :func:`weights_table`."""
    spark, out = stream.sparkSession, cfg.out

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _new_accepted(spark, batch, users, movies, out, batch_id)
        if not new.isEmpty():
            new_r = new.filter(F.col("action_type") == "RATING")
            old_r = _rating_history_before(spark, out, batch_id, new_r).cache()  # read many times below
            _record_ratings(out, batch_id, new_r)
            delta = genre_weight_deltas(new, old_r).select("user_id", "genre_name", "weight")
            _write_part(delta.withColumn("updated_at", F.lit(dt.datetime.now()).cast("timestamp_ntz")), f"{out}/weights", batch_id)
            publish(spark, out, batch_id, ["seen_ids", "rating_history", "weights"])
            old_r.unpersist()
        new.unpersist()

    return cfg.start(stream, handle, "genre_weights", "weights", weights_table)


# --- rating state -------------------------------------------------------------------------------

def pair_rating_state(history: DataFrame) -> DataFrame:
    """Per (user, movie) of RATING events: count, last rating (latest time, then id) and the sum of
    changes from each event's previous rating."""
    prev = ev.previous_rating(history).select("log_id", "prev_rating")
    h = history.join(prev, "log_id")
    change = F.col("rating_value") - F.coalesce("prev_rating", F.lit(0.0))
    return (h.groupBy("user_id", "movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.max(F.struct("logged_at", "log_id", "rating_value")).alias("_last"),
                 F.sum(change).alias("net_change"))
            .select("user_id", "movie_id", "n_ratings", F.col("_last.rating_value").alias("last_rating"),
                    "net_change"))


def _newest(parts: DataFrame) -> DataFrame:
    """Each (user, movie)'s row of the latest batch that wrote it."""
    rest = [c for c in parts.columns if c not in ("user_id", "movie_id", "batch_id")]
    return (parts.groupBy("user_id", "movie_id").agg(F.max_by(F.struct(*rest), "batch_id").alias("_row"))
            .select("user_id", "movie_id", "_row.*"))


def rating_state_table(spark: SparkSession, out: str) -> DataFrame:
    """Rating state of every (user, movie) that the stream has met."""
    return _newest(read_batches(spark, out, "rating_state", "user_id bigint, movie_id bigint, n_ratings bigint, "
                                                            "last_rating double, net_change double"))


def stream_rating_deltas(stream: DataFrame, users: DataFrame, movies: DataFrame, cfg: StreamConfig) -> StreamingQuery:
    """Per-pair rating state across batches: a re-rating adds only its change from the previous one."""
    spark, out = stream.sparkSession, cfg.out

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = _new_accepted(spark, batch, users, movies, out, batch_id)
        new = accepted.filter(F.col("action_type") == "RATING")
        if not new.isEmpty():
            old = _rating_history_before(spark, out, batch_id, new)
            _record_ratings(out, batch_id, new)
            history = old.unionByName(new.select(*ev.EVENT_COLUMNS))
            _write_part(pair_rating_state(ev.rating_history(history)), f"{out}/rating_state", batch_id)
        publish(spark, out, batch_id, ["seen_ids", "rating_history", "rating_state"])
        accepted.unpersist()

    return cfg.start(stream, handle, "rating_deltas", "rating_state", rating_state_table)


# --- click counts -------------------------------------------------------------------------------

def click_counts(spark: SparkSession, out: str) -> DataFrame:
    """Streamed clicks of every movie that has any."""
    return (read_batches(spark, out, "click_counts", "movie_id bigint, click_count bigint")
            .groupBy("movie_id").agg(F.sum("click_count").alias("click_count")))


def stream_click_counts(stream: DataFrame, users: DataFrame, movies: DataFrame, cfg: StreamConfig) -> StreamingQuery:
    """Per-movie counts of accepted CLICK events; every batch adds its own."""
    spark, out = stream.sparkSession, cfg.out

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _new_accepted(spark, batch, users, movies, out, batch_id)
        clicks = new.filter(F.col("action_type") == "CLICK").groupBy("movie_id").agg(F.count(F.lit(1)).alias("click_count"))
        _write_part(clicks, f"{out}/click_counts", batch_id)
        publish(spark, out, batch_id, ["seen_ids", "click_counts"])
        new.unpersist()

    return cfg.start(stream, handle, "click_counts", "click_counts", click_counts)


def click_count_table(spark: SparkSession, movies: DataFrame, out: str) -> DataFrame:
    """Every movie with its streamed click count (0 when none)."""
    return (movies.select("movie_id").join(click_counts(spark, out), "movie_id", "left")
            .select("movie_id", F.coalesce("click_count", F.lit(0)).cast("bigint").alias("click_count")))


# --- ingestion ----------------------------------------------------------------------------------

def upsert_by_log_id(stored: DataFrame, changes: DataFrame, last_id: int) -> DataFrame:
    """Ratings upsert where the largest log_id wins across batches, whatever their arrival order.

    ``stored`` carries ``src_log_id`` (null for rows not written by an event); ``changes`` are
    accepted RATING events. A stored event-written row keeps its value against an older change.
    Pairs without a stored row get ids after ``last_id``.
    """
    pair = ["user_id", "movie_id"]
    last = (changes.groupBy(*pair).agg(F.max(F.struct("log_id", "rating_value", "logged_at")).alias("_w"))
            .select(*pair, F.col("_w.log_id").alias("_lid"), F.col("_w.rating_value").alias("_r"),
                    F.col("_w.logged_at").alias("_t")))
    merged = stored.join(last, pair, "full")
    wins = F.col("_lid").isNotNull() & (F.col("src_log_id").isNull() | (F.col("_lid") > F.col("src_log_id")))
    out = merged.select(
        "rating_id", *pair,
        F.when(wins, F.col("_r")).otherwise(F.col("rating")).alias("rating"),
        F.when(wins, F.col("_t")).otherwise(F.col("rated_at")).alias("rated_at"),
        F.when(wins, F.col("_lid")).otherwise(F.col("src_log_id")).alias("src_log_id"))
    existing = out.filter(F.col("rating_id").isNotNull())
    new = out.filter(F.col("rating_id").isNull()).drop("rating_id")
    return existing.unionByName(assign_ids(new, [F.col("user_id"), F.col("movie_id")], last_id, "rating_id")
                                .select(*existing.columns))


def accepted_log(spark: SparkSession, out: str) -> DataFrame:
    """The accepted events of all published batches."""
    return read_batches(spark, out, "log", EVENT_SCHEMA).select(*ev.EVENT_COLUMNS)


def _rating_parts(spark: SparkSession, out: str, before: int = ALL_BATCHES) -> DataFrame:
    return read_batches(spark, out, "ratings", "rating_id bigint, user_id bigint, movie_id bigint, rating double, "
                                               "rated_at timestamp_ntz, src_log_id bigint", before)


def ratings_table(spark: SparkSession, out: str) -> DataFrame:
    """The stored ratings with the changes of all published batches."""
    return _newest(_rating_parts(spark, out))


def stream_ingest(stream: DataFrame, users: DataFrame, movies: DataFrame, ratings: DataFrame,
                  cfg: StreamConfig) -> StreamingQuery:
    """Validate raw actions, append accepted ones to the log, quarantine rejected ones with their
    reason, and upsert stored ratings from accepted RATING events, batch by batch.

    The ratings table starts as a copy of ``ratings``, written once as batch -1."""
    spark, out = stream.sparkSession, cfg.out
    if _last_mark(spark, out, "ratings", 0) is None:
        _write_part(ratings.select(*rt.RATING_COLUMNS).withColumn("src_log_id", F.lit(None).cast("bigint")), f"{out}/ratings", -1)
        publish(spark, out, -1, ["ratings"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = ev.validate_events(conform(batch, SCHEMAS["action_log"]), users, movies).cache()
        checked = _unseen(spark, validated, out, ["log", "rejected"], batch_id).cache()
        _write_part(checked.filter(~F.col("accepted")).drop("accepted"), f"{out}/rejected", batch_id, sort_by="log_id")
        accepted = checked.filter("accepted").select(*ev.EVENT_COLUMNS)
        _write_part(accepted, f"{out}/log", batch_id, sort_by="log_id")
        changes = ev.rating_history(accepted)
        if not changes.isEmpty():
            parts = _rating_parts(spark, out, batch_id)
            touched = _newest(parts.join(changes.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"], "left_semi"))
            _write_part(upsert_by_log_id(touched, changes, max_id(parts, "rating_id")), f"{out}/ratings", batch_id)
        publish(spark, out, batch_id, ["rejected", "log", "ratings"])
        checked.unpersist()
        validated.unpersist()

    return cfg.start(stream, handle, "ingest", "ratings", ratings_table)


def drain(query: StreamingQuery) -> None:
    """Wait until a stream started with ``available_now`` has processed everything, then stop it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
