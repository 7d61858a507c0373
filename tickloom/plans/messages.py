"""Plans for decoding, auditing and ingesting raw tick messages and files, and for re-encoding ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import decode, log_audits
from tickloom.operators.decode import POSITION_COLUMNS, DecodingMode
from tickloom.operators.ticks import PRICE_FIELDS, priced
from tickloom.operators.uploads import UploadStore
from tickloom.session import materialize, new_scratch_path
from tickloom.sinks.tables import next_version, write_table
from tickloom.sources.streams import BacklogSource
from tickloom.sources.tables import MESSAGES, TICKS, UPLOADS
from tickloom.streaming.ingest import LandingZone

_DECODED = (
    *POSITION_COLUMNS,
    "pair_label",
    "symbol",
    "tick_count",
    "event_time",
    *PRICE_FIELDS,
)


def tick_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived ticks as input for the measures: flattened, with wire-format defaults and absolute volume.

    Rows without price data are dropped; duplicates are kept.
    """
    return priced(TICKS.read(spark, data_dir))


def tick_scan_multi(
    spark: SparkSession,
    data_dir: str,
    topics: str = "quotes_main,quotes_alt,quotes_manual",
) -> DataFrame:
    """Read the raw messages for a comma-separated list of topics.

    A topic listed more than once is read only once.
    """
    return decode.filter_topics(MESSAGES.read(spark, data_dir), topics.split(","))


def tick_json_decode(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode valid payloads, either plain JSON or ``(label,json)`` pairs, into typed ticks.

    Redeliveries are kept, and ticks with an unparseable timestamp get a null event time. With `strict`,
    an invalid payload fails the job with an error that reports its log position.
    """
    decoding_mode = DecodingMode.STRICT if strict else DecodingMode.STANDARD
    return decode.decode_valid_ticks(
        MESSAGES.read_for_decoding(spark, data_dir), decoding_mode
    ).select(*_DECODED)


def tick_pair_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode ``(label,json)`` pair payloads and flag whether each label matches its symbol.

    Jobs use the symbol in the JSON object, so if a sender edits only the label, the tick is attributed
    to a different symbol than intended.
    """
    return decode.audit_pair_payloads(MESSAGES.read(spark, data_dir)).select(
        *_DECODED, "label_matches"
    )


def tick_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine messages that are unusable for event-time processing, so errors can be reported to senders.

    Returns one row per message with its raw payload and rejection reason: empty, malformed,
    no_price_data or bad_time.
    """
    rejected_df = decode.get_rejected_messages(
        MESSAGES.read_for_decoding(spark, data_dir)
    )
    return write_table(rejected_df, output or new_scratch_path(spark, "quarantine"))


def tick_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover ticks from messages that are invalid only because their numbers are quoted.

    These are the additional ticks that lenient decoding accepts. Returns one row per message.
    """
    return decode.recover_malformed_ticks(MESSAGES.read(spark, data_dir)).select(
        *_DECODED
    )


def tick_strict_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where strict decoding would halt each log partition and how many messages it would block.

    Returns one row per partition with counts of distinct accepted, blocked and invalid messages.
    To run in strict mode, use `tick_json_decode` or ``launch --decoding strict``.
    """
    return log_audits.audit_strict_decoding(MESSAGES.read_for_decoding(spark, data_dir))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and redelivered messages in each log partition.

    Returns one row per partition with the number of offset gaps (``holes``), their total length and the
    longest gap (the earliest on ties). A gap is a range of missing offsets between two received ones.
    """
    return log_audits.offset_audit(MESSAGES.read(spark, data_dir))


def batch_load(spark: SparkSession, data_dir: str, batch: int = 5) -> DataFrame:
    """Compute the input load per batch interval, for sizing the cluster and the interval.

    Returns one row per arrival-time interval with its delivery count, payload bytes and the busiest log
    partition's share of deliveries, which indicates partition skew.
    """
    return log_audits.batch_load(MESSAGES.read(spark, data_dir), batch)


def tick_to_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive as wire-format JSON lines for republishing.

    Returns one row per distinct tick with price data: its JSON, its ``(label,json)`` pair encoding, and
    the main fields parsed back from the JSON to verify a lossless round trip.
    """
    encoded_df = materialize(decode.encode(TICKS.read(spark, data_dir)), "encoded")
    with next_version(
        spark, output or new_scratch_path(spark, "wire-lines")
    ) as version_path:
        encoded_df.select("json_text").write.text(version_path)
    return decode.with_round_trip_columns(encoded_df)


def tick_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream each log message exactly once into a tick table partitioned by event date, or into quarantine.

    Returns counts from both tables by topic, outcome and event date, which reconcile with the log's
    distinct message count. A rerun with the same output processes only new messages.
    """
    landing_zone = LandingZone(spark, output or new_scratch_path(spark, "ingest"))
    landing_zone.ingest(BacklogSource.of_table(spark, MESSAGES, data_dir))
    return landing_zone.reconciliation()


def tick_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill ticks from uploaded text files and return a load summary per file name.

    The latest upload of a file name replaces earlier ones, and reruns are idempotent. Lines without a valid
    timestamped tick, such as console banners, are quarantined with their file name and line number.
    """
    store = UploadStore(spark, output or new_scratch_path(spark, "file-load"))
    store.load(UPLOADS.read(spark, data_dir))
    return store.report()
