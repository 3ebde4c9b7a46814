"""Reference SQL by query name, for the jobs whose result plain SQL states directly."""

from logtable.plans import topic_jobs as T

ORACLE_SQL = {
    "topic_dedup": T.TOPIC_DEDUP_SQL,
    "partition_stats": T.PARTITION_STATS_SQL,
    "topic_throughput_hourly": T.TOPIC_THROUGHPUT_HOURLY_SQL,
    "late_records": T.LATE_RECORDS_SQL,
    "producer_retry_duplicates": T.PRODUCER_RETRY_DUPLICATES_SQL,
    "consumer_lag": T.CONSUMER_LAG_SQL,
    "offsets_for_time": T.OFFSETS_FOR_TIME_SQL,
    "changelog_compact": T.CHANGELOG_COMPACT_SQL,
    "topic_bounded_read": T.TOPIC_BOUNDED_READ_SQL,
    "topic_resume": T.TOPIC_RESUME_SQL,
}
