-- Each consumer's last reported offset per partition.
SELECT consumer, msg_partition, last_offset AS committed_offset FROM offset_commits
QUALIFY row_number() OVER (
    PARTITION BY consumer, msg_partition ORDER BY committed_at DESC, commit_id DESC
) = 1
