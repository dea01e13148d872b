-- uses: feed_run_counts
FROM feed_run_counts
