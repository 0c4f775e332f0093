-- uses: ingest_deposits
SELECT account_id, coalesce(sum(fd_amount), 0) AS total_fd_amount, avg(fd_amount) AS avg_fd_amount,
       count(fd_amount) AS fd_count
FROM ingest_deposits WHERE account_id IS NOT NULL GROUP BY ALL
