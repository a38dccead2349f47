-- uses: checkpoint_ledger
WITH counted AS (
    SELECT
        file_month,
        collectors,
        count(*) FILTER (listed) AS total,
        count(*) FILTER (listed AND ledger.done) AS done,
        count(*) FILTER (listed AND NOT ledger.done) AS remaining,
        count(*) FILTER (ledger.done AND NOT listed) AS stray_done
    FROM (
        SELECT file_month, count(DISTINCT collector_id) AS collectors
        FROM checkpoint_saves
        GROUP BY file_month
    )
    LEFT JOIN checkpoint_ledger AS ledger USING (file_month)
    GROUP BY file_month, collectors
)
SELECT *, total > 0 AND remaining = 0 AS complete FROM counted
