-- uses: entries_typed
WITH days AS (
    SELECT DISTINCT jcd, date FROM entries_typed
),
marked AS (
    SELECT
        *,
        CASE WHEN lag(date) OVER by_date IS DISTINCT FROM date - 1 THEN date END AS opens,
        CASE WHEN lead(date) OVER by_date IS DISTINCT FROM date + 1 THEN date END AS closes
    FROM days
    WINDOW by_date AS (PARTITION BY jcd ORDER BY date)
),
series AS (
    SELECT
        jcd,
        date,
        max(opens) OVER (PARTITION BY jcd ORDER BY date) AS first_date,
        min(closes) OVER (PARTITION BY jcd ORDER BY date DESC) AS last_date
    FROM marked
),
records AS (
    SELECT
        jcd,
        first_date,
        reg_no,
        last_date,
        count(*) AS starts,
        count(*) FILTER (rank = 1) AS wins,
        count(*) FILTER (rank BETWEEN 1 AND 3) AS top3
    FROM entries_typed
    JOIN series USING (jcd, date)
    WHERE reg_no IS NOT NULL AND course BETWEEN 1 AND 6
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY jcd, first_date ORDER BY wins DESC, top3 DESC)::INT AS standing
FROM records
