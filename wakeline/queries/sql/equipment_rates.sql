-- uses: entries_typed
WITH rates AS (
    SELECT
        kind,
        jcd,
        year(date)::INT AS race_year,
        unit_no,
        count(*) AS starts,
        count(*) FILTER (rank BETWEEN 1 AND 2) / count(*) AS top2_rate,
        count(*) FILTER (rank BETWEEN 1 AND 3) / count(*) AS top3_rate
    FROM (
        SELECT *, unnest(['motor', 'boat']) AS kind, unnest([motor_no, boat_no]) AS unit_no
        FROM entries_typed
    )
    WHERE course BETWEEN 1 AND 6 AND unit_no IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY kind, jcd, race_year ORDER BY top2_rate DESC, starts DESC, unit_no
    )::INT AS standing
FROM rates
