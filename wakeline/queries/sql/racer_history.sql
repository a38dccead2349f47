-- uses: entries_typed
WITH days AS (
    SELECT reg_no, date, player_name, branch, grade
    FROM entries_typed
    WHERE reg_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY reg_no, date ORDER BY race_no DESC, race_id DESC, waku DESC
    ) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY reg_no ORDER BY date)
        - row_number() OVER (PARTITION BY reg_no, player_name, branch, grade ORDER BY date) AS run
    FROM days
)
SELECT
    reg_no,
    (row_number() OVER in_order)::INT AS version,
    player_name,
    branch,
    grade,
    min(date) AS valid_from,
    lead(min(date)) OVER in_order AS valid_to,
    count(*) AS race_days
FROM runs
GROUP BY reg_no, player_name, branch, grade, run
WINDOW in_order AS (PARTITION BY reg_no ORDER BY min(date))
