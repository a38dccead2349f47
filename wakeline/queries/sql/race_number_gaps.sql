-- uses: entries_typed
SELECT
    jcd,
    date,
    lag(race_no, 1, 0) OVER (PARTITION BY jcd, date ORDER BY race_no) + 1 AS first_missing,
    race_no - 1 AS last_missing,
    race_no - first_missing AS missing
FROM (SELECT DISTINCT jcd, date, race_no FROM entries_typed)
QUALIFY first_missing < race_no
