-- uses: entries_typed
SELECT
    a.reg_no AS reg_a,
    b.reg_no AS reg_b,
    count(*) AS encounters,
    count(*) FILTER (a.rank < b.rank) AS a_ahead,
    count(*) FILTER (a.rank > b.rank) AS b_ahead,
    count(*) FILTER (a.rank = b.rank) AS ties,
    max(a.date) AS last_date
FROM entries_typed AS a
JOIN entries_typed AS b ON a.race_id = b.race_id AND a.reg_no < b.reg_no
WHERE a.rank IS NOT NULL AND b.rank IS NOT NULL
GROUP BY ALL
