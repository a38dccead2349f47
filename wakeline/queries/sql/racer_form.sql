-- uses: entries_typed
WITH earlier AS (
    SELECT
        e.race_id,
        e.waku,
        e.reg_no,
        s.rank,
        s.st,
        e.date - s.date AS days_ago,
        e.date - s.date <= 180 AS recent,
        e.date - s.date <= 180 AND s.jcd = e.jcd AS recent_here
    FROM entries_typed AS e
    LEFT JOIN (FROM entries_typed WHERE course BETWEEN 1 AND 6) AS s
        ON s.reg_no = e.reg_no AND s.date < e.date
    WHERE e.reg_no IS NOT NULL
)
SELECT
    race_id,
    waku,
    reg_no,
    count(*) FILTER (recent) AS starts,
    avg(coalesce(rank = 1, false)::INT) FILTER (recent) AS win_rate,
    avg(coalesce(rank BETWEEN 1 AND 3, false)::INT) FILTER (recent) AS top3_rate,
    (avg(st) FILTER (recent))::DOUBLE AS mean_st,
    count(*) FILTER (recent_here) AS local_starts,
    avg(coalesce(rank = 1, false)::INT) FILTER (recent_here) AS local_win_rate,
    min(days_ago)::INT AS rest_days
FROM earlier
GROUP BY race_id, waku, reg_no
