-- uses: entries_typed
WITH by_venue AS (
    SELECT *, unnest([jcd, 'all']) AS place FROM entries_typed WHERE course BETWEEN 1 AND 6
),
by_grade AS (
    SELECT *, unnest([if(grade IN ('A1', 'A2', 'B1', 'B2'), grade, 'other'), 'all']) AS class
    FROM by_venue
)
SELECT
    course,
    place AS jcd,
    class AS grade,
    count(*) AS starts,
    count(*) FILTER (rank = 1) / count(*) AS win_rate,
    count(*) FILTER (rank BETWEEN 1 AND 3) / count(*) AS top3_rate,
    count(*) FILTER (course < waku) / count(*) AS moved_in_rate,
    avg(st)::DOUBLE AS mean_st
FROM by_grade
GROUP BY course, place, class
