-- uses: entries_typed
SELECT
    reg_no,
    place AS jcd,
    count(*) AS starts,
    count(*) FILTER (rank = 1) AS wins,
    count(*) - count(rank) AS unranked,
    count(*) FILTER (rank = 1) / count(*) AS win_rate,
    count(*) FILTER (rank BETWEEN 1 AND 2) / count(*) AS top2_rate,
    count(*) FILTER (rank BETWEEN 1 AND 3) / count(*) AS top3_rate,
    avg(st)::DOUBLE AS mean_st
FROM (SELECT *, unnest([jcd, 'all']) AS place FROM entries_typed)
WHERE reg_no IS NOT NULL AND course BETWEEN 1 AND 6
GROUP BY reg_no, place
