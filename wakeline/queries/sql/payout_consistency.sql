-- uses: archive_payouts
WITH podiums AS (
    SELECT race_id, list(waku ORDER BY rank) AS lanes
    FROM archive_repair
    WHERE rank IN ('1', '2', '3')
    GROUP BY race_id
    HAVING count(*) = 3 AND count(DISTINCT rank) = 3
),
wanted (race_id, bet_type, expected) AS (
    SELECT race_id, 'sanrentan', array_to_string(lanes, '-') FROM podiums
    UNION ALL SELECT race_id, 'sanrenpuku', array_to_string(list_sort(lanes), '=') FROM podiums
    UNION ALL SELECT race_id, 'niren_tan', array_to_string(lanes[1:2], '-') FROM podiums
    UNION ALL SELECT race_id, 'niren_puku', array_to_string(list_sort(lanes[1:2]), '=') FROM podiums
    UNION ALL SELECT race_id, 'tansho', lanes[1] FROM podiums
)
SELECT race_id, bet_type, expected, coalesce(combo, '') AS "stored"
FROM wanted
LEFT JOIN (FROM archive_payouts WHERE seq = 1) USING (race_id, bet_type)
WHERE combo IS DISTINCT FROM expected
