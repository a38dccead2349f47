-- uses: entries_typed
SELECT DISTINCT
    jcd,
    course,
    kimari_te,
    count(*) OVER (PARTITION BY jcd, course, kimari_te) AS wins,
    wins / count(*) OVER (PARTITION BY jcd, course) AS share,
    share * count(*) OVER (PARTITION BY course) / count(*) OVER (PARTITION BY course, kimari_te)
        AS lift
FROM entries_typed
WHERE rank = 1 AND course BETWEEN 1 AND 6 AND kimari_te IS NOT NULL
