-- uses: archive_payouts
WITH wins AS (
    SELECT *, race_id[9:10] AS jcd
    FROM archive_payouts
    WHERE amount IS NOT NULL AND regexp_full_match(combo, '[1-6=-]+')
    QUALIFY seq = min(seq) OVER (PARTITION BY race_id, bet_type, combo)
),
staked AS (
    SELECT jcd, bet_type, count(DISTINCT race_id) AS races FROM wins GROUP BY ALL
)
SELECT
    jcd,
    bet_type,
    combo,
    races,
    count(*) AS hits,
    try_cast(sum(amount) AS BIGINT) AS returned,
    count(*) / races AS hit_rate,
    returned / (100 * races) AS return_rate
FROM wins
JOIN staked USING (jcd, bet_type)
GROUP BY jcd, bet_type, combo, races
