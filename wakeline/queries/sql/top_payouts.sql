-- uses: archive_payouts
SELECT
    race_id[9:10] AS jcd,
    race_id[1:4]::INT AS race_year,
    bet_type,
    row_number() OVER (
        PARTITION BY jcd, race_year, bet_type ORDER BY amount DESC, race_id, seq
    )::INT AS standing,
    race_id,
    combo,
    amount
FROM archive_payouts
WHERE amount IS NOT NULL
QUALIFY standing <= 10
