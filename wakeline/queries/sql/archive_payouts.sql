-- uses: archive_repair
WITH races AS (
    SELECT * FROM archive_repair QUALIFY waku = min(waku) OVER (PARTITION BY race_id)
),
bets (race_id, bet_type, combos, amounts) AS (
    SELECT race_id, 'sanrentan', sanrentan_combo, sanrentan_payout FROM races
    UNION ALL SELECT race_id, 'sanrenpuku', sanrenpuku_combo, sanrenpuku_payout FROM races
    UNION ALL SELECT race_id, 'niren_tan', niren_tan_combo, niren_tan_payout FROM races
    UNION ALL SELECT race_id, 'niren_puku', niren_puku_combo, niren_puku_payout FROM races
    UNION ALL SELECT race_id, 'kakuren', kakuren_combos, kakuren_payouts FROM races
    UNION ALL SELECT race_id, 'tansho', tansho_waku, tansho_payout FROM races
    UNION ALL SELECT race_id, 'fukusho', fukusho_wakus, fukusho_payouts FROM races
),
numbered AS (
    SELECT *, generate_subscripts(string_split(combos, '|'), 1)::INT AS seq FROM bets
)
SELECT
    race_id,
    bet_type,
    seq,
    split_part(combos, '|', seq) AS combo,
    try_cast(regexp_extract(split_part(amounts, '|', seq), '^\d{1,18}$') AS BIGINT) AS amount
FROM numbered
WHERE combo <> ''
