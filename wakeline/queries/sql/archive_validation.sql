-- uses: archive_repair
SELECT race_id, 'lanes' AS rule FROM archive_repair GROUP BY race_id HAVING count(*) < 6
UNION
SELECT race_id, 'uneven' FROM archive_repair GROUP BY race_id
HAVING count(DISTINCT [
    sanrentan_combo, sanrentan_payout, sanrenpuku_combo, sanrenpuku_payout, niren_tan_combo,
    niren_tan_payout, niren_puku_combo, niren_puku_payout, kakuren_combos, kakuren_payouts,
    tansho_waku, tansho_payout, fukusho_wakus, fukusho_payouts, temp, weather, wind_speed,
    water_temp, wave_height, kimari_te
]) > 1
UNION
SELECT race_id, 'key' FROM archive_repair
WHERE date <> race_id[1:4] || '-' || race_id[5:6] || '-' || race_id[7:8]
    OR jcd <> race_id[9:10]
    OR race_no IS DISTINCT FROM race_id[11:]::INT
UNION
SELECT race_id, 'venue' FROM archive_repair WHERE race_id[9:10] NOT IN (SELECT jcd FROM venues)
UNION
SELECT race_id, 'grade' FROM archive_repair WHERE grade NOT IN ('', 'A1', 'A2', 'B1', 'B2')
UNION
SELECT race_id, 'racer_twice' FROM archive_repair WHERE reg_no <> ''
GROUP BY race_id, reg_no HAVING count(*) > 1
UNION
SELECT race_id, 'course' FROM archive_repair WHERE course <> ''
GROUP BY race_id, course HAVING count(*) > 1 OR NOT regexp_full_match(course, '[1-6]')
UNION
SELECT race_id, 'no_card' FROM archive_repair GROUP BY race_id HAVING max(reg_no) = ''
UNION
SELECT race_id, 'no_result' FROM archive_repair GROUP BY race_id HAVING max(rank) = ''
