-- uses: valid_archive_rows
SELECT
    row_id,
    saved_at,
    file_month,
    race_id,
    coalesce(date, '') AS date,
    regexp_replace(coalesce(jcd, ''), '^(\d)$', '0\1') AS jcd,
    coalesce(venue, '') AS venue,
    race_no,
    waku,
    regexp_replace(coalesce(reg_no, ''), '^(\d+)\.0$', '\1') AS reg_no,
    coalesce(player_name, '') AS player_name,
    coalesce(branch, '') AS branch,
    regexp_replace(coalesce(age, ''), '^(\d+)\.0$', '\1') AS age,
    coalesce(grade, '') AS grade,
    regexp_replace(coalesce(motor_no, ''), '^(\d+)\.0$', '\1') AS motor_no,
    regexp_replace(coalesce(boat_no, ''), '^(\d+)\.0$', '\1') AS boat_no,
    regexp_replace(coalesce(rank, ''), '^(\d+)\.0$', '\1') AS rank,
    coalesce(result_time, '') AS result_time,
    regexp_replace(coalesce(course, ''), '^(\d+)\.0$', '\1') AS course,
    regexp_replace(regexp_replace(coalesce(st, ''), '^(0\.\d)$', '\10'), '^0(\.\d+)$', '\1') AS st,
    coalesce(sanrentan_combo, '') AS sanrentan_combo,
    regexp_replace(coalesce(sanrentan_payout, ''), '^(\d+)\.0$', '\1') AS sanrentan_payout,
    coalesce(sanrenpuku_combo, '') AS sanrenpuku_combo,
    regexp_replace(coalesce(sanrenpuku_payout, ''), '^(\d+)\.0$', '\1') AS sanrenpuku_payout,
    coalesce(niren_tan_combo, '') AS niren_tan_combo,
    regexp_replace(coalesce(niren_tan_payout, ''), '^(\d+)\.0$', '\1') AS niren_tan_payout,
    coalesce(niren_puku_combo, '') AS niren_puku_combo,
    regexp_replace(coalesce(niren_puku_payout, ''), '^(\d+)\.0$', '\1') AS niren_puku_payout,
    coalesce(kakuren_combos, '') AS kakuren_combos,
    coalesce(kakuren_payouts, '') AS kakuren_payouts,
    regexp_replace(coalesce(tansho_waku, ''), '^(\d+)\.0$', '\1') AS tansho_waku,
    regexp_replace(coalesce(tansho_payout, ''), '^(\d+)\.0$', '\1') AS tansho_payout,
    coalesce(fukusho_wakus, '') AS fukusho_wakus,
    coalesce(fukusho_payouts, '') AS fukusho_payouts,
    coalesce(temp, '') AS temp,
    coalesce(weather, '') AS weather,
    regexp_replace(coalesce(wind_speed, ''), '^(\d+)\.0$', '\1') AS wind_speed,
    coalesce(water_temp, '') AS water_temp,
    regexp_replace(coalesce(wave_height, ''), '^(\d+)\.0$', '\1') AS wave_height,
    coalesce(kimari_te, '') AS kimari_te
FROM valid_archive_rows
QUALIFY row_number() OVER (PARTITION BY race_id, waku ORDER BY saved_at DESC, row_id DESC) = 1
