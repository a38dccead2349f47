-- uses: archive_repair
SELECT
    race_id,
    try_strptime(race_id[1:8], '%Y%m%d')::DATE AS date,
    race_id[9:10] AS jcd,
    nullif(venue, '') AS venue,
    race_id[11:]::INT AS race_no,
    try_cast(regexp_extract(waku, '^\d+$') AS INT) AS waku,
    try_cast(regexp_extract(reg_no, '^\d+$') AS INT) AS reg_no,
    nullif(player_name, '') AS player_name,
    nullif(branch, '') AS branch,
    try_cast(regexp_extract(age, '^\d+$') AS INT) AS age,
    nullif(grade, '') AS grade,
    try_cast(regexp_extract(motor_no, '^\d+$') AS INT) AS motor_no,
    try_cast(regexp_extract(boat_no, '^\d+$') AS INT) AS boat_no,
    try_cast(regexp_extract(rank, '^\d+$') AS INT) AS rank,
    nullif(result_time, '') AS result_time,
    try_cast(regexp_extract(course, '^\d+$') AS INT) AS course,
    try_cast(regexp_extract(st, '^(\d+\.?\d*|\.\d+)$') AS DECIMAL(4, 2)) AS st,
    nullif(sanrentan_combo, '') AS sanrentan_combo,
    try_cast(regexp_extract(sanrentan_payout, '^\d+$') AS BIGINT) AS sanrentan_payout,
    nullif(sanrenpuku_combo, '') AS sanrenpuku_combo,
    try_cast(regexp_extract(sanrenpuku_payout, '^\d+$') AS BIGINT) AS sanrenpuku_payout,
    nullif(niren_tan_combo, '') AS niren_tan_combo,
    try_cast(regexp_extract(niren_tan_payout, '^\d+$') AS BIGINT) AS niren_tan_payout,
    nullif(niren_puku_combo, '') AS niren_puku_combo,
    try_cast(regexp_extract(niren_puku_payout, '^\d+$') AS BIGINT) AS niren_puku_payout,
    [
        nullif(x, '') FOR x IN string_split(nullif(kakuren_combos, ''), '|')
    ] AS kakuren_combos,
    [
        try_cast(regexp_extract(x, '^\d+$') AS BIGINT)
        FOR x IN string_split(nullif(kakuren_payouts, ''), '|')
    ] AS kakuren_payouts,
    try_cast(regexp_extract(tansho_waku, '^\d+$') AS INT) AS tansho_waku,
    try_cast(regexp_extract(tansho_payout, '^\d+$') AS BIGINT) AS tansho_payout,
    [
        try_cast(regexp_extract(x, '^\d+$') AS INT)
        FOR x IN string_split(nullif(fukusho_wakus, ''), '|')
    ] AS fukusho_wakus,
    [
        try_cast(regexp_extract(x, '^\d+$') AS BIGINT)
        FOR x IN string_split(nullif(fukusho_payouts, ''), '|')
    ] AS fukusho_payouts,
    try_cast(regexp_extract(temp, '^(\d+\.?\d*|\.\d+)$') AS DECIMAL(4, 1)) AS temp,
    nullif(weather, '') AS weather,
    try_cast(regexp_extract(wind_speed, '^(\d+\.?\d*|\.\d+)$') AS DECIMAL(4, 1)) AS wind_speed,
    try_cast(regexp_extract(water_temp, '^(\d+\.?\d*|\.\d+)$') AS DECIMAL(4, 1)) AS water_temp,
    try_cast(regexp_extract(wave_height, '^(\d+\.?\d*|\.\d+)$') AS DECIMAL(4, 1)) AS wave_height,
    nullif(kimari_te, '') AS kimari_te,
    CASE
        WHEN regexp_full_match(result_time, '\d''\d\d"\d')
        THEN result_time[1]::INT * 60 + replace(result_time[3:], '"', '.')::DECIMAL(4, 1)
    END::DECIMAL(4, 1) AS result_seconds
FROM archive_repair
