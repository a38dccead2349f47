WITH lines AS (
    SELECT DISTINCT file_id, line_no, file_month, regexp_replace(line_text, '\r$', '') AS line
    FROM partial_lines
),
accepted AS (
    SELECT file_id
    FROM lines
    WHERE line_no = 1 AND string_split(regexp_replace(line, '^\x{FEFF}', ''), ',') = [
        'race_id', 'date', 'jcd', 'venue', 'race_no', 'waku', 'reg_no', 'player_name', 'branch',
        'age', 'grade', 'motor_no', 'boat_no', 'rank', 'result_time', 'course', 'st',
        'sanrentan_combo', 'sanrentan_payout', 'sanrenpuku_combo', 'sanrenpuku_payout',
        'niren_tan_combo', 'niren_tan_payout', 'niren_puku_combo', 'niren_puku_payout',
        'kakuren_combos', 'kakuren_payouts', 'tansho_waku', 'tansho_payout', 'fukusho_wakus',
        'fukusho_payouts', 'temp', 'weather', 'wind_speed', 'water_temp', 'wave_height',
        'kimari_te'
    ]
),
split AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw
    FROM lines
    SEMI JOIN accepted USING (file_id)
    WHERE line_no > 1
),
records (
    file_id, line_no, file_month, race_id, date, jcd, venue, race_no, waku, reg_no, player_name,
    branch, age, grade, motor_no, boat_no, rank, result_time, course, st, sanrentan_combo,
    sanrentan_payout, sanrenpuku_combo, sanrenpuku_payout, niren_tan_combo, niren_tan_payout,
    niren_puku_combo, niren_puku_payout, kakuren_combos, kakuren_payouts, tansho_waku,
    tansho_payout, fukusho_wakus, fukusho_payouts, temp, weather, wind_speed, water_temp,
    wave_height, kimari_te
) AS (
    SELECT
        file_id, line_no, file_month, f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9],
        f[10], f[11], f[12], f[13], f[14], f[15], f[16], f[17], f[18], f[19], f[20], f[21],
        f[22], f[23], f[24], f[25], f[26], f[27], f[28], f[29], f[30], f[31], f[32], f[33],
        f[34], f[35], f[36], f[37]
    FROM (
        SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN raw] AS f
        FROM split
        WHERE len(raw) = 37 AND array_to_string(raw, ',') = line
    )
)
SELECT
    file_id,
    line_no,
    file_month,
    race_id,
    date,
    regexp_replace(jcd, '^(\d)$', '0\1') AS jcd,
    venue,
    CASE WHEN regexp_full_match(race_no, '\d{1,9}') THEN race_no::INT END AS race_no,
    waku,
    regexp_replace(reg_no, '^(\d+)\.0$', '\1') AS reg_no,
    player_name,
    branch,
    regexp_replace(age, '^(\d+)\.0$', '\1') AS age,
    grade,
    regexp_replace(motor_no, '^(\d+)\.0$', '\1') AS motor_no,
    regexp_replace(boat_no, '^(\d+)\.0$', '\1') AS boat_no,
    regexp_replace(rank, '^(\d+)\.0$', '\1') AS rank,
    result_time,
    regexp_replace(course, '^(\d+)\.0$', '\1') AS course,
    regexp_replace(regexp_replace(st, '^(0\.\d)$', '\10'), '^0(\.\d+)$', '\1') AS st,
    sanrentan_combo,
    regexp_replace(sanrentan_payout, '^(\d+)\.0$', '\1') AS sanrentan_payout,
    sanrenpuku_combo,
    regexp_replace(sanrenpuku_payout, '^(\d+)\.0$', '\1') AS sanrenpuku_payout,
    niren_tan_combo,
    regexp_replace(niren_tan_payout, '^(\d+)\.0$', '\1') AS niren_tan_payout,
    niren_puku_combo,
    regexp_replace(niren_puku_payout, '^(\d+)\.0$', '\1') AS niren_puku_payout,
    kakuren_combos,
    kakuren_payouts,
    regexp_replace(tansho_waku, '^(\d+)\.0$', '\1') AS tansho_waku,
    regexp_replace(tansho_payout, '^(\d+)\.0$', '\1') AS tansho_payout,
    fukusho_wakus,
    fukusho_payouts,
    temp,
    weather,
    regexp_replace(wind_speed, '^(\d+)\.0$', '\1') AS wind_speed,
    water_temp,
    regexp_replace(wave_height, '^(\d+)\.0$', '\1') AS wave_height,
    kimari_te
FROM records
WHERE regexp_full_match(race_id, '\d{12,19}')
    AND year(try_strptime(race_id[1:8], '%Y%m%d')) > 0
    AND waku IN ('1', '2', '3', '4', '5', '6')
