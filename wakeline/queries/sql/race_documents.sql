-- uses: entries_typed
SELECT
    race_id,
    date,
    jcd,
    race_no,
    first(weather ORDER BY waku) AS weather,
    first(wind_speed ORDER BY waku) AS wind_speed,
    first(wave_height ORDER BY waku) AS wave_height,
    first(kimari_te ORDER BY waku) AS kimari_te,
    first(sanrentan_payout ORDER BY waku) AS sanrentan_payout,
    string_agg(waku, '-' ORDER BY rank, waku) FILTER (rank IS NOT NULL) AS finish_order,
    list(struct_pack(waku, reg_no, grade, motor_no, boat_no, course, st, rank) ORDER BY waku)
        AS entrants
FROM entries_typed
GROUP BY race_id, date, jcd, race_no
