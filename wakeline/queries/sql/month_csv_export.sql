-- uses: archive_repair
WITH records AS (
    SELECT race_id, waku, file_month, [
        race_id, date, jcd, venue, coalesce(race_no::VARCHAR, ''), waku, reg_no, player_name,
        branch, age, grade, motor_no, boat_no, rank, result_time, course, st, sanrentan_combo,
        sanrentan_payout, sanrenpuku_combo, sanrenpuku_payout, niren_tan_combo,
        niren_tan_payout, niren_puku_combo, niren_puku_payout, kakuren_combos, kakuren_payouts,
        tansho_waku, tansho_payout, fukusho_wakus, fukusho_payouts, temp, weather, wind_speed,
        water_temp, wave_height, kimari_te
    ] AS fields
    FROM archive_repair
)
SELECT
    race_id,
    waku,
    file_month,
    array_to_string([
        if(regexp_matches(x, '[,"\n\r]'), '"' || replace(x, '"', '""') || '"', x) FOR x IN fields
    ], ',') AS csv_record
FROM records
