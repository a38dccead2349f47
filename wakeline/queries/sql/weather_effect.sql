-- uses: entries_typed
SELECT
    coalesce(weather, '') AS weather,
    coalesce(floor(wind_speed)::INT, -1) AS wind,
    count(*) AS races,
    count(*) FILTER (course = 1) / count(*) AS inside_win_rate,
    avg(result_seconds)::DOUBLE AS mean_seconds,
    avg(wave_height)::DOUBLE AS mean_wave,
    median(sanrentan_payout::DOUBLE) AS median_payout
FROM (FROM entries_typed WHERE rank = 1 QUALIFY waku = min(waku) OVER (PARTITION BY race_id))
GROUP BY 1, 2
