SELECT *
FROM entry_archive
WHERE regexp_full_match(race_id, '\d{12,19}')
    AND year(try_strptime(race_id[1:8], '%Y%m%d')) > 0
    AND waku IN ('1', '2', '3', '4', '5', '6')
