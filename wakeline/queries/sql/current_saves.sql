-- uses: readable_saves
SELECT *
FROM readable_saves
QUALIFY row_number() OVER (
    PARTITION BY collector_id, file_month ORDER BY written_at DESC, save_id DESC
) = 1
