-- uses: checkpoint_items
WITH races AS (
    SELECT
        file_month,
        race_id,
        bool_or(list = 'listed') AS listed,
        bool_or(list = 'done') AS done,
        min([collector_id, pos]) FILTER (list = 'listed') AS first_listed
    FROM checkpoint_items
    WHERE race_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    file_month,
    race_id,
    race_id[9:10] AS jcd,
    race_id[1:8] AS hd,
    race_id[11:]::INT AS rno,
    listed,
    done,
    CASE
        WHEN listed THEN row_number() OVER (PARTITION BY file_month, listed ORDER BY first_listed)
    END AS list_pos
FROM races
