-- uses: head_to_head
WITH RECURSIVE sides (i, j, won, n) AS (
    SELECT reg_a, reg_b, a_ahead, a_ahead + b_ahead FROM head_to_head
    UNION ALL
    SELECT reg_b, reg_a, b_ahead, a_ahead + b_ahead FROM head_to_head
),
ratings (iteration, reg_no, ahead, decided, strength) AS (
    SELECT DISTINCT 0, i, 0::BIGINT, 0::BIGINT, 1::DOUBLE FROM sides
    UNION ALL
    SELECT
        own.iteration + 1,
        i,
        sum(won)::BIGINT,
        sum(n)::BIGINT,
        (sum(won) + 1) / (2 / (own.strength + 1) + sum(n / (own.strength + other.strength)))
    FROM sides
    JOIN ratings AS own ON own.reg_no = i
    JOIN ratings AS other ON other.reg_no = j
    WHERE own.iteration < 20
    GROUP BY own.iteration, i, own.strength
)
SELECT * EXCLUDE (iteration) FROM ratings WHERE iteration = 20
