SELECT DISTINCT *
FROM checkpoint_saves
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
