WITH $mentions,
texts AS (SELECT channel, id, opinion AS text FROM mentions),
$scores
SELECT * FROM scores
