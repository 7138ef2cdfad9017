WITH $mentions,
facts AS (FROM mentions),
ends AS (SELECT $as_of AS end_time),
$snapshots
SELECT * EXCLUDE (end_time) FROM snapshots
