$pages,
topic_breaks_ties AS (SELECT true),
$outcomes
