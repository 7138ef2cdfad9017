try_cast(regexp_extract(sent_time, '^(\d{4}-\d\d-\d\d)$', 1) || regexp_extract(
    sent_time, '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:?\d\d)?$', 1
) AS TIMESTAMP)
