WITH $staged
SELECT channel, page_id, item_pos, missing_required, too_long, bad_value, unknown_coin, accepted
FROM staged
