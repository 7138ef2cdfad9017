WITH $ingested
SELECT topic, msg_partition, msg_offset, item_pos, channel, id, crypto_id, fetch_date, item_id, url,
    sentiment_score
FROM ingested
